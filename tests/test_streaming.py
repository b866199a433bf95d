"""The streamed current-node table equals the batch result, across batches, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest

from trailframe.operators.history import current_nodes
from trailframe.plans.osm import stream_current_nodes_job, stream_current_nodes_query
from trailframe.sources import tables as SRC
from trailframe.streaming.current_nodes import CurrentNodeStore


def _split_in_file_order(source, target, pieces):
    table = pq.read_table(source)
    step = -(-table.num_rows // pieces)
    os.makedirs(target, exist_ok=True)
    names = []
    for i in range(pieces):
        name = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_in_batches_with_compaction(spark, odd, scratch):
    incoming = f"{scratch}/incoming"
    _split_in_file_order(SRC.table_path(odd, "osm_nodes"), incoming, 7)
    streamed = stream_current_nodes_job(spark, incoming, f"{scratch}/store", max_files_per_trigger=1, compact_every=3)
    assert _same(streamed, current_nodes(SRC.read_nodes(spark, odd)))


def test_restart_reads_only_new_files(spark, odd, scratch):
    staged = f"{scratch}/staged"
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    names = _split_in_file_order(SRC.table_path(odd, "osm_nodes"), staged, 4)
    for n in names[:2]:
        os.link(n, f"{incoming}/{os.path.basename(n)}")
    stream_current_nodes_job(spark, incoming, f"{scratch}/store", max_files_per_trigger=1)
    for n in names[2:]:
        os.link(n, f"{incoming}/{os.path.basename(n)}")
    streamed = stream_current_nodes_job(spark, incoming, f"{scratch}/store", max_files_per_trigger=1)
    assert _same(streamed, current_nodes(SRC.read_nodes(spark, odd)))


def test_replayed_batch_is_skipped(spark, odd, scratch):
    store = CurrentNodeStore(spark, f"{scratch}/store")
    batch = SRC.read_nodes(spark, odd)
    store.apply_batch(batch, 0)
    store.apply_batch(batch, 0)
    log = spark.read.json(f"{scratch}/store/log")
    assert log.count() == 1
    assert _same(store.read(), current_nodes(batch))


def test_late_older_row_never_revives_a_deleted_node(spark, scratch):
    import datetime as dt

    from trailframe.schema import NODES_SCHEMA

    t = dt.datetime(2020, 1, 1)
    deleted = spark.createDataFrame([(1, 3, False, t, None, None, None, None, None, [])], NODES_SCHEMA)
    older = spark.createDataFrame([(1, 2, True, t, None, None, None, 19.0, 50.0, [])], NODES_SCHEMA)
    store = CurrentNodeStore(spark, f"{scratch}/store", compact_every=1)
    store.apply_batch(deleted, 0)
    store.apply_batch(older, 1)
    assert store.read().count() == 0


def test_any_order_and_batching_gives_the_batch_result(spark, scratch):
    import datetime as dt
    import random

    from trailframe.schema import NODES_SCHEMA

    rnd = random.Random(13)
    t = dt.datetime(2021, 5, 1)
    versions = []
    for node in range(1, 40):
        for version in range(1, rnd.randint(1, 4) + 1):
            visible = rnd.random() > 0.2
            lon, lat = (19.0 + node / 100, 50.0 + version / 100) if visible else (None, None)
            versions.append((node, version, visible, t, None, None, None, lon, lat, []))
    rows = versions + rnd.sample(versions, 10)  # exact repeats
    for trial in range(3):
        rnd.shuffle(rows)
        cuts = sorted(rnd.sample(range(1, len(rows)), 3))
        store = CurrentNodeStore(spark, f"{scratch}/store-{trial}", compact_every=2)
        for batch_id, (a, b) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
            store.apply_batch(spark.createDataFrame(rows[a:b], NODES_SCHEMA), batch_id)
        expected = current_nodes(spark.createDataFrame(rows, NODES_SCHEMA))
        assert _same(store.read(), expected)


def test_table_as_file_and_as_folder(spark, sf0001, scratch):
    nodes = SRC.read_nodes(spark, sf0001)
    nodes.repartition(4).write.parquet(f"{scratch}/osm_nodes.parquet")
    expected = current_nodes(nodes).count()
    assert expected > 0
    assert stream_current_nodes_query(spark, scratch).count() == expected
    assert stream_current_nodes_query(spark, sf0001).count() == expected


def test_failed_log_read_is_raised(spark, scratch):
    os.makedirs(f"{scratch}/store/table/log")
    # A broken log, made up for the test: a file that says it is compressed and isn't.
    with open(f"{scratch}/store/table/log/part-0.json.gz", "w") as f:
        f.write("no gzip")
    store = CurrentNodeStore(spark, f"{scratch}/store/table")
    with pytest.raises(Exception):
        store.compact(1)
    assert not os.path.exists(f"{scratch}/store/table/snapshots")

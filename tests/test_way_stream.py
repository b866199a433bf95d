"""Streamed way geometries equal a full rebuild after every batch, however nodes and ways interleave."""

import datetime as dt
import random

from tests.test_streaming import _same, _split_in_file_order
from trailframe.operators.history import current_nodes, current_ways
from trailframe.operators.importer import way_geometries
from trailframe.plans.osm import stream_way_geometries_job
from trailframe.schema import NODES_SCHEMA, WAYS_SCHEMA
from trailframe.sources import tables as SRC
from trailframe.streaming.way_geometries import WayGeometryStore

SCHEMAS = {"node": NODES_SCHEMA, "way": WAYS_SCHEMA}


def _versions(rnd):
    """Made-up histories: moved and deleted nodes, ways that change their nodes, repeats, any order."""
    at, rows = dt.datetime(2024, 1, 1), []
    for node in range(1, 30):
        for version in range(1, rnd.randint(2, 4)):
            seen = rnd.random() > 0.15
            place = (19.0 + rnd.random(), 50.0 + rnd.random()) if seen else (None, None)
            rows.append(("node", (node, version, seen, at, None, None, None, *place, [])))
    for way in range(1, 15):
        for version in range(1, rnd.randint(2, 4)):
            seen = rnd.random() > 0.15
            rows.append(("way", (way, version, seen, at, None, None, None, [rnd.randint(1, 32) for _ in range(rnd.randint(0, 5))] if seen else [], [])))
    rows += rnd.sample(rows, 10)
    rnd.shuffle(rows)
    return rows


def test_equals_a_rebuild_after_every_batch(spark, scratch):
    rows = _versions(random.Random(6))
    store = WayGeometryStore(spark, f"{scratch}/store", compact_every=2)
    table = lambda some, kind: spark.createDataFrame([r for k, r in some if k == kind], SCHEMAS[kind])
    step = -(-len(rows) // 4)
    for batch_id in range(4):
        some = rows[batch_id * step : (batch_id + 1) * step]
        parts = [table(some, kind).selectExpr(f"struct(*) AS {kind}") for kind in SCHEMAS]
        batch = parts[0].unionByName(parts[1], allowMissingColumns=True)
        if batch_id == 2:
            # Stopped half-way: only the nodes were stored. The same batch then runs again.
            store.nodes.apply_batch(table(some, "node"), batch_id)
        store.apply_batch(batch, batch_id)
        store.apply_batch(batch, batch_id)
        arrived = rows[: (batch_id + 1) * step]
        expected = way_geometries(current_ways(table(arrived, "way")), current_nodes(table(arrived, "node")))
        assert _same(store.read(), expected) and not expected.isEmpty()


def test_streams_resume_where_they_stopped(spark, odd, scratch):
    pieces = {kind: _split_in_file_order(SRC.table_path(odd, f"osm_{kind}s"), f"{scratch}/all-{kind}s", 2) for kind in SCHEMAS}
    paths = [f"{scratch}/{kind}s" for kind in SCHEMAS]
    for run in range(2):
        for kind, path in zip(SCHEMAS, paths):
            # Ways arrive before most of their nodes.
            piece = pieces[kind][run]
            spark.read.parquet(piece).write.mode("append").parquet(path)
        streamed = stream_way_geometries_job(spark, *paths, f"{scratch}/store")
    assert _same(streamed, way_geometries(current_ways(SRC.read_ways(spark, odd)), current_nodes(SRC.read_nodes(spark, odd))))
    assert spark.read.json(f"{scratch}/store/table/geometries/log").count() == 2

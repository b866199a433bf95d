"""Shards by weighted hash tree: shares, movement and slots on invented documents."""

from collections import Counter, defaultdict

import pytest

from trailframe.llm import sharding as S

SCHEMA = "doc_id long, text string, shard string, slot int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i}", "x", 5) for i in range(20_000)] + [(None, None, None, None)] * 50 + [(3, "again", None, 1)] * 40
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _places(docs, shards):
    return {r["doc_id"]: (r["region"], r["rack"], r["shard"]) for r in S.assign_shards(docs, shards).collect()}


def test_shares_follow_weights(docs):
    shards = [s._replace(weight=3.0) if s.number in (0, 5) else s for s in S.even_shards(2, 2, 2)]
    rows = Counter(p[2] for p in _places(docs, shards).values())
    total = sum(s.weight for s in shards)
    for s in shards:
        assert rows[s.number] == pytest.approx(20_000 * s.weight / total, rel=0.1)


def test_movement_stays_where_weights_change(docs):
    shards = S.even_shards(2, 2, 4)
    before = _places(docs, shards)
    grown = _places(docs, S.with_own_region(shards))
    moved = [d for d in before if grown[d] != before[d]]
    assert {grown[d][2] for d in moved} == {16} and len(moved) == pytest.approx(20_000 / 17, rel=0.15)
    # Weight moved from one shard of a rack to another: nothing moves anywhere else.
    changed = [s._replace(weight={0: 0.5, 1: 1.5}.get(s.number, 1.0)) for s in shards]
    after = _places(docs, changed)
    moves = {(before[d][2], after[d][2]) for d in before if after[d] != before[d]}
    assert moves and all(a in range(4) and b in range(4) for a, b in moves)


def test_slots_have_no_gaps(spark, docs):
    slots = defaultdict(list)
    rows = S.with_slots(S.assign_shards(docs, S.even_shards(1, 2, 3))).collect()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    assert S.with_slots(S.assign_shards(docs.limit(0), S.even_shards(1, 1, 1))).count() == 0


def test_written_shards_hold_every_row(spark, docs, tmp_path):
    S.write_shards(docs, S.even_shards(2, 1, 2), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == docs.count() and back.select("region", "rack", "shard").distinct().count() == 4


def test_shards_need_weights():
    with pytest.raises(ValueError):
        S._tree([S.Shard(0, "a", "b", 0.0)])

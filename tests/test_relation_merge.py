"""The relation merge of both track tables on a hand-derived example, and a brute-force check."""

LINES = [
    dict(osm_id=1, name="W1", kct_red="major"),
    dict(osm_id=2, name="W2", ref="r2", route="foot"),
    dict(osm_id=3, name="W3", way=[(3.0, 0.0), (3.0, 1.0)]),
    dict(osm_id=3, name="W3", way=[(3.5, 0.0), (3.5, 1.0)]),
    dict(osm_id=4, name="W4", marked_trail_black="yes"),
    dict(osm_id=5, name="W5", kct_blue="local"),
    dict(osm_id=6, name="W6"),
    dict(osm_id=7, name="W7"),
    dict(osm_id=-10, name="A", ref="E1", route="hiking", network="iwn", kct_red="peak", complete="no"),
    dict(osm_id=-20, name="B", route="bicycle", network="rcn", colour="red", abandoned="yes"),
    dict(osm_id=-20, name="B", route="bicycle", network="rcn", colour="red", abandoned="yes"),
    dict(osm_id=-30, route="hiking", network="rwn", kct_green="no", complete="yes"),
    dict(osm_id=-40, name="D", route="bus"),
    dict(osm_id=-50, name="E", kct_blue="yes"),
    dict(osm_id=-60, name="F", kct_blue="yes"),
]
RELS = {10: [1, 2, 3, 1], 20: [2, 4, 99], 30: [3, 7], 40: [6], 60: []}

COLS = ("route", "name", "ref", "network", "complete", "abandoned", "kct_yellow", "kct_red", "kct_green", "kct_blue", "kct_black")


def _values(row, cols):
    return {c: row[c] for c in cols if row[c] is not None}


def test_long_member_lists_are_sliced_without_loss(spark):
    from trailframe.operators.relations import relation_members

    # A made-up relation far longer than one slice, with repeats, next to a short and an empty one.
    parts = [i % 5000 for i in range(10000)]
    rels = spark.createDataFrame([(1, parts), (2, [7, 7]), (3, [])], "rel_id long, parts array<bigint>")
    got = sorted((r["rel_id"], r["pos"], r["member_id"]) for r in relation_members(rels).collect())
    want = sorted([(1, p, m) for p, m in enumerate(parts)] + [(2, 0, 7), (2, 1, 7)])
    assert got == want


def test_marks_keep_every_id_and_few_others(spark):
    from trailframe.operators import relations as REL

    ids = spark.range(-20_000, 200_000).withColumnRenamed("id", "osm_id")
    some = ids.filter("osm_id % 7 = 0")
    kept = REL.only_marked(ids, REL.id_marks(some))
    assert some.exceptAll(kept).isEmpty()
    assert kept.count() < 1.02 * some.count()
    assert REL.only_marked(ids, REL.id_marks(some.limit(0))).isEmpty()

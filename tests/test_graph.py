"""Connected components against union-find, on chains, stars and random graphs."""

import random

from trailframe.operators.graph import connected_components, link_contour_pieces
from trailframe.sources import tables as SRC


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _components(spark, nodes, edges):
    n_df = spark.createDataFrame([(n,) for n in nodes], "id long")
    e_df = spark.createDataFrame(edges or [], "a long, b long")
    return {r["id"]: r["component"] for r in connected_components(n_df, e_df).collect()}


def test_long_shuffled_chain_and_star(spark):
    rnd = random.Random(3)
    chain = list(range(1, 301))
    rnd.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(1000, k) for k in range(1001, 1100)]
    nodes = list(range(1, 301)) + list(range(1000, 1100)) + [5000]
    assert _components(spark, nodes, edges) == _union_find(nodes, edges)


def test_random_graph(spark):
    rnd = random.Random(11)
    nodes = list(range(400))
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(300)]
    assert _components(spark, nodes, edges) == _union_find(nodes, edges)


def test_contour_pieces_match_brute_force(spark, sf0001):
    contours = SRC.read_contours(spark, sf0001)
    rows = [r for r in contours.collect() if r["the_geom"] and r["height"] is not None and r["height"] == r["height"]]
    ends = {}
    edges = []
    for r in rows:
        for p in (r["the_geom"][0], r["the_geom"][-1]):
            key = (r["height"], p["x"], p["y"])
            if key in ends:
                edges.append((ends[key], r["gid"]))
            else:
                ends[key] = r["gid"]
    expected = _union_find([r["gid"] for r in rows], edges)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r["gid"]: (r["line_id"], r["pieces"]) for r in link_contour_pieces(contours).collect()}
    assert got == {g: (root, sizes[root]) for g, root in expected.items()}


def test_contour_pieces_ignore_row_order(spark, sf0001):
    contours = SRC.read_contours(spark, sf0001)
    a = link_contour_pieces(contours)
    b = link_contour_pieces(contours.repartition(5))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_random_pieces_link_like_union_find(spark):
    from trailframe.schema import CONTOUR_SCHEMA

    rnd = random.Random(21)
    points = [(float(x), float(y)) for x in range(6) for y in range(4)]
    rows = []
    for gid in range(1, 120):
        height = rnd.choice([10.0, 20.0, 20.0, float("nan"), None])
        kind = rnd.random()
        if kind < 0.05:
            geom = None
        elif kind < 0.08:
            geom = []
        else:
            a, b = rnd.choice(points), rnd.choice(points)
            geom = [a, (9.5, 9.5), b] if rnd.random() < 0.5 else [a, b]
        rows.append((gid, height, geom))
    usable = [(g, h, geom) for g, h, geom in rows if geom and h is not None and h == h]
    ends = {}
    edges = []
    for g, h, geom in usable:
        for p in (geom[0], geom[-1]):
            key = (h, p)
            if key in ends:
                edges.append((ends[key], g))
            else:
                ends[key] = g
    expected = _union_find([g for g, _, _ in usable], edges)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    df = spark.createDataFrame(rows, CONTOUR_SCHEMA)
    got = {r["gid"]: (r["line_id"], r["pieces"]) for r in link_contour_pieces(df).collect()}
    assert got == {g: (root, sizes[root]) for g, root in expected.items()}

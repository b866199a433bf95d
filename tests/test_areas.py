"""Areas made of several ways, worked out by hand on made-up squares."""

import pytest

from trailframe.operators import areas as A

# Nodes on a grid of 10 m: node 100 * x + y.
SQUARE = [101, 501, 505, 105]
HOLE = [202, 302, 303, 203]


def _areas(spark, relations, ways):
    """``relations``: id -> members as (way, role); ``ways``: id -> nodes."""
    rows = [(i, [("way", w, role) for w, role in members], [("type", "multipolygon"), ("natural", "wood")]) for i, members in relations.items()]
    rows.append((99, [("way", 1, "outer")], [("type", "route")]))
    table = spark.createDataFrame(rows, "id long, members array<struct<type:string,ref:long,role:string>>, tags array<struct<k:string,v:string>>")
    current = spark.createDataFrame(list(ways.items()), "id long, refs array<long>")
    points = [(w, [(10.0 * (n // 100), 10.0 * (n % 100)) for n in refs], 0) for w, refs in ways.items() if refs]
    located = spark.createDataFrame(points, "osm_id long, way array<struct<x:double,y:double>>, skipped int")
    found = A.area_relations(table)
    return A.relation_areas(found, A.area_members(found, current), located).cache()


def test_rings_holes_and_gaps(spark):
    ways = {
        1: [101, 501, 505],  # Two halves of a square of 40 m, both from the same corner.
        2: [101, 105, 505],
        3: [*HOLE, 202],  # A closed hole of 10 m.
        4: [601, 701], 5: [702, 701], 6: [702, 601],  # A triangle, one way against the others.
        7: [101, 105],  # Ends where others end.
        8: [],
    }
    relations = {
        10: [(2, "outer"), (1, "outer"), (3, "inner")],
        11: [(1, ""), (2, None), (3, "outer"), (3, "inner"), (4, "outer"), (5, "outer"), (6, "outer"), (1, "")],
        12: [(1, "outer")],
        13: [(1, "outer"), (2, "outer"), (7, "outer")],
        14: [(1, "outer"), (2, "outer"), (8, "outer"), (77, "inner")],
        15: [(3, "inner")],
        16: [],
    }
    areas = _areas(spark, relations, ways)
    got = {-r["osm_id"]: tuple(r)[1:6] for r in areas.select("osm_id", "outer_rings", "inner_rings", "broken", "missing", "way_area").collect()}
    assert got == {
        10: (1, 1, 0, 0, 1600 - 100),
        11: (2, 1, 0, 0, 1600 + 50 - 100),
        12: (0, 0, 1, 0, None),
        13: (0, 0, 1, 0, None),
        14: (1, 0, 0, 2, None),
        15: (0, 1, 0, 0, None),
        16: (0, 0, 0, 0, None),
    }
    polygons = {-r["osm_id"]: r for r in A.area_polygons(areas).collect()}
    assert polygons.keys() == {10, 11} and len(polygons[11]["outer"]) == 2 and len(polygons[10]["inner"]) == 1
    assert {(p["x"], p["y"]) for p in polygons[10]["outer"][0]} == {(10.0 * (n // 100), 10.0 * (n % 100)) for n in SQUARE}


def test_long_rings_from_shuffled_ways(spark):
    n = 400
    ways = {i * 7 % n: [i, (i + 1) % n] if i % 3 else [(i + 1) % n, i] for i in range(n)}
    areas = _areas(spark, {5: [(w, "outer") for w in ways]}, ways).collect()
    assert [(r["outer_rings"], r["broken"]) for r in areas] == [(1, 0)]
    expected = [(10.0 * (i // 100), 10.0 * (i % 100)) for i in range(n)]
    doubled = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(expected, expected[1:] + expected[:1]))
    assert areas[0]["way_area"] == pytest.approx(abs(doubled) / 2)

"""Import rules: tag columns, geometry assembly, classification, areas and relation members."""

import datetime as dt

from trailframe.functions.geometry import ring_area
from trailframe.operators import importer as I
from trailframe.schema import NODES_SCHEMA, RELATIONS_SCHEMA, WAYS_SCHEMA

T0 = dt.datetime(2020, 1, 1)


def _nodes(spark, rows):
    """rows: (id, lon, lat, [(k, v), ...])"""
    data = [(i, 1, True, T0, None, None, None, lon, lat, [{"k": k, "v": v} for k, v in tags]) for i, lon, lat, tags in rows]
    return spark.createDataFrame(data, NODES_SCHEMA)


def _ways(spark, rows):
    data = [(i, 1, True, T0, None, None, None, refs, [{"k": k, "v": v} for k, v in tags]) for i, refs, tags in rows]
    return spark.createDataFrame(data, WAYS_SCHEMA)


def test_node_points(spark):
    nodes = _nodes(
        spark,
        [
            (1, 19.0, 50.0, [("population", "1200"), ("ele", "812"), ("kct_red", "yes")]),
            (2, 19.0, 50.0, [("name", "X"), ("population", "12 000")]),
            (3, 19.0, 50.0, [("note", "x")]),
            (4, 19.0, 50.0, [("natural", "coastline")]),
            (5, 19.0, 50.0, [("natural", "coastline"), ("natural", "peak"), ("name", " A "), ("name", "B")]),
            (6, 19.0, 50.0, [("population", " -7 "), ("z_order", "3")]),
            (7, 19.0, 50.0, [("population", "99999999999")]),
        ],
    )
    rows = {r["osm_id"]: r for r in I.node_points(nodes).collect()}
    assert sorted(rows) == [1, 2, 5, 6, 7]
    assert rows[1]["population"] == 1200 and rows[1]["ele"] == "812" and "kct_red" not in rows[1].asDict()
    assert rows[2]["population"] is None and rows[2]["name"] == "X"
    assert rows[5]["natural"] == "peak" and rows[5]["name"] == " A "
    assert rows[6]["population"] == -7 and rows[6]["z_order"] is None
    assert rows[7]["population"] is None


def test_way_geometry_skips_missing_nodes(spark):
    nodes = _nodes(spark, [(1, 1.0, 10.0, []), (3, 3.0, 30.0, [])])
    ways = _ways(spark, [(100, [3, 9, 1], []), (101, [9, 3], []), (102, [1, 3, 1], [])])
    rows = {r["osm_id"]: r for r in I.way_geometries(ways, nodes).collect()}
    assert sorted(rows) == [100, 102]
    assert [tuple(p) for p in rows[100]["way"]] == [(3.0, 30.0), (1.0, 10.0)] and rows[100]["skipped"] == 1
    assert [tuple(p) for p in rows[102]["way"]] == [(1.0, 10.0), (3.0, 30.0), (1.0, 10.0)]


def test_classify(spark):
    ring = [1, 2, 3, 1]
    ways = _ways(
        spark,
        [
            (1, ring, [("building", "yes")]),
            (2, ring, [("highway", "path")]),
            (3, ring, [("highway", "path"), ("area", "yes")]),
            (4, [1, 2, 3], [("building", "yes")]),
            (5, ring, [("building", "yes"), ("area", "no")]),
            (6, [1, 2, 1], [("building", "yes")]),
            (7, ring, [("natural", "coastline")]),
            (8, ring, [("highway", "path"), ("area", "1")]),
        ],
    )
    got = {r["osm_id"]: r["kind"] for r in I.classify_ways(I.way_tag_columns(ways)).collect()}
    assert got == {1: "polygon", 2: "line", 3: "polygon", 4: "line", 5: "polygon", 6: "line", 8: "polygon"}


def test_ring_area(spark):
    rings = spark.createDataFrame(
        [
            (1, [(0.0, 0.0), (4.0, 0.0), (4.0, 3.0), (0.0, 3.0), (0.0, 0.0)]),
            (2, [(0.0, 0.0), (0.0, 3.0), (4.0, 3.0), (4.0, 0.0), (0.0, 0.0)]),
            (3, [(0.0, 0.0), (4.0, 0.0), (0.0, 0.0)]),
            (4, [(500000.0, 400000.0), (500004.0, 400000.0), (500004.0, 400003.0), (500000.0, 400003.0)]),
        ],
        "id int, g array<struct<x:double,y:double>>",
    )
    got = {r["id"]: r["a"] for r in rings.select("id", ring_area("g").alias("a")).collect()}
    assert got == {1: 12.0, 2: 12.0, 3: 0.0, 4: 12.0}


def test_relation_parts_and_route_lines(spark):
    members = [{"type": "way", "ref": 5, "role": ""}, {"type": "node", "ref": 5, "role": ""}, {"type": "way", "ref": 6, "role": ""}]
    rels = spark.createDataFrame(
        [
            (8, 1, True, T0, None, None, None, members, [{"k": "type", "v": "route"}, {"k": "route", "v": "hiking"}]),
            (9, 1, True, T0, None, None, None, [], [{"k": "type", "v": "multipolygon"}]),
        ],
        RELATIONS_SCHEMA,
    )
    parts = {r["id"]: (r["way_off"], r["rel_off"], r["parts"]) for r in I.relation_way_parts(rels).collect()}
    assert parts == {8: (0, 2, [5, 6]), 9: (0, 0, [])}
    lines = I.route_relation_lines(rels).collect()
    assert [(r["osm_id"], r["route"], r["way"]) for r in lines] == [(-8, "hiking", None)]


def test_import_settings_reach_every_table(spark, scratch):
    """A UTM import with an added key: all tables in one system, worked out by hand on its central meridian."""
    from trailframe import schema as S
    from trailframe.functions.projection import utm
    from trailframe.plans import osm as O

    nodes = _nodes(
        spark,
        [
            (1, 15.0, 0.0, [("source", "survey")]),
            (2, 15.0, 0.001, [("name", "Spring"), ("natural", "spring")]),
            (3, 15.001, 0.0, []),
        ],
    )
    ways = _ways(spark, [(10, [1, 2], [("source", "gps")]), (11, [1, 2, 3, 1], [("building", "yes")]), (12, [1, 2], [("note", "x")])])
    rels = spark.createDataFrame(
        [(8, 1, True, T0, None, None, None, [], [{"k": "type", "v": "route"}, {"k": "source", "v": "map"}])], RELATIONS_SCHEMA
    )
    style = (*S.STYLE, S.StyleColumn(("node", "way"), "source"))
    tables = O.store_import(nodes, ways, rels, scratch, utm(33), style)

    points = {r["osm_id"]: r for r in tables["points"].collect()}
    assert {i: (r["name"], r["natural"], r["source"]) for i, r in points.items()} == {
        1: (None, None, "survey"), 2: ("Spring", "spring", None)
    }
    assert abs(points[1]["x"] - 500000.0) < 1e-3 and abs(points[1]["y"]) < 1e-3
    # 0.001 degrees of latitude are 110.574 m at the equator, times the scale 0.9996.
    assert abs(points[2]["x"] - 500000.0) < 1e-3 and abs(points[2]["y"] - 110.530) < 1e-2

    lines = {r["osm_id"]: r for r in tables["lines"].collect()}
    assert {i: (r["type"], r["source"]) for i, r in lines.items()} == {10: (None, "gps"), -8: ("route", "map")}
    assert lines[-8]["way"] is None
    assert [tuple(p) for p in lines[10]["way"]] == [(points[i]["x"], points[i]["y"]) for i in (1, 2)]

    ring = tables["polygons"].first()
    # Half of 110.530 m by 111.275 m (0.001 degrees of longitude at the equator, scaled).
    assert (ring["osm_id"], ring["building"], len(ring["way"])) == (11, "yes", 4)
    assert abs(ring["way_area"] - 110.530 * 111.275 / 2) < 1.0
    metadata = [tables["points"].schema["x"], tables["lines"].schema["way"], tables["polygons"].schema["way"]]
    assert [f.metadata["srid"] for f in metadata] == [32633] * 3


def test_polygon_areas_by_the_ellipsoid(spark):
    import math

    corners = [(19.0, 50.0), (19.002, 50.0), (19.002, 50.001), (19.0, 50.001)]
    nodes = _nodes(spark, [(i, lon, lat, []) for i, (lon, lat) in enumerate(corners, 1)])
    ways = _ways(spark, [
        (1, [1, 2, 3, 4, 1], [("building", "yes")]),
        (2, [1, 2, 3, 1], [("highway", "path"), ("area", "yes")]),
        (3, [1, 2, 3, 4, 1], [("highway", "path")]),  # Closed, but a line.
        (4, [1, 2, 3, 4], [("building", "yes")]),  # Not closed.
    ])
    # A small patch's sides along the meridian and the parallel, on the GRS 80 ellipsoid, scaled as on the map.
    a, e2, lat = 6378137.0, 0.00669438, math.radians(50.0005)
    bend = 1 - e2 * math.sin(lat) ** 2
    patch = a * (1 - e2) / bend**1.5 * math.radians(0.001) * a / bend**0.5 * math.cos(lat) * math.radians(0.002) * 0.9993**2
    areas = {r["osm_id"]: r["way_area"] for r in I.polygon_areas(ways, nodes).collect()}
    assert areas.keys() == {1, 2}
    assert abs(areas[1] / patch - 1) < 1e-5 and abs(areas[2] / patch - 0.5) < 1e-5
    drawn = {r["osm_id"]: r["way_area"] for r in I.import_polygons(ways, nodes).collect()}
    assert drawn.keys() == {1, 2} and abs(drawn[1] / patch - 1) < 1e-5

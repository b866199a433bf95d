"""Tiles to redraw and trail sections, on made-up objects and against slower ways to find the same."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from trailframe import schema as S
from trailframe.operators import sections as SE
from trailframe.plans import updates as U

BEFORE, AFTER = dt.datetime(2025, 5, 1), dt.datetime(2026, 5, 1)
SINCE = U.UPDATE_SINCE


def _row(id, version, at, visible=True, **more):
    return {"id": id, "version": version, "visible": visible, "edited_at": at, "tags": [], **more}


def _table(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _objects(spark, nodes, ways, relations):
    tables = zip((nodes, ways, relations), (S.NODES_SCHEMA, S.WAYS_SCHEMA, S.RELATIONS_SCHEMA))
    return [_table(spark, rows, schema) for rows, schema in tables]


TRAIL = [("kct_red", "major"), ("highway", "path")]


def _map():
    """Ten short ways far from each other; all but 8, 9 and 10 are red trails, and a blue route follows 8."""
    nodes = [_row(10 * w + i, 1, BEFORE, lon=15.0 + w / 10, lat=50.0 + i / 1000) for w in range(1, 11) for i in range(3)]
    ways = [_row(w, 1, BEFORE, refs=[10 * w, 10 * w + 1], tags=TRAIL if w < 8 else TRAIL[1:]) for w in range(1, 11)]
    relation = _row(7, 1, BEFORE, members=[("way", 8, "")], tags=[("type", "route"), ("kct_blue", "yes")])
    return nodes, ways, [relation]


def test_only_edits_with_an_effect_change_tracks(spark):
    nodes, ways, relations = _map()
    edit = {"version": 2, "edited_at": AFTER}
    by_id = {n["id"]: n for n in nodes}
    ways += [
        ways[1] | edit,  # Saved again without a change.
        ways[2] | edit | {"tags": [("kct_red", "local"), TRAIL[1]]},  # Another grade that the map draws alike.
        ways[3] | edit | {"tags": [("kct_blue", "yes")]},
        _row(7, 2, AFTER, False, refs=[]),
    ]
    nodes += [
        by_id[50] | edit | {"lon": 15.51},
        by_id[60] | edit | {"version": 0, "lon": 15.61},  # A late row of an old version.
        by_id[12] | edit | {"lon": 15.11},  # On no way.
        by_id[100] | edit | {"lon": 16.01},  # On a way that is no trail.
    ]
    relations.append(relations[0] | edit | {"members": [("way", 9, "")]})
    rows = U.changed_tracks(*_objects(spark, nodes, ways, relations), SINCE).collect()
    sides = {(r["osm_id"], r["is_new"]) for r in rows}
    assert sides == {(4, False), (4, True), (5, False), (5, True), (7, False), (8, False), (9, True)}


def test_moved_way_redraws_old_and_new_tiles(spark):
    # Made-up tracks: one moved by 11 km, and one along a tile's edge.
    rows = [(1, [(100.0, 100.0), (300.0, 100.0)]), (1, [(100.0, 11100.0), (2300.0, 11100.0)]), (2, [(50.0, 2000.0), (60.0, 2000.0)])]
    tiles = U.tiles_to_redraw(spark.createDataFrame(rows, "osm_id long, way array<struct<x:double,y:double>>")).collect()
    assert {(r["tile_x"], r["tile_y"]): r["tracks"] for r in tiles} == {(0, 0): 2, (0, 1): 1, (0, 5): 1, (1, 5): 1}


def _sections(members):
    """Union-find over shared nodes, one relation at a time."""
    out = {}
    by_relation = defaultdict(dict)
    for rel, way, refs in members:
        by_relation[rel][way] = set(refs)
    for rel, ways in by_relation.items():
        parent = {w: w for w in ways}

        def find(w):
            while parent[w] != w:
                w = parent[w]
            return w

        at = {}
        for w, refs in ways.items():
            for node in refs:
                a, b = find(w), find(at.setdefault(node, w))
                parent[max(a, b)] = min(a, b)
        for w in ways:
            out[rel, find(w)] = out.get((rel, find(w)), 0) + 1
    return out


def test_sections_equal_union_find(spark):
    rng = random.Random(8)
    members = [(rel, way, [rng.randrange(120) for _ in range(rng.randrange(4))]) for rel in range(12) for way in rng.sample(range(60), 25)]
    # One long relation whose ways follow each other in shuffled order, with a single gap.
    chain = [(99, way, [1000 + i, 1001 + i]) for i, way in enumerate(rng.sample(range(700), 600)) if i != 300]
    table = spark.createDataFrame(members + chain, "rel_id long, way_id long, refs array<long>")
    points = spark.createDataFrame([(w, [(0.0, 0.0), (3.0, 4.0)]) for w in range(0, 700, 2)] + [(1, [(0.0, 0.0)])], "osm_id long, way array<struct<x:double,y:double>>")
    rows = SE.trail_sections(table, points).collect()
    assert {(r["rel_id"], r["section"]): r["ways"] for r in rows} == _sections(members + chain)
    assert sum(r["length_m"] for r in rows) == 5.0 * sum(way % 2 == 0 for _, way, _ in members + chain)

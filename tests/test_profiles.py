"""Heights along lines against a plain walk along each of them."""

import math
import random

import pytest

from tests.test_elevation import _grid
from trailframe.operators.profiles import line_climbs
from trailframe.plans.maps import trail_climb_query, trail_relation_summary_query


def _walk(way, heights, step, cell):
    """Known metres, climb, least and greatest height along one line."""
    legs = [(p, q, math.dist(p, q)) for p, q in zip(way, way[1:])]
    total = sum(d for *_, d in legs)
    at = [k * step for k in range(int(total / step) + 1) if k * step < total] + [total] if total else []
    zs = []
    for s in at:
        for p, q, d in legs:
            if d and s <= d + 1e-9:
                break
            s -= d
        x, y = (p[i] + min(s / d, 1) * (q[i] - p[i]) for i in (0, 1))
        c, r = math.floor(x / cell - 0.5), math.floor(y / cell - 0.5)
        u, v = x / cell - 0.5 - c, y / cell - 0.5 - r
        corners = [heights.get((c + i, r + j)) for j in (0, 1) for i in (0, 1)]
        a, b, e, f = corners if None not in corners else [math.nan] * 4
        zs.append((a + u * (b - a)) * (1 - v) + (e + u * (f - e)) * v)
    known = [(t - s, abs(y - x), x, y) for s, t, x, y in zip(at, at[1:], zs, zs[1:]) if not math.isnan(x + y)]
    ends = [z for *_, x, y in known for z in (x, y)]
    return (sum(k[0] for k in known), sum(k[1] for k in known), min(ends), max(ends)) if known else None


def test_equals_a_walk_along_each_line(spark):
    rnd = random.Random(12)
    heights = {(c, r): rnd.uniform(300, 900) for c in range(20) for r in range(20) if rnd.random() < 0.97}
    ways = {i: [(rnd.uniform(0, 2000), rnd.uniform(0, 2000)) for _ in range(rnd.randint(1, 6))] for i in range(40)}
    ways |= {100: [(500.0, 500.0), (500.0, 500.0)], 101: [(150.0, 150.0), (250.0, 150.0), (250.0, 150.0), (250.0, 250.0)], 102: []}
    lines = spark.createDataFrame(list(ways.items()), "osm_id long, way array<struct<x:double,y:double>>")
    got = {r["osm_id"]: tuple(r)[1:] for r in line_climbs(lines, _grid(spark, heights)).collect()}
    expected = {i: found for i, way in ways.items() if (found := _walk(way, heights, 50.0, 100.0))}
    assert got.keys() == expected.keys() and len(got) > 30
    for i, values in expected.items():
        assert got[i] == pytest.approx(values, rel=1e-9, abs=1e-6)


def test_every_trail_relation_has_a_row(spark, sf0001):
    rows = {r["rel_id"]: r for r in trail_climb_query(spark, sf0001).collect()}
    lengths = {r["rel_id"]: r["length_m"] for r in trail_relation_summary_query(spark, sf0001).collect()}
    assert {i: r["length_m"] for i, r in rows.items()} == pytest.approx(lengths) and rows
    for r in rows.values():
        assert r["known_m"] <= r["length_m"] + 1e-6 and (r["known_m"] > 0) == (r["climb_m"] is not None)

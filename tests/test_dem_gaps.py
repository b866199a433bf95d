"""Gaps of the elevation grid: which are filled, and with what."""

import random

import pytest

from trailframe.operators.dem_gaps import fill_gaps

SCHEMA = "col int, row int, x double, y double, z double, samples int"


def _fill(spark, heights, **options):
    rows = [(c, r, (c + 0.5) * 100, (r + 0.5) * 100, z, 2) for (c, r), z in heights.items()]
    filled = fill_gaps(spark.createDataFrame(rows, SCHEMA).cache(), **options).collect()
    got = {(r["col"], r["row"]): r["z"] for r in filled}
    assert len(got) == len(filled) and heights.items() <= got.items()
    assert all(r["samples"] == (2 if (r["col"], r["row"]) in heights else 0) for r in filled)
    assert all((r["x"], r["y"]) == ((r["col"] + 0.5) * 100, (r["row"] + 0.5) * 100) for r in filled)
    return {place: z for place, z in got.items() if place not in heights}


def test_an_even_slope_goes_on_through_its_gaps(spark):
    slope = lambda c, r: 3.0 * c - 2.0 * r + 100
    # An L, a single cell, two cells that touch at a corner only, a bay open to the outside, and a gap too large.
    holes = {(3, 3), (3, 4), (3, 5), (4, 5), (8, 2), (10, 10), (11, 11)}
    bay = {(15, r) for r in range(6)}
    large = {(c, r) for c in range(20, 24) for r in range(10, 14)}
    heights = {(c, r): slope(c, r) for c in range(30) for r in range(20) if (c, r) not in holes | bay | large}
    filled = _fill(spark, heights, largest=15)
    assert filled.keys() == holes
    assert all(z == pytest.approx(slope(*place), abs=1e-6) for place, z in filled.items())


def test_each_filled_cell_is_the_mean_of_its_neighbours(spark):
    rnd = random.Random(4)
    heights = {(c, r): rnd.uniform(200, 900) for c in range(-15, 15) for r in range(-12, 12) if rnd.random() < 0.75}
    filled = _fill(spark, heights)
    every = heights | filled
    sides = lambda c, r: [(c + 1, r), (c - 1, r), (c, r + 1), (c, r - 1)]
    for place, z in filled.items():
        assert z == pytest.approx(sum(every[s] for s in sides(*place)) / 4, abs=1e-6)
    # What is left is joined to the outside.
    left = {(c, r) for c in range(-16, 16) for r in range(-13, 13)} - every.keys()
    reached, ahead = set(), [(-16, -13)]
    while ahead:
        place = ahead.pop()
        if place in left and place not in reached:
            reached.add(place)
            ahead += sides(*place)
    assert reached == left and len(filled) > 20

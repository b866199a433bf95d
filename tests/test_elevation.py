"""Sample checks, regridding and marching squares, against small hand-built grids and brute force."""

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailframe.operators import elevation as E
from trailframe.schema import ELEVATION_SCHEMA

GRID = T.StructType(
    [T.StructField(n, t) for n, t in
     [("col", T.IntegerType()), ("row", T.IntegerType()), ("x", T.DoubleType()), ("y", T.DoubleType()), ("z", T.DoubleType())]]
)


def _grid(spark, heights):
    rows = [(c, r, float(c), float(r), z) for (c, r), z in heights.items()]
    return spark.createDataFrame(rows, GRID)


def _segments(df):
    out = set()
    for r in df.collect():
        a, b = (round(r["x1"], 9), round(r["y1"], 9)), (round(r["x2"], 9), round(r["y2"], 9))
        out.add((r["col"], r["row"], r["height"], min(a, b), max(a, b)))
    return out


def test_unit_cell(spark):
    grid = _grid(spark, {(0, 0): 5.0, (1, 0): 25.0, (0, 1): 5.0, (1, 1): 25.0})
    got = _segments(E.trace_contours(grid, 10.0))
    assert got == {(0, 0, 10.0, (0.25, 0.0), (0.25, 1.0)), (0, 0, 20.0, (0.75, 0.0), (0.75, 1.0))}


def test_flat_cell_and_missing_corner(spark):
    assert E.trace_contours(_grid(spark, {(0, 0): 5.0, (1, 0): 5.0, (0, 1): 5.0, (1, 1): 5.0})).count() == 0
    assert E.trace_contours(_grid(spark, {(0, 0): 5.0, (1, 0): 25.0, (0, 1): 5.0})).count() == 0


def _brute_force(heights, interval):
    """Straightforward marching squares over every square of the grid."""
    out = set()
    for (c, r) in heights:
        corners = {(0, 0): (c, r), (1, 0): (c + 1, r), (0, 1): (c, r + 1), (1, 1): (c + 1, r + 1)}
        if not all(k in heights and heights[k] is not None for k in corners.values()):
            continue
        z = {k: heights[v] for k, v in corners.items()}
        lo, hi = min(z.values()), max(z.values())
        level = math.floor(lo / interval) * interval
        while level <= hi + interval:
            if lo < level <= hi:
                high = {k: z[k] >= level for k in z}
                edges = {"b": ((0, 0), (1, 0)), "r": ((1, 0), (1, 1)), "t": ((0, 1), (1, 1)), "l": ((0, 0), (0, 1))}
                cuts = {}
                for name, (p, q) in edges.items():
                    if high[p] != high[q]:
                        t = (level - z[p]) / (z[q] - z[p])
                        cuts[name] = (c + p[0] + t * (q[0] - p[0]), r + p[1] + t * (q[1] - p[1]))
                pairs = []
                if len(cuts) == 2:
                    pairs = [tuple(cuts)]
                elif len(cuts) == 4:
                    mean_high = sum(z.values()) / 4 >= level
                    diag_high = high[(0, 0)] and high[(1, 1)]
                    pairs = [("b", "r"), ("t", "l")] if mean_high == diag_high else [("b", "l"), ("r", "t")]
                for p, q in pairs:
                    a = (round(cuts[p][0], 9), round(cuts[p][1], 9))
                    b = (round(cuts[q][0], 9), round(cuts[q][1], 9))
                    if a != b:
                        out.add((c, r, float(level), min(a, b), max(a, b)))
            level += interval
    return out


def test_marching_squares_matches_brute_force(spark):
    rnd = random.Random(7)
    heights = {(c, r): round(rnd.uniform(0, 60), 1) for c in range(12) for r in range(10)}
    # Made-up saddles, exact hits on a level and a hole in the grid.
    heights[(3, 3)], heights[(4, 3)], heights[(3, 4)], heights[(4, 4)] = 30.0, 10.0, 10.0, 30.0
    heights[(6, 6)] = 20.0
    del heights[(8, 8)]
    got = _segments(E.trace_contours(_grid(spark, heights), 10.0))
    assert got == _brute_force(heights, 10.0)


def test_sample_checks_and_regrid(spark):
    samples = spark.createDataFrame(
        [
            ("N49E019", 0, 0, 19.0, 49.0, 10.0, "survey_a"),
            ("N49E019", 0, 0, 19.0, 49.0, 20.0, "survey_b"),
            ("N49E019", 1, 0, 19.0001, 49.0, -32768.0, "survey_a"),
            ("N49E019", 2, 0, 19.0002, 49.0, None, "survey_a"),
            ("N49E019", 3, 0, 19.0003, 49.0, float("nan"), "survey_a"),
            ("N49E019", 4, 0, 19.01, 49.0, 7.0, "survey_a"),
            ("N49E019", 4, 0, 19.01, 49.0, 7.0, "survey_b"),
        ],
        ELEVATION_SCHEMA,
    )
    checks = E.dem_sample_checks(samples).collect()
    assert [tuple(r) for r in checks] == [("N49E019", 7, 1, 2, 2, 1)]
    assert E.unusable_samples(samples).count() == 3
    grid = {(r["col"], r["row"]): r for r in E.regrid_dem(samples).collect()}
    first = [r for r in grid.values() if r["samples"] == 2 and r["z"] == 15.0]
    assert len(first) == 1
    assert sum(r["samples"] for r in grid.values()) == 4
    for r in grid.values():
        assert r["x"] == (r["col"] + 0.5) * 100.0 and r["y"] == (r["row"] + 0.5) * 100.0


def test_contour_table_ids_are_unique_and_stable(spark):
    rnd = random.Random(2)
    heights = {(c, r): round(rnd.uniform(0, 80), 1) for c in range(-5, 15) for r in range(-3, 12)}
    grid = _grid(spark, heights)
    corner = E.grid_corner(grid)
    first = E.contour_table(E.traced_segments(grid, 10.0), corner)
    ids = [r["gid"] for r in first.collect()]
    assert len(ids) == len(set(ids)) == E.trace_contours(grid, 10.0).count()
    again = E.contour_table(E.traced_segments(grid.repartition(3), 10.0), corner)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_marching_squares_on_real_samples(spark, sf0001):
    from trailframe.sources import tables as SRC

    grid = E.regrid_dem(SRC.read_elevation_samples(spark, sf0001)).collect()
    heights = {(r["col"], r["row"]): r["z"] for r in grid}
    origin = {(r["col"], r["row"]): (r["x"], r["y"]) for r in grid}
    rows = [(c, r, float(c), float(r), z) for (c, r), z in heights.items()]
    unit = spark.createDataFrame(rows, GRID)
    assert _segments(E.trace_contours(unit, 10.0)) == _brute_force(heights, 10.0)
    # On the real grid the cell centres are 100 m apart: same segments, scaled and shifted.
    real = E.trace_contours(E.regrid_dem(SRC.read_elevation_samples(spark, sf0001)), 10.0).collect()
    assert len(real) == len(_brute_force(heights, 10.0))
    for r in real:
        x0, y0 = origin[(r["col"], r["row"])]
        assert x0 - 1e-6 <= min(r["x1"], r["x2"]) and max(r["x1"], r["x2"]) <= x0 + 100.0 + 1e-6
        assert y0 - 1e-6 <= min(r["y1"], r["y2"]) and max(r["y1"], r["y2"]) <= y0 + 100.0 + 1e-6


def test_segment_ids_differ_at_fine_intervals(spark):
    cells = spark.range(40).select(F.col("id").alias("col")).crossJoin(spark.range(40).select(F.col("id").alias("row")))
    levels = cells.crossJoin(spark.range(4090, 4110).select(F.col("id").alias("k")))
    ids = levels.select(E.segment_id(F.col("col"), F.col("row"), F.col("k"), F.lit(0), (0, 0)).alias("gid"))
    assert ids.distinct().count() == 40 * 40 * 20


def test_blocks_give_the_same_squares_with_few_cells_sent_twice(spark):
    rnd = random.Random(3)
    heights = {(c, r): rnd.uniform(0, 60) for c in range(-70, 70) for r in range(-5, 66) if rnd.random() < 0.98}
    grid = _grid(spark, heights).cache()
    whole, small = E.squares(grid), E.squares(grid, block=3)
    assert whole.exceptAll(small).isEmpty() and small.exceptAll(whole).isEmpty()
    expected = sum(all((c + i, r + j) in heights for i in (0, 1) for j in (0, 1)) for c, r in heights)
    assert whole.count() == expected
    assert E.in_blocks(grid).count() < 1.1 * len(heights)
    # Apart from dealing the cells to blocks, nothing is shuffled.
    assert E.trace_contours(grid)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_ids_of_fine_grids_far_from_the_origin(spark):
    # Cells of 1 m in the east of the map's system, and in the north of a UTM zone.
    for east, north in ((860_000, 5_000), (500_000, 9_300_000)):
        heights = {(east + c, north + r): 5.0 + 40 * c for c in range(2) for r in range(2)}
        grid = _grid(spark, heights)
        rows = E.contour_table(E.traced_segments(grid), E.grid_corner(grid)).collect()
        assert len({r["gid"] for r in rows}) == 4 and all(r["gid"] > 0 for r in rows)


def test_a_sample_lies_in_the_cell_of_its_projected_place(spark):
    # 19 degrees east is the map system's central meridian: x is 500,000 m there, and y grows northwards only.
    samples = spark.createDataFrame([("N52E019", 0, 0, 19.0005, 52.0, 33.0, "survey_a")], ELEVATION_SCHEMA)
    [cell] = E.regrid_dem(samples).collect()
    # The meridian arc to 52 degrees is 5,763,343 m, scaled by 0.9993 and lessened by 5,300,000 m.
    assert (cell["col"], cell["row"]) == (5000, 4593)

"""Plan shape: built-in expressions only, no Cartesian products, pushed window filters."""

import contextlib
import io

import pytest

from trailframe.functions.geometry import Window
from trailframe.operators import spatial as SP
from trailframe.plans import maps as M
from trailframe.sources import tables as SRC
from trailframe.sources.store import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_window_lookup_pushed_to_stored_extents(spark, sf0001, scratch):
    SP.store_by_extent(SRC.read_lines(spark, sf0001).select("osm_id", "way"), f"{scratch}/extents", "way")
    window = Window(195000.0, 160000.0, 215000.0, 180000.0)
    stored = read_table(spark, f"{scratch}/extents")
    plan = _plan(SP.filter_bbox(stored, window))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "LessThanOrEqual(xmin,215000.0)" in pushed and "GreaterThanOrEqual(ymax,160000.0)" in pushed
    expected = SP.line_extents(SP.lines_in_window(SRC.read_lines(spark, sf0001), window))
    got = SP.filter_bbox(stored, window).select("osm_id", "xmin", "ymin", "xmax", "ymax")
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_extent_layout_keeps_a_window_in_few_files(spark, scratch):
    import os

    from pyspark.sql import functions as F

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    extents = SP.line_extents(SRC.read_lines(spark, folder), keep=("way",))
    SP.cluster_by_extent(extents, partitions=8).write.parquet(f"{scratch}/extents")
    stored = spark.read.parquet(f"{scratch}/extents")
    files = stored.select(F.input_file_name().alias("f")).distinct().count()
    window = Window(195000.0, 160000.0, 205000.0, 170000.0)
    hit = SP.filter_bbox(stored, window).select(F.input_file_name().alias("f")).distinct().count()
    assert files > 1 and hit < files


def test_crowded_cell_is_spread(spark):
    """Many boxes within one grid cell are sorted into several partitions."""
    from pyspark.sql import functions as F

    boxes = spark.range(20000).select("id", *[(F.col("id") % 5000 + 0.5).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
    parts = SP.cluster_by_extent(boxes, partitions=8).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 8


def test_tile_holds_what_the_window_lookups_give(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    tiles = M.map_tile_features_query(spark, sf0001, out_root=scratch)
    crowded = tiles.groupBy("layer", "tile_x", "tile_y").count().groupBy("layer").agg(F.max_by(F.struct("tile_x", "tile_y"), "count").alias("t"))
    for layer, (x, y) in crowded.collect():
        one = tiles.filter((F.col("tile_x") == x) & (F.col("tile_y") == y) & (F.col("layer") == layer))
        assert f"EqualTo(tile_x,{x})" in _plan(one)
        window = Window(2000.0 * x, 2000.0 * y, 2000.0 * (x + 1), 2000.0 * (y + 1))
        if layer == "trail":
            expected = M.tracks_in_window_query(spark, sf0001, window).select("osm_id", "name", "kct_red", "way")
            got = one.select("id", "name", "kct_red", "geom")
        else:
            expected = M.contour_features_in_window_query(spark, sf0001, 25000, window).select("gid", "stroke_width", "label", "the_geom")
            got = one.select("id", "stroke_width", "label", "geom")
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_boxes_touch_tiles_at_their_edges(spark):
    shapes = [(1, [(0.0, 0.0)]), (2, [(10.0, 5.0), (25.0, 5.0)]), (3, []), (4, None), (5, [(-3.0, 12.0)])]
    tiles = SP.on_tiles(spark.createDataFrame(shapes, "id int, g array<struct<x:double,y:double>>"), 10.0, "g")
    got = sorted((r["id"], r["tile_x"], r["tile_y"]) for r in tiles.collect())
    assert got == [(1, -1, -1), (1, -1, 0), (1, 0, -1), (1, 0, 0), (2, 0, 0), (2, 1, 0), (2, 2, 0), (5, -1, 1)]

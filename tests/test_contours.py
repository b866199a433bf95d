"""Contour levels, layers and styling at the band edges."""

import pytest

from trailframe.functions.geometry import Window
from trailframe.operators import contours as C
from trailframe.schema import CONTOUR_SCHEMA

HEIGHTS = [0.0, 10.0, 20.0, 25.0, 50.0, 99.6, 100.5, -40.0, None, float("nan"), -40.5, 1e12]


def _contours(spark, heights, geom=((0.0, 0.0), (1.0, 1.0))):
    return spark.createDataFrame([(i, h, list(geom)) for i, h in enumerate(heights)], CONTOUR_SCHEMA)


def test_levels(spark):
    got = {r["gid"]: r["level"] for r in C.contour_levels(_contours(spark, HEIGHTS)).collect()}
    assert [got[i] for i in range(len(HEIGHTS))] == [0, 10, 20, 25, 50, 100, 101, -40, None, None, -41, None]


def test_layers(spark):
    got = {}
    for r in C.contour_layers(_contours(spark, HEIGHTS)).collect():
        got.setdefault(HEIGHTS[r["gid"]] if r["gid"] != 9 else "nan", set()).add(r["layer"])
    assert got == {0.0: {100}, 10.0: {10}, 20.0: {10, 20}, 50.0: {50}, 99.6: {100}, -40.0: {10, 20}}


# height -> stroke width and label flag at scales 5000, 25000, 50000 ("-" not drawn).
EXPECTED = {
    0.0: ("1.2L", "1.2L", "1.0L"),
    10.0: ("0.5", "-", "-"),
    20.0: ("0.5", "0.5", "-"),
    25.0: ("-", "-", "-"),
    50.0: ("0.6L", "-", "0.6"),
    99.6: ("1.2L", "1.2L", "1.0L"),
    100.5: ("-", "-", "-"),
    -40.0: ("0.5", "0.5", "-"),
}


@pytest.mark.parametrize("scale_index,scale", [(0, 5000), (1, 25000), (2, 50000)])
def test_features_at_scale(spark, scale_index, scale):
    heights = list(EXPECTED)
    rows = C.contour_features(_contours(spark, heights + [None]), scale).collect()
    got = {}
    for r in rows:
        assert r["gid"] not in got, "a contour appears at most once at any scale"
        assert r["stroke"] == "#b58000"
        label = "L" if r["label"] is not None else ""
        if label:
            assert r["label"] == heights[r["gid"]]
        got[r["gid"]] = f"{r['stroke_width']}{label}"
    for gid, h in enumerate(heights):
        assert got.get(gid, "-") == EXPECTED[h][scale_index], h


@pytest.mark.parametrize("scale", [4999, 200000, 10**6])
def test_nothing_outside_the_bands(spark, scale):
    assert C.contour_features(_contours(spark, list(EXPECTED)), scale).count() == 0


def test_window_edges(spark):
    df = spark.createDataFrame(
        [(1, 10.0, [(0.0, 0.0), (4.0, 3.0)]), (2, 10.0, None), (3, 10.0, [])], CONTOUR_SCHEMA
    )
    assert [r["gid"] for r in C.contours_in_window(df, Window(4.0, 3.0, 5.0, 5.0)).collect()] == [1]
    assert C.contours_in_window(df, Window(5.0, 5.0, 6.0, 6.0)).count() == 0


def test_null_geometry_rows_kept_in_layers(spark):
    df = spark.createDataFrame([(1, 10.0, None)], CONTOUR_SCHEMA)
    assert C.contour_layer(df, 10).count() == 1


def test_each_contour_at_most_once_at_every_scale(spark, sf0001):
    from trailframe.sources import tables as SRC

    contours = SRC.read_contours(spark, sf0001)
    edges = sorted({s for r in C.STYLE_RULES for s in (r.min_scale, r.max_scale)})
    scales = sorted({s + d for s in edges for d in (-1, 0, 1)} | {10000, 30000, 100000})
    for scale in scales:
        features = C.contour_features(contours, scale)
        rows = features.count()
        assert rows == features.select("gid").distinct().count(), scale
        visible = {r.layer for r in C.rules_at_scale(scale)}
        assert {r["layer"] for r in features.select("layer").distinct().collect()} <= visible

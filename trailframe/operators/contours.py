"""Contour layers and their styling by map scale.

A contour's level is its height rounded to an integer, halves away from zero.
The four layers are divisibility classes of that level, and a level can be in
two layers (20 m multiples are in the 10 m and the 20 m layer).  Styling rules
are data: each draws one layer over a band of scale denominators.

Nothing here shuffles.  Layer membership and rule matching are projections
plus a generator over a literal array, so the rule table is folded into the
expression instead of being joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailframe.functions.geometry import Window, geometry_meets

LAYERS = (10, 20, 50, 100)


@dataclass(frozen=True)
class StyleRule:
    layer: int
    min_scale: int
    max_scale: int
    stroke_width: float
    linejoin: str | None
    labelled: bool


# Contour stroke colour, shared by every rule.
STROKE = "#b58000"

# Styling rules: layer, scale band [min, max), stroke width, line join, labelled.
STYLE_RULES = (
    StyleRule(10, 5000, 25000, 0.5, None, False),
    StyleRule(20, 25000, 50000, 0.5, "round", False),
    StyleRule(50, 50000, 200000, 0.6, "round", False),
    StyleRule(50, 5000, 25000, 0.6, "round", True),
    StyleRule(100, 50000, 200000, 1.0, "round", True),
    StyleRule(100, 5000, 50000, 1.2, "round", True),
)


def contour_level(height: Column | str = "height") -> Column:
    """Height rounded half away from zero to an int; NULL for NULL, NaN or out-of-range heights."""
    h = F.col(height) if isinstance(height, str) else height
    return F.round(h, 0).try_cast("int")


def in_layer(layer: int, level: Column | None = None) -> Column:
    """True when the level belongs to the layer (sign ignored); NULL levels belong nowhere."""
    lv = F.col("level") if level is None else level
    if layer == 10:
        cond = (lv % 10 == 0) & (lv % 50 != 0) & (lv % 100 != 0)
    elif layer == 20:
        cond = (lv % 20 == 0) & (lv % 100 != 0)
    elif layer == 50:
        cond = (lv % 50 == 0) & (lv % 100 != 0)
    elif layer == 100:
        cond = lv % 100 == 0
    else:
        raise ValueError(f"unknown contour layer {layer}")
    return F.coalesce(cond, F.lit(False))


def contour_levels(contours: DataFrame) -> DataFrame:
    return contours.select("gid", "height", contour_level("height").alias("level"))


def contour_layer(contours: DataFrame, layer: int) -> DataFrame:
    """The contour rows of one layer, columns unchanged."""
    return contours.filter(in_layer(layer, contour_level("height")))


def contour_layers(contours: DataFrame) -> DataFrame:
    """One row per (contour, layer) membership."""
    level = contour_level("height")
    candidates = F.array(*[F.when(in_layer(l, level), F.lit(l)) for l in LAYERS])
    exploded = contours.select("gid", F.explode(candidates).alias("layer"), "height")
    return exploded.filter(F.col("layer").isNotNull())


def _rule_struct(rule: StyleRule, height: Column) -> Column:
    return F.struct(
        F.lit(rule.layer).alias("layer"),
        F.lit(rule.min_scale).alias("min_scale"),
        F.lit(rule.max_scale).alias("max_scale"),
        F.lit(STROKE).alias("stroke"),
        F.lit(rule.stroke_width).cast("double").alias("stroke_width"),
        F.lit(rule.linejoin).cast("string").alias("linejoin"),
        (height if rule.labelled else F.lit(None)).cast("double").alias("label"),
    )


def _rule_candidates(rules: tuple[StyleRule, ...], height: Column) -> Column:
    """One entry per rule: the rule when its layer holds the contour, else NULL."""
    level = contour_level(height)
    return F.array(*[F.when(in_layer(r.layer, level), _rule_struct(r, height)) for r in rules])


def contour_style_bands(contours: DataFrame, rules: tuple[StyleRule, ...] = STYLE_RULES) -> DataFrame:
    """Every contour with each rule that draws it: the rule's band, stroke and label."""
    bands = contours.select("gid", F.explode(_rule_candidates(rules, F.col("height"))).alias("rule"))
    return bands.filter(F.col("rule").isNotNull()).select("gid", "rule.*")


def rules_at_scale(scale: int, rules: tuple[StyleRule, ...] = STYLE_RULES) -> tuple[StyleRule, ...]:
    """The rules whose band holds the scale denominator (min <= scale < max)."""
    return tuple(r for r in rules if r.min_scale <= scale < r.max_scale)


def contour_features(contours: DataFrame, scale: int, rules: tuple[StyleRule, ...] = STYLE_RULES) -> DataFrame:
    """The styled contours visible at one scale: geometry, layer, stroke and label.

    The rules are filtered on the driver first, so the scan only evaluates the
    few rules of this scale; at a scale without rules the plan is empty.
    """
    active = rules_at_scale(scale, rules)
    if not active:
        return contours.filter(F.lit(False)).select(
            "gid", "height", "the_geom", *[c.alias(n) for n, c in _empty_style().items()]
        )
    styled = contours.select(
        "gid", "height", "the_geom", F.explode(_rule_candidates(active, F.col("height"))).alias("rule")
    ).filter(F.col("rule").isNotNull())
    return styled.select(
        "gid", "height", "the_geom", "rule.layer", "rule.stroke", "rule.stroke_width", "rule.linejoin", "rule.label"
    )


def _empty_style() -> dict[str, Column]:
    return {
        "layer": F.lit(None).cast("int"),
        "stroke": F.lit(None).cast("string"),
        "stroke_width": F.lit(None).cast("double"),
        "linejoin": F.lit(None).cast("string"),
        "label": F.lit(None).cast("double"),
    }


def contours_in_window(contours: DataFrame, window: Window) -> DataFrame:
    """Contours whose non-empty geometry's bounding box meets the window."""
    return contours.filter(geometry_meets("the_geom", window))


def contour_features_in_window(
    contours: DataFrame, scale: int, window: Window, rules: tuple[StyleRule, ...] = STYLE_RULES
) -> DataFrame:
    """The styled contours of one map tile: visible at its scale and meeting its window."""
    return contour_features(contours_in_window(contours, window), scale, rules)

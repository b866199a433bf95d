"""Heights along lines, from an elevation grid.

Points are taken at even steps along every line and each is looked up in the grid
square that it lies in, so lines of any length are spread over tasks by their
points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from trailframe.operators.elevation import squares
from trailframe.runtime import stage

STEP = 50.0


def points_along(lines: DataFrame, step: float = STEP) -> DataFrame:
    """Points at 0, ``step``, 2 * ``step``, ... metres along each line and at its end.

    ``lines`` has ``line``, a number of its own for each row, and ``way``.
    Returns ``line``, ``at`` (metres from the first point), ``x`` and ``y``.
    Lines without a length have no points.
    """
    in_order = W.partitionBy("line").orderBy("pos")
    points = lines.select("line", F.posexplode("way").alias("pos", "p")).select("line", "pos", "p.x", "p.y")
    points = points.filter("x IS NOT NULL AND y IS NOT NULL")
    legs = points.withColumns({"x2": F.lead("x").over(in_order), "y2": F.lead("y").over(in_order)}).filter("x2 IS NOT NULL")
    legs = legs.withColumn("length", F.hypot(F.col("x2") - F.col("x"), F.col("y2") - F.col("y"))).filter("length > 0")
    legs = legs.withColumn("end", F.sum("length").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
    # Every leg begins exactly where the one before ends, so a point between them is taken once.
    legs = legs.withColumns({"begin": F.coalesce(F.lag("end").over(in_order), F.lit(0.0)), "last": F.lead("end").over(in_order).isNull()})
    steps = F.sequence(F.floor(F.col("begin") / step), F.floor(F.col("end") / step) + 1)
    inside = F.filter(F.transform(steps, lambda k: k * F.lit(step)), lambda at: (at >= F.col("begin")) & (at < F.col("end")))
    taken = F.concat(inside, F.when(F.col("last"), F.array("end")).otherwise(F.array().cast("array<double>")))
    part = (F.col("at") - F.col("begin")) / F.col("length")
    return legs.withColumn("at", F.explode(taken)).select(
        "line", "at", (F.col("x") + part * (F.col("x2") - F.col("x"))).alias("x"), (F.col("y") + part * (F.col("y2") - F.col("y"))).alias("y")
    )


def _between(a: Column, b: Column, part: Column) -> Column:
    return a + part * (b - a)


def heights_at(points: DataFrame, grid: DataFrame, cell: float = 100.0) -> DataFrame:
    """``points`` with ``z``, interpolated between the four cell centres around; null if one of them is missing."""
    u, v = F.col("x") / cell - 0.5, F.col("y") / cell - 0.5
    placed = points.withColumns({"col": F.floor(u).cast("int"), "row": F.floor(v).cast("int")})
    placed = placed.withColumns({"right": u - F.col("col"), "up": v - F.col("row")})
    found = placed.join(squares(grid).select("col", "row", "z_c00", "z_c10", "z_c01", "z_c11"), ["col", "row"], "left")
    low, high = (_between(F.col(f"z_c0{i}"), F.col(f"z_c1{i}"), F.col("right")) for i in (0, 1))
    return found.select(*points.columns, _between(low, high, F.col("up")).alias("z"))


def line_climbs(lines: DataFrame, grid: DataFrame, step: float = STEP, cell: float = 100.0) -> DataFrame:
    """For each ``osm_id``: metres of known height, climb in both directions, least and greatest height.

    ``lines`` has ``osm_id`` and ``way``; all rows of an id count.  A stretch
    between neighbouring points is known if both heights are.
    """
    # Stored, so that a row keeps its number.
    numbered = stage(lines.select("osm_id", "way", F.monotonically_increasing_id().alias("line")), "numbered-lines")
    in_order = W.partitionBy("line").orderBy("at")
    heights = heights_at(points_along(numbered, step), grid, cell)
    following = {"next_at": F.lead("at").over(in_order), "next_z": F.lead("z").over(in_order)}
    known = heights.withColumns(following).filter("z IS NOT NULL AND next_z IS NOT NULL")
    return known.join(numbered.select("line", "osm_id"), "line").groupBy("osm_id").agg(
        F.sum(F.col("next_at") - F.col("at")).alias("known_m"),
        F.sum(F.abs(F.col("next_z") - F.col("z"))).alias("climb_m"),
        F.min(F.least("z", "next_z")).alias("lowest_m"),
        F.max(F.greatest("z", "next_z")).alias("highest_m"),
    )

"""Areas whose border consists of several ways: woods, lakes and administrative areas, with their holes.

The ways of a relation that aren't closed are joined where they share an end.
All relations are searched at once, as one graph whose nodes are named by
relation, side (outer or inner) and way.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailframe import schema as S
from trailframe.functions.geometry import ring_area
from trailframe.operators.graph import connected_components
from trailframe.operators.importer import tag_value, with_tag_columns, without_coastline
from trailframe.runtime import stage

AREA_TYPES = ("multipolygon", "boundary")


def area_relations(current_relations: DataFrame) -> DataFrame:
    return current_relations.filter(tag_value(F.col("tags"), "type").isin(*AREA_TYPES))


def area_members(relations: DataFrame, current_ways: DataFrame) -> DataFrame:
    """Distinct ways of each relation: ``rel_id``, ``way_id``, ``inner`` and ``refs`` (null: missing or without nodes).

    A way listed as ``inner`` at least once is inner.
    """
    listed = relations.select(F.col("id").alias("rel_id"), F.explode("members").alias("m")).filter("m.type = 'way'")
    inner = F.max(F.coalesce(F.col("m.role") == "inner", F.lit(False))).alias("inner")
    ways = current_ways.filter(F.size("refs") > 0).select(F.col("id").alias("way_id"), "refs")
    return listed.groupBy("rel_id", F.col("m.ref").alias("way_id")).agg(inner).join(ways, "way_id", "left")


def joined_groups(members: DataFrame) -> DataFrame:
    """Each way that has nodes, with its ``group`` and whether that is ``broken``; a closed way is a group of its own.

    A group is whole if each of its ends joins exactly two of its ways.
    """
    way = F.struct("rel_id", "inner", "way_id")
    ends = members.filter("refs IS NOT NULL").select(
        way.alias("way"), F.get("refs", 0).alias("first"), F.element_at("refs", -1).alias("last")
    )
    ends = stage(ends, "way-ends")
    points = ends.filter("first <> last").select("way", F.explode(F.array("first", "last")).alias("node"))
    points = points.select("way", "way.rel_id", "way.inner", "node")
    meeting = stage(points.groupBy("rel_id", "inner", "node").agg(F.min("way").alias("b"), F.count(F.lit(1)).alias("ways")), "meeting-ends")
    met = points.join(meeting, ["rel_id", "inner", "node"]).select(F.col("way").alias("a"), "b", "ways")
    groups = connected_components(ends.select(F.col("way").alias("id")), met.select("a", "b"))
    loose = met.groupBy("a").agg(F.max(F.col("ways") != 2).alias("loose"))
    found = ends.join(groups.select(F.col("id").alias("way"), F.col("component").alias("group")), "way")
    found = stage(found.join(loose.withColumnRenamed("a", "way"), "way", "left"), "joined-ways")
    broken = found.groupBy("group").agg(F.max(F.coalesce("loose", F.lit(False))).alias("broken"))
    return found.drop("loose").join(broken, "group")


def rings(groups: DataFrame, way_points: DataFrame) -> DataFrame:
    """The projected points of every whole group, walked around once: ``rel_id``, ``inner``, ``ring``."""

    # Nested, so that Spark sends it to executors that don't have this package.
    def walk(ways: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        ways = ways.sort_values("way_id")
        ends = list(zip(ways["first"], ways["last"]))
        at_end: dict[int, list[int]] = {}
        for i, pair in enumerate(ends):
            for end in pair:
                at_end.setdefault(end, []).append(i)
        xs, ys, i, at = [], [], 0, ends[0][0]
        for _ in ends:
            forward = ends[i][0] == at
            for axis, whole in (("xs", xs), ("ys", ys)):
                whole.append(ways[axis].iloc[i][:: 1 if forward else -1])
            at = ends[i][1 if forward else 0]
            i = next((j for j in at_end[at] if j != i), i)
        row = {"rel_id": ways["rel_id"].iloc[0], "inner": ways["inner"].iloc[0], "xs": np.concatenate(xs), "ys": np.concatenate(ys)}
        return pd.DataFrame([row])

    whole = groups.filter("NOT broken").select("group", "way.*", "first", "last")
    points = way_points.select(F.col("osm_id").alias("way_id"), F.col("way.x").alias("xs"), F.col("way.y").alias("ys"))
    walked = whole.join(points, "way_id").groupBy("group").applyInPandas(walk, "rel_id long, inner boolean, xs array<double>, ys array<double>")
    return walked.select("rel_id", "inner", F.arrays_zip("xs", "ys").cast(S.GEOMETRY).alias("ring"))


def relation_areas(relations: DataFrame, members: DataFrame, way_points: DataFrame) -> DataFrame:
    """Every area relation with its rings, what keeps it from being whole, and its area.

    ``osm_id`` is the negated id.  ``outer`` and ``inner`` hold the rings, and
    ``way_area`` the outer rings' areas less the inner ones'; it is null unless
    there is an outer ring and nothing is broken or missing.
    """
    groups = stage(joined_groups(members), "area-groups")
    per_group = groups.groupBy("group").agg(F.first("broken").alias("broken"))
    counts = per_group.groupBy("group.rel_id").agg(
        F.count_if(~F.col("broken") & ~F.col("group.inner")).alias("outer_rings"),
        F.count_if(~F.col("broken") & F.col("group.inner")).alias("inner_rings"),
        F.count_if("broken").alias("broken"),
    )
    missing = members.groupBy("rel_id").agg(F.count_if(F.col("refs").isNull()).alias("missing"))
    area = F.when(F.col("inner"), -ring_area("ring")).otherwise(ring_area("ring"))
    drawn = rings(groups, way_points).groupBy("rel_id").agg(
        F.sum(area).alias("area"),
        F.collect_list(F.when(~F.col("inner"), F.col("ring"))).alias("outer"),
        F.collect_list(F.when(F.col("inner"), F.col("ring"))).alias("inner"),
    )
    found = relations.select(F.col("id").alias("rel_id"), "tags")
    for part in (counts, missing, drawn):
        found = found.join(part, "rel_id", "left")
    numbers = {name: F.coalesce(name, F.lit(0)).cast("int") for name in ("outer_rings", "inner_rings", "broken", "missing")}
    whole = (F.col("broken") == 0) & (F.col("missing") == 0) & (F.col("outer_rings") > 0)
    return found.withColumns(numbers).select(
        (-F.col("rel_id")).alias("osm_id"), *numbers, F.when(whole, F.col("area")).alias("way_area"), "outer", "inner", "tags"
    )


def area_polygons(areas: DataFrame, style: S.Style = S.STYLE) -> DataFrame:
    """The whole areas as polygons for the map: rings, area and tag columns."""
    whole = areas.filter("way_area IS NOT NULL").withColumn("tags", without_coastline(F.col("tags")))
    return with_tag_columns(whole.withColumnRenamed("way_area", "area_m2"), "way", style, "osm_id", "outer", "inner", "area_m2").drop("way_area")

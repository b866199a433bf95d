"""Unbroken sections of trail relations: which of a relation's ways hang together, and how long they are.

A relation's ways are nodes of a graph of its own, named by relation and way, so
one search over all relations finds every section and no relation, however
long, is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailframe.functions.geometry import planar_length
from trailframe.operators.graph import connected_components
from trailframe.runtime import stage


def relation_ways(way_parts: DataFrame, rel_ids: DataFrame, current_ways: DataFrame) -> DataFrame:
    """The distinct current ways of the relations in ``rel_ids``: ``rel_id``, ``way_id`` and ``refs``."""
    members = way_parts.join(rel_ids, F.col("id") == F.col("rel_id"), "left_semi")
    listed = members.select(F.col("id").alias("rel_id"), F.explode("parts").alias("way_id")).distinct()
    return listed.join(current_ways.select(F.col("id").alias("way_id"), "refs"), "way_id").select("rel_id", "way_id", "refs")


def trail_sections(members: DataFrame, way_points: DataFrame) -> DataFrame:
    """One row for each group of a relation's ways that touch: the least way id, the number of ways and their length.

    ``members`` are those of ``relation_ways``.  Ways of one relation touch when
    they share a node, anywhere along them.  ``way_points`` has the projected
    points of ways; points without a place are passed over, and a way with fewer
    than two others adds no length.
    """
    members = stage(members, "relation-ways")
    way = F.struct("rel_id", "way_id")
    nodes = members.select(way.alias("way"), "rel_id", F.explode(F.array_distinct("refs")).alias("node"))
    # All ways at a node form a star around the least of them; most nodes lie on one way only.
    shared = nodes.groupBy("rel_id", "node").agg(F.min("way").alias("b"), F.max("way").alias("last")).filter("b < last")
    edges = nodes.join(shared.drop("last"), ["rel_id", "node"]).select(F.col("way").alias("a"), "b")
    sections = connected_components(members.select(way.alias("id")), edges)
    known = F.filter("way", lambda p: p.getField("x").isNotNull() & p.getField("y").isNotNull())
    lengths = way_points.select(F.col("osm_id").alias("way_id"), planar_length(known).alias("length"))
    return (
        sections.select("id.way_id", "component")
        .join(lengths, "way_id", "left")
        .groupBy(F.col("component.rel_id").alias("rel_id"), F.col("component.way_id").alias("section"))
        .agg(F.count(F.lit(1)).alias("ways"), F.sum(F.coalesce("length", F.lit(0.0))).alias("length_m"))
    )

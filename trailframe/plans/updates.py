"""What edits change on the map: trails before and after a moment, and the tiles to draw again.

Only tracks that an edit can reach are built, once from the objects as they were
and once as they are.  A way's track depends on the way, its nodes and the
relations that list it, so an update of a few objects builds few tracks,
whatever the size of the map.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.operators import history as H
from trailframe.operators import importer as I
from trailframe.operators import relations as REL
from trailframe.operators import spatial as SP
from trailframe.plans import tracks as TP
from trailframe.runtime import stage
from trailframe.sources import tables as SRC

UPDATE_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ways_reached_by_edits(nodes: DataFrame, ways: DataFrame, relations: DataFrame, edited: Column) -> DataFrame:
    """Ids (``osm_id``) of ways that were edited, or had a node edited, or are listed by an edited relation.

    Every version of a way or relation counts, so ways that an edit took out of a relation are found as well.
    """
    nodes_edited = stage(nodes.filter(edited).select(F.col("id").alias("osm_id")).distinct(), "edited-nodes")
    refs = ways.select(F.col("id").alias("way_id"), F.explode(F.array_distinct("refs")).alias("ref"))
    relations_edited = relations.filter(edited).select("id").distinct()
    members = relations.join(relations_edited, "id", "left_semi").select(F.explode("members").alias("m"))
    found = [
        ways.filter(edited).select(F.col("id").alias("osm_id")),
        REL.rows_with_ids(refs, "ref", nodes_edited).select(F.col("way_id").alias("osm_id")),
        members.filter(F.col("m.type") == "way").select(F.col("m.ref").alias("osm_id")),
    ]
    return reduce(DataFrame.unionByName, found).distinct()


def _tracks(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    current = H.current_relations(relations)
    lines = I.import_lines(H.current_ways(ways), H.current_nodes(nodes), current)
    return TP.build_tracks_staged(stage(lines, "lines"), stage(I.relation_way_parts(current), "relation-parts"))


def changed_tracks(nodes: DataFrame, ways: DataFrame, relations: DataFrame, since: dt.datetime) -> DataFrame:
    """Track rows that only the old map or only the new map has, with ``is_new`` telling which.

    The old map is built from versions edited before ``since``, the new one from
    all.  A track that differs in any column, its points included, gives its
    old row and its new one.
    """
    edited = F.col("edited_at") >= F.lit(since)
    reached = stage(ways_reached_by_edits(nodes, ways, relations, edited), "reached-ways")
    ways = stage(REL.rows_with_ids(ways, "id", reached), "ways-of-update")
    refs = stage(ways.select(F.explode("refs").alias("osm_id")).distinct(), "nodes-of-update")
    nodes = stage(REL.rows_with_ids(nodes, "id", refs), "node-versions-of-update")
    old = _tracks(*(table.filter(~edited) for table in (nodes, ways, relations)))
    new = _tracks(nodes, ways, relations)
    both = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
    rows = both.groupBy(*new.columns).agg(F.sum("_side").alias("_side")).filter("_side <> 0")
    return rows.withColumn("is_new", F.col("_side") > 0).drop("_side")


def tiles_to_redraw(changed: DataFrame, side: float = 2000.0) -> DataFrame:
    """Tiles that the old or the new box of a changed track meets, and the number of changed tracks there."""
    tiles = SP.on_tiles(changed.select("osm_id", "way"), side, "way")
    return tiles.groupBy("tile_x", "tile_y").agg(F.count_distinct("osm_id").alias("tracks"))


def tiles_to_redraw_query(spark: SparkSession, folder: str, since: dt.datetime = UPDATE_SINCE) -> DataFrame:
    """Tiles whose trails changed with the edits since the last rendering."""
    tables = SRC.read_nodes(spark, folder), SRC.read_ways(spark, folder), SRC.read_relations(spark, folder)
    return tiles_to_redraw(changed_tracks(*tables, since))

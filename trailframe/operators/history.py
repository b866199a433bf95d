"""Current state of OSM objects from their version history.

The current object is the row with the highest version of its id; if that
version is a deletion the object is gone.  File order and edit time never
decide, so late rows and exact repeats change nothing.

Plan: one shuffle by id, a sort by version inside each id, and the first row
kept.  Spark inserts a partial per-partition top-1 before the shuffle, so
repeated versions are dropped map-side.  An id has a handful of versions, so
no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(history: DataFrame, key: str = "id", version: str = "version") -> DataFrame:
    """The newest version row of each id, deletions included (column ``visible`` kept)."""
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    ranked = history.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def current_objects(history: DataFrame) -> DataFrame:
    """Newest version of each id, deleted ids removed; every column except ``visible`` kept."""
    return latest_versions(history).filter(F.col("visible")).drop("visible")


def current_nodes(nodes: DataFrame) -> DataFrame:
    return current_objects(nodes).select(
        "id", "version", "edited_at", "changeset", "uid", "user", "lon", "lat", "tags"
    )


def current_ways(ways: DataFrame) -> DataFrame:
    return current_objects(ways).select("id", "version", "edited_at", "changeset", "uid", "user", "refs", "tags")


def current_relations(relations: DataFrame) -> DataFrame:
    return current_objects(relations).select(
        "id", "version", "edited_at", "changeset", "uid", "user", "members", "tags"
    )

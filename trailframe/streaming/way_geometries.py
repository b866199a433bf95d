"""Keep way geometries current from streams of node and way versions.

Three tables grow by a small part with each micro-batch: node versions, way
versions and way geometries.  A batch changes the ways that arrive in it and the
stored ways of its nodes; only these are put together again, from their own
nodes.  Reads of the stored tables drop other rows before any shuffle.

Both streams share one query, so one checkpoint holds the progress of both.  A
batch that was stopped half-way is run again: tables that have it already skip
it, and the geometries follow from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailframe.operators.importer import way_points
from trailframe.operators.relations import rows_with_ids
from trailframe.runtime import stage
from trailframe.schema import GEOMETRY, WAYS_SCHEMA
from trailframe.streaming.current_nodes import CurrentNodeStore, VersionStore


class _WayStore(VersionStore):
    schema = WAYS_SCHEMA


class _GeometryStore(VersionStore):
    """Geometries by way; their version is the batch that made them, and a way without one isn't visible."""

    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("visible", T.BooleanType()),
        T.StructField("way", GEOMETRY),
        T.StructField("skipped", T.IntegerType()),
    ])


class WayGeometryStore:
    """Stored nodes, ways and way geometries that micro-batches keep current."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.nodes = CurrentNodeStore(spark, f"{root}/nodes", compact_every)
        self.ways = _WayStore(spark, f"{root}/ways", compact_every)
        self.geometries = _GeometryStore(spark, f"{root}/geometries", compact_every)

    def read(self) -> DataFrame:
        """Every current way with at least two known points: ``osm_id``, ``way``, ``skipped``."""
        return self.geometries.current().select(F.col("id").alias("osm_id"), "way", "skipped")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of ``node`` and ``way`` versions and renew the geometries it changes."""
        if self.geometries.is_committed(batch_id):
            return
        nodes, ways = (batch.filter(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in ("node", "way"))
        self.nodes.apply_batch(nodes, batch_id)
        self.ways.apply_batch(ways, batch_id)

        # Any stored version of a way may name the node; a way that no longer does is put together to no effect.
        refs = self.ways.stored_versions().select(F.col("id").alias("way_id"), F.explode("refs").alias("ref"))
        moved = rows_with_ids(refs, "ref", nodes.select(F.col("id").alias("osm_id")).distinct())
        reached = ways.select(F.col("id").alias("osm_id")).union(moved.select("way_id")).distinct()
        reached = stage(reached, "reached-ways")
        current = stage(self.ways.current(reached), "ways-of-batch")
        own_nodes = stage(current.select(F.explode("refs").alias("osm_id")).distinct(), "nodes-of-batch")
        points = way_points(current, self.nodes.current(own_nodes))
        renewed = reached.join(points, "osm_id", "left").select(
            F.col("osm_id").alias("id"),
            F.lit(batch_id).cast("long").alias("version"),
            F.coalesce(F.size("way") >= 2, F.lit(False)).alias("visible"),
            "way",
            "skipped",
        )
        self.geometries.apply_batch(renewed, batch_id)


def version_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Object versions arriving as Parquet files at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_way_geometry_stream(
    nodes: DataFrame, ways: DataFrame, store: WayGeometryStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run both streams into the store; ``available_now`` processes what exists and stops."""
    both = nodes.select(F.struct("*").alias("node")).unionByName(ways.select(F.struct("*").alias("way")), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(store.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

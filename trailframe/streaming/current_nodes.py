"""Maintain the current node table from a stream of node versions.

The stored table is log-structured, so a micro-batch never rewrites it:

    <root>/snapshots/<id>/   compacted newest version of every id seen so far
    <root>/deltas/<id>/      one folder per committed micro-batch
    <root>/log/              JSON commit entries (kind, batch_id, path)

Each micro-batch keeps the newest version per id within the batch (deletions
kept as tombstones) and writes it as a delta; its log entry is appended only
after the delta's write has committed.  The current table is the newest
version per id over the latest snapshot and the deltas logged after it, with
tombstoned ids removed.  That merge ignores order and repeats, so late rows
and exact repeats change nothing.  Every few batches the store compacts
itself into a new snapshot, keeping tombstones so that a later, older row can
never bring a deleted node back.

Progress is tracked twice: Structured Streaming's checkpoint records the
source offsets, and the commit log records which batch ids are stored, so a
batch replayed after a restart is skipped instead of stored twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailframe.operators.history import latest_versions
from trailframe.operators.relations import rows_with_ids
from trailframe.schema import NODES_SCHEMA
from trailframe.sources.store import read_log

LOG_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

CURRENT_COLUMNS = ("id", "version", "edited_at", "changeset", "uid", "user", "lon", "lat", "tags")


class VersionStore:
    """A stored table of object versions, with ``id``, ``version`` and ``visible``, that micro-batches add to."""

    schema: T.StructType

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every

    # -- log ------------------------------------------------------------------------------

    def _log(self) -> DataFrame | None:
        return read_log(self.spark, f"{self.root}/log", LOG_SCHEMA)

    def _append_log(self, kind: str, batch_id: int, path: str) -> None:
        entry = self.spark.createDataFrame(
            [(kind, batch_id, path, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").json(f"{self.root}/log")

    def _live_entries(self) -> list:
        """Log entries that make up the table: the latest snapshot and the deltas after it."""
        log = self._log()
        if log is None:
            return []
        upto = log.filter(F.col("kind") == "snapshot").agg(F.max("batch_id")).first()[0]
        upto = -1 if upto is None else upto
        live = log.filter(
            ((F.col("kind") == "snapshot") & (F.col("batch_id") == upto))
            | ((F.col("kind") == "delta") & (F.col("batch_id") > upto))
        )
        # The log holds one small entry per committed batch since the last compaction.
        return live.select("kind", "batch_id", "path").dropDuplicates(["kind", "batch_id"]).collect()

    def is_committed(self, batch_id: int) -> bool:
        log = self._log()
        if log is None:
            return False
        return not log.filter((F.col("kind") == "delta") & (F.col("batch_id") == batch_id)).isEmpty()

    # -- table ----------------------------------------------------------------------------

    def stored_versions(self) -> DataFrame:
        """Every version that the latest snapshot and later batches hold."""
        paths = [e["path"] for e in self._live_entries()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def newest_versions(self) -> DataFrame:
        """Newest stored version of every id, tombstones included."""
        return latest_versions(self.stored_versions())

    def current(self, ids: DataFrame | None = None) -> DataFrame:
        """Newest version per id, deleted ids removed; with ``ids`` (``osm_id``), only those, found before any shuffle."""
        if ids is None:
            return self.newest_versions().filter("visible")
        return latest_versions(rows_with_ids(self.stored_versions(), "id", ids)).filter("visible")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch (the ``foreachBatch`` function); replays are skipped."""
        if self.is_committed(batch_id):
            return
        path = f"{self.root}/deltas/{batch_id}-{uuid.uuid4().hex[:8]}"
        latest_versions(batch.select(*self.schema.fieldNames())).write.mode("errorifexists").parquet(path)
        self._append_log("delta", batch_id, path)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto_batch: int) -> None:
        """Write the newest versions (tombstones kept) as a snapshot covering batches up to ``upto_batch``."""
        if not self._live_entries():
            raise RuntimeError(f"nothing committed at {self.root}: a snapshot now would empty the table")
        path = f"{self.root}/snapshots/{upto_batch}-{uuid.uuid4().hex[:8]}"
        self.newest_versions().write.mode("errorifexists").parquet(path)
        self._append_log("snapshot", upto_batch, path)


class CurrentNodeStore(VersionStore):
    """A stored current-node table that micro-batches update in place of a rewrite."""

    schema = NODES_SCHEMA

    def read(self) -> DataFrame:
        """The current node table: newest version per id, deleted ids removed."""
        return self.current().select(*CURRENT_COLUMNS)


def node_version_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Node versions arriving as Parquet files in ``folder`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(NODES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_current_node_stream(
    stream: DataFrame, store: CurrentNodeStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run the stream into the store; ``available_now`` processes what exists and stops."""
    writer = stream.writeStream.foreachBatch(store.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

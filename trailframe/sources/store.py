"""Versioned tables: replace a table without deleting anything and without a mixed state.

A table root holds immutable versions and a commit log::

    <root>/data/version=<stamp>/part-*.parquet
    <root>/log/part-*.json          one entry per committed version

A write puts the rows under a new version folder through Spark's output
committer, and only after that job has committed appends one log entry (itself
a single committed file).  Readers take the newest logged version.  A run
stopped at any point therefore leaves either the previous table or the new one
visible, never a mix, and a rerun simply writes another version.  Old versions
stay until an operator prunes them, which also allows rollback.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class TableNotFound(LookupError):
    pass


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_table(
    df: DataFrame,
    root: str,
    *,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Write ``df`` as the new version of the table at ``root``; return the version path.

    Parquet keeps the column metadata (for example the geometry's projection)
    in its footer, so a stored table reads back with it.
    """
    spark = df.sparkSession
    version = _new_version()
    path = f"{root.rstrip('/')}/data/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    entry = spark.createDataFrame([(version, path, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/log")
    return path


def store_table(df: DataFrame, root: str, **options) -> DataFrame:
    """Write ``df`` as the new version at ``root`` and read back that very version.

    A job that reads its own tables this way never sees those of another run
    with the same root.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, root, **options))


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The commit log at ``path``; None if nothing was committed yet. Any other failure is raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version_path(spark: SparkSession, root: str) -> str:
    """Path of the newest committed version of the table at ``root``."""
    log = read_log(spark, f"{root.rstrip('/')}/log", LOG_SCHEMA)
    row = log.agg(F.max_by("path", "version").alias("path")).first() if log is not None else None
    if row is None or row["path"] is None:
        raise TableNotFound(root)
    return row["path"]


def read_table(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest committed version of the table at ``root``."""
    path = latest_version_path(spark, root)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)

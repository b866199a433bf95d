"""Where jobs keep checkpoints and stored outputs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
jobs read it from the session and never fall back to a machine-local folder.
Only a local-mode session without the setting (a developer's laptop, a test)
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedFolderMissing(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the SparkContext as well."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise SharedFolderMissing("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="trailframe-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession, job: str) -> str:
    """Default root for a job's stored tables, inside the shared folder."""
    return f"{shared_dir(spark)}/trailframe/{job}"


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name inside the shared folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/trailframe-runs/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and continue from the written table.

    Cuts lineage, so a lost executor only costs the stages after this point,
    and lets several branches read a result that is computed once, each only
    the columns it needs.  Joins of the written table can be split by Spark
    where a key is very common, which joins of an aggregate cannot.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

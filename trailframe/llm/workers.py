"""Run the package's Python functions on a cluster that doesn't have it installed."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame

import trailframe

_shipped: set[str] = set()


def ship_package(context: SparkContext) -> None:
    """Send the package to the executors, once for each Spark application."""
    if context.applicationId not in _shipped:
        home = Path(trailframe.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='trailframe-')}/trailframe", "zip", home.parent, home.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with a function that may use this package."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """``df.groupBy(keys).applyInArrow`` with a function that may use this package."""
    ship_package(df.sparkSession.sparkContext)
    return df.groupBy(*keys).applyInArrow(function, schema)

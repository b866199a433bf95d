"""What the text operators share: word patterns, row keys, running totals, stored steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows without an id sort after all others and count as one document.
LAST_ID = 2**63 - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def id_order(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def whole_text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def replacing(row: str, fields: list[str], results: dict[str, Column]) -> list[Column]:
    """The fields of struct ``row`` and the results; a result takes the place of a field of its name."""
    taken = {name.lower(): name for name in results}
    kept = [F.col(row).getField(f).alias(f) for f in fields if f.lower() not in taken]
    return kept + [value.alias(name) for name, value in results.items()]


def running_total(df: DataFrame, group: list[str], part: Column, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group that come earlier.

    Rows are ordered by ``part`` (a coarse number that rises with the order),
    then by ``order``.  Sums per part are found first, so that a group with
    most of the rows is still spread over as many tasks as it has parts.
    ``df`` is read twice and must give the same rows each time.
    """
    rows = df.withColumn("_part", part).withColumn("_amount", amount)
    sums = rows.groupBy(*group, "_part").agg(F.sum("_amount").alias("_sum"))
    earlier = W.partitionBy(*group).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = sums.select(*group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = W.partitionBy(*group, "_part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (
        rows.join(starts, [*group, "_part"])
        .withColumn(name, (F.col("_start") + F.coalesce(F.sum("_amount").over(within), F.lit(0))).cast(T.LongType()))
        .drop("_part", "_amount", "_start")
    )

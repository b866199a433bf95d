"""Drop lines that many documents share, such as menus, notices and license lines.

Lines are exploded, normalised and hashed; the distinct documents of each hash
are counted; a line found in too many documents stays only in the first of
them.  What is left is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import BLANKS, id_order, let, read_documents, replacing, whole_text
from trailframe.runtime import stage as store

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters stay."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select("_id", "_copy", F.posexplode(F.split(F.col("_text"), "\n")).alias("_pos", "_line"))
    keys = lines.select("_id", "_copy", "_pos", line_key(F.col("_line")).alias("_key"))
    return keys.filter(F.length("_key") >= min_chars).select(
        "_id", "_copy", "_pos", F.unhex(F.md5(F.col("_key").cast("binary"))).alias("_hash")
    )


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``, as the runs between them."""

    def run(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), run))


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Documents without the lines that ``min_docs`` or more of them hold.

    ``docs`` has ``doc_id`` and ``text``.  Returns every row with its columns,
    ``text`` as it is now, ``n_lines`` before and ``n_dropped``; these three
    replace columns of the same name.  Lines are compared by ``line_key``;
    keys under ``min_chars`` characters are left alone.  The document with the
    smallest id keeps all its lines with that key.

    A null or empty text is one empty line.  Rows of one id count as one
    document; rows without an id count as one last document.  An empty table
    gives an empty table.
    """
    fields = docs.columns
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in fields]).alias("_row"),
        id_order().alias("_id"),
        whole_text().alias("_text"),
    ).withColumn("_copy", F.xxhash64("_text"))
    hashes = _line_hashes(rows, min_chars)
    shared = (
        hashes.groupBy("_hash")
        .agg(F.countDistinct("_id").alias("_docs"), F.min("_id").alias("_first"))
        .filter(F.col("_docs") >= min_docs)
        .select("_hash", "_first")
    )
    # As a stored table, it doesn't keep Spark from splitting the join of a very common line.
    shared = store(shared, "shared-lines")
    drops = (
        hashes.join(shared, "_hash")
        .filter(F.col("_id") > F.col("_first"))
        .groupBy("_id", "_copy")
        .agg(F.sort_array(F.collect_set("_pos")).alias("_drops"))
    )
    joined = rows.drop("_text").join(drops, ["_id", "_copy"], "left")
    text = F.coalesce(F.col("_row.text"), F.lit(""))
    rest = let(F.split(text, "\n"), lambda lines: F.array_join(_without(lines, F.col("_drops")), "\n"))
    return joined.select(
        *replacing(
            "_row",
            fields,
            {
                "text": F.when(F.col("_drops").isNull(), text).otherwise(rest),
                "n_lines": (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long"),
                "n_dropped": F.coalesce(F.size("_drops"), F.lit(0)).cast("long"),
            },
        )
    )


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the hash of the text that line dedup leaves."""
    kept = dedup_lines(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

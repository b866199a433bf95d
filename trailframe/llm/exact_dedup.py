"""Exact dedup of new batches against snapshots that don't change.

A snapshot keeps a binary fuse filter (Graf and Lemire, 2022) of its texts'
digests: about nine bits for each, in buckets.  A new batch is grouped by digest
first.  Its groups are screened by the filters, and only positives are joined
with the snapshot's texts and compared byte by byte.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import BLANKS, LAST_ID, id_order, read_documents
from trailframe.llm.rolling import mixed
from trailframe.llm.workers import map_batches, map_groups, ship_package
from trailframe.runtime import stage as store

DIGESTS_PER_BUCKET = 500_000


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """Three places for each key, in three neighbouring segments."""
    h = mixed(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _marks(keys: np.ndarray, seed: int) -> np.ndarray:
    h = mixed(keys + np.uint64(seed))
    return ((h ^ (h >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A filter of distinct 64-bit keys: seed, segment length, segments, and one byte for each place.

    Keys alone at one of their places are taken away, wave by wave; in reverse
    order, each sets its own place so that its three places give its mark.
    """
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    size = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
    segments = max(1, -(-size // segment) - 2)
    seed = 0
    while True:
        seed += 1
        places = _places(keys, seed, segment, segments)
        total = segment * (segments + 2)
        count = np.bincount(places.ravel(), minlength=total)
        # The sum of the numbers of the keys at a place: with one key left, it is that key's number.
        who = np.zeros(total, np.int64)
        for row in places:
            np.add.at(who, row, np.arange(len(keys)))
        waves, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            taken, one = np.unique(who[alone], return_index=True)
            waves.append((taken, alone[one]))
            touched = places[:, taken]
            np.subtract.at(count, touched.ravel(), 1)
            np.subtract.at(who, touched.ravel(), np.tile(taken, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(taken) for taken, _ in waves) == len(keys):
            break
    cells, marks = np.zeros(total, np.uint8), _marks(keys, seed)
    for taken, own in reversed(waves):
        a, b, c = places[:, taken]
        cells[own] = marks[taken] ^ cells[a] ^ cells[b] ^ cells[c]
    return seed, segment, segments, cells.tobytes()


def in_filter(keys: np.ndarray, seed: int, segment: int, segments: int, cells: bytes) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 others."""
    table = np.frombuffer(cells, np.uint8)
    a, b, c = _places(keys, seed, segment, segments)
    return table[a] ^ table[b] ^ table[c] == _marks(keys, seed)


def text_digests(docs: DataFrame) -> DataFrame:
    """Add ``points`` (code points of the text) and ``sha`` (SHA-256 of it without white space); drop ``text``."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            shas = [hashlib.sha256(t.encode().translate(None, BLANKS.encode())).digest() for t in texts]
            columns = [batch[f.name] for f in others] + [pa.array(map(len, texts), pa.int64()), pa.array(shas, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in others] + ["points", "sha"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return map_batches(docs.select(*[f.name for f in others], "text"), digest, f"{schema}, points long, sha binary")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("sha"), F.lit(buckets))


def _keys(shas: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(s[:8] for s in shas.to_pylist()), "<u8")


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of the snapshot's digests, to be stored with it."""

    def build(table: pa.Table) -> pa.Table:
        seed, segment, segments, cells = build_filter(np.unique(_keys(table["sha"])))
        return pa.table({"bucket": [table["bucket"][0].as_py()], "seed": [seed], "segment": [segment], "segments": [segments], "cells": [cells]})

    keyed = groups.select("sha", _bucket(buckets).alias("bucket"))
    return map_groups(keyed, ["bucket"], build, "bucket long, seed long, segment long, segments long, cells binary")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``groups`` that the snapshot may have."""

    def passed(table: pa.Table, filter_rows: pa.Table) -> pa.Table:
        if not len(table) or not len(filter_rows):
            return table.select(["sha"]).slice(0, 0)
        f = filter_rows.to_pylist()[0]
        hits = in_filter(_keys(table["sha"]), f["seed"], f["segment"], f["segments"], f["cells"])
        return table.select(["sha"]).filter(pa.array(hits))

    ship_package(groups.sparkSession.sparkContext)
    keyed = groups.select("sha", _bucket(buckets).alias("bucket"))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(passed, "sha binary")


def _grouped(rows: DataFrame) -> DataFrame:
    """One row for each digest: its rows, and the longest text's row, the smallest id first."""
    return rows.groupBy("sha").agg(F.min(F.struct((-F.col("points")).alias("shorter"), "_id")).alias("best"), F.count("*").alias("n"))


def equal_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Digests whose two documents (``old`` and ``new``) have the same text without white space, byte by byte."""
    wanted = pairs.select("sha", F.explode(F.array("old", "new")).alias("_id"))
    texts = docs.select(id_order().alias("_id"), F.translate(F.coalesce("text", F.lit("")), BLANKS, "").alias("bare"))
    # The same plan at every size: the ids grow with the corpus and are never broadcast.
    same = texts.join(wanted.hint("merge"), "_id").groupBy("sha", "bare").agg(F.min("_id").alias("a"), F.max("_id").alias("b"))
    return same.join(pairs, "sha").filter((F.least("old", "new") == F.col("a")) & (F.greatest("old", "new") == F.col("b"))).select("sha").distinct()


def dedup_batch(docs: DataFrame, is_new: Column) -> DataFrame:
    """Groups of equal texts in a snapshot and a new batch together.

    ``docs`` has ``doc_id`` and ``text``; ``is_new`` is true for rows of the new
    batch.  Texts are equal if they are the same without white space.  The
    longest original text stays, then the one with the smallest id.  Returns for
    every row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  A null text is empty.  Rows without an id come last.
    Repeated rows count in ``group_size`` and are kept or dropped together.
    """
    rows = docs.select("doc_id", "text", id_order().alias("_id"), F.coalesce(is_new, F.lit(True)).alias("_new"))
    digests = store(text_digests(rows), "digests")
    snapshot = store(_grouped(digests.filter(~F.col("_new"))), "snapshot-digests")
    batch = store(_grouped(digests.filter("_new")), "batch-digests")
    buckets = snapshot.count() // DIGESTS_PER_BUCKET + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filters = store(snapshot_filters(snapshot, buckets), "snapshot-filters")
    positives = screen(batch, filters, buckets)
    pairs = store(
        batch.join(positives, "sha").select("sha", F.col("best._id").alias("new")).join(snapshot, "sha").select("sha", "new", F.col("best._id").alias("old")),
        "exact-buckets",
    )
    same = store(equal_texts(docs, pairs), "equal-texts").withColumn("_same", F.lit(True))
    both = snapshot.withColumn("_new", F.lit(False)).unionByName(batch.join(same, "sha", "left").select("*", F.lit(True).alias("_new")), True)
    joint = both.withColumn("_apart", F.col("_new") & F.col("_same").isNull())
    groups = joint.groupBy("sha", "_apart").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    # Stored, so that Spark can split the join of a text with very many copies.
    result = store(joint.select("sha", "_new", "_apart").join(groups, ["sha", "_apart"]).drop("_apart"), "duplicate-groups")
    keeper = F.when(F.col("best._id") != LAST_ID, F.col("best._id"))
    return digests.join(result, ["sha", "_new"]).select(
        "doc_id",
        keeper.alias("keep_id"),
        F.col("group_size").cast("long").alias("group_size"),
        ((F.col("_id") == F.col("best._id")) & (F.col("points") == -F.col("best.shorter"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def documents_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts: the first half of the ids is the snapshot, the second the new batch."""
    docs = read_documents(spark, folder)
    ids = docs.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).first()
    middle = (ids["a"] or 0) + ((ids["b"] or 0) - (ids["a"] or 0)) // 2
    return dedup_batch(docs, F.col("doc_id") > middle)

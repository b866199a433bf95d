"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are fixed-point integers, so every distance and mean is exact and
the codes don't depend on how rows are spread over tasks.

The nearest entry is found by equal-average search.  A part and an entry whose
component sums differ by g are at a squared distance of at least g * g over the
number of components.  So the entries are sorted by their sums and tried outward
from the part's own sum, on each side until that bound strictly exceeds the
best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.workers import map_batches
from trailframe.runtime import stage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component's whole steps for each unit.
STEPS = 256
#: Greater components, like infinite ones, have no code: their distances could pass 64 bits.
MOST = 2.0**18
#: Rows searched at once, few enough for the processor's cache.
ROWS = 8192


class Codebooks(NamedTuple):
    """For each part, its entries as rows of whole steps."""

    parts: list[np.ndarray]

    @property
    def dimensions(self) -> int:
        return sum(p.shape[1] for p in self.parts)

    def sha256(self) -> str:
        values = ",".join(str(v) for part in self.parts for v in part.ravel().tolist())
        return hashlib.sha256(values.encode()).hexdigest()


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the lower number of equally near ones, and the squared distance to it."""
    width = entries.shape[1]
    reach = 2 * max(width, 1) * max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.int32 if int(reach) ** 2 < 2**30 else np.int64
    own = vectors.sum(axis=1).astype(kind)
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, columns = sums[order].astype(kind), entries[order].T.astype(kind)
    components = vectors.T.astype(kind)
    nearest = np.full(len(vectors), len(entries), np.int64)
    best = np.full(len(vectors), np.iinfo(kind).max // max(width, 1), kind)
    first = np.searchsorted(sums, own)
    sides = [(np.arange(len(vectors)), first, 1), (np.arange(len(vectors)), first - 1, -1)]
    while sides:
        going = []
        for rows, at, step in sides:
            inside = (at >= 0) & (at < len(sums))
            rows, at = rows[inside], at[inside]
            near = (sums[at] - own[rows]) ** 2 <= best[rows] * width
            rows, at = rows[near], at[near]
            distance = np.zeros(len(rows), kind)
            for component, column in zip(components, columns):
                distance += (component[rows] - column[at]) ** 2
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < nearest[rows]))
            best[rows[better]], nearest[rows[better]] = distance[better], order[at[better]]
            if len(rows):
                going.append((rows, at + step, step))
        sides = going
    return nearest, best.astype(np.int64)


def _steps(column: pa.Array, dimensions: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * STEPS).astype(np.int64).reshape(len(column), dimensions)


def _searched(batch: pa.RecordBatch, vector: str, books: Codebooks) -> Iterator[tuple]:
    """For some rows at a time: the rows, and each part's components, nearest entries and distances."""
    cuts = np.cumsum([0, *[p.shape[1] for p in books.parts]])
    for at in range(0, batch.num_rows, ROWS):
        rows = batch.slice(at, ROWS)
        steps = _steps(rows[vector], books.dimensions)
        parts = [steps[:, a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        yield rows, [(part, *nearest_entries(part, book)) for part, book in zip(parts, books.parts)]


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has components, none of them null, NaN, infinite or beyond ``MOST``."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > MOST))
    return vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~unusable)


def _entry_means(rows: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean of the parts nearest to it, rounded down; an unused entry stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(p), p.shape[1] + 1), np.int64) for p in books.parts]
        for batch in batches:
            for _, parts in _searched(batch, vector, books):
                for total, (part, entry, _) in zip(totals, parts):
                    total[:, 0] += np.bincount(entry, minlength=len(total))
                    for i, component in enumerate(part.T, 1):
                        # Sums of so few rows are exact as floating-point numbers.
                        total[:, i] += np.bincount(entry, component, len(total)).astype(np.int64)
        for number, total in enumerate(totals):
            entry, place = np.indices(total.shape).reshape(2, -1)
            columns = [np.full(total.size, number), entry, place, total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total"])

    found = map_batches(rows.select(vector), sums, "part long, entry long, place long, total long")
    # As many rows as the codebooks have numbers, whatever the number of vectors.
    totals = found.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    by_place = {(r["part"], r["entry"], r["place"]): int(r["total"]) for r in totals.collect()}
    moved = [p.copy() for p in books.parts]
    for number, part in enumerate(moved):
        for entry in range(len(part)):
            if count := by_place.get((number, entry, 0), 0):
                part[entry] = [by_place[number, entry, i] // count for i in range(1, part.shape[1] + 1)]
    return Codebooks(moved)


def learn_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> Codebooks | None:
    """Codebooks learnt from all usable vectors, starting from those with the smallest keys.

    Vectors must have as many components as the one with the smallest key; others take no part.
    Rows with equal keys are ordered by their vectors.  None if no vector is usable.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits for an entry")
    usable = usable_vectors(vectors, vector)
    dimensions = usable.agg(F.min(F.struct(key, F.size(vector).alias("size"))).getField("size")).first()[0]
    if dimensions is None:
        return None
    rows = usable.filter(F.size(vector) == dimensions)
    first = rows.select(key, vector).orderBy(key, vector).limit(entries).collect()
    start = np.floor(np.array([r[vector] for r in first], np.float64) * STEPS).astype(np.int64)
    books = Codebooks([start[:, dimensions * i // parts : dimensions * (i + 1) // parts] for i in range(parts)])
    for _ in range(rounds):
        books = _entry_means(rows, vector, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, keep: list[str], vector: str = "embedding") -> DataFrame:
    """The ``keep`` columns of every vector that fits the codebooks, with its ``code`` and ``error``.

    ``code`` has two hexadecimal digits for each part's entry, and ``error`` is the squared distance
    between the vector and its entries, in steps.
    """
    keep = [k for k in keep if k not in ("code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, parts in _searched(batch, vector, books):
                entries = np.stack([entry for _, entry, _ in parts], axis=1).astype(np.uint8)
                digits, size = entries.tobytes().hex(), 2 * entries.shape[1]
                codes = [digits[i : i + size] for i in range(0, len(digits), size)]
                error = np.sum([distance for _, _, distance in parts], axis=0)
                columns = [rows[k] for k in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(codes), pa.array(error)], [*keep, "code", "error"])

    rows = usable_vectors(vectors, vector).filter(F.size(vector) == books.dimensions)
    fields = "".join(f"`{k}` {vectors.schema[k].dataType.simpleString()}, " for k in keep)
    return map_batches(rows.select(*keep, vector), encode, f"{fields}code string, error long")


def embeddings_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, its error, and the error of all embeddings with its label.

    Rows without a label count as one label.
    """
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    books = learn_codebooks(vectors)
    if books is None:
        return vectors.limit(0).select(
            "vec_id", *[F.lit(None).cast(t).alias(n) for n, t in
                        [("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string")]]
        )
    codes = stage(encode_vectors(vectors, books, ["vec_id", "label"]), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    # Stored, so that a very common label can be split in the join.
    errors = stage(by_label, "label-errors")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )

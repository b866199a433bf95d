"""Remove passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark finds
the first place of each hash.  Words covered by a window that also starts
earlier are removed; repeated windows next to each other merge into one interval.

The hashes are most of what is shuffled, so they travel packed.  Windows of one
neighbourhood go to the same bucket: the one of the least hash of eight words
in them, which neighbouring windows mostly share.  They form a run, with one
document and start for all.  A block of documents sends each hash once, however
often it has it, which keeps very common passages small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import id_order, read_documents
from trailframe.llm.rolling import BASES, mixed, rolling_hashes, word_hashes
from trailframe.llm.tokens import string_buffers
from trailframe.llm.workers import map_batches, map_groups

WINDOW = 20
ANCHOR = 8
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
HASH_BYTES = 7
RUNS = "bucket long, ids binary, copies binary, starts binary, counts binary, hashes binary"
SPANS = "_id long, _copy long, first long, past long"


def _planes(values: np.ndarray, width: int | None = None) -> bytes:
    """Little-endian numbers byte by byte: first all lowest bytes. Their high bytes then compress to nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T[:width]).tobytes()


def _from_planes(packed: list[bytes], kind: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = []
    for x in packed:
        rows = np.frombuffer(x, np.uint8).reshape(width or size, -1)
        out = np.zeros((rows.shape[1], size), np.uint8)
        out[:, : width or size] = rows.T
        parts.append(out.reshape(-1).view(kind))
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _spans(ids: np.ndarray, copies: np.ndarray, starts: np.ndarray, window: int) -> list[np.ndarray]:
    """Repeated windows, ordered by document and start, merged into intervals of words."""
    if not len(ids):
        return [np.zeros(0, np.int64)] * 4
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (copies[1:] != copies[:-1]) | (starts[1:] > starts[:-1] + window)
    first = np.flatnonzero(new)
    final = np.append(first[1:], len(ids)) - 1
    return [ids[first], copies[first].astype(np.int64), starts[first].astype(np.int64), starts[final].astype(np.int64) + window]


def repeats(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows ordered by document and start: those that also start earlier, and those whose hash comes first."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    leads = np.ones(len(order), bool)
    leads[1:] = ordered[1:] != ordered[:-1]
    first = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    earlier, fresh = np.zeros(len(order), bool), np.zeros(len(order), bool)
    # A row that occurs twice has each window twice at the same place; that is no repeat.
    earlier[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    fresh[order] = leads
    return earlier, fresh


def window_runs(block: pa.RecordBatch, window: int, buckets: int) -> Iterator[tuple]:
    """The block's windows as rows of ``RUNS``; a row without hashes has intervals found within the block."""
    words, before = word_hashes(block["text"])
    counts = np.diff(before)
    windows = np.maximum(counts - window + 1, 0)
    doc = np.repeat(np.arange(len(counts)), windows)
    if not len(doc):
        return
    starts = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = before[doc] + starts
    hashes = rolling_hashes(words, at, at + window, BASES[1])
    ids, copies = block["_id"].to_numpy(zero_copy_only=False), block["_copy"].to_numpy(zero_copy_only=False).astype(np.uint32)
    earlier, fresh = repeats(hashes, ids[doc], starts)
    # The least hash of ANCHOR words in each window: minima over 1, 2, 4, ... places, then two that cover all.
    anchor = min(ANCHOR, window)
    places = np.arange(len(words) - anchor + 1)
    least, reach, span = rolling_hashes(words, places, places + anchor, BASES[1]), 1, window - anchor + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[at], least[at + span - reach])

    found = _spans(ids[doc[earlier]], copies[doc[earlier]], starts[earlier], window)
    if len(found[0]):
        yield (int(hashes[0] % np.uint64(buckets)), found[0].tobytes(), found[1].tobytes(), found[2].tobytes(), found[3].tobytes(), None)
    keep = np.flatnonzero(fresh)
    bucket = (mixed(least[keep]) % np.uint64(buckets)).astype(np.uint16 if buckets < 2**16 else np.int64)
    keep = keep[np.argsort(bucket, kind="stable")]
    bucket = np.sort(bucket)
    new = np.ones(len(keep), bool)
    new[1:] = (np.diff(keep) != 1) | (doc[keep[1:]] != doc[keep[:-1]]) | (bucket[1:] != bucket[:-1])
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(keep))).astype(np.uint32)
    edges = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    run_edges = np.searchsorted(runs, edges)
    for k, (a, r) in enumerate(zip(edges, run_edges)):
        b, q = (edges[k + 1], run_edges[k + 1]) if k + 1 < len(edges) else (len(keep), len(runs))
        own = keep[runs[r:q]]
        yield (
            int(bucket[a]), _planes(ids[doc[own]]), _planes(copies[doc[own]]), _planes(starts[own].astype(np.uint32)),
            _planes(lengths[r:q]), _planes(hashes[keep[a:b]], HASH_BYTES),
        )


def find_repeats(table: pa.Table, window: int) -> pa.Table:
    """Intervals of repeated windows in one bucket."""
    rows = table.to_pylist()
    ready = [r for r in rows if r["hashes"] is None]
    packed = [r for r in rows if r["hashes"] is not None]
    parts = [[np.frombuffer(r[c], np.int64) for c in ("ids", "copies", "starts", "counts")] for r in ready]
    if packed:
        ids = _from_planes([r["ids"] for r in packed], np.int64)
        copies = _from_planes([r["copies"] for r in packed], np.uint32)
        starts = _from_planes([r["starts"] for r in packed], np.uint32).astype(np.int64)
        counts = _from_planes([r["counts"] for r in packed], np.uint32).astype(np.int64)
        hashes = _from_planes([r["hashes"] for r in packed], np.uint64, HASH_BYTES)
        order = np.lexsort((starts, copies, ids))
        begin = np.cumsum(counts) - counts
        ids, copies, starts, counts, begin = (x[order] for x in (ids, copies, starts, counts, begin))
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = hashes[np.repeat(begin, counts) + step]
        ids, copies, starts = np.repeat(ids, counts), np.repeat(copies, counts), np.repeat(starts, counts) + step
        earlier, _ = repeats(hashes, ids, starts)
        parts.append(_spans(ids[earlier], copies[earlier], starts[earlier], window))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["_id", "_copy", "first", "past"])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Intervals of words to remove: ``_id``, ``_copy``, ``first`` and ``past`` (the word after the last)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(string_buffers(batch["text"])[1])
            block = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
            ids = batch["_id"].to_numpy(zero_copy_only=False)
            for b in np.unique(block):
                rows = np.flatnonzero(block == b)
                rows = rows[np.argsort(ids[rows], kind="stable")]
                found = list(window_runs(batch.take(pa.array(rows)), window, buckets))
                if found:
                    kinds = [pa.int64(), *[pa.binary()] * 5]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [x.split()[0] for x in RUNS.split(", ")])

    runs = map_batches(docs.select("_id", "_copy", "text"), hashed, RUNS)
    return map_groups(runs, ["bucket"], lambda table: find_repeats(table, window), SPANS)


def without_spans(text: str | None, firsts: np.ndarray, pasts: np.ndarray) -> tuple[int, int, str]:
    """The text's words, those in the intervals, and the others joined by blanks."""
    words = (text or "").encode().split()
    kept, at = [], 0
    for i in np.argsort(firsts, kind="stable"):
        kept += words[at : firsts[i]]
        at = max(at, int(pasts[i]))
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeats(docs: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """Documents without words in windows that also start earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; earlier is a smaller id, or the same id
    and an earlier start.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text`` (the words that stay, joined by blanks), or with ``digest`` its
    SHA-256 ``kept_sha256`` instead.  Texts shorter than a window stay whole; a
    null text has no words.  Rows of one id are one document, rows without an id
    another, the last.  Two texts count as equal where 56 bits of the
    hash and the bucket agree.
    """
    rows = docs.select("doc_id", id_order().alias("_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "_copy", F.xxhash64("text").bitwiseAND(F.lit(2**32 - 1))
    )
    spans = repeated_spans(rows, window).groupBy("_id", "_copy").agg(F.collect_list(F.struct("first", "past")).alias("_spans"))
    joined = rows.join(spans, ["_id", "_copy"], "left").select(
        "doc_id", "text", F.col("_spans.first").alias("first"), F.col("_spans.past").alias("past")
    )
    name = "kept_sha256" if digest else "text"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, pasts = batch["first"].to_pylist(), batch["past"].to_pylist()
            out = [
                without_spans(t, np.array(a or [], np.int64), np.array(b or [], np.int64)) for t, a, b in zip(batch["text"].to_pylist(), firsts, pasts)
            ]
            texts = [hashlib.sha256(x[2].encode()).hexdigest() if digest else x[2] for x in out]
            columns = [batch["doc_id"], pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", name])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(joined, cut, f"doc_id {kind}, n_words long, n_removed long, {name} string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed as repeated passages, and the hash of what stays."""
    return remove_repeats(read_documents(spark, folder), digest=True)

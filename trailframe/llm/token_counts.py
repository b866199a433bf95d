"""Count the tokens of every text; huge texts are encoded in overlapping chunks.

A chunk's first and last tokens may differ from the whole text's, as the cut
may go through a word.  Neighbouring chunks overlap, and are spliced where a
word ends before white space: no token crosses that point, and what lies on one
side of it doesn't change the tokens on the other.  Both encodings must have a
token boundary there.  Where an overlap has no such point, the text is encoded
again with a wider one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import read_documents
from trailframe.llm.tokens import BLANK, blocks, load_tokenizer, string_buffers, strings_between, tokenizer_path, word_encoder
from trailframe.llm.workers import map_batches
from trailframe.runtime import stage as store

CHUNK = 1 << 16
OVERLAP = 256
BLOCK_BYTES = 8 << 20


def stable_points(data: np.ndarray) -> np.ndarray:
    """Where white space follows a character that is none: places at which the text can be cut without changing its tokens.

    White space beyond ASCII (U+0085, U+00A0, U+1680, U+2000 to U+3000) isn't taken for a word's end.
    """
    after = np.flatnonzero(BLANK[data[1:]] & ~BLANK[data[:-1]]) + 1
    last, second, third = data[after - 1], data[np.maximum(after - 2, 0)], data[np.maximum(after - 3, 0)]
    wide = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3) & (last >= 0x80))
    return after[~wide & ((last < 0x1C) | (last > 0x1F))]


def count_tokens(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text, cut at its stable points so that each distinct word is encoded once."""
    data, starts = string_buffers(texts)
    cuts = np.unique(np.concatenate([starts, stable_points(data)])) if len(data) else starts[:1]
    if len(cuts) < 2:
        return np.zeros(len(texts), np.int64)
    coded = strings_between(data, cuts).dictionary_encode()
    _, lengths = word_encoder(path)(coded.dictionary.to_pylist())
    total = np.concatenate([[0], np.cumsum(lengths[coded.indices.to_numpy(zero_copy_only=False)])])
    return np.diff(total[np.searchsorted(cuts, starts)])


def splice_point(text: str, start: int, end: int) -> int | None:
    """The first stable point between ``start`` and ``end``, in characters."""
    for i in range(max(start, 1), end):
        if text[i] in " \t\n\x0b\x0c\r" and not text[i - 1].isspace():
            return i
    return None


def count_between(text: str, path: str, head: int | None, tail: int | None) -> int | None:
    """Tokens of ``text`` from ``head`` to ``tail`` (None: its ends); None if a token crosses either."""
    encoded = load_tokenizer(path).encode(text, add_special_tokens=False)
    begins, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
    for point in (head, tail):
        if point is not None and ((begins < point) & (ends > point)).any():
            return None
    return int(((begins >= (head or 0)) & (ends <= (len(text) if tail is None else tail))).sum())


def count_huge(huge: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of texts longer than ``chunk`` characters: ``key`` and ``n_tokens``.

    Chunks are rows of their own, so that one text is encoded by many tasks.
    """
    done = None
    while True:

        def cut(batches: Iterator[pa.RecordBatch], overlap=overlap) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                    starts = range(0, max(1, len(text) - overlap), chunk)
                    rows = [(key, s, text[s : s + chunk + overlap], s > 0, s != starts[-1]) for s in starts]
                    rows[-1] = (key, starts[-1], text[starts[-1] :], len(rows) > 1, False)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "at", "text", "head", "tail"])

        def count(batches: Iterator[pa.RecordBatch], overlap=overlap) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, counts = [], []
                for key, text, head, tail in zip(*(batch[c].to_pylist() for c in ("key", "text", "head", "tail"))):
                    # The overlap's first character has none before it in the next chunk, so neither chunk looks at it.
                    first = splice_point(text, 1, overlap) if head else None
                    last = splice_point(text, chunk + 1, chunk + overlap) if tail else None
                    lost = (head and first is None) or (tail and last is None)
                    keys.append(key)
                    counts.append(None if lost else count_between(text, path, first, last))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])

        chunks = map_batches(huge, cut, "key long, at long, text string, head boolean, tail boolean").repartition("key", "at")
        counted = store(
            map_batches(chunks, count, "key long, n long")
            .groupBy("key")
            .agg(F.sum("n").alias("n_tokens"), F.count_if(F.col("n").isNull()).alias("lost")),
            "chunk-tokens",
        )
        right = counted.filter("lost = 0").select("key", "n_tokens")
        done = right if done is None else done.unionByName(right)
        again = counted.filter("lost > 0").select("key")
        if again.isEmpty():
            return done
        huge = store(huge.join(again, "key", "left_semi"), "chunks-again")
        overlap *= 8
        chunk = max(chunk, 2 * overlap)


def tokens_of_documents(docs: DataFrame, path: str, limit: int = 1024, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Tokens are those that the tokenizer gives for the whole text without added
    special tokens; special strings inside a text count as the file says.  A
    null text is empty.  Repeated rows are counted one by one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, BLOCK_BYTES)):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(count_tokens(batch["text"], path), pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    short = map_batches(sized.filter(F.length("text") <= chunk), count, "doc_id long, n_bytes long, n_tokens long")
    # Equal texts have equal counts, so a text's hash is key enough for its chunks.
    huge = texts.filter(F.length("text") > chunk).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text", F.length("text")).alias("key"), "text"
    )
    huge = store(huge, "huge-texts")
    counts = count_huge(huge.select("key", "text").dropDuplicates(["key"]), path, chunk, overlap)
    both = short.unionByName(huge.drop("text").join(counts, "key").drop("key"))
    return both.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is over 1024 tokens."""
    return tokens_of_documents(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))

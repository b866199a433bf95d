"""Pack documents into training sequences of fixed length with little padding.

Pieces as long as a sequence fill one each.  The rest of the documents is a
cutting-stock problem: which patterns of lengths fill a sequence, and how often
is each used?  A linear program over the histogram of lengths answers it; its
patterns are made one by one, by a knapsack that finds the pattern worth most
at the current prices of lengths.  Rounded pattern counts then say, for each
document by its rank among those of its length, which sequence it goes to.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from trailframe.llm.common import read_documents, running_total
from trailframe.llm.tokens import blocks, tokenizer_path, word_encoder
from trailframe.llm.workers import map_batches
from trailframe.runtime import stage as store

BLOCK_BYTES = 8 << 20
#: Copies of one piece that are kept apart; any more rank with the last of these.
PARTED_COPIES = 64
#: Pieces of up to so many tokens are bundled with others of their length, so that rounding wastes only this share.
BUNDLED, MOST_WASTED = 128, 0.02
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_ids(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text, ``end_id`` last, by a tokenizer that drops white space."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    coded = words.flatten().dictionary_encode()
    ids, sizes = word_encoder(path)(coded.dictionary.to_pylist())
    index = coded.indices.to_numpy(zero_copy_only=False)
    # Each word's ids, copied from where the dictionary has them.
    own, from_ = sizes[index], (np.cumsum(sizes) - sizes)[index]
    ends = np.cumsum(own)
    every = ids[np.repeat(from_ - (ends - own), own) + np.arange(ends[-1] if len(ends) else 0)]
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield np.append(every[a:b], np.uint32(end_id))


def document_pieces(docs: DataFrame, tokenizer: str, sequence: int = 2048, end_id: int = 1) -> DataFrame:
    """Token counts and checksums of pieces of up to ``sequence`` tokens, in one row each.

    ``docs`` has ``doc_id`` and ``text``.  A document's ids are those of its text
    and then ``end_id``; a null or empty text has that one alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, BLOCK_BYTES)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_ids(batch["text"], tokenizer, end_id)):
                for start in range(0, len(ids), sequence):
                    piece = ids[start : start + sequence]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits, and its value: an unbounded knapsack. ``sizes`` rise."""
    values, used = [np.zeros(capacity + 1)], []
    for k, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        # A length worth no more than smaller ones in its place is never needed.
        if price <= values[-1][size] + 1e-12:
            continue
        # In column c: the rooms c, c + size, c + 2 * size; a piece more leads from each to the next.
        uses = -(-(capacity + 1) // size)
        rooms = np.full(uses * size, -np.inf)
        rooms[: capacity + 1] = values[-1]
        paid = np.arange(uses)[:, None] * price
        values.append((np.maximum.accumulate(rooms.reshape(uses, size) - paid, axis=0) + paid).ravel()[: capacity + 1])
        used.append(k)
    pattern, room = np.zeros(len(sizes)), capacity
    for k, without, value in reversed(list(zip(used, values, values[1:]))):
        while room >= sizes[k] and value[room] > without[room] + 1e-12:
            pattern[k] += 1
            room -= int(sizes[k])
    return values[-1][capacity], pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, within ``gap`` of the linear program's least number of sequences.

    The simplex method with the inverse of its basis: prices come from the
    basis, the knapsack finds the column to enter.  Patterns may hold more of a
    length than there is; a column of zeros then stands for the excess.
    """
    most = capacity // sizes
    patterns = np.diag(most).astype(float)
    # Demands a hair apart, so that no step of the method is without effect and none comes back.
    demand = demand + np.random.default_rng(0).random(len(sizes)) * 1e-3
    inverse, used, costs = np.diag(1.0 / most), demand / most, np.ones(len(sizes))
    while True:
        prices = costs @ inverse
        lowest = int(prices.argmin())
        if excess := prices[lowest] < -1e-9:
            entering = np.zeros(len(sizes))
            entering[lowest] = -1
        else:
            worth, entering = best_pattern(sizes, np.maximum(prices, 0), capacity)
            if worth <= 1 + gap:
                return patterns, used
        change = inverse @ entering
        able = change > 1e-9
        if not able.any():
            return patterns, used
        ratios = np.where(able, used / np.where(able, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        patterns[out], costs[out] = (0, 0) if excess else (entering, 1)
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row


def pattern_counts(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Whole numbers of patterns that hold exactly ``demand``; a pattern is {size: how many}.

    The program's counts are rounded down; where a length runs out, its patterns
    go on without it.  What is left, a few lengths for each size at most, is
    packed largest first.
    """
    patterns, used = solve_patterns(sizes, demand, capacity)
    counts, left = Counter(), demand.astype(np.int64).copy()

    def take(pattern: np.ndarray, most: int) -> int:
        held = pattern > 0
        n = min(most, int((left[held] // pattern[held]).min()))
        counts[tuple((int(s), int(a)) for s, a in zip(sizes[held], pattern[held]))] += n
        left[held] -= n * pattern[held]
        return n

    for pattern, n in zip(patterns.astype(np.int64), np.floor(used + 1e-9).astype(np.int64).tolist()):
        while n > 0 and (pattern := np.minimum(pattern, left)).any():
            n -= take(pattern, n)
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), np.int64)
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(int(left[k]), int(room // sizes[k]))
            room -= int(pattern[k] * sizes[k])
        take(pattern, int(left.max()))
    return [(dict(p), n) for p, n in counts.items()]


def bundle_plan(histogram: dict[int, int], sequence: int, width: int) -> tuple[list[tuple], list[tuple]]:
    """Where pieces go, from how many there are of each length class.

    Pieces of one short length are bundled: as few as fill whole units of
    ``width`` tokens but for ``MOST_WASTED``.  Bundles, and longer pieces by themselves, are the items
    that patterns hold.  Returns the bundles of each class (class, first and
    last rank, pieces in one, units of one, number of the first item among
    those of its units) and the places of items (units, first and last number,
    first sequence, items in each).
    """
    bundles, items = [], Counter()
    for length, n in sorted(histogram.items()):
        wasted = lambda n: -length * n % width / (length * n)
        each = next(n for n in range(1, width + 1) if length > BUNDLED or wasted(n) <= MOST_WASTED)
        for first, last, held in ((0, n - n % each, each), (n - n % each, n, n % each)):
            if last > first:
                units = -(-length * held // width)
                bundles.append((length, first, last, held, units, items[units]))
                items[units] += (last - first) // held
    sizes = np.array(sorted(items), dtype=np.int64)
    counts = pattern_counts(sizes, np.array([items[u] for u in sizes], dtype=float), sequence // width) if items else []
    places, given, sequences = [], Counter(), 0
    for pattern, n in counts:
        for units, each in pattern.items():
            places.append((units, given[units], given[units] + n * each, sequences, each))
            given[units] += n * each
        sequences += n
    return bundles, places


def pack_pieces(pieces: DataFrame, sequence: int = 2048, width: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in it) to pieces of 1 to ``sequence`` tokens.

    ``pieces`` has ``doc_id``, ``start`` and ``length``.  Lengths over
    ``BUNDLED`` are rounded up to units of ``width`` tokens, shorter ones are
    bundled to whole units, so the plan has as many lengths as a sequence has
    units, whatever the number of documents.
    Repeated rows are packed as often as they occur, and copies of a piece go to
    different sequences if more documents have a piece of its length than one
    sequence holds.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    sized = pieces.withColumn("_class", F.when(length <= BUNDLED, length).otherwise(F.ceil(length / width) * width).cast("int"))
    histogram = {r["_class"]: r["count"] for r in sized.groupBy("_class").count().collect()}
    bundles, places = bundle_plan(histogram, sequence, width)
    bundled = spark.createDataFrame(bundles, "_class int, _first_rank long, _last_rank long, _held long, _units int, _item long")
    slots = spark.createDataFrame(places, "_units int, _from long, _to long, _first long, _each long")
    order = F.xxhash64("doc_id", "start")
    # All first copies rank before all second ones, so that copies are far apart.
    copy = F.row_number().over(W.partitionBy("doc_id", "start", "length").orderBy(F.lit(1)))
    numbered = sized.withColumn("_copy", F.least(copy, F.lit(PARTED_COPIES)))
    part = F.col("_copy") * 256 + F.pmod(order, F.lit(256))
    ranked = running_total(numbered, ["_class"], part, [order, F.col("doc_id"), F.col("start")], F.lit(1), "_rank")
    # Both plans have a few rows for each length that a sequence can hold.
    rank, item = F.col("_rank"), F.col("_item")
    items = ranked.join(F.broadcast(bundled), "_class").filter((rank >= F.col("_first_rank")) & (rank < F.col("_last_rank")))
    items = items.withColumn("_item", item + F.floor((rank - F.col("_first_rank")) / F.col("_held")))
    placed = items.join(F.broadcast(slots), "_units").filter((item >= F.col("_from")) & (item < F.col("_to")))
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor((item - F.col("_from")) / F.col("_each")))
    before = W.partitionBy("sequence_id").orderBy(F.desc("_units"), "_item", "_rank").rowsBetween(W.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).select(
        *pieces.columns, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = 2048) -> DataFrame:
    """Where every token of every document goes, in one row for each piece of a document.

    Returns ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  Repeated
    rows and rows without an id are packed like any other.  An empty table
    gives an empty table.
    """
    return pack_pieces(store(document_pieces(docs, tokenizer, sequence), "token-pieces"), sequence)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))

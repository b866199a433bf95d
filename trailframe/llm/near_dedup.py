"""Group near-duplicate documents: an LSH forest proposes, full shingle sets decide.

Each document's set of word shingles has a MinHash signature.  The forest keeps
the signatures in several sorted orders, each beginning with other values of the
signature.  Documents next to each other in an order share the longest prefix
there; how long depends on how crowded the region is, so the search is deep
among thousands of variants of one text and shallow elsewhere.  Neighbours whose
signatures agree well enough form families, and so do all documents of a crowded
region.  Within a family full sets are compared.

A sorted order is cut into ranges of rows, so no region, however crowded, ends
up in one task, and the work grows with the number of documents.  The rows at
the ends of the ranges are compared once more, across the cuts.  Large families
are compared tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import LAST_ID, id_order, read_documents
from trailframe.llm.rolling import BASES, mixed, rolling_hashes, word_hashes
from trailframe.llm.tokens import blocks
from trailframe.llm.workers import map_batches, map_groups
from trailframe.operators.graph import connected_components
from trailframe.runtime import stage as store

SHINGLE = 5
TREES = 16
DEPTH = 8
VALUES = TREES * DEPTH
#: Values of an order that neighbours share at least.
LEAST_DEPTH = 3
NEIGHBOURS = 8
#: The chance that two sets just similar enough share no prefix that is long enough to join a crowded region.
MISSED = 0.002
#: Rows of the sorted orders that one range has at least, on average.
RANGE_ROWS = 8192
#: Standard deviations by which signatures of similar sets may agree less than the sets do.
DEVIATIONS = 4.75
TILE = 4096
#: Values of sets that are looked up at once.
COMPARED = 1 << 20
BLOCK_BYTES = 4 << 20

_SALTS = np.random.default_rng(11).integers(0, 2**32, VALUES, dtype=np.uint32)
_FACTORS = np.random.default_rng(12).integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, and where each text's begin, with the end last."""
    words, before = word_hashes(texts, fold_case=True)
    counts = np.diff(before)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(len(n)), n)
    at = before[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    hashes = rolling_hashes(words, at, at + np.minimum(counts, size)[doc], BASES[1])
    order = np.lexsort((hashes, doc))
    hashes = hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=len(n)))]).astype(np.int64)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16 bits of each of the ``VALUES`` minima of every set that isn't empty."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    begin = starts[:-1][np.diff(starts) > 0]
    out = np.zeros((len(begin), VALUES), np.uint16)
    if len(begin):
        for k in range(VALUES):
            least = np.minimum.reduceat((low ^ _SALTS[k]) * _FACTORS[k], begin)
            out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def document_sketches(docs: DataFrame) -> DataFrame:
    """``n_shingles``, ``set_hash`` (equal for equal sets) and ``signature`` (null for an empty set) of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, BLOCK_BYTES):
                hashes, starts = shingle_sets(part["text"])
                sizes = np.diff(starts)
                filled = np.flatnonzero(sizes)
                found = signatures(hashes, starts)
                sums = [np.add.reduceat(mixed(hashes ^ b), starts[filled]) if len(filled) else np.zeros(0, np.uint64) for b in BASES]
                marks, signs = [None] * len(sizes), [None] * len(sizes)
                for k, i in enumerate(filled):
                    marks[i], signs[i] = sums[0][k].tobytes() + sums[1][k].tobytes(), found[k].astype(">u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["_id"], pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(signs, pa.binary())],
                    ["doc_id", "_id", "n_shingles", "set_hash", "signature"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "_id", "text"), sketch, f"doc_id {kind}, _id long, n_shingles long, set_hash binary, signature binary")


def _star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect the same nodes: from each node to the least of its component."""
    nodes, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = inverse[: len(a)], inverse[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], least)
        np.minimum.at(new, label[y], least)
        new = new[new[new]]
        if (new == label).all():
            break
        label = new
    own = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[own], nodes[label[own]]


def least_agreement(percent: int) -> float:
    """The share of equal values under which signatures are too far apart for sets ``percent`` alike."""
    alike = percent / 100
    return alike - DEVIATIONS * (alike * (1 - alike) / VALUES) ** 0.5


def region_depth(percent: int) -> int:
    """The longest prefix that two sets ``percent`` alike share in one of the orders, but for a chance of ``MISSED``."""
    return max(LEAST_DEPTH, int(np.log(1 - MISSED ** (1 / TREES)) / np.log(percent / 100))) if percent < 100 else DEPTH


def forest_neighbours(sketches: DataFrame, percent: int = 85) -> DataFrame:
    """Edges ``a``, ``b`` between documents that may be ``percent`` alike.

    They are near each other in some order, and their signatures agree well
    enough.  Where more documents than are compared share a prefix of
    ``region_depth``, edges join them all, so that none is missed for being too
    far away.

    ``sketches`` has ``_id`` and ``signature``, one row for each distinct set.
    """
    turns = F.array(*[F.concat(F.substring("signature", 1 + 2 * DEPTH * t, 2 * VALUES), F.substring("signature", 1, 2 * DEPTH * t)) for t in range(TREES)])
    prefixes = sketches.select(
        "_id", F.posexplode(F.array(*[F.substring("signature", 1 + 2 * DEPTH * t, 2 * LEAST_DEPTH) for t in range(TREES)])).alias("tree", "prefix")
    )
    # Most documents share no prefix with any other and end here.
    shared = store(
        prefixes.groupBy("tree", "prefix").agg(F.min("_id").alias("a"), F.max("_id").alias("b")).filter("a < b").select("tree", "prefix"), "forest-regions"
    )
    crowded = store(prefixes.join(shared, ["tree", "prefix"]).select("_id").distinct(), "forest-members")
    rows = store(sketches.select("_id", "signature").join(crowded, "_id"), "forest-signatures")
    order = rows.select("_id", F.posexplode(turns).alias("tree", "turned"))
    agree, deep = least_agreement(percent), region_depth(percent)

    def ends(ids: np.ndarray, trees: np.ndarray, signs: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(ids, pa.int64()), pa.nulls(len(ids), pa.int64()), pa.array(trees, pa.int32()), pa.array([s.tobytes() for s in signs], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "tree", "turned"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Edges within a range; then, with ``b`` null, its first and last ``NEIGHBOURS`` rows."""
        seen, last = 0, None
        for batch in batches:
            ids = batch["_id"].to_numpy(zero_copy_only=False)
            trees = batch["tree"].to_numpy(zero_copy_only=False)
            signs = np.frombuffer(b"".join(batch["turned"].to_pylist()), np.uint16).reshape(-1, VALUES)
            if seen < NEIGHBOURS:
                yield ends(*(x[: NEIGHBOURS - seen] for x in (ids, trees, signs)))
            seen += len(ids)
            if last is not None:
                ids, trees, signs = (np.concatenate([x, y]) for x, y in zip(last, (ids, trees, signs)))
            found = []
            for gap in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                near = np.flatnonzero((trees[gap:] == trees[:-gap]) & (signs[gap:, :LEAST_DEPTH] == signs[:-gap, :LEAST_DEPTH]).all(axis=1))
                alike = near[(signs[near + gap] == signs[near]).mean(axis=1) >= agree]
                found.append((ids[alike], ids[alike + gap]))
            if len(ids) > NEIGHBOURS:
                crowded = (trees[NEIGHBOURS:] == trees[:-NEIGHBOURS]) & (signs[NEIGHBOURS:, :deep] == signs[:-NEIGHBOURS, :deep]).all(axis=1)
                joined = np.flatnonzero(np.convolve(crowded, np.ones(NEIGHBOURS, int)))
                found.append((ids[joined], ids[joined + 1]))
            last = ids[-NEIGHBOURS:], trees[-NEIGHBOURS:], signs[-NEIGHBOURS:]
            if found:
                a, b = _star(*(np.concatenate(x) for x in zip(*found)))
                none = pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), *none], ["a", "b", "tree", "turned"])
        if seen > NEIGHBOURS:
            yield ends(*(x[-min(NEIGHBOURS, seen - NEIGHBOURS) :] for x in last))

    most = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    keys, size, edges = ["tree", "turned", "_id"], rows.count() * TREES, []
    # Rows on both sides of a cut are next to each other again among the ends of all ranges, which are far fewer.
    while True:
        parts = min(most, -(-size // RANGE_ROWS))
        ranges = order.repartitionByRange(parts, *keys) if parts > 1 else order.coalesce(1)
        step = store(map_batches(ranges.sortWithinPartitions(*keys), pairs, "a long, b long, tree int, turned binary"), "forest-edges")
        edges.append(step.filter("b IS NOT NULL").select("a", "b"))
        if parts <= 1:
            return reduce(DataFrame.unionByName, edges)
        order = step.filter("b IS NULL").select(F.col("a").alias("_id"), "tree", "turned")
        size = order.count()


def similar_sets(ids: np.ndarray, hashes: np.ndarray, starts: np.ndarray, percent: int, left: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all sets with ``100 * intersection >= percent * union``; with ``left``, only across its two sides.

    Similar sets share ``percent`` of the larger one, so they also share one of
    the rarest values of each.  Only sets that do are compared, and only while
    no other links connect them.
    """
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(ids)), sizes)
    values, column, common = np.unique(hashes, return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(common, kind="stable")] = np.arange(len(values))
    column = rank[column]
    column = column[np.lexsort((column, owner))]
    rarest = sizes + percent * -sizes // 100 + 1
    rare = np.arange(len(column)) - np.repeat(starts[:-1], sizes) < np.repeat(rarest, sizes)
    order = np.argsort(column[rare], kind="stable")
    posts = owner[rare][order]
    begin = np.searchsorted(column[rare][order], np.arange(len(values) + 1))
    label, held = np.arange(len(ids)), np.zeros(len(values), bool)
    a, b = [ids[:0]], [ids[:0]]

    def shared(sets: np.ndarray) -> np.ndarray:
        ends = np.cumsum(sizes[sets])
        at = np.repeat(starts[sets] - ends + sizes[sets], sizes[sets]) + np.arange(ends[-1])
        return np.add.reduceat(held[column[at]].astype(np.int64), ends - sizes[sets])

    for i in range(len(ids)):
        own = column[starts[i] : starts[i + 1]]
        lists = own[: rarest[i]]
        lists = lists[begin[lists + 1] - begin[lists] > 1]
        if not len(lists):
            continue
        near = np.zeros(len(ids), bool)
        near[np.concatenate([posts[begin[c] : begin[c + 1]] for c in lists])] = True
        others = np.flatnonzero(near[:i])
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        others = others[fits if left is None else fits & (left[others] != left[i])]
        held[own] = True
        # A few members of each component first: one link joins it whole.
        few = 1
        while len(others := others[label[others] != label[i]]):
            others = others[np.argsort(label[others], kind="stable")]
            now = np.arange(len(others)) - np.searchsorted(label[others], label[others]) < few
            tried, others = others[now], others[~now]
            both = np.concatenate([shared(part) for part in np.array_split(tried, min(len(tried), 1 + int(sizes[tried].sum()) // COMPARED))])
            alike = tried[100 * both >= percent * (sizes[i] + sizes[tried] - both)]
            if len(alike):
                a.append(np.full(len(alike), ids[i]))
                b.append(ids[alike])
                label[np.isin(label, label[alike])] = label[i]
            few *= 4
        held[own] = False
    return _star(np.concatenate(a), np.concatenate(b))


def exact_links(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Edges between members of a family whose full sets are similar.

    ``families`` has ``_id`` and ``family``.  A family over ``TILE`` members is
    dealt into tiles, and each pair of tiles is a group of its own.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    members = store(families.join(sizes, "family"), "families")
    tile = F.pmod(F.xxhash64("_id"), F.col("tiles"))
    groups = members.count() // 1000 + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Small families share groups; they stay apart by their number.
    texts = docs.join(members, "_id").select("_id", "family", "tiles", tile.alias("tile"), "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, BLOCK_BYTES):
                hashes, starts = shingle_sets(part["text"])
                sets = [hashes[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
                names = ["_id", "family", "tiles", "tile"]
                yield pa.RecordBatch.from_arrays([part[n] for n in names] + [pa.array(sets, pa.binary())], [*names, "shingles"])

    sets = map_batches(texts, shingle, "_id long, family long, tiles long, tile long, shingles binary")
    other = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    pair = [F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]
    key = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("family"), F.lit(groups))).otherwise(F.xxhash64("family", *[p for p in pair]))
    dealt = other.select("_id", "family", "tile", *pair, "shingles", key.alias("task"))

    def link(table: pa.Table) -> pa.Table:
        family = table["family"].to_numpy()
        low, high, tiles = (table[c].to_numpy() for c in ("low", "high", "tile"))
        order = np.lexsort((high, low, family))
        edges = []
        keys = np.stack([family, low, high])[:, order]
        cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        ids, sets = table["_id"].to_numpy(), table["shingles"].to_pylist()
        for rows in np.split(order, cuts[1:]):
            own = [np.frombuffer(sets[r], np.uint64) for r in rows]
            starts = np.concatenate([[0], np.cumsum([len(s) for s in own])]).astype(np.int64)
            across = tiles[rows] if low[rows[0]] != high[rows[0]] else None
            edges.append(similar_sets(ids[rows], np.concatenate(own), starts, percent, across))
        a, b = (np.concatenate(x) for x in zip(*edges))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return map_groups(dealt, ["task"], link, "a long, b long")


def group_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near-duplicates of every document.

    ``docs`` has ``doc_id`` and ``text``.  A text's set has its distinct
    shingles of five words, A-Z in lower case; a text of fewer words has them
    all as one shingle.  Texts are linked if ``100 * intersection >= percent *
    union`` of their sets.  Returns for every row ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (the row has that id).  Texts without words, and null texts, are
    linked with nothing.  Rows of one id are one document; rows without an id
    are another, the last, whose ``component_id`` is null if it is alone.
    """
    rows = docs.select("doc_id", id_order().alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = store(document_sketches(rows), "sketches")
    filled = sketches.filter(F.col("set_hash").isNotNull())
    # Of equal sets, the one with the smallest id stands for all.
    classes = store(filled.groupBy("set_hash").agg(F.min("_id").alias("first"), F.max("_id").alias("last")), "set-classes")
    distinct = filled.join(classes.select("set_hash", F.col("first").alias("_id")), ["set_hash", "_id"]).dropDuplicates(["set_hash"])
    near = forest_neighbours(store(distinct.select("_id", "signature"), "distinct-sets"), percent)
    ends = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    families = connected_components(ends, near).select(F.col("id").alias("_id"), F.col("component").alias("family"))
    links = store(exact_links(rows.select("_id", "text"), families, percent), "links")
    # One id may have several texts, and so belong to several classes.
    labelled = store(sketches.join(classes.select("set_hash", "first"), "set_hash", "left").select(
        "doc_id", "_id", "n_shingles", F.coalesce("first", "_id").alias("first")
    ), "classes-of-documents")
    same_id = labelled.filter(F.col("_id") != F.col("first")).groupBy("_id").agg(F.min("first").alias("a"), F.max("first").alias("b"))
    several = same_id.filter("a < b").select("a", "b")
    edges = links.unionByName(several)
    ends = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    components = store(connected_components(ends, edges).select(F.col("id").alias("first"), "component"), "components")
    component = F.coalesce("component", "first")
    return labelled.join(components, "first", "left").select(
        "doc_id",
        "n_shingles",
        F.when(component != LAST_ID, component).alias("component_id"),
        (F.col("_id") == component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows with one id, one stays.  Rows without an id all stay, as nothing
    tells them apart.
    """
    kept = store(group_near_duplicates(docs, percent).filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct(), "kept-ids")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.xxhash64("text")).alias("_row")).select("_row.*")
    return found.unionByName(docs.filter(F.col("doc_id").isNull()))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingles, its group of near-duplicates, and whether it stays."""
    return group_near_duplicates(read_documents(spark, folder))

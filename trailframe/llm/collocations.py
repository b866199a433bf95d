"""Mine the phrases of each language whose words occur together far more often than apart.

Phrases are counted as in a HAT-trie.  Each task numbers its words and keeps a
shallow trie over these numbers.  A node's phrases lie in a hash container; a
container that fills up bursts into one for each next word.  When the task holds
too many phrases, its largest subtrees are written out whole as sorted runs.
Runs are merged where their prefixes are dealt to, so a phrase's counts meet in
one place and a task's memory is bounded.

A phrase is frequent only if the phrases inside it are.  So single words are
counted first, then pairs of frequent words, then longer phrases made of
frequent pairs.  Tasks know the frequent words and pairs by marks in a set of
bits of fixed size.  A mark can be wrong for a rare phrase, never for a frequent
one, and the counts decide in the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from trailframe.llm.common import read_documents
from trailframe.llm.tokens import blocks, string_buffers, strings_between
from trailframe.llm.workers import map_batches
from trailframe.runtime import stage

LONGEST = 5
LEAST_COUNT = 100
#: A phrase goes if a longer one around it has this percentage of its occurrences.
ABSORBED = 100
TOP = 2000
#: Phrases in a container that make it burst, and phrases in a task that make it write runs.
BURST = 20_000
HELD = 1_000_000
BLOCK_BYTES = 8 << 20
#: Bits of a set of marks: 4 MB, however many phrases are marked.
MARKS = 1 << 25
#: Factors by which a phrase's language and words enter its mark.
FACTORS = (3, 1_000_003, 998_244_353)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: White space between words, and the characters that end a piece of text.
GAP, CUT = np.zeros(256, bool), np.zeros(256, bool)
GAP[[0x20, 0x09]] = True
CUT[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True


class PhraseTrie:
    """Counts of phrases, given as rows of word numbers."""

    def __init__(self, burst: int = BURST, held: int = HELD):
        self.burst, self.held, self.size = burst, held, 0
        #: First word -> subtree.  A subtree is a container (rest of the phrase -> count) or a dict by next word.
        self.subtrees: dict[int, dict] = {}

    def add(self, phrases: np.ndarray) -> None:
        """Count each row once more.  Rows are grouped by their first words, so a subtree is looked up once a group."""
        phrases = phrases[np.lexsort(phrases.T[1::-1])]
        self._add(self.subtrees, phrases, 0)

    def _add(self, node: dict, phrases: np.ndarray, depth: int) -> None:
        words = phrases[:, depth]
        starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else []
        rests = np.ascontiguousarray(phrases[:, depth + 1 :]).astype(">u4")
        keys = rests.view(f"V{4 * rests.shape[1]}").ravel().tolist() if rests.shape[1] else None
        for start, end in zip(starts, [*starts[1:], len(words)]):
            word = int(words[start])
            held = node.setdefault(word, Counter())
            if not isinstance(held, Counter):
                self._add(held, phrases[start:end], depth + 1)
                continue
            before = len(held)
            held.update(keys[start:end])
            self.size += len(held) - before
            # Only the first two words are in order here, and a single word has nothing to burst into.
            if len(held) > self.burst and depth == 0 and rests.shape[1] > 1:
                node[word] = self._burst(held)

    @staticmethod
    def _burst(container: Counter) -> dict[int, Counter]:
        parts: dict[int, Counter] = {}
        for rest, count in container.items():
            parts.setdefault(int.from_bytes(rest[:4]), Counter())[rest[4:]] = count
        return parts

    @staticmethod
    def _run(subtree: dict) -> list[tuple[bytes, int]]:
        """The rests of all phrases of a subtree in order, with their counts."""
        if isinstance(subtree, Counter):
            return sorted(subtree.items())
        return [(word.to_bytes(4) + rest, n) for word in sorted(subtree) for rest, n in sorted(subtree[word].items())]

    @staticmethod
    def _count(subtree: dict) -> int:
        return len(subtree) if isinstance(subtree, Counter) else sum(map(len, subtree.values()))

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole subtrees, the largest first, until at most ``keep`` phrases are left.

        Returns their phrases in order and the counts.
        """
        words = sorted(self.subtrees, key=lambda word: -self._count(self.subtrees[word])) if keep else list(self.subtrees)
        taken, left = 0, self.size
        while left > keep:
            left -= self._count(self.subtrees[words[taken]])
            taken += 1
        words = sorted(words[:taken])
        runs = [self._run(self.subtrees.pop(word)) for word in words]
        first = np.repeat(np.array(words, np.uint32), [len(run) for run in runs])
        rests = np.frombuffer(b"".join(rest for run in runs for rest, _ in run), ">u4").reshape(self.size - left, -1)
        self.size = left
        return np.column_stack([first, rests.astype(np.uint32)]), np.array([n for run in runs for _, n in run], np.int64)


class LanguageWords:
    """One language's words in a task: their numbers, from 1, and where their marks lie."""

    def __init__(self, lang: str, marks: np.ndarray | None):
        self.lang, self.marks = lang, marks
        self.numbers: dict[str, int] = {}
        self.words = [""]
        self.hashes = np.zeros(1, np.int64)
        self.base = crc32(lang.encode()) * FACTORS[0]

    def number(self, words: list[str]) -> np.ndarray:
        """The words' numbers, 0 for words surely not frequent."""
        numbers = np.array([self.numbers.get(word, 0) for word in words], np.uint32)
        new = np.flatnonzero(numbers == 0)
        hashes = np.array([crc32(words[i].encode()) for i in new.tolist()], np.int64)
        if self.marks is not None:
            frequent = marked(self.marks, self.base + hashes * FACTORS[1])
            new, hashes = new[frequent], hashes[frequent]
        numbers[new] = np.arange(len(self.words), len(self.words) + len(new))
        self.numbers.update((words[i], int(numbers[i])) for i in new.tolist())
        self.words += [words[i] for i in new.tolist()]
        self.hashes = np.concatenate([self.hashes, hashes])
        return numbers

    def pairs_marked(self, pairs: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return marked(pairs, self.base + self.hashes[first] * FACTORS[1] + self.hashes[second] * FACTORS[2])


def marked(marks: np.ndarray, place: np.ndarray) -> np.ndarray:
    bit = place % MARKS
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def pieces_of_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For all texts: each word as a number, the words by number, and whether each word goes on from the one before."""
    data, offsets = string_buffers(texts)
    data = LOWER[data]
    apart = GAP[data] | CUT[data]
    fresh, last = np.ones(len(data), bool), np.ones(len(data), bool)
    fresh[1:], last[:-1] = apart[:-1], apart[1:]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(fresh & ~apart), np.flatnonzero(last & ~apart) + 1
    # Words and what lies between them in turn, so that no bytes are copied.
    bounds = np.column_stack([starts, ends]).ravel()
    if not len(bounds):
        return np.zeros(0, np.int64), [], np.zeros(0, bool)
    coded = strings_between(data, bounds).dictionary_encode()
    numbers, words = np.unique(coded.indices.to_numpy()[::2], return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum(CUT[data])])
    joined = np.zeros(len(starts), bool)
    text = np.searchsorted(offsets, starts, side="right")
    joined[1:] = (cuts[starts[1:]] == cuts[ends[:-1]]) & (text[1:] == text[:-1])
    return words, coded.dictionary.take(pa.array(numbers)).to_pylist(), joined


PHRASES = "lang string, phrase string, count long"


def _rows(lang: str, words: list[str], phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Runs as rows."""
    known = pa.array(words)
    phrase = pc.binary_join_element_wise(*(known.take(pa.array(column)) for column in phrases.T), " ")
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), phrase, pa.array(counts)], ["lang", "phrase", "count"])


def _phrase_runs(docs: DataFrame, shortest: int, longest: int, marks: list[np.ndarray]) -> DataFrame:
    """Counts of phrases by task, as sorted runs.

    ``marks`` has the marks of frequent words, then of frequent pairs; only phrases made of them are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, LanguageWords] = {}
        tries: dict[tuple[str, int], PhraseTrie] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                known = languages.setdefault(lang, LanguageWords(lang, marks[0] if marks else None))
                for block in blocks(batch.filter(pc.equal(batch["lang"], lang)), BLOCK_BYTES):
                    words, distinct, joined = pieces_of_words(block["text"])
                    if shortest == 1:
                        # A trie of single words is one container.
                        single = tries.setdefault((lang, 1), Counter())
                        for word, n in zip(distinct, np.bincount(words).tolist()):
                            single[word] += n
                        continue
                    numbers = known.number(distinct)[words]
                    goes_on = joined[1:] & (numbers[1:] > 0) & (numbers[:-1] > 0)
                    if len(marks) > 1:
                        goes_on &= known.pairs_marked(marks[1], numbers[:-1], numbers[1:])
                    at = np.flatnonzero(goes_on)
                    for length in range(2, longest + 1):
                        if length >= shortest and len(at):
                            trie = tries.setdefault((lang, length), PhraseTrie())
                            trie.add(np.column_stack([numbers[at + i] for i in range(length)]))
                        ends = at + length - 1
                        at = at[(ends < len(goes_on)) & goes_on[np.minimum(ends, len(goes_on) - 1)]]
            if sum(t.size if isinstance(t, PhraseTrie) else len(t) for t in tries.values()) > HELD:
                yield from write(languages, tries, HELD // 2)
        yield from write(languages, tries, 0)

    def write(languages: dict, tries: dict, keep: int) -> Iterator[pa.RecordBatch]:
        for (lang, _), trie in tries.items():
            if isinstance(trie, PhraseTrie):
                if trie.size > keep // len(tries):
                    yield _rows(lang, languages[lang].words, *trie.spill(keep // len(tries)))
            elif trie:
                words = sorted(trie)
                yield _rows(lang, words, np.arange(len(words))[:, None], np.array([trie[w] for w in words]))
                trie.clear()

    text = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(text, count, PHRASES)


def _merged(runs: DataFrame) -> DataFrame:
    """Runs brought together by prefix, of three words at most, and the counts of each phrase added up."""
    prefix = F.substring_index("phrase", " ", 3)
    # Grouped by the prefix as well, phrases need no other shuffle.
    return runs.repartition("lang", prefix).groupBy("lang", prefix.alias("prefix"), "phrase").agg(F.sum("count").alias("count")).drop("prefix")


def _marks(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase of one or two words, its place given by hashes: a summary of fixed size."""
    words = F.split("phrase", " ")
    place = F.crc32(F.col("lang").cast("binary")) * FACTORS[0]
    for i, factor in enumerate(FACTORS[1:]):
        place = place + F.coalesce(F.crc32(F.get(words, i).cast("binary")), F.lit(0)) * factor
    # Spark's bitmaps begin with 1.
    bit = F.pmod(place, F.lit(MARKS)) + 1
    held = phrases.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    marks = np.zeros((MARKS // 32768, 4096), np.uint8)
    for row in held.collect():  # At most MARKS / 32,768 rows of 4,096 bytes.
        marks[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words found at least ``least`` times, and each language's number of words.

    Returns ``lang, phrase, count`` and ``lang, n``.  ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``).
    """
    frequent = F.col("count") >= least
    words = stage(_merged(_phrase_runs(docs, 1, 1, [])), "word-counts")
    found = [words.filter(frequent)]
    marks = [_marks(found[0])]
    found.append(stage(_merged(_phrase_runs(docs, 2, 2, marks)).filter(frequent), "pair-counts"))
    marks.append(_marks(found[1]))
    found.append(stage(_merged(_phrase_runs(docs, 3, longest, marks)).filter(frequent), "phrase-counts"))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return found[0].unionByName(found[1]).unionByName(found[2]), totals


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, absorbed: int = ABSORBED, top: int = TOP
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more often they occur than their parts suggest.

    A phrase found ``a`` times, cut into parts found ``l`` and ``r`` times among ``n`` words, scores
    ``floor(1000 * a * n / (l * r))``; the cut with the lowest score counts, the first of equal ones.
    Phrases that a longer one absorbs are left out.  Equal scores are ranked by ``a``, then by phrase.
    """
    frequent, totals = frequent_phrases(docs, least, longest)
    phrases = stage(frequent.withColumn("words", F.split("phrase", " ")), "frequent-phrases")
    candidates = phrases.filter(F.size("words") > 1).withColumnRenamed("count", "a")
    size = F.size("words")
    parts = phrases.select("lang", "phrase", "count")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _joined(F.col("words"), F.col("k") + 1, size - F.col("k")).alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    a, n, l, r = (F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r"))
    scored = cuts.join(totals, "lang").withColumns({"above": a * n * 1000, "below": l * r})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(lowest)

    # Every phrase of two words or more inside a longer one, with the greatest count of those around it.
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _joined(F.col("words"), i, n)),
    ))
    around = candidates.filter(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("a"))
    )
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    # A language's best phrases are among the best of its parts, so no task ranks a whole language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(W.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read_documents(spark, folder).select("lang", "text"))

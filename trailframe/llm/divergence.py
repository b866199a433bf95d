"""Quality rules: does a document's make-up look like its language?

Two histograms describe a document: classes of characters, and the common words
of its language.  The same histograms, summed over all documents of a language,
are that language's reference.  A document too far from its reference, by the
Jensen-Shannon distance, is rejected.  Documents too short to tell are not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import BLANKS, let, read_documents
from trailframe.runtime import stage as store

#: Common words of each language whose words are compared.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
    "en": "the of and to in is that for was as with on be by it are".split(),
    "es": "de la que el en y a los se del las un por con no una".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par".split(),
}
N_COMMON = 16
#: Documents that make a reference of a language without listed words.
LEAST_DOCUMENTS = 20
#: Characters of each class; all others, mostly lower-case letters, are the last class.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,;:?'\"()\-]", "mark": r"!", "symbol": r"[#*$%&|<>@^~_=+/\\{}\[\]]", "blank": r"\s"}
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur more than once."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda e, other: F.coalesce(F.get(s, other).getField("h") == e.getField("h"), F.lit(False))
            twice = F.filter(s, lambda e, k: same(e, k - 1) | same(e, k + 1))
            return F.sort_array(F.transform(twice, lambda e: e.getField("i")))

        def words_under(at: Column) -> Column:
            own = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
            return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

        return let(let(ordered, starts), words_under)

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])
        )
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))

    return let(words, lambda w: F.when(F.size(w) < window, F.lit(0).cast("long")).otherwise(count(w)))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _common_counts(words: Column, language: Column) -> Column:
    """How often each common word of the language occurs, and all other words."""
    every = sorted({w for listed in COMMON_WORDS.values() for w in listed})
    listed = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*[F.lit(w) for w in v]))])
    own = F.coalesce(F.element_at(listed, language), F.array(*[F.lit(w) for w in COMMON_WORDS["en"]]))
    found = F.filter(F.transform(words, F.lower), lambda w: w.isin(every))
    counts = let(found, lambda f: F.transform(own, lambda c: F.size(F.filter(f, lambda w: w == c)).cast("long")))
    return let(counts, lambda c: F.concat(c, F.array(F.size(words) - F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b))))


def text_profile(docs: DataFrame) -> DataFrame:
    """Word, symbol and repeat counts and both histograms of every text (null: no words)."""
    base = docs.select(
        "*",
        F.col("lang").alias("language"),
        F.coalesce("text", F.lit("")).alias("_text"),
    ).withColumn("_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))
    text, words = F.col("_text"), F.col("_words")
    classes = [F.regexp_count(text, F.lit(c)).cast("long") for c in CLASSES.values()]
    return base.select(
        *docs.columns,
        "language",
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        let(F.array(*classes), lambda c: F.concat(c, F.array(F.length(text) - F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b)))).alias("classes"),
        _common_counts(words, F.col("language")).alias("common"),
    )


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null if either is empty."""
    plus = lambda a, b: a + b
    total = lambda x: F.aggregate(x, F.lit(0.0), plus)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    shares = lambda x: let(total(x), lambda n: F.transform(x, lambda v: v / n))
    each = F.zip_with(shares(counts), shares(reference), lambda p, q: part(p, q) + part(q, p))
    return F.when((total(counts) > 0) & (total(reference) > 0), F.sqrt(F.greatest(F.lit(0.0), total(each) / 2)))


def _sums(column: str, bins: int) -> Column:
    return F.array(*[F.sum(F.get(column, i)) for i in range(bins)])


def language_references(profiles: DataFrame) -> DataFrame:
    """``n_docs`` and both histograms, ``all_classes`` and ``all_common``, summed over the documents of each language."""
    sums = [_sums("classes", len(CLASSES) + 1).alias("all_classes"), _sums("common", N_COMMON + 1).alias("all_common")]
    return profiles.filter(~F.col("base_failed")).groupBy("language").agg(F.count("*").alias("n_docs"), *sums)


def _too_far(apart: Column, most: float, bins: int, drawn: Column) -> Column:
    """Beyond ``most``, and beyond what ``drawn`` words or characters show by chance."""
    chance = (bins - 1) / (8 * math.log(2)) / F.greatest(drawn, F.lit(1))
    return F.coalesce(apart * apart > most**2 + chance, F.lit(False))


def judge_by_divergence(docs: DataFrame, min_words: int = 50, most_classes: float = 0.22, most_common: float = 0.2) -> DataFrame:
    """Counts for every document, and whether its make-up is kept.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  ``base_failed`` marks texts
    under ten words, or with more than a fifth of their words in repeated
    windows.  The others are kept unless they have ``min_words`` words and lie
    further from their language's reference than ``most_classes`` (character
    classes) or ``most_common`` (common words), after what chance adds to the
    distance of a short text.  Common words count only in the languages of
    ``COMMON_WORDS``.  Documents in another language that has fewer than
    ``LEAST_DOCUMENTS``, or without one, are compared with the sum of all.  A
    null text has no words.  Repeated rows are judged alike.
    """
    profiles = text_profile(docs.select("doc_id", "text", "lang")).drop("text", "lang")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    profiles = store(profiles.withColumn("base_failed", failed), "text-profiles")
    # A stored table: Spark sees how small it is and sends it to every task.
    references = store(language_references(profiles), "language-references")
    every = references.agg(_sums("all_classes", len(CLASSES) + 1)).first()[0]
    listed = F.col("language").isin(list(COMMON_WORDS))
    own = references.filter(listed | (F.col("n_docs") >= LEAST_DOCUMENTS)).drop("n_docs")
    judged = (
        profiles.join(own, "language", "left")
        .withColumn("class_distance", distance(F.col("classes"), F.coalesce("all_classes", F.array(*[F.lit(n).cast("long") for n in every]))))
        .withColumn("word_distance", F.when(listed, distance(F.col("common"), F.col("all_common"))))
        .drop("all_classes", "all_common")
    )
    far = _too_far(F.col("class_distance"), most_classes, len(CLASSES) + 1, F.col("word_chars")) | _too_far(
        F.col("word_distance"), most_common, N_COMMON + 1, F.col("n_words")
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~((F.col("n_words") >= min_words) & far))


def documents_by_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and verdict, with its distances from its language."""
    return judge_by_divergence(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )

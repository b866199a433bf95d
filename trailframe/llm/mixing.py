"""Mix sources to target weights with a low-discrepancy schedule.

Every source gets a share of the mix.  The points of the van der Corput
sequence, mapped through the cumulative shares, say which source each slot of
the mix draws from, so that any stretch of the mix holds the sources close to
their shares.  A source's documents, in a fixed shuffled order, form one line of
words that is cut into blocks of equal length; its n-th slot takes its n-th
block.  A source that has to give more than it holds starts over.  The mixed
documents are stored in the order of the slots in which they begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from trailframe.llm.common import read_documents, running_total, word_count
from trailframe.runtime import stage as store

PARTS = 1024


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words that each source gives to the mix.

    Sources, by name and null last, weigh ``weights`` in turn and share
    ``total`` times all words.  None gives more than ``most`` times its own
    words; what is over goes to the others by weight.  Returns ``source``,
    ``source_no``, ``source_size`` and ``target``.  The table has a row for each
    source, so its windows are small.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn(
        "source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())).cast("long")
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    everything, earlier = W.partitionBy(), W.orderBy("_full_at", "source_no").rowsBetween(W.unboundedPreceding, -1)
    # With a common price per weight that rises from 0, sources reach their limit in the order of _full_at.
    levels = (
        ranked.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
    )
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "source_no", "_level"))).over(everything)
    return levels.withColumn("_common", level.getField("_level")).select(
        "source",
        "source_no",
        "source_size",
        F.least(F.col("_limit"), F.coalesce(F.col("_common") * F.col("_weight"), F.col("_limit"))).alias("target"),
    )


def _reversed_bits(number: Column, bits: Column) -> Column:
    """The number's ``bits`` lowest binary digits in reverse: its place in the van der Corput sequence."""
    digits = F.when(bits == 0, F.lit("0")).otherwise(F.reverse(F.lpad(F.bin(number), bits, F.lit("0"))))
    return F.conv(digits, 2, 10).cast("long")


def slot_schedule(targets: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mix's slots: ``slot`` (its place), ``source_no``, ``block`` (which block it takes) and ``block_words``.

    There are 2**b slots, enough for blocks of ``block_words`` at most.  Point i
    of the van der Corput sequence lies in slot reverse(i), so a source's slots
    are the reversed numbers of its share of 0 .. 2**b.
    """
    everything = W.partitionBy()
    earlier = W.orderBy("source_no").rowsBetween(W.unboundedPreceding, -1)
    words = F.sum("target").over(everything)
    shares = (
        targets.filter(F.col("target") > 0)
        .withColumn("_bits", F.greatest(F.lit(0), F.ceil(F.log2(words / block_words))).cast("int"))
        .withColumn("_before", F.coalesce(F.sum("target").over(earlier), F.lit(0.0)) / words)
        .withColumn("_slots", F.pow(F.lit(2.0), F.col("_bits")))
        .withColumn("_from", F.floor(F.col("_before") * F.col("_slots")).cast("long"))
        .withColumn("_to", F.floor((F.col("_before") + F.col("target") / words) * F.col("_slots")).cast("long"))
        .withColumn("_to", F.greatest(F.col("_to"), F.col("_from") + 1))
    )
    # In two steps, so that no array grows with the largest source.
    step = 4096
    runs = shares.select(
        "source_no", "_bits", "_to",
        F.ceil(F.col("target") / (F.col("_to") - F.col("_from"))).cast("long").alias("block_words"),
        F.explode(F.sequence("_from", F.col("_to") - 1, F.lit(step).cast("long"))).alias("_run"),
    ).repartition("source_no", "_run")
    slots = runs.select(
        "source_no", "block_words", "_bits",
        F.explode(F.sequence("_run", F.least(F.col("_run") + step, F.col("_to")) - 1)).alias("_point"),
    ).select("source_no", "block_words", "_bits", _reversed_bits(F.col("_point"), F.col("_bits")).alias("slot"))
    part = F.floor(F.col("slot") * PARTS / F.pow(F.lit(2.0), F.col("_bits")))
    return running_total(slots, ["source_no"], part, [F.col("slot")], F.lit(1), "block").drop("_bits")


def place_documents(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each document's ``first_word``: where it begins in its source's line of words."""
    numbered = sized.join(
        F.broadcast(targets) if targets.count() <= 10_000 else targets, sized["source"].eqNullSafe(targets["source"])
    ).drop(targets["source"])
    shuffled = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    return running_total(
        numbered, ["source_no"], F.pmod(shuffled, F.lit(PARTS)), [shuffled, F.col("doc_id"), F.col("size")], F.col("size"), "first_word"
    )


def mixed_pieces(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """What the mix takes: ``slot``, ``source_no``, ``first_word`` (the document), ``round``, ``start`` and ``length`` in words.

    ``placed`` has ``source_no``, ``source_size``, ``target``, ``first_word``
    and ``size``.  A piece is the part of a document in one block.
    """
    lengths = slots.select("source_no", "block_words").distinct()
    give = F.round("target").cast("long")
    rounds = (
        placed.filter((F.col("size") > 0) & (F.col("target") > 0))
        .select("source_no", "source_size", "first_word", "size", give.alias("_give"))
        .join(lengths, "source_no")
        .withColumn("_round", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_give") - 1) / F.col("source_size")).cast("long"))))
        .withColumn("_at", F.col("_round") * F.col("source_size") + F.col("first_word"))
        .withColumn("_end", F.least(F.col("_at") + F.col("size"), "_give"))
        .filter(F.col("_at") < F.col("_end"))
    )
    blocks = rounds.withColumn(
        "block",
        F.explode(
            F.sequence(F.floor(F.col("_at") / F.col("block_words")).cast("long"), F.floor((F.col("_end") - 1) / F.col("block_words")).cast("long"))
        ),
    )
    start = F.greatest(F.col("_at"), F.col("block") * F.col("block_words"))
    end = F.least(F.col("_end"), (F.col("block") + 1) * F.col("block_words"))
    return blocks.join(slots.select("source_no", "block", "slot"), ["source_no", "block"]).select(
        "slot", "source_no", "first_word", F.col("_round").alias("round"), (start - F.col("_at")).alias("start"), (end - start).alias("length")
    )


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0, block_words: int = 1024) -> DataFrame:
    """How many words of each document the mix takes, and where.

    ``sized`` has ``doc_id``, ``source``, ``size`` (words) and any other
    columns but those that are added: ``source_size``, ``target``, ``taken``
    and ``slots`` (where each copy of the document begins in the mix; a copy of
    which less than half is taken doesn't count).  Each source gives its target, rounded to a word; no document
    is taken more than ``most`` times (rounded up to whole rounds of its
    source).  Rows without words give none.  A null source is a source of its
    own, the last.  Repeated rows count as often as they occur.  The order is
    fixed by ``doc_id``, so that reruns agree.  An empty table gives an empty
    table.
    """
    sized = store(sized, "mix-sizes")
    targets = store(source_targets(sized, weights, total, most), "mix-targets")
    placed = store(place_documents(sized, targets), "mix-places")
    slots = store(slot_schedule(targets, block_words), "mix-slots")
    # A document begins once in each round, so its list has no more entries than ``most``, rounded up.
    begins = F.sort_array(F.collect_list(F.when(F.col("start") == 0, F.struct("round", "slot"))))
    taken = mixed_pieces(placed, slots).groupBy("source_no", "first_word").agg(F.sum("length").alias("taken"), begins.alias("_begins"))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    # A document without words begins where the next one does; it takes no part in the join.
    spot = F.when(F.col("size") > 0, F.col("first_word"))
    return (
        placed.withColumn("first_word", spot)
        .join(taken, ["source_no", "first_word"], "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
        .withColumn("slots", F.coalesce(F.slice("_begins", F.lit(1), copies).getField("slot"), F.array().cast("array<long>")))
        .drop("source_no", "first_word", "_begins")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """Every document as often as the mix takes it, in the order of the mix; the last round of each source to the nearest document.

    ``docs`` has ``doc_id``, ``source``, ``text`` and any other columns;
    ``settings`` are those of ``mix_sources``.  Documents without words, or of
    which the mix takes none, are left out.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # Plain numbers: by a struct, the join would shuffle the grouped rows again.
    names = ["_key", "_check"]
    key = [F.xxhash64(row).alias("_key"), F.xxhash64(F.lit("mix"), row).alias("_check")]
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *key)
    places = mix_sources(sized, **settings).select(*names, F.explode("slots").alias("_slot"))
    # Equal rows are one row here, with the places of all of them.
    single = docs.select(*key, row.alias("_row")).groupBy(*names).agg(F.first("_row").alias("_row"))
    mix = single.join(places, names)
    return mix.repartitionByRange("_slot", "_key").sortWithinPartitions("_slot", "_key").select("_row.*")


def words_taken_by_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's size and target, the words that the mix takes of it, and the slots in which its copies begin."""
    docs = read_documents(spark, folder)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "slots")

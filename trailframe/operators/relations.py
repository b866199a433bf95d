"""Route relations and their member ways.

A trail relation is a normalised line row with a negative id, joined to its
member list.  Everything that relations contribute to a way is a fold over
that way's relations, so it is computed as one aggregation grouped by member
id, pre-aggregated on the map side before the shuffle.  Relations apply in
ascending id: the highest id wins wherever one relation's value must be chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailframe.functions.trail_rules import IDENTITY_NETWORKS
from trailframe.schema import COLOURS, IDENTITY, KCT, STATUS, TRACK_COLUMNS

RELATION_ATTRIBUTES = IDENTITY + STATUS + KCT


def relation_trails(trails: DataFrame, rels: DataFrame, *, keep_offsets: bool = False) -> DataFrame:
    """Normalised relation rows (negative ids) paired with their member lists.

    A relation row without a member list is dropped; a relation with k line
    rows yields k rows.  ``rel_id`` is the positive relation id.
    """
    relation_rows = trails.filter(F.col("osm_id") < 0).select(
        (-F.col("osm_id")).alias("rel_id"), *RELATION_ATTRIBUTES
    )
    offsets = ["way_off", "rel_off"] if keep_offsets else []
    members = rels.select(F.col("id").alias("rel_id"), "parts", *offsets)
    return relation_rows.join(members, "rel_id", "inner")


# Member lists longer than this are cut into slices that are exploded by different tasks.
MEMBER_SLICE = 4096


def member_slices(rel_trails: DataFrame, *attributes: str, slice_size: int = MEMBER_SLICE) -> DataFrame:
    """Each relation's member list cut into slices of at most ``slice_size`` elements.

    One relation may hold a large share of all member ways; exploding its list
    in one task would leave that task with that share of the work.  The slices
    are spread over the shuffle partitions before they are exploded, so a
    long list is worked on by many tasks.
    """
    n = F.size("parts")
    slices = F.sequence(F.lit(0), F.greatest(F.ceil(n / F.lit(slice_size)).cast("int") - 1, F.lit(0)))
    cut = rel_trails.select("rel_id", *attributes, "parts", F.explode(slices).alias("k")).select(
        "rel_id",
        *attributes,
        "k",
        (F.col("k") * F.lit(slice_size)).alias("offset"),
        F.slice("parts", F.col("k") * F.lit(slice_size) + 1, slice_size).alias("piece"),
    )
    # Hashing on (relation, slice) sends the slices of one long list to
    # different partitions, and leaves the partition count to adaptive execution.
    return cut.repartition("rel_id", "k").drop("k")


def relation_members(rel_trails: DataFrame, *attributes: str) -> DataFrame:
    """One row per element of each relation's member list, repeats kept, with its 0-based position."""
    exploded = member_slices(rel_trails, *attributes).select(
        "rel_id", *attributes, "offset", F.posexplode("piece").alias("i", "member_id")
    )
    return exploded.select("rel_id", *attributes, (F.col("offset") + F.col("i")).alias("pos"), "member_id")


def colour_flags(members: DataFrame) -> DataFrame:
    """Two flags per colour for each member occurrence: colour set, and colour is 'bicycle'."""
    return members.select(
        "rel_id",
        "pos",
        "member_id",
        *[F.col(f"kct_{c}").isNotNull().alias(f"set_{c}") for c in COLOURS],
        *[(F.col(f"kct_{c}") == F.lit("bicycle")).alias(f"bike_{c}") for c in COLOURS],
    )


def relation_overlay(rel_trails: DataFrame) -> DataFrame:
    """Per member id, everything its relations impose on it (one row per distinct member id).

    * ``identity``: route, name, ref and network of the highest-id relation
      whose network is e-road, iwn or rwn, taken together with their NULLs;
      NULL when no relation of the way qualifies.
    * ``any_incomplete`` / ``any_abandoned``: some relation has complete = 'no'
      or abandoned = 'yes'.
    * ``last_<colour>``: the grade of the highest-id relation that sets it.
    """
    members = relation_members(rel_trails, *RELATION_ATTRIBUTES)
    eligible = F.col("network").isin(*IDENTITY_NETWORKS)
    aggs = [
        F.max(F.when(eligible, F.struct("rel_id", *IDENTITY))).alias("identity"),
        F.bool_or(F.coalesce(F.col("complete") == F.lit("no"), F.lit(False))).alias("any_incomplete"),
        F.bool_or(F.coalesce(F.col("abandoned") == F.lit("yes"), F.lit(False))).alias("any_abandoned"),
    ]
    for k in KCT:
        aggs.append(F.max(F.when(F.col(k).isNotNull(), F.struct("rel_id", k))).getField(k).alias(f"last_{k}"))
    return members.groupBy(F.col("member_id").alias("osm_id")).agg(*aggs)


def winning_identity(overlay: DataFrame) -> DataFrame:
    """Member ids with an eligible relation, and that relation's identity."""
    return overlay.filter(F.col("identity").isNotNull()).select(
        "osm_id", *[F.col("identity").getField(c).alias(c) for c in ("rel_id",) + IDENTITY]
    )


def sticky_status(overlay: DataFrame) -> DataFrame:
    return overlay.select("osm_id", "any_incomplete", "any_abandoned")


def last_colours(overlay: DataFrame) -> DataFrame:
    return overlay.select("osm_id", *[F.col(f"last_{k}").alias(k) for k in KCT])


# A set of ids, however large, is broadcast as this many numbers of 64 bits at most.
MARK_WORDS = 1 << 18


def _mark(osm_id: Column) -> tuple[Column, Column]:
    """The number and the bit in it that stand for an id."""
    hashed = F.xxhash64(osm_id)
    return F.pmod(hashed, F.lit(MARK_WORDS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")


def id_marks(keyed: DataFrame) -> DataFrame:
    """One bit for each ``osm_id``, its place given by a hash: a summary of bounded size.

    Different ids can share a bit, so the marks tell which ids are surely not
    in ``keyed``.  About one in a hundred other ids passes for 170,000 ids in
    it, and one in two for 12 million.
    """
    word, bit = _mark(F.col("osm_id"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return keyed.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_marks"))


def only_marked(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``osm_id`` has no mark, dropped before any shuffle.

    A filter ahead of a join on ``osm_id``: every row that the join needs stays.
    """
    word, bit = _mark(F.col("osm_id"))
    kept = rows.withColumn("_word", word).join(F.broadcast(marks), "_word").filter(F.getbit("_marks", bit) == 1)
    return kept.select(*rows.columns)


def rows_with_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is an ``osm_id`` of ``ids``; most others are dropped before rows are shuffled."""
    keyed = rows.withColumn("osm_id", F.col(key))
    return only_marked(keyed, id_marks(ids)).join(ids, "osm_id", "left_semi").select(*rows.columns)


def member_lines(lines: DataFrame, overlay: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Line rows whose id is a member of some trail relation, raw values, once per line row.

    The overlay has one row per member id, so the inner join is a semi-join
    that also carries the overlay to the rows.  With ``marks`` of the overlay's
    ids (see ``id_marks``) the line scan is filtered first, so few line rows
    besides the members are shuffled with their geometry.
    """
    rows = lines.select(*TRACK_COLUMNS)
    if marks is not None:
        rows = only_marked(rows, marks)
    return rows.join(overlay, "osm_id", "inner")


def missing_members(member_rows: DataFrame, direct: DataFrame) -> DataFrame:
    """Member line rows whose way has no direct trail row (through any of its split rows)."""
    return member_rows.join(direct.select("osm_id"), "osm_id", "left_anti")


def apply_overlay(rows: DataFrame) -> DataFrame:
    """Apply relation identity, status and colours to rows carrying overlay columns.

    Rows without an overlay (NULL overlay columns) keep their own values.
    """
    identity = F.col("identity")
    has_identity = identity.isNotNull()
    replaced = {c: F.when(has_identity, identity.getField(c)).otherwise(F.col(c)) for c in IDENTITY}
    replaced["complete"] = F.when(F.col("any_incomplete"), F.lit("no")).otherwise(F.col("complete"))
    replaced["abandoned"] = F.when(F.col("any_abandoned"), F.lit("yes")).otherwise(F.col("abandoned"))
    for k in KCT:
        replaced[k] = F.coalesce(F.col(f"last_{k}"), F.col(k))
    return rows.select(*[replaced.get(c, F.col(c)).alias(c) for c in TRACK_COLUMNS])


def _name_counts(members: DataFrame) -> DataFrame:
    """Occurrences per (member, relation, name), with the colour flags of each relation.

    Pre-aggregating here keeps the per-way lists bounded by the number of
    distinct relations of a way, however often a way repeats in member lists.
    """
    return members.groupBy("member_id", "rel_id", "name").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        *[F.bool_or(F.col(k) == F.lit("bicycle")).alias(f"bike_{k}") for k in KCT],
        *[F.bool_or(F.col(k).isNotNull()).alias(f"set_{k}") for k in KCT],
    )


def _joined_names(entries) -> F.Column:
    """' - '-joined names, ascending relation id, one entry per occurrence; '' when none."""
    ordered = F.array_sort(entries)
    repeated = F.flatten(F.transform(ordered, lambda e: F.array_repeat(e.getField("name"), e.getField("n"))))
    return F.coalesce(F.array_join(repeated, " - "), F.lit(""))


def simple_rollup(rel_trails: DataFrame) -> DataFrame:
    """Per member id: joined relation names and each colour rolled up to bicycle, yes or NULL."""
    members = relation_members(rel_trails, "name", *KCT)
    counts = _name_counts(members)
    named = F.when(F.col("name").isNotNull(), F.struct("rel_id", "name", "n"))
    rolled = [
        F.when(F.bool_or(f"bike_{k}"), F.lit("bicycle")).when(F.bool_or(f"set_{k}"), F.lit("yes")).alias(k)
        for k in KCT
    ]
    return counts.groupBy(F.col("member_id").alias("osm_id")).agg(
        _joined_names(F.collect_list(named)).alias("name"), *rolled
    )


def route_names(rollup: DataFrame) -> DataFrame:
    return rollup.select("osm_id", "name")


def colour_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select("osm_id", *KCT)

"""Trail selection and colour normalisation on the line table.

All operators here are narrow: filters and projections without a shuffle, so
they run fused in one code-generated stage directly over the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailframe.functions import trail_rules as R
from trailframe.schema import COLOURS, IDENTITY, KCT, STATUS, TRACK_COLUMNS, TRAIL_INPUT_COLUMNS


def network_routes(lines: DataFrame) -> DataFrame:
    """Line rows that are recreational network routes, every row kept."""
    return lines.filter(R.is_network_route()).select("osm_id", "route", "network", "name")


def trail_candidates(lines: DataFrame) -> DataFrame:
    """Rows with any of the twelve marking tags set, or network routes; all columns raw."""
    return lines.filter(R.has_marking() | R.is_network_route())


def normalize_colours(lines: DataFrame) -> DataFrame:
    """Replace the raw marking tags with the five canonical colour grades.

    Keeps every input column except the marking tags; ``kct_<c>`` holds the
    canonical grade of colour ``c``.
    """
    grades = {f"kct_{c}": R.canonical_grade(c) for c in COLOURS}
    marking = set(TRAIL_INPUT_COLUMNS) - {"osm_id"} - set(IDENTITY) - set(STATUS)
    keep = [c for c in lines.columns if c not in marking]
    return lines.select(*keep, *[g.alias(n) for n, g in grades.items()])


def keep_trails(normalized: DataFrame) -> DataFrame:
    """Keep rows with at least one canonical colour, or network routes.

    Written as a CASE rather than an OR: merged with the candidate filter, an
    OR would be factored into ``route_test OR (marking AND colour)``, and that
    hides the pushable marking test from the Parquet scan.
    """
    has_colour = F.coalesce(*[F.col(k) for k in KCT]).isNotNull()
    return normalized.filter(F.when(R.is_network_route(), F.lit(True)).otherwise(has_colour))


def normalized_trails(lines: DataFrame) -> DataFrame:
    """Candidate rows with canonical colours, kept when a colour results or it is a network route.

    Columns: the thirteen track columns (id, geometry, identity, status, colours).
    """
    return keep_trails(normalize_colours(trail_candidates(lines))).select(*TRACK_COLUMNS)


def direct_tracks(trails: DataFrame) -> DataFrame:
    """Trails tagged on ways themselves (positive ids)."""
    return trails.filter(F.col("osm_id") > 0)


def collapse_grades(tracks: DataFrame) -> DataFrame:
    """Rewrite 'major' and 'local' to 'yes' in all five colour columns."""
    return tracks.withColumns({k: R.collapse_grade(F.col(k)) for k in KCT})


def colour_grades_only(lines: DataFrame) -> DataFrame:
    """Every line row's id with its five canonical colour grades (no filtering)."""
    return normalize_colours(lines.select(*TRAIL_INPUT_COLUMNS)).select("osm_id", *KCT)


def osmc_symbol_kinds(lines: DataFrame) -> DataFrame:
    """Each distinct osmc_symbol value with its grade under each colour."""
    symbols = lines.select(F.col("osmc_symbol").alias("symbol")).filter(F.col("symbol").isNotNull()).distinct()
    return symbols.select("symbol", *[R.symbol_kind(c, F.col("symbol")).alias(f"kind_{c}") for c in COLOURS])


def marked_trail_kinds(lines: DataFrame) -> DataFrame:
    """Each distinct (marked_trail, route) pair with the grade it gives each colour."""
    pairs = lines.select("marked_trail", "route").filter(F.col("marked_trail").isNotNull()).distinct()
    return pairs.select(
        "marked_trail", "route", *[R.marked_trail_kind(c).alias(f"kind_{c}") for c in COLOURS]
    )


def colour_tag_kinds(lines: DataFrame) -> DataFrame:
    """Each distinct (colour, route) pair with the grade it gives each colour."""
    pairs = lines.select("colour", "route").filter(F.col("colour").isNotNull()).distinct()
    return pairs.select("colour", "route", *[R.colour_kind(c).alias(f"kind_{c}") for c in COLOURS])

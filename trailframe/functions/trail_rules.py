"""Column builders for the trail-marking rules.

Trails are tagged in several regional conventions.  These functions turn the
raw tags of a line row into the canonical grade of each of the five colours.
They only build Column expressions, so they run inside whole-stage code
generation and the lookup maps fold into literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailframe.schema import COLOURS

# Recreational route types and network levels that make a line a network route.
ROUTE_TYPES = ("foot", "hiking", "horse", "ski", "bicycle")
NETWORKS = ("e-road", "iwn", "rwn", "icn", "ncn", "rcn", "lcn")

# Network levels whose relations give their member ways route, name, ref and network.
IDENTITY_NETWORKS = ("e-road", "iwn", "rwn")

# Hex code of each trail colour, as written in the colour tag.
COLOUR_HEX = {
    "yellow": "FFFF00",
    "red": "FF0000",
    "green": "00FF00",
    "blue": "0000FF",
    "black": "000000",
}

# Waymarking symbols (osmc:symbol): symbol suffix after 'c:white:c_' and its grade.
WHITE_BACKGROUND_SYMBOLS = (
    ("bar", "yes"),
    ("circle", "yes"),
    ("corner", "yes"),
    ("backslash", "learning"),
    ("L", "ruin"),
    ("triangle", "peak"),
    ("bowl", "spring"),
    ("turned_T", "interesting_object"),
    ("dot", "horse"),
)

# Grades that the full track table collapses to 'yes'.
COLLAPSED_GRADES = ("major", "local")


def symbol_table(colour: str) -> list[tuple[str, str]]:
    """All (symbol, grade) pairs of one colour, in a fixed order (11 per colour)."""
    pairs = [(f"{colour}:white:{colour}_{suffix}", grade) for suffix, grade in WHITE_BACKGROUND_SYMBOLS]
    if colour == "yellow":
        # Yellow on a yellow or orange background would be invisible: white bars instead.
        pairs += [("white:orange:white_bar", "bicycle"), ("white:yellow:white_bar", "ski")]
    else:
        pairs += [(f"{colour}:orange:{colour}_bar", "bicycle"), (f"{colour}:yellow:{colour}_bar", "ski")]
    return pairs


def colour_tag_values(colour: str) -> tuple[str, str, str]:
    """Values of the colour tag that mean this colour: its name and its hex code in both cases."""
    code = COLOUR_HEX[colour]
    return (colour, "#" + code.upper(), "#" + code.lower())


def is_network_route(route: Column | None = None, network: Column | None = None) -> Column:
    """True when route and network name a recreational network route (exact match)."""
    route = F.col("route") if route is None else route
    network = F.col("network") if network is None else network
    return route.isin(*ROUTE_TYPES) & network.isin(*NETWORKS)


def marked_trail_kind(colour: str, marked_trail: Column | None = None, route: Column | None = None) -> Column:
    """Grade from the Slovak ``marked_trail`` tag; red has no bicycle grade.

    A NULL route meets neither route test, so the result is NULL.
    """
    marked_trail = F.col("marked_trail") if marked_trail is None else marked_trail
    route = F.col("route") if route is None else route
    is_colour = marked_trail == F.lit(colour)
    kind = F.when(is_colour & (route != F.lit("bicycle")), F.lit("yes"))
    if colour != "red":
        kind = kind.when(is_colour & (route == F.lit("bicycle")), F.lit("bicycle"))
    return kind


def symbol_kind(colour: str, symbol: Column | None = None) -> Column:
    """Grade of an ``osmc:symbol`` value for one colour; NULL when not listed."""
    symbol = F.col("osmc_symbol") if symbol is None else symbol
    lookup = F.create_map(*[F.lit(v) for pair in symbol_table(colour) for v in pair])
    return F.try_element_at(lookup, symbol)


def colour_kind(colour: str, colour_tag: Column | None = None, route: Column | None = None) -> Column:
    """Grade from the ``colour`` tag: 'yes', or 'bicycle' on a bicycle route."""
    colour_tag = F.col("colour") if colour_tag is None else colour_tag
    route = F.col("route") if route is None else route
    matches = colour_tag.isin(*colour_tag_values(colour))
    return F.when(matches & (route != F.lit("bicycle")), F.lit("yes")).when(
        matches & (route == F.lit("bicycle")), F.lit("bicycle")
    )


def canonical_grade(colour: str) -> Column:
    """The canonical ``kct_<colour>`` of a raw line row: the first rule that applies decides.

    1. the Czech ``kct_<colour>`` tag, verbatim;
    2. the Slovak ``marked_trail_<colour>`` tag, verbatim;
    3-4. ``marked_trail = <colour>`` graded by route (no bicycle grade for red);
    5. any ``osmc_symbol`` decides, even an unlisted one (which gives NULL);
    6-7. the ``colour`` tag graded by route.
    """
    kct = F.col(f"kct_{colour}")
    slovak = F.col(f"marked_trail_{colour}")
    marked_trail = F.col("marked_trail")
    route = F.col("route")
    is_colour = marked_trail == F.lit(colour)
    grade = (
        F.when(kct.isNotNull(), kct)
        .when(slovak.isNotNull(), slovak)
        .when(is_colour & (route != F.lit("bicycle")), F.lit("yes"))
    )
    if colour != "red":
        grade = grade.when(is_colour & (route == F.lit("bicycle")), F.lit("bicycle"))
    matches = F.col("colour").isin(*colour_tag_values(colour))
    return (
        grade.when(F.col("osmc_symbol").isNotNull(), symbol_kind(colour))
        .when(matches & (route != F.lit("bicycle")), F.lit("yes"))
        .when(matches & (route == F.lit("bicycle")), F.lit("bicycle"))
    )


def has_marking() -> Column:
    """True when any of the twelve pre-selection marking tags is set.

    ``marked_trail_black`` is deliberately not among them: a row with only that
    tag is not a trail candidate.
    """
    cols = [f"kct_{c}" for c in COLOURS] + ["marked_trail"]
    cols += [f"marked_trail_{c}" for c in COLOURS if c != "black"]
    cols += ["osmc_symbol", "colour"]
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNotNull()
    return cond


def collapse_grade(grade: Column) -> Column:
    """'major' and 'local' become 'yes'; every other value, NULL included, is kept."""
    return F.when(grade.isin(*COLLAPSED_GRADES), F.lit("yes")).otherwise(grade)

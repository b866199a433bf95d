"""Elevation samples to a regular grid, and contour segments traced across it.

Raw samples are projected into the map's system and averaged per grid cell
(one pre-aggregated shuffle on the cell).  Contours are traced by marching
squares: the grid is dealt to blocks of squares, each with a border of one cell
from the next blocks, so hardly any cell is shuffled more than once.  Within its
block's task every square finds its four corners and emits its segments through
array expressions and a generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailframe.functions.projection import POLAND_1992, TransverseMercator, with_projection

# Marker of a void (no data) sample in the raw elevation tiles.
VOID = -32768.0


def is_usable(z: Column) -> Column:
    """True for a real height: not NULL, not NaN and not the void marker."""
    return z.isNotNull() & ~F.isnan(z) & (z != F.lit(VOID))


def unusable_samples(samples: DataFrame) -> DataFrame:
    """Samples left out of every cell, with the reason."""
    z = F.col("z")
    reason = F.when(z.isNull() | F.isnan(z), F.lit("missing")).when(z == F.lit(VOID), F.lit("void"))
    return samples.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def dem_sample_checks(samples: DataFrame) -> DataFrame:
    """Per tile: sample, void and missing counts, doubled grid points and source conflicts.

    Two pre-aggregated group-bys: per (tile, col, row) point, then per tile.
    """
    z = F.col("z")
    usable = is_usable(z)
    points = samples.groupBy("tile", "col", "row").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(z == F.lit(VOID), F.lit(1))).alias("voids"),
        F.count(F.when(z.isNull() | F.isnan(z), F.lit(1))).alias("missing"),
        F.min(F.when(usable, z)).alias("zmin"),
        F.max(F.when(usable, z)).alias("zmax"),
    )
    doubled = F.col("rows") > 1
    return points.groupBy("tile").agg(
        F.sum("rows").cast("long").alias("samples"),
        F.sum("voids").cast("long").alias("voids"),
        F.sum("missing").cast("long").alias("missing"),
        F.count(F.when(doubled, F.lit(1))).alias("doubled"),
        F.count(F.when(doubled & (F.col("zmin") != F.col("zmax")), F.lit(1))).alias("conflicting"),
    )


def regrid_dem(samples: DataFrame, cell: float = 100.0, crs: TransverseMercator = POLAND_1992) -> DataFrame:
    """Mean height of the usable samples per grid cell, placed at the cell centre."""
    usable = with_projection(samples.filter(is_usable(F.col("z"))).select("lon", "lat", "z"), crs=crs)
    cells = usable.select(
        F.floor(F.col("x") / F.lit(cell)).cast("int").alias("col"),
        F.floor(F.col("y") / F.lit(cell)).cast("int").alias("row"),
        "z",
    )
    grid = cells.groupBy("col", "row").agg(F.avg("z").alias("z"), F.count(F.lit(1)).cast("int").alias("samples"))
    return grid.select(
        "col",
        "row",
        ((F.col("col") + F.lit(0.5)) * F.lit(cell)).alias("x"),
        ((F.col("row") + F.lit(0.5)) * F.lit(cell)).alias("y"),
        "z",
        "samples",
    )


# Corners of a square, named by their offset from its lower-left cell.
CORNERS = ("c00", "c10", "c01", "c11")
_OFFSETS = {"c00": (0, 0), "c10": (1, 0), "c01": (0, 1), "c11": (1, 1)}
#: Squares along each side of a block.
BLOCK = 64


def in_blocks(grid: DataFrame, block: int = BLOCK) -> DataFrame:
    """Cells dealt to the blocks whose squares they are corners of: ``block_col``, ``block_row`` and the cell.

    A cell inside a block goes there once; one on the border also to the blocks before it.
    """
    cells = grid.select("col", "row", "x", "y", "z")
    for axis in ("col", "row"):
        own, before = F.floor(F.col(axis) / block), F.floor((F.col(axis) - 1) / block)
        cells = cells.withColumn(f"block_{axis}", F.explode(F.array_distinct(F.array(before, own))))
    return cells.repartition("block_col", "block_row")


def squares(grid: DataFrame, block: int = BLOCK) -> DataFrame:
    """Squares of four present cells: lower-left (col, row), corner heights and positions."""
    corners = F.array(*[
        F.struct((F.col("col") - dc).alias("sq_col"), (F.col("row") - dr).alias("sq_row"), F.lit(i).alias("corner"))
        for i, (dc, dr) in enumerate(_OFFSETS.values())
    ])
    exploded = in_blocks(grid, block).select("block_col", "block_row", "x", "y", "z", F.explode(corners).alias("c"))
    # A border cell is a corner of squares in other blocks too; those are put together there.
    inside = (F.floor(F.col("c.sq_col") / block) == F.col("block_col")) & (F.floor(F.col("c.sq_row") / block) == F.col("block_row"))
    aggs = []
    for i, name in enumerate(CORNERS):
        here = F.col("c.corner") == i
        aggs += [
            F.max(F.when(here, F.col("z"))).alias(f"z_{name}"),
            F.max(F.when(here, F.col("x"))).alias(f"x_{name}"),
            F.max(F.when(here, F.col("y"))).alias(f"y_{name}"),
            F.count(F.when(here, F.lit(1))).alias(f"n_{name}"),
        ]
    # Rows lie with their block already, so this grouping needs no shuffle of its own.
    keys = ["block_col", "block_row", F.col("c.sq_col").alias("col"), F.col("c.sq_row").alias("row")]
    gathered = exploded.filter(inside).groupBy(*keys).agg(*aggs).drop("block_col", "block_row")
    complete = F.lit(True)
    for name in CORNERS:
        complete = complete & (F.col(f"n_{name}") == 1) & F.col(f"z_{name}").isNotNull()
    return gathered.filter(complete).drop(*[f"n_{n}" for n in CORNERS])


def _cut(a: str, b: str, level: Column, side: int) -> Column:
    """Point on edge a-b where linear interpolation reaches the level; NULL unless exactly one end is high."""
    za, zb = F.col(f"z_{a}"), F.col(f"z_{b}")
    crosses = (za >= level) != (zb >= level)
    t = (level - za) / (zb - za)
    x = F.col(f"x_{a}") + t * (F.col(f"x_{b}") - F.col(f"x_{a}"))
    y = F.col(f"y_{a}") + t * (F.col(f"y_{b}") - F.col(f"y_{a}"))
    return F.when(crosses, F.struct(x.alias("x"), y.alias("y"), F.lit(side).alias("side")))


def _segment(p: Column, q: Column) -> Column:
    return F.struct(
        p.getField("x").alias("x1"), p.getField("y").alias("y1"), q.getField("x").alias("x2"), q.getField("y").alias("y2"),
        p.getField("side").alias("side1"), q.getField("side").alias("side2"),
    )


#: A square's sides, as numbered in ``side1`` and ``side2``.
BOTTOM, RIGHT, TOP, LEFT = range(4)


def square_segments(grid: DataFrame, interval: float = 10.0) -> DataFrame:
    """Contour segments every ``interval`` across a grid of (col, row, x, y, z) cells, zero-length ones included.

    Besides the output columns each segment keeps ``k`` (its level is
    ``k * interval``), ``segment`` (0 or 1 within its square and level) and the
    sides of the square that it joins.

    For each level L with least corner z < L <= greatest corner z, a corner is
    high when z >= L; each side joining a high and a low corner is cut by
    linear interpolation.  A saddle (high corners diagonal) is resolved by the
    mean of the four heights: at or above L the segments pass beside the low
    corners, below it beside the high ones.
    """
    sq = squares(grid)
    zs = [F.col(f"z_{n}") for n in CORNERS]
    zmin, zmax = F.least(*zs), F.greatest(*zs)
    # Candidate multiples, one wider on each side than the division suggests,
    # then the exact test zmin < L <= zmax decides.
    first = F.floor(zmin / F.lit(interval)).cast("long")
    last = F.floor(zmax / F.lit(interval)).cast("long") + F.lit(1)
    candidates = sq.withColumn("k", F.explode(F.sequence(first, last)))
    staged = candidates.withColumn("height", (F.col("k") * F.lit(interval)).cast("double")).filter(
        (zmin < F.col("height")) & (F.col("height") <= zmax)
    )
    L = F.col("height")
    bottom, right = _cut("c00", "c10", L, BOTTOM), _cut("c10", "c11", L, RIGHT)
    top, left = _cut("c01", "c11", L, TOP), _cut("c00", "c01", L, LEFT)
    sides = [bottom, right, top, left]
    crossings = sum(F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in sides)
    first_cut = F.coalesce(*sides)
    second_cut = (
        F.when(bottom.isNotNull(), F.coalesce(right, top, left))
        .when(right.isNotNull(), F.coalesce(top, left))
        .otherwise(left)
    )
    high = {n: F.col(f"z_{n}") >= L for n in CORNERS}
    mean_high = (F.col("z_c00") + F.col("z_c10") + F.col("z_c01") + F.col("z_c11")) / F.lit(4.0) >= L
    # Pairing around c10 and c01, or around c00 and c11.
    around_c10_c01 = F.array(_segment(bottom, right), _segment(top, left))
    around_c00_c11 = F.array(_segment(bottom, left), _segment(right, top))
    c00_c11_high = high["c00"] & high["c11"]
    saddle = F.when(mean_high == c00_c11_high, around_c10_c01).otherwise(around_c00_c11)
    segments = F.when(crossings == 2, F.array(_segment(first_cut, second_cut))).when(crossings == 4, saddle)
    return staged.select("col", "row", "k", "height", F.posexplode(segments).alias("segment", "s")).select(
        "col", "row", "k", "segment", "height", "s.*"
    )


def traced_segments(grid: DataFrame, interval: float = 10.0) -> DataFrame:
    """The segments of ``square_segments`` that have a length."""
    return square_segments(grid, interval).filter((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def trace_contours(grid: DataFrame, interval: float = 10.0) -> DataFrame:
    """Contour segments: square (col, row), height and end points; see ``traced_segments``."""
    return traced_segments(grid, interval).select("col", "row", "height", "x1", "y1", "x2", "y2")


#: Bits for a segment id's parts: the square's column and row from the grid's corner, and the level.
_PLACE_BITS, _LEVEL_BITS = 22, 18
#: Corners are multiples of so many cells, so that a grid keeps its ids when it grows a little.
_CORNER_STEP = 1 << 20


def grid_corner(grid: DataFrame) -> tuple[int, int]:
    """A column and row at or before every cell of the grid, to number its squares from."""
    least = grid.agg(F.min("col").alias("col"), F.min("row").alias("row")).first()
    # The first squares may lie one cell before the first cells.
    return tuple(((v or 0) - 1) // _CORNER_STEP * _CORNER_STEP for v in (least["col"], least["row"]))


def segment_id(col: Column, row: Column, k: Column, segment: Column, corner: tuple[int, int]) -> Column:
    """A deterministic id of a segment.

    A grid may be three million cells wide and high, and levels lie up to 2^17
    from 0; beyond that the query fails, as ids would repeat.
    """
    parts = [(col - corner[0], _PLACE_BITS), (row - corner[1], _PLACE_BITS), (k + (1 << (_LEVEL_BITS - 1)), _LEVEL_BITS), (segment, 1)]
    packed, fits = F.lit(0).cast("long"), F.lit(True)
    for part, bits in parts:
        packed = F.shiftleft(packed, bits).bitwiseOR(part.cast("long"))
        fits = fits & (part >= 0) & (part < (1 << bits))
    return F.when(fits, packed).otherwise(F.raise_error(F.lit("contour segment outside the range of ids")).cast("long"))


def contour_table(segments: DataFrame, corner: tuple[int, int]) -> DataFrame:
    """Traced segments as a contour line table (gid, height, the_geom) that the contour layers read.

    ``gid`` is derived from the square, level and segment, so a rerun or a
    retried task gives every segment the same id.  ``corner`` is that of the
    grid (see ``grid_corner``).
    """
    geom = F.array(
        F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")),
        F.struct(F.col("x2").alias("x"), F.col("y2").alias("y")),
    )
    gid = segment_id(F.col("col"), F.col("row"), F.col("k"), F.col("segment"), corner)
    return segments.select(gid.alias("gid"), "height", geom.alias("the_geom"))

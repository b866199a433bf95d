"""Bounding boxes, a grid-clustered extent table, and window lookups.

A spatial index is replaced by data layout: the extent table is range
partitioned and sorted by a Z-order key of each row's grid cell, so every
Parquet file and row group covers a compact area and its min/max statistics
on ``xmin``/``ymin``/``xmax``/``ymax`` let a window lookup skip almost all of
the table.  The lookup itself is four plain comparisons, which Spark pushes
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailframe.functions.geometry import Window, extent, extent_meets, geometry_meets, has_points
from trailframe.sources.store import store_table

# Grid cell of the stored layout, in projected metres.
GRID_CELL = 10000.0
# Bits per axis of the Z-order key; cells are offset so that negative
# coordinates order correctly.
Z_BITS = 20
Z_OFFSET = 1 << (Z_BITS - 1)


def line_extents(lines: DataFrame, geometry: str = "way", keep: tuple[str, ...] = ()) -> DataFrame:
    """Id and bounding box of every row with a non-empty geometry (repeated ids kept)."""
    e = extent(geometry)
    return lines.filter(has_points(geometry)).select(
        "osm_id", *[c.alias(n) for n, c in e.items()], *keep
    )


def _spread(v: Column) -> Column:
    """Bits of a non-negative int placed on the even bit positions of a long."""
    out = F.lit(0).cast("long")
    for bit in range(Z_BITS):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(v, bit).bitwiseAND(F.lit(1)).cast("long"), 2 * bit))
    return out


def z_order_key(x: Column, y: Column, cell: float = GRID_CELL) -> Column:
    """Z-order (Morton) key of the grid cell holding (x, y)."""
    cx = (F.floor(x / F.lit(cell)) + F.lit(Z_OFFSET)).cast("long")
    cy = (F.floor(y / F.lit(cell)) + F.lit(Z_OFFSET)).cast("long")
    return _spread(cx).bitwiseOR(F.shiftleft(_spread(cy), 1))


def cluster_by_extent(extents: DataFrame, cell: float = GRID_CELL, partitions: int | None = None) -> DataFrame:
    """Lay rows out by the Z-order of their grid cell (range partitioned, sorted within).

    The box's corner is part of the range, so that a cell with very many rows is spread over partitions.
    """
    keyed = extents.withColumn("cell_key", z_order_key(F.col("xmin"), F.col("ymin"), cell))
    order = ("cell_key", "xmin", "ymin")
    spread = keyed.repartitionByRange(partitions, *order) if partitions else keyed.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order)


def store_by_extent(table: DataFrame, root: str, geometry: str, cell: float = GRID_CELL) -> DataFrame:
    """Store the rows that have points, with their extents, so that ``filter_bbox`` reads only what lies near a window."""
    boxed = table.filter(has_points(geometry)).withColumns(extent(geometry))
    return store_table(cluster_by_extent(boxed, cell), root)


def on_tiles(features: DataFrame, side: float, geometry: str) -> DataFrame:
    """Every feature once for each square tile that its bounding box meets, edges included.

    Adds ``tile_x`` and ``tile_y``; tile (0, 0) has its lower left corner at
    the origin.  Features without points are on no tile.
    """
    box = extent(geometry)
    tiles = features.filter(has_points(geometry))
    for axis in ("x", "y"):
        low, high, tile = box[f"{axis}min"], box[f"{axis}max"], F.col(f"tile_{axis}")
        # A box that begins on an edge touches the tile before it as well.
        touched = F.sequence(F.ceil(low / side).cast("int") - 1, F.floor(high / side).cast("int"))
        # The division is rounded; the products are exact.
        tiles = tiles.withColumn(f"tile_{axis}", F.explode(touched)).filter((tile * side <= high) & ((tile + 1) * side >= low))
    return tiles


def store_by_tile(tiles: DataFrame, root: str, identity: list[str]) -> DataFrame:
    """Store features on tiles so that a filter on ``tile_x`` and ``tile_y`` reads few row groups.

    ``identity`` tells features of one tile apart: a crowded tile is spread over partitions by it.
    """
    near = z_order_key(F.col("tile_x"), F.col("tile_y"), 1.0)
    order = [near, *[F.col(c) for c in identity]]
    return store_table(tiles.repartitionByRange(*order).sortWithinPartitions(*order), root)


def filter_bbox(extents: DataFrame, window: Window) -> DataFrame:
    """Rows of an extent table whose box meets the window; pushed to the Parquet scan."""
    return extents.filter(extent_meets(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), window))


def lines_in_window(lines: DataFrame, window: Window, geometry: str = "way") -> DataFrame:
    """Rows whose non-empty geometry's bounding box meets the window."""
    return lines.filter(geometry_meets(geometry, window))

"""Contour segments joined into whole, ordered lines.

Two segments continue one another where they share a cut: the same side of a
grid square at the same level.  Segments are first joined within blocks of the
grid, each block in a task of its own.  Only the ends of these pieces go into the
search for pieces of the same line, and each line is then put together from its
pieces.  So the work per row is small, and no task holds more than a block or
one finished line, which is a row of the result anyway.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailframe.operators.elevation import LEFT, RIGHT, TOP, grid_corner, segment_id, square_segments
from trailframe.operators.graph import connected_components
from trailframe.runtime import stage
from trailframe.schema import GEOMETRY

#: Squares along each side of a block.
BLOCK = 128
PIECE = "height double, a long, b long, xs array<double>, ys array<double>"


def cut_id(side: Column, corner: tuple[int, int]) -> Column:
    """The same id for a cut from both squares that share the side; a side belongs to the square right of or above it."""
    upright = side.isin(LEFT, RIGHT)
    col = F.col("col") + F.when(side == RIGHT, 1).otherwise(0)
    row = F.col("row") + F.when(side == TOP, 1).otherwise(0)
    return segment_id(col, row, F.col("k"), upright.cast("int"), corner)


def join_pieces(pieces: DataFrame, *group: str) -> DataFrame:
    """Join the pieces of each group at equal ends ``a`` and ``b``; equal neighbouring points are kept once.

    At most two pieces meet at an end.  The result doesn't depend on the order of rows.
    """

    # Nested, so that Spark sends it to executors that don't have this package.
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        rows = rows.sort_values(["a", "b"], kind="stable")
        ends = list(zip(rows["a"].tolist(), rows["b"].tolist()))
        xs, ys, heights = rows["xs"].tolist(), rows["ys"].tolist(), rows["height"].tolist()
        meeting: dict[int, list[int]] = {}
        for i, (a, b) in enumerate(ends):
            meeting.setdefault(a, []).append(i)
            meeting.setdefault(b, []).append(i)
        # Open lines are followed from an end; what is left after them is closed.
        starts = [cut for cut, here in meeting.items() if len(here) == 1] + list(meeting)
        used = [False] * len(ends)
        joined = []
        for start in starts:
            at, parts, height = start, [], None
            while (i := next((i for i in meeting[at] if not used[i]), None)) is not None:
                used[i] = True
                a, b = ends[i]
                way = 1 if a == at else -1
                parts.append((xs[i][::way], ys[i][::way]))
                at, height = (b if a == at else a), heights[i]
            if parts:
                x, y = (np.concatenate([part[axis] for part in parts]) for axis in (0, 1))
                new = np.concatenate([[True], (np.diff(x) != 0) | (np.diff(y) != 0)])
                joined.append((height, start, at, x[new], y[new]))
        return pd.DataFrame(joined, columns=["height", "a", "b", "xs", "ys"])

    return pieces.groupBy(*group).applyInPandas(join, PIECE)


def contour_lines(grid: DataFrame, interval: float = 10.0) -> DataFrame:
    """Whole contour lines (``gid``, ``height``, ``the_geom``) every ``interval`` across a grid.

    A closed line ends with its first point; an open one ends where a
    neighbouring square is missing.  Lines of a single point are dropped.
    """
    corner = grid_corner(grid)
    segments = square_segments(grid, interval).select(
        F.floor(F.col("col") / BLOCK).alias("block_col"),
        F.floor(F.col("row") / BLOCK).alias("block_row"),
        "height",
        cut_id(F.col("side1"), corner).alias("a"),
        cut_id(F.col("side2"), corner).alias("b"),
        F.array("x1", "x2").alias("xs"),
        F.array("y1", "y2").alias("ys"),
    )
    pieces = stage(join_pieces(segments, "block_col", "block_row"), "contour-pieces")
    cuts = pieces.select(F.col("a").alias("id")).distinct()
    lines = stage(connected_components(cuts, pieces.select("a", "b")), "contour-lines")
    whole = join_pieces(pieces.join(lines.withColumnRenamed("id", "a"), "a"), "component")
    return whole.filter(F.size("xs") > 1).select(
        # A cut lies on one line only, so the lesser end names the line.
        F.least("a", "b").alias("gid"), "height", F.arrays_zip("xs", "ys").cast(GEOMETRY).alias("the_geom")
    )

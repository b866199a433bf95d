"""Fill small gaps of an elevation grid from their surroundings.

A gap is a group of missing cells joined by their sides.  Each cell of a small gap
lies in its row between two known cells not far apart, so the rows give all cells
that can be part of one.  A group of such cells with a neighbour that is neither
known nor among them is the rim of something larger, and stays missing.

In a filled gap every height is the mean of its four neighbours'.  These conditions
are linear, and a gap has few cells, so each is solved exactly on its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from trailframe.operators.graph import connected_components
from trailframe.runtime import stage

LARGEST_GAP = 100


def cells_between(grid: DataFrame, most: int) -> DataFrame:
    """Missing cells (``col``, ``row``) in runs of at most ``most`` between two known cells of a row."""
    after = F.lead("col").over(W.partitionBy("row").orderBy("col"))
    runs = grid.select("row", "col", after.alias("after")).filter((F.col("after") - F.col("col")).between(2, most + 1))
    return runs.select(F.explode(F.sequence(F.col("col") + 1, F.col("after") - 1)).alias("col"), "row")


def fill_gaps(grid: DataFrame, cell: float = 100.0, largest: int = LARGEST_GAP) -> DataFrame:
    """The grid of ``regrid_dem`` with gaps of at most ``largest`` cells filled.

    Filled cells have ``samples`` 0; known cells keep all their values.
    """
    missing = stage(cells_between(grid, largest), "missing-cells")
    steps = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(r).alias("r")) for c, r in ((1, 0), (-1, 0), (0, 1), (0, -1))])
    sides = missing.select("col", "row", F.explode(steps).alias("step")).select(
        "col", "row", (F.col("col") + F.col("step.c")).alias("next_col"), (F.col("row") + F.col("step.r")).alias("next_row")
    )
    beyond = grid.select("col", "row", "z").unionByName(missing.withColumn("z", F.lit(None).cast("double")))
    beyond = beyond.select(F.col("col").alias("next_col"), F.col("row").alias("next_row"), "z", F.lit(True).alias("found"))
    sides = stage(sides.join(beyond, ["next_col", "next_row"], "left"), "sides-of-missing-cells")
    here, there = F.struct("col", "row"), F.struct(F.col("next_col").alias("col"), F.col("next_row").alias("row"))
    joined = sides.filter("found AND z IS NULL").select(here.alias("a"), there.alias("b"))
    gaps = stage(connected_components(missing.select(here.alias("id")), joined), "gaps")
    cells = sides.join(gaps.select("id.col", "id.row", "component"), ["col", "row"])
    small = cells.groupBy("component").agg(F.count(F.lit(1)).alias("sides"), F.count("found").alias("inside"))
    small = small.filter((F.col("sides") == F.col("inside")) & (F.col("sides") <= 4 * largest)).select("component")

    # Nested, so that Spark sends it to executors that don't have this package.
    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        """The heights of one gap; ``cells`` has a row for each side of each cell, with the known height beyond it."""
        import numpy as np
        import pandas as pd

        places = cells[["col", "row"]].drop_duplicates().sort_values(["row", "col"])
        number = {place: i for i, place in enumerate(places.itertuples(index=False, name=None))}
        means, known = 4.0 * np.eye(len(number)), np.zeros(len(number))
        for col, row, next_col, next_row, z in cells[["col", "row", "next_col", "next_row", "z"]].itertuples(index=False, name=None):
            if (beyond := number.get((next_col, next_row))) is None:
                known[number[col, row]] += z
            else:
                means[number[col, row], beyond] -= 1.0
        heights = np.clip(np.linalg.solve(means, known), cells["z"].min(), cells["z"].max())
        return pd.DataFrame({"col": places["col"].to_numpy(), "row": places["row"].to_numpy(), "z": heights})

    filled = cells.join(small, "component").groupBy("component").applyInPandas(solve, "col int, row int, z double")
    x, y = (((F.col(axis) + F.lit(0.5)) * F.lit(cell)).alias(name) for axis, name in (("col", "x"), ("row", "y")))
    return grid.unionByName(filled.select("col", "row", x, y, "z", F.lit(0).alias("samples")))

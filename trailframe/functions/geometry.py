"""Column builders for geometries stored as ``array<struct<x:double,y:double>>``.

All of them are higher-order array expressions evaluated on the JVM: no
geometry library and no Python UDF is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Window:
    """An axis-aligned map window in projected metres; edges belong to the window."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_points(geom: Column | str) -> Column:
    """True when the geometry is not NULL and holds at least one point."""
    g = _col(geom)
    return g.isNotNull() & (F.size(g) > 0)


def xs(geom: Column | str) -> Column:
    """The x of every point, as an array."""
    return _col(geom).getField("x")


def ys(geom: Column | str) -> Column:
    """The y of every point, as an array."""
    return _col(geom).getField("y")


def extent(geom: Column | str) -> dict[str, Column]:
    """Least and greatest x and y of a geometry, as four columns."""
    return {
        "xmin": F.array_min(xs(geom)),
        "ymin": F.array_min(ys(geom)),
        "xmax": F.array_max(xs(geom)),
        "ymax": F.array_max(ys(geom)),
    }


def extent_meets(xmin: Column, ymin: Column, xmax: Column, ymax: Column, window: Window) -> Column:
    """True when a bounding box meets the window; touching edges count."""
    return (
        (xmin <= F.lit(window.xmax))
        & (xmax >= F.lit(window.xmin))
        & (ymin <= F.lit(window.ymax))
        & (ymax >= F.lit(window.ymin))
    )


def geometry_meets(geom: Column | str, window: Window) -> Column:
    """True when a non-empty geometry's bounding box meets the window."""
    e = extent(geom)
    return has_points(geom) & extent_meets(e["xmin"], e["ymin"], e["xmax"], e["ymax"], window)


def planar_length(geom: Column | str) -> Column:
    """Sum of distances between consecutive points; 0 for NULL or one-point geometries."""
    g = _col(geom)
    n = F.size(g)
    steps = F.zip_with(F.slice(g, 1, F.greatest(n - 1, F.lit(0))), F.slice(g, 2, F.greatest(n - 1, F.lit(0))),
                       lambda p, q: F.hypot(q.getField("x") - p.getField("x"), q.getField("y") - p.getField("y")))
    total = F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d)
    return F.when(g.isNull() | (n < 2), F.lit(0.0)).otherwise(total)


def ring_area(geom: Column | str) -> Column:
    """Absolute planar area of the ring through the points, closing back to the first.

    Coordinates are taken relative to the first point to keep precision with
    large projected values.  Fewer than three distinct points give 0.
    """
    g = _col(geom)
    n = F.size(g)
    x0 = F.get(g, 0).getField("x")
    y0 = F.get(g, 0).getField("y")
    following = F.concat(F.slice(g, 2, F.greatest(n - 1, F.lit(1))), F.array(F.get(g, 0)))
    terms = F.zip_with(
        g,
        following,
        lambda p, q: (p.getField("x") - x0) * (q.getField("y") - y0) - (q.getField("x") - x0) * (p.getField("y") - y0),
    )
    area = F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)) / 2.0
    return F.when(F.size(F.array_distinct(g)) < 3, F.lit(0.0)).otherwise(area)

"""Transverse Mercator projection as Column arithmetic.

Longitude and latitude on an ellipsoid become planar metres with the Krüger
series to sixth order in the third flattening (Karney, "Transverse Mercator
with an accuracy of a few nanometers", J. Geodesy 85, 2011).  Within a few
thousand kilometres of the central meridian the series is accurate to well
under a millimetre.  Everything is built from Spark's math functions, so the
projection runs inside generated code.  Geometries are projected by
projecting their nodes before the points are assembled into lines.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator system: ellipsoid, central meridian, scale, false origin and EPSG code."""

    a: float
    inverse_flattening: float
    lon0: float
    lat0: float
    k0: float
    false_easting: float
    false_northing: float
    srid: int


# The map's system (EPSG:2180): GRS80, central meridian 19 E, scale 0.9993 on
# it, false easting 500 000 m and false northing -5 300 000 m.
POLAND_1992 = TransverseMercator(
    a=6378137.0,
    inverse_flattening=298.257222101,
    lon0=19.0,
    lat0=0.0,
    k0=0.9993,
    false_easting=500000.0,
    false_northing=-5300000.0,
    srid=2180,
)


def utm(zone: int, north: bool = True) -> TransverseMercator:
    """A UTM zone on the WGS84 ellipsoid."""
    return TransverseMercator(6378137.0, 298.257223563, zone * 6.0 - 183.0, 0.0, 0.9996, 500000.0,
                              0.0 if north else 10000000.0, (32600 if north else 32700) + zone)


def _series(crs: TransverseMercator) -> tuple[float, float, list[float]]:
    f = 1.0 / crs.inverse_flattening
    n = f / (2.0 - f)
    e = math.sqrt(f * (2.0 - f))
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    rectifying_radius = crs.a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    return e, rectifying_radius, alpha


def meridian_offset(crs: TransverseMercator) -> float:
    """Northing of the origin latitude on the central meridian (0 when it is the equator)."""
    if crs.lat0 == 0.0:
        return 0.0
    e, radius, alpha = _series(crs)
    phi = math.radians(crs.lat0)
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi = math.atan2(t, 1.0)
    return radius * (xi + sum(a * math.sin(2 * (j + 1) * xi) for j, a in enumerate(alpha)))


def with_projection(
    df: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    x: str = "x",
    y: str = "y",
    crs: TransverseMercator = POLAND_1992,
) -> DataFrame:
    """``df`` with easting ``x`` and northing ``y`` (metres) of the degree columns ``lon``, ``lat``.

    The series shares its intermediate terms, so they are computed as columns
    in successive projections; Catalyst keeps those projections apart rather
    than repeat the shared terms, and the whole chain runs in generated code.
    A NULL coordinate gives NULL x and y.
    """
    e, radius, alpha = _series(crs)
    scale = crs.k0 * radius
    northing0 = crs.false_northing - crs.k0 * meridian_offset(crs)
    tmp = ["__tm_lam", "__tm_sin", "__tm_t", "__tm_xi", "__tm_eta"]
    staged = df.select(
        "*",
        F.radians(F.col(lon) - F.lit(crs.lon0)).alias(tmp[0]),
        F.sin(F.radians(F.col(lat))).alias(tmp[1]),
    )
    sin_phi = F.col(tmp[1])
    staged = staged.select(
        "*", F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi)).alias(tmp[2])
    )
    lam, t = F.col(tmp[0]), F.col(tmp[2])
    staged = staged.select(
        "*",
        F.atan2(t, F.cos(lam)).alias(tmp[3]),
        F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t)).alias(tmp[4]),
    )
    xi_p, eta_p = F.col(tmp[3]), F.col(tmp[4])
    xi, eta = xi_p, eta_p
    for j, a in enumerate(alpha, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    return staged.select(
        "*",
        (F.lit(crs.false_easting) + F.lit(scale) * eta).alias(x),
        (F.lit(northing0) + F.lit(scale) * xi).alias(y),
    ).drop(*tmp)

"""Transverse Mercator: fixed points, symmetry, and a round trip through an independent inverse series."""

import math
import random

from trailframe.functions.projection import POLAND_1992, with_projection


def _inverse(x, y, crs=POLAND_1992):
    """Krüger inverse series (sixth order) and an iterated geodetic latitude, written independently."""
    f = 1.0 / crs.inverse_flattening
    n = f / (2 - f)
    e = math.sqrt(f * (2 - f))
    a_hat = crs.a / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    beta = [
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360 - 81 * n**5 / 512 + 96199 * n**6 / 604800,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440 + 46 * n**5 / 105 - 1118711 * n**6 / 3870720,
        17 * n**3 / 480 - 37 * n**4 / 840 - 209 * n**5 / 4480 + 5569 * n**6 / 90720,
        4397 * n**4 / 161280 - 11 * n**5 / 504 - 830251 * n**6 / 7257600,
        4583 * n**5 / 161280 - 108847 * n**6 / 3991680,
        20648693 * n**6 / 638668800,
    ]
    xi = (y - crs.false_northing) / (crs.k0 * a_hat)
    eta = (x - crs.false_easting) / (crs.k0 * a_hat)
    xi_p = xi - sum(b * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, b in enumerate(beta, 1))
    eta_p = eta - sum(b * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, b in enumerate(beta, 1))
    chi = math.asin(math.sin(xi_p) / math.cosh(eta_p))
    lam = math.atan2(math.sinh(eta_p), math.cos(xi_p))
    phi = chi
    for _ in range(20):
        s = math.sin(phi)
        phi = 2 * math.atan(math.tan(math.pi / 4 + chi / 2) * ((1 + e * s) / (1 - e * s)) ** (e / 2)) - math.pi / 2
    return crs.lon0 + math.degrees(lam), math.degrees(phi)


def _project(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    return [(r["lon"], r["lat"], r["x"], r["y"]) for r in with_projection(df).collect()]


def test_fixed_points(spark):
    (_, _, x0, y0), (_, _, x1, y1) = _project(spark, [(19.0, 0.0), (19.0, 52.0)])
    assert abs(x0 - 500000.0) < 1e-6 and abs(y0 + 5300000.0) < 1e-6
    assert abs(x1 - 500000.0) < 1e-6 and abs(y1 - 459309.21) < 0.01


def test_mirror_and_monotone(spark):
    rows = _project(spark, [(17.5, 50.0), (20.5, 50.0), (21.0, 50.0)])
    assert abs((rows[0][2] - 500000.0) + (rows[1][2] - 500000.0)) < 1e-6
    assert abs(rows[0][3] - rows[1][3]) < 1e-6
    assert rows[2][2] > rows[1][2] > 500000.0


def test_round_trip_through_inverse(spark):
    rnd = random.Random(5)
    points = [(rnd.uniform(14.0, 24.5), rnd.uniform(48.5, 55.0)) for _ in range(200)]
    for lon, lat, x, y in _project(spark, points):
        back_lon, back_lat = _inverse(x, y)
        # 1e-9 degrees is about 0.1 mm on the ground.
        assert abs(back_lon - lon) < 1e-9 and abs(back_lat - lat) < 1e-9


def test_null_coordinates(spark):
    assert _project(spark, [(None, 50.0)])[0][2:] == (None, None)


def test_utm_zone_origin_and_symmetry(spark):
    from trailframe.functions.projection import utm

    df = spark.createDataFrame([(21.0, 0.0), (20.0, 50.0), (22.0, 50.0)], "lon double, lat double")
    rows = with_projection(df, crs=utm(34)).collect()
    assert abs(rows[0]["x"] - 500000.0) < 1e-6 and abs(rows[0]["y"]) < 1e-6
    assert abs((rows[1]["x"] - 500000.0) + (rows[2]["x"] - 500000.0)) < 1e-6
    south = with_projection(spark.createDataFrame([(21.0, -10.0)], "lon double, lat double"), crs=utm(34, north=False))
    assert 8_000_000 < south.first()["y"] < 10_000_000

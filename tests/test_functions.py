"""Column functions against known values and independent formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastmile.functions import geo, parse, text


def one(spark, expr, **cols):
    row = spark.createDataFrame([tuple(cols.values())], ", ".join(
        f"{k} {'double' if isinstance(v, float) or v is None else 'string'}" for k, v in cols.items())
    ).select(expr.alias("v")).first()
    return row["v"]


DEPOT = (30.0444, 31.2357)
# Small routing example: node positions and expected values worked out by hand
# (sphere metres truncated, UTM 36N metres, WGS84 ellipsoid metres).
NODES = {
    "O1": ((30.05, 31.25), 1510, (331288.052, 3325616.232), 1512.377),
    "O2": ((30.06, 31.22), 2300, (328412.634, 3326769.227), 2298.443),
    "O3": ((30.04, 31.28), 4292, (334164.033, 3324464.016), 4300.284),
}


def vincenty_m(lat1, lon1, lat2, lon2):
    """Iterative inverse geodesic on WGS84 (Vincenty 1975), for cross-checking."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sin_lam, cos_lam = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cosU2 * sin_lam, cosU1 * sinU2 - sinU1 * cosU2 * cos_lam)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cosU1 * cosU2 * sin_lam / sin_sigma
        cos2_alpha = 1 - sin_alpha ** 2
        cos2sm = cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha if cos2_alpha else 0.0
        C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        prev = lam
        lam = L + (1 - C) * f * sin_alpha * (sigma + C * sin_sigma * (cos2sm + C * cos_sigma * (-1 + 2 * cos2sm ** 2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_sigma * (cos2sm + B / 4 * (cos_sigma * (-1 + 2 * cos2sm ** 2)
                                            - B / 6 * cos2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos2sm ** 2)))
    return b * A * (sigma - ds)


@pytest.mark.parametrize("name", sorted(NODES))
def test_known_distances_from_depot(spark, name):
    (lat, lon), sphere_m, (x, y), ellipsoid_m = NODES[name]
    assert one(spark, geo.floor_haversine_m(F.lit(DEPOT[0]), F.lit(DEPOT[1]), F.col("a"), F.col("b")),
               a=lat, b=lon) == sphere_m
    ux, uy = geo.utm_xy(F.col("a"), F.col("b"))
    assert one(spark, ux, a=lat, b=lon) == pytest.approx(x, abs=1e-3)
    assert one(spark, uy, a=lat, b=lon) == pytest.approx(y, abs=1e-3)
    got = one(spark, geo.geodesic_m(F.lit(DEPOT[0]), F.lit(DEPOT[1]), F.col("a"), F.col("b")), a=lat, b=lon)
    assert got == pytest.approx(ellipsoid_m, abs=2e-3)


def test_centre_projects_to_known_utm(spark):
    x, y = geo.utm_xy_const(*DEPOT)
    assert (x, y) == (pytest.approx(329899.643, abs=1e-3), pytest.approx(3325016.736, abs=1e-3))
    ux, uy = geo.utm_xy(F.col("a"), F.col("b"))
    assert one(spark, ux, a=DEPOT[0], b=DEPOT[1]) == pytest.approx(x, abs=1e-6)


def test_pairwise_sphere_distances_are_symmetric(spark):
    pts = [(30.0, 31.0), (30.1, 31.1), (30.2, 31.2)]
    expected = {(0, 1): 14706, (0, 2): 29406, (1, 2): 14700}
    for (i, j), metres in expected.items():
        fwd = one(spark, geo.floor_haversine_m(F.lit(pts[i][0]), F.lit(pts[i][1]), F.lit(pts[j][0]), F.lit(pts[j][1])), a=0.0)
        back = one(spark, geo.floor_haversine_m(F.lit(pts[j][0]), F.lit(pts[j][1]), F.lit(pts[i][0]), F.lit(pts[i][1])), a=0.0)
        assert fwd == back == metres


def test_geodesic_agrees_with_vincenty_at_city_scale(spark):
    rng = np.random.default_rng(7)
    pts = rng.uniform([29.5, 31.0, 29.5, 31.0], [30.5, 31.8, 30.5, 31.8], size=(300, 4))
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (a, b, c, d), g in zip(pts, got):
        assert g == pytest.approx(vincenty_m(a, b, c, d), abs=1e-5)


def test_grid_key_and_snap(spark):
    assert one(spark, geo.grid_key(F.col("a"), F.col("b")), a=30.0444, b=31.2357) == "300_312"
    assert one(spark, geo.snap_index(F.col("a"), 0.005), a=0.0125) == 2
    assert one(spark, geo.snap_index(F.col("a"), 0.5), a=1.25) == 2
    assert one(spark, geo.snap_index(F.col("a"), 0.5), a=1.75) == 4


def test_pseudonym_matches_known_digest(spark):
    assert one(spark, text.pseudonym(F.col("s"), "test-salt"), s="O1") == "4c5cd38a9aab17a6"
    assert one(spark, text.pseudonym(F.col("s"), "test-salt"), s="o1") != "4c5cd38a9aab17a6"


@pytest.mark.parametrize("raw,road,speed", [
    ("60", "primary", 60), ("60 mph", "primary", 96), ("30 mph", "primary", 48), ("mph", "primary", None),
    ("60 km/h", "trunk", 80), ("50;60", "secondary", 50), (None, "motorway_link", 30), (None, "motorway", 100),
    ("٦٠", "residential", 30), ("none", "service", 30), ("walk", "primary", 60),
])
def test_speed_parsing(spark, raw, road, speed):
    assert one(spark, parse.speed_kmh(F.col("m"), F.col("r")), m=raw, r=road) == speed


@pytest.mark.parametrize("weight,units", [(0.59, 5), (None, 50), (15.0, 150), (2.31, 23)])
def test_load_units(spark, weight, units):
    assert one(spark, parse.load_units(F.col("w")), w=weight) == units


@pytest.mark.parametrize("raw,start,end", [
    ("09:00", 540, 540), ("9:0", 540, 540), ("24:00", 1440, 1440), (None, 540, 1260), ("", 540, 1260),
    ("9h", 540, 1260), ("14:30", 870, 870)])
def test_window_minutes(spark, raw, start, end):
    assert one(spark, parse.window_minutes(F.col("t"), 540), t=raw) == start
    assert one(spark, parse.window_minutes(F.col("t"), 1260), t=raw) == end


@pytest.mark.parametrize("raw,valid", [("9:5", True), ("09:00", True), ("24:00", False), ("12:60", False),
                                       ("123:00", False), (" 9:00", False)])
def test_clock_validation(spark, raw, valid):
    assert one(spark, parse.clock_is_valid(F.col("t")), t=raw) is valid


@pytest.mark.parametrize("raw,micros", [
    ("2025-03-03T00:10:13", 1740960613000000), ("2025-03-03 00:10:13", 1740960613000000),
    ("2025-03-03T05:26:25+02:00", 1740972385000000), ("2025-03-03T05:26:25Z", 1740979585000000),
    ("2025-03-03T05:26:25.5", 1740979585500000), ("2025-02-30T01:00:00", None), ("x", None),
    ("31/03/2025 07:10", None), ("2025-03-03T24:00:00", None), (None, None)])
def test_timestamps_are_utc_in_any_session_zone(spark, raw, micros):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, F.unix_micros(parse.iso_timestamp_utc(F.col("t"))), t=raw) == micros
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_half_up_rounding_is_exact(spark):
    assert one(spark, text.metres_to_km(F.lit(1005)), a=0.0) == 1.01
    assert one(spark, text.metres_to_km(F.lit(1015)), a=0.0) == 1.02
    assert one(spark, text.metres_to_km(F.lit(1125)), a=0.0) == 1.13
    assert one(spark, text.decimal_ratio(F.lit(12345), F.lit(1000), 2), a=0.0) == 12.35
    assert one(spark, text.decimal_ratio(F.lit(1), F.lit(0), 2), a=0.0) is None


def test_wkt_point_round_trip(spark):
    df = spark.createDataFrame([(30.0444, 31.2357), (29.5, 31.0), (30.123456789012345, 31.7)], "lat double, lon double")
    wkt = geo.wkt_point(F.col("lon"), F.col("lat"))
    lon_back, lat_back = geo.wkt_point_coords(wkt)
    for r in df.select("lat", "lon", wkt.alias("w"), lon_back.alias("x"), lat_back.alias("y")).collect():
        assert r.w == f"POINT({r.lon!r} {r.lat!r})"
        assert (r.x, r.y) == (r.lon, r.lat)


def test_circle_polygon_vertices(spark):
    wkt = one(spark, geo.wkt_circle(F.lit(0.0), F.lit(0.0), 1000.0, 32), a=0.0)
    coords = [tuple(map(float, p.split())) for p in wkt[len("POLYGON(("):-2].split(", ")]
    assert len(coords) == 33 and coords[0] == coords[-1]
    assert coords[0] == pytest.approx((1000.0, 0.0))
    assert coords[1] == pytest.approx((980.785, -195.090), abs=1e-3)
    area = 0.5 * abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(coords, coords[1:])))
    assert area == pytest.approx(3121445.15, abs=0.01)


def test_a_final_newline_is_not_part_of_a_value(spark):
    row = spark.range(1).select(
        parse.iso_timestamp_utc(F.lit("2025-03-03T10:00:00\n")).alias("created"), parse.clock_is_valid(F.lit("09:00\n")).alias("clock"),
        parse.window_minutes(F.lit("09:00\n"), 600).alias("minutes"),
        parse.speed_kmh(F.lit("45\n"), F.lit("residential")).alias("speed"), parse.speed_kmh(F.lit(None).cast("string"), F.lit("residential")).alias("usual")).first()
    assert row.created is None and not row.clock and row.minutes == 600 and row.speed == row.usual

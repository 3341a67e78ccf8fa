"""Geodesy as native Spark Column expressions.

Three distances are used and must not be mixed:

* ``haversine_m``  - great circle on a sphere (routing, depot distances).
* ``planar_m``     - straight line between UTM zone coordinates (gold tables).
* ``geodesic_m``   - distance on the WGS84 ellipsoid (warehouse-style queries),
  computed from the chord between Earth-centred points.  For the city-scale
  distances handled here it agrees with an iterative ellipsoidal solution to
  about a micrometre.

Every function takes and returns Columns, so it also works on lambda variables
inside higher-order functions (``transform``, ``exists``, ``aggregate``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0          # sphere used by routing distances
MEAN_EARTH_RADIUS_M = 6_371_008.8     # IUGG mean radius, used for nearest-neighbour ranking
WGS84_A = 6_378_137.0                 # WGS84 semi-major axis (m)
WGS84_F = 1 / 298.257223563           # WGS84 flattening
WGS84_E2 = WGS84_F * (2 - WGS84_F)    # first eccentricity squared
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500_000.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


# --------------------------------------------------------------------------- sphere

def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle metres on a sphere (haversine form)."""
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    s_dphi = F.sin(F.radians(lat2 - lat1) / 2)
    s_dlam = F.sin(F.radians(lon2 - lon1) / 2)
    a = s_dphi * s_dphi + (F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))) * (s_dlam * s_dlam)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def floor_haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Whole metres (truncated) on the routing sphere, as a long."""
    return F.floor(haversine_m(lat1, lon1, lat2, lon2)).cast("long")


def arc_minutes(metres: Column) -> Column:
    """Travel minutes of an arc: 40 km/h, truncated, plus 5 minutes of service."""
    return (F.floor(metres * 3 / 2000) + 5).cast("int")


# --------------------------------------------------------------------------- ellipsoid

def ecef(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates (m) of a point on the WGS84 ellipsoid."""
    phi, lam = F.radians(_c(lat)), F.radians(_c(lon))
    s = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(1 - F.lit(WGS84_E2) * s * s)
    return n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam), n * (1 - WGS84_E2) * s


def ecef_const(lat: float, lon: float) -> tuple[float, float, float]:
    phi, lam = math.radians(lat), math.radians(lon)
    s = math.sin(phi)
    n = WGS84_A / math.sqrt(1 - WGS84_E2 * s * s)
    return n * math.cos(phi) * math.cos(lam), n * math.cos(phi) * math.sin(lam), n * (1 - WGS84_E2) * s


def chord_to_arc(chord: Column) -> Column:
    """Surface distance from the straight chord between two nearby surface points."""
    two_r = 2 * MEAN_EARTH_RADIUS_M
    return F.lit(two_r) * F.asin(F.least(F.lit(1.0), chord / two_r))


def geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """Metres on the WGS84 ellipsoid between two points (regional formula).

    The straight chord between the Earth-centred points is turned into an arc
    on the radius of curvature of the normal section in the direction of
    travel (Euler's formula at the mean latitude).  With
    ``q = 1 / (1 - e2 sin^2(mean lat))``, ``a = dlat^2`` and
    ``b = cos^2(mean lat) dlon^2`` that radius is
    ``A sqrt(q) ((1-e2)^2 q^2 a + b) / ((1-e2) q a + b)``.  Within a city
    region this agrees with an iterative ellipsoidal inverse to about a
    micrometre.  Written so each input appears only a few times in the
    expression tree.
    """
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    x1, y1, z1 = ecef(lat1, lon1)
    x2, y2, z2 = ecef(lat2, lon2)
    chord = F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2) + F.pow(z2 - z1, 2))
    mid = F.radians((lat1 + lat2) / 2)
    q = 1 / (1 - F.lit(WGS84_E2) * F.pow(F.sin(mid), 2))
    a = F.pow(F.radians(lat2 - lat1), 2)
    b = F.pow(F.cos(mid) * F.radians(lon2 - lon1), 2)
    k = 1 - WGS84_E2
    num = F.lit(k * k) * q * q * a + b
    den = F.lit(k) * q * a + b
    radius = F.lit(WGS84_A) * F.sqrt(q) * F.when(den > 0, num / den).otherwise(F.lit(1.0))
    return 2 * radius * F.asin(chord / (2 * radius))


def segment_geodesic_m(p: tuple[float, float, float], a: tuple[Column, Column, Column],
                       b: tuple[Column, Column, Column]) -> Column:
    """Ellipsoidal metres from a fixed point ``p`` to the segment ``a``-``b``.

    ``p`` is a constant Earth-centred point, ``a`` and ``b`` Earth-centred
    Columns (ideally lambda variables).  The closest point on the straight
    chord a-b is lifted back to the ellipsoid surface along its radius, and
    the distance to it is measured as a chord-derived arc.  Near the minimum
    the distance is stationary, so the small offset between the lifted chord
    and the true geodesic does not matter at city scale.
    """
    px, py, pz = p
    ax, ay, az = a
    bx, by, bz = b
    dx, dy, dz = bx - ax, by - ay, bz - az
    len2 = dx * dx + dy * dy + dz * dz
    raw_t = ((F.lit(px) - ax) * dx + (F.lit(py) - ay) * dy + (F.lit(pz) - az) * dz) / len2
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw_t))).otherwise(F.lit(0.0))
    # Bind t and the closest chord point to lambda variables so each is built once.
    return F.transform(F.array(t), lambda tv: _lifted_arc(
        p, ax + tv * dx, ay + tv * dy, az + tv * dz))[0]


def _lifted_arc(p, qx: Column, qy: Column, qz: Column) -> Column:
    def body(q):
        x, y, z = q["x"], q["y"], q["z"]
        scale = 1 / F.sqrt((x * x + y * y) / (WGS84_A ** 2) + (z * z) / ((WGS84_A * (1 - WGS84_F)) ** 2))
        return F.transform(F.array(scale), lambda sv: chord_to_arc(F.sqrt(
            F.pow(x * sv - p[0], 2) + F.pow(y * sv - p[1], 2) + F.pow(z * sv - p[2], 2))))[0]
    return F.transform(F.array(F.struct(qx.alias("x"), qy.alias("y"), qz.alias("z"))), body)[0]


# --------------------------------------------------------------------------- UTM

def _kruger_coefficients():
    n = WGS84_F / (2 - WGS84_F)
    big_a = WGS84_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = (
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140,
        49561 * n ** 4 / 161280,
    )
    return big_a, alpha, math.sqrt(WGS84_E2)


_UTM_A, _UTM_ALPHA, _UTM_E = _kruger_coefficients()


def utm_parts(lat, lon, zone: int = 36) -> tuple[Column, Column]:
    """The conformal coordinates (xi', eta') of Kruger's series for a UTM zone."""
    central = 6 * zone - 183
    s = F.sin(F.radians(_c(lat)))
    dlam = F.radians(_c(lon) - central)
    t = F.sinh(F.atanh(s) - F.lit(_UTM_E) * F.atanh(F.lit(_UTM_E) * s))
    return F.atan2(t, F.cos(dlam)), F.atanh(F.sin(dlam) / F.sqrt(1 + t * t))


def utm_from_parts(xi: Column, eta: Column) -> tuple[Column, Column]:
    """Easting and northing (m) from the conformal coordinates."""
    east, north = eta, xi
    for j, a_j in enumerate(_UTM_ALPHA, start=1):
        east = east + F.lit(a_j) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        north = north + F.lit(a_j) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
    k = UTM_K0 * _UTM_A
    return F.lit(UTM_FALSE_EASTING) + F.lit(k) * east, F.lit(k) * north


def utm_xy(lat, lon, zone: int = 36) -> tuple[Column, Column]:
    """WGS84 degrees to UTM (northern hemisphere) easting and northing in metres.

    Kruger's series to fourth order in the third flattening (Karney 2011),
    accurate to well under a millimetre within a zone.  For whole tables
    prefer ``lastmile.operators.spatial.with_utm``, which computes the shared
    intermediate terms once per row.
    """
    xi, eta = utm_parts(lat, lon, zone)
    return utm_from_parts(xi, eta)


def utm_xy_const(lat: float, lon: float, zone: int = 36) -> tuple[float, float]:
    """Plain-Python version of ``utm_xy`` for constant points."""
    central = 6 * zone - 183
    phi, dlam = math.radians(lat), math.radians(lon - central)
    s = math.sin(phi)
    t = math.sinh(math.atanh(s) - _UTM_E * math.atanh(_UTM_E * s))
    xi = math.atan2(t, math.cos(dlam))
    eta = math.atanh(math.sin(dlam) / math.sqrt(1 + t * t))
    east, north = eta, xi
    for j, a_j in enumerate(_UTM_ALPHA, start=1):
        east += a_j * math.cos(2 * j * xi) * math.sinh(2 * j * eta)
        north += a_j * math.sin(2 * j * xi) * math.cosh(2 * j * eta)
    k = UTM_K0 * _UTM_A
    return UTM_FALSE_EASTING + k * east, k * north


def planar_m(x1, y1, x2, y2) -> Column:
    return F.sqrt(F.pow(_c(x2) - _c(x1), 2) + F.pow(_c(y2) - _c(y1), 2))


# --------------------------------------------------------------------------- grids

def grid_key(lat, lon) -> Column:
    """Coarse cell label: lat and lon times 10, each rounded half up, joined by '_'."""
    def part(v):
        return F.round(_c(v) * 10, 0).cast("long").cast("string")
    return F.concat(part(lat), F.lit("_"), part(lon))


def snap_index(value, size: float) -> Column:
    """Index of the nearest grid line (exact halves to even)."""
    return F.bround(_c(value) / F.lit(size), 0).cast("long")


def bearing_deg(lat0, lon0, lat, lon) -> Column:
    """Initial bearing from point 0 to a point, degrees in [0, 360)."""
    phi0, phi = F.radians(_c(lat0)), F.radians(_c(lat))
    dlam = F.radians(_c(lon) - _c(lon0))
    y = F.sin(dlam) * F.cos(phi)
    x = F.cos(phi0) * F.sin(phi) - F.sin(phi0) * F.cos(phi) * F.cos(dlam)
    return F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))


# --------------------------------------------------------------------------- WKT

def num_text(value) -> Column:
    """Shortest decimal text that reads back as the same double."""
    return _c(value).cast("string")


def wkt_point(lon, lat) -> Column:
    return F.concat(F.lit("POINT("), num_text(lon), F.lit(" "), num_text(lat), F.lit(")"))


def wkt_point_coords(wkt: Column) -> tuple[Column, Column]:
    """(lon, lat) read back from 'POINT(lon lat)' text."""
    pattern = r"^POINT\(\s*(\S+)\s+(\S+)\s*\)$"
    return (F.regexp_extract(wkt, pattern, 1).try_cast("double"),
            F.regexp_extract(wkt, pattern, 2).try_cast("double"))


def wkt_linestring(points: Column) -> Column:
    """'LINESTRING(lon lat, ...)' from an array of structs with lat and lon."""
    body = F.array_join(F.transform(points, lambda p: F.concat(num_text(p["lon"]), F.lit(" "), num_text(p["lat"]))), ", ")
    return F.concat(F.lit("LINESTRING("), body, F.lit(")"))


def wkt_circle(cx, cy, radius: float = 1000.0, segments: int = 32) -> Column:
    """Closed polygon approximating a circle: ``segments + 1`` vertices,
    clockwise from due east, the last equal to the first."""
    cx, cy = _c(cx), _c(cy)

    def vertex(i):
        angle = F.lit(2 * math.pi / segments) * F.pmod(i, F.lit(segments))
        x = cx + F.lit(radius) * F.cos(angle)
        y = cy - F.lit(radius) * F.sin(angle)
        return F.concat(F.format_string("%.6f", x), F.lit(" "), F.format_string("%.6f", y))

    ring = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(segments)), vertex), ", ")
    return F.when(cx.isNotNull() & cy.isNotNull(), F.concat(F.lit("POLYGON(("), ring, F.lit("))")))

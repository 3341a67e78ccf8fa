"""Spatial measures over order and driver tables.

No operator here pairs every row with every other row.  Proximity searches
use a box pre-filter on plain ``lat``/``lon`` columns (which Parquet statistics
can prune) or a uniform grid that joins each point only to the cells around
it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.geo import (
    MEAN_EARTH_RADIUS_M, geodesic_m, grid_key, haversine_m, planar_m, snap_index, utm_from_parts,
    utm_parts, utm_xy_const, wkt_circle)
from lastmile.functions.parse import normalised_district
from lastmile.session import shared_dir

# Metres per degree of latitude, a lower bound over the ellipsoid (used to
# widen pre-filter boxes, never to measure).
_MIN_M_PER_DEG_LAT = 110_500.0

# Grid that zones are listed in: cells of about two kilometres.
ZONE_CELL_DEG = 0.02


def with_utm(df: DataFrame, lat: str = "lat", lon: str = "lon", x: str = "x", y: str = "y",
             zone: int = K.UTM_ZONE) -> DataFrame:
    """Add UTM easting/northing columns.

    The conformal coordinates are separate columns first: each is used many
    times by the series, and as columns they are computed once per row.
    """
    xi, eta = utm_parts(F.col(lat), F.col(lon), zone)
    staged = df.withColumn("_xi", xi).withColumn("_eta", eta)
    ux, uy = utm_from_parts(F.col("_xi"), F.col("_eta"))
    return staged.withColumn(x, ux).withColumn(y, uy).drop("_xi", "_eta")


def enrich_orders(clean: DataFrame, centre_lat: float = K.CENTRE_LAT,
                  centre_lon: float = K.CENTRE_LON) -> DataFrame:
    """Gold orders: planar km from the centre in UTM metres and a coarse grid cell."""
    cx, cy = utm_xy_const(centre_lat, centre_lon)
    projected = with_utm(clean.select("order_id", "run_date", "district", "priority", "lat", "lon"), x="_x", y="_y")
    return projected.select(
        "order_id", "run_date", "district", "priority", "lat", "lon",
        (planar_m(F.col("_x"), F.col("_y"), F.lit(cx), F.lit(cy)) / 1000).alias("dist_from_center_km"),
        grid_key(F.col("lat"), F.col("lon")).alias("grid_cell"))


def district_hotspots(clean: DataFrame, radius_m: float = K.HOTSPOT_RADIUS_M,
                      segments: int = K.HOTSPOT_SEGMENTS) -> DataFrame:
    """Per (run_date, district): order count, centroid of the distinct points,
    its UTM position and a circle of ``radius_m`` around it as WKT.

    Two partial aggregations: distinct points first (numeric state only),
    then the per-district mean of those points.
    """
    points = clean.groupBy("run_date", "district", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    groups = points.groupBy("run_date", "district").agg(
        F.sum("n").alias("order_count"), F.avg("lat").alias("centroid_lat"), F.avg("lon").alias("centroid_lon"))
    projected = with_utm(groups, "centroid_lat", "centroid_lon", "centroid_x", "centroid_y")
    return projected.select(
        "run_date", "district", "order_count", "centroid_lat", "centroid_lon", "centroid_x", "centroid_y",
        wkt_circle(F.col("centroid_x"), F.col("centroid_y"), radius_m, segments).alias("coverage_area_wkt"))


def density_grid(orders: DataFrame, size: float = K.DENSITY_CELL_DEG) -> DataFrame:
    """Order counts per snapped grid cell and date, busiest first."""
    cells = orders.select("run_date", snap_index(F.col("lon"), size).alias("cell_x"),
                          snap_index(F.col("lat"), size).alias("cell_y"))
    counts = cells.groupBy("run_date", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("delivery_count"))
    return counts.select(
        "run_date", "cell_x", "cell_y", (F.col("cell_x") * F.lit(size)).alias("cell_lon"),
        (F.col("cell_y") * F.lit(size)).alias("cell_lat"), "delivery_count",
    ).orderBy(F.desc("delivery_count"), "run_date", "cell_x", "cell_y")


def search_box(lat: float, lon: float, radius_m: float) -> tuple[float, float, float, float]:
    """A lat/lon box that contains every point within ``radius_m`` of (lat, lon)."""
    dlat = radius_m / _MIN_M_PER_DEG_LAT * 1.01
    far_lat = min(89.9, abs(lat) + dlat)
    dlon = min(180.0, radius_m / (_MIN_M_PER_DEG_LAT * math.cos(math.radians(far_lat))) * 1.01)
    return lat - dlat, lat + dlat, lon - dlon, lon + dlon


def within_radius(orders: DataFrame, lat: float, lon: float, radius_m: float) -> DataFrame:
    """Orders within ``radius_m`` (WGS84 ellipsoid) of a point, nearest first."""
    lat_lo, lat_hi, lon_lo, lon_hi = search_box(lat, lon, radius_m)
    boxed = orders.where(F.col("lat").between(lat_lo, lat_hi) & F.col("lon").between(lon_lo, lon_hi))
    measured = boxed.withColumn("_m", geodesic_m(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")))
    return (measured.where(F.col("_m") <= radius_m)
            .select("order_id", "district", (F.col("_m") / 1000).alias("km_from_center"))
            .orderBy("km_from_center", "order_id"))


def assign_depot(df: DataFrame, zones: DataFrame, district_col: str = "district",
                 default_depot: str = K.CENTRAL_DEPOT_ID) -> DataFrame:
    """Add ``depot_id``: the zone whose district matches (trimmed, case-folded),
    else the central depot.  ``zones`` is a small reference table."""
    z = (zones.select(normalised_district(F.col("district")).alias("_zkey"), F.col("depot_id").alias("_zdepot"))
         .groupBy("_zkey").agg(F.min("_zdepot").alias("_zdepot")))
    out = df.join(F.broadcast(z), normalised_district(F.col(district_col)) == F.col("_zkey"), "left")
    return out.withColumn("depot_id", F.coalesce(F.col("_zdepot"), F.lit(default_depot))).drop("_zkey", "_zdepot")


def assign_zone(orders: DataFrame, zones: DataFrame, default_depot: str = K.CENTRAL_DEPOT_ID,
                cell_deg: float = ZONE_CELL_DEG) -> DataFrame:
    """The zone and depot that each order's position belongs to, whatever district was typed.

    Zones are boxes, bounds included, and may overlap.  Every zone is listed in the grid cells that it
    touches, so an order meets only the zones of its own cell, inside its own row.  Of the zones
    that contain the order, the typed one wins (spaces around it and case ignored), then the one with the nearest
    centre, then the smaller name.  Orders outside every zone, or without a position, have a
    null zone and go to ``default_depot``.
    """
    def cell(degrees: Column) -> Column:
        return F.floor(degrees / cell_deg)

    covered = (zones.withColumn("cx", F.explode(F.sequence(cell(F.col("lon_min")), cell(F.col("lon_max")))))
               .withColumn("cy", F.explode(F.sequence(cell(F.col("lat_min")), cell(F.col("lat_max")))))
               .groupBy("cx", "cy").agg(F.collect_list(F.struct(*zones.columns)).alias("zones")))
    met = orders.select("run_date", "order_id", "lat", "lon", normalised_district(F.col("district")).alias("typed"),
                        cell(F.col("lon")).alias("cx"), cell(F.col("lat")).alias("cy")).join(covered, ["cx", "cy"], "left")
    holding = F.filter("zones", lambda z: F.col("lat").between(z["lat_min"], z["lat_max"]) & F.col("lon").between(z["lon_min"], z["lon_max"]))
    met = met.withColumn("holding", F.coalesce(holding, F.array().cast(covered.schema["zones"].dataType)))
    ranked = F.transform("holding", lambda z: F.struct(
        (~normalised_district(z["district"]).eqNullSafe(F.col("typed"))).alias("other"),
        haversine_m(F.col("lat"), F.col("lon"), (z["lat_min"] + z["lat_max"]) / 2, (z["lon_min"] + z["lon_max"]) / 2).alias("metres"),
        z["district"].alias("zone"), z["depot_id"].alias("depot_id")))
    best = met.withColumn("best", F.array_min(ranked))
    return best.select("run_date", "order_id", F.size("holding").alias("n_zones"), "best.zone",
                       F.coalesce("best.depot_id", F.lit(default_depot)).alias("depot_id"),
                       F.coalesce(~F.col("best.other"), F.lit(False)).alias("typed_ok"))


# ------------------------------------------------------------------ k nearest neighbours

# Replicated site tables up to this many rows are broadcast; larger ones shuffle.
_BROADCAST_SITE_ROWS = 2_000_000
# Smallest grid cell (about a metre); sites closer than this share a cell.
_MIN_CELL_DEG = 1e-5


def k_nearest(points: DataFrame, sites: DataFrame, k: int, point_id: str, site_id: str,
              cell_deg: float | None = None, max_per_cell: int = 64) -> DataFrame:
    """Exact k nearest sites of every point on the mean-radius sphere.

    Ranks by great-circle distance, ties by site id; returns
    ``point_id, rank, site_id, sphere_m`` plus the coordinates of both ends.

    * Sites at exactly the same position tie for every point, so only the k
      smallest ids of each position can ever be chosen; the rest are dropped
      first (a ``row_number() <= k`` window, limited per partition before its
      shuffle, so a crowded position is reduced where it lies).
    * Sites are bucketed into a uniform grid whose starting cell is small
      enough that no cell holds more than ``max_per_cell`` sites.
    * Each round builds, per cell, the array of sites in the 3 x 3 cells
      around it (a table nine times the site table, never the size of the
      points), joins it to the open points on their own cell, and ranks the
      candidates inside each point's row: no shuffle of the points, no window.
    * A point is settled when its k-th candidate is closer than any site
      outside its block can be, or when the block covers every site.  The
      others go to the next round with the cell size doubled.  Each round's
      result is checkpointed, so lineage stays short.
    """
    spark = points.sparkSession
    shared_dir(spark)
    pts = points.select(F.col(point_id).alias("_pid"), F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    sts = sites.select(F.col(site_id).alias("_sid"), F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    same_spot = Window.partitionBy("_slat", "_slon").orderBy("_sid")
    sts = sts.withColumn("_rk", F.row_number().over(same_spot)).where(F.col("_rk") <= k).drop("_rk")
    sid_type = sts.schema["_sid"].dataType.simpleString()
    # Sites feed every round; materialise them once (points feed only the first).
    sts = sts.checkpoint()
    stats = sts.agg(F.count(F.lit(1)).alias("n"), F.min("_slat").alias("lat0"), F.max("_slat").alias("lat1"),
                    F.min("_slon").alias("lon0"), F.max("_slon").alias("lon1")).first()
    if not stats or stats["n"] == 0:
        empty = (f"_pid {pts.schema['_pid'].dataType.simpleString()}, rank int, _sid {sid_type}, sphere_m double, "
                 "_plat double, _plon double, _slat double, _slon double")
        return _rename_knn(spark.createDataFrame([], empty), point_id, site_id)
    n = stats["n"]

    def cells(lat, lon, size):
        return F.floor(lon / size).cast("long"), F.floor(lat / size).cast("long")

    if cell_deg is None:
        area = max((stats["lat1"] - stats["lat0"]) * (stats["lon1"] - stats["lon0"]), 1e-8)
        cell_deg = min(1.0, max(_MIN_CELL_DEG, math.sqrt(area * k / n)))
        while cell_deg > _MIN_CELL_DEG:
            cx, cy = cells(F.col("_slat"), F.col("_slon"), cell_deg)
            crowd = sts.groupBy(cx, cy).count().agg(F.max("count")).first()[0]
            if crowd <= max_per_cell:
                break
            cell_deg = max(_MIN_CELL_DEG, cell_deg / 2)

    sx, sy, sz = _unit_vector(F.col("_slat"), F.col("_slon"))
    sts = sts.select("_sid", "_slat", "_slon", sx.alias("_sx"), sy.alias("_sy"), sz.alias("_sz"))
    px, py, pz = _unit_vector(F.col("_plat"), F.col("_plon"))
    open_pts = pts.select("_pid", "_plat", "_plon", px.alias("_px"), py.alias("_py"), pz.alias("_pz"))
    site = f"struct<_sid:{sid_type},_slat:double,_slon:double,_sx:double,_sy:double,_sz:double>"
    candidate = f"struct<chord2:double,_sid:{sid_type},_slat:double,_slon:double>"
    offsets = F.sequence(F.lit(-1), F.lit(1))
    settled = []
    size = cell_deg
    while True:
        scx, scy = cells(F.col("_slat"), F.col("_slon"), size)
        block = (sts.withColumn("_cx", scx).withColumn("_cy", scy)
                 .withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
                 .groupBy((F.col("_cx") + F.col("_dx")).alias("_cx"), (F.col("_cy") + F.col("_dy")).alias("_cy"))
                 .agg(F.collect_list(F.struct("_sid", "_slat", "_slon", "_sx", "_sy", "_sz")).alias("_cands")))
        if n * 9 <= _BROADCAST_SITE_ROWS:
            block = F.broadcast(block)
        pcx, pcy = cells(F.col("_plat"), F.col("_plon"), size)
        # Rank by squared chord between unit vectors: monotonic in great-circle
        # distance and far cheaper than evaluating the haversine per candidate.
        scored = (open_pts.withColumn("_cx", pcx).withColumn("_cy", pcy)
                  .join(block, ["_cx", "_cy"], "left")
                  .withColumn("_top", F.slice(F.array_sort(F.transform(
                      F.coalesce("_cands", F.array().cast(f"array<{site}>")),
                      lambda c: F.struct(
                          (F.pow(c["_sx"] - F.col("_px"), 2) + F.pow(c["_sy"] - F.col("_py"), 2)
                           + F.pow(c["_sz"] - F.col("_pz"), 2)).alias("chord2"),
                          c["_sid"].alias("_sid"), c["_slat"].alias("_slat"), c["_slon"].alias("_slon"))).cast(
                      f"array<{candidate}>")), 1, k)))
        reach_rad = math.radians(size)
        covered = F.lit(MEAN_EARTH_RADIUS_M) * F.least(
            F.lit(reach_rad),
            F.asin(F.least(F.lit(1.0), F.lit(math.sin(min(reach_rad, math.pi / 2))) * F.cos(F.radians(F.col("_plat"))))))
        x0, x1 = math.floor(stats["lon0"] / size), math.floor(stats["lon1"] / size)
        y0, y1 = math.floor(stats["lat0"] / size), math.floor(stats["lat1"] / size)
        whole = ((F.col("_cx") - 1 <= x0) & (F.col("_cx") + 1 >= x1) & (F.col("_cy") - 1 <= y0) & (F.col("_cy") + 1 >= y1))
        enough = (F.size("_top") >= k) & (_chord_to_m(F.element_at("_top", -1)["chord2"]) < covered)
        judged = scored.withColumn("_done", whole | F.coalesce(enough, F.lit(False))).drop(
            "_cands", "_cx", "_cy").checkpoint()
        settled.append(judged.where("_done").select(
            "_pid", "_plat", "_plon", F.posexplode("_top").alias("_pos", "_c")).select(
            "_pid", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_c._sid").alias("_sid"),
            _chord_to_m(F.col("_c.chord2")).alias("sphere_m"), "_plat", "_plon",
            F.col("_c._slat").alias("_slat"), F.col("_c._slon").alias("_slon")))
        open_pts = judged.where(~F.col("_done")).select("_pid", "_plat", "_plon", "_px", "_py", "_pz")
        if open_pts.isEmpty():
            break
        size *= 2
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return _rename_knn(out, point_id, site_id)


def _unit_vector(lat, lon):
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def _chord_to_m(chord2):
    """Great-circle metres on the mean-radius sphere from a squared unit chord."""
    return F.lit(2 * MEAN_EARTH_RADIUS_M) * F.asin(F.sqrt(chord2) / 2)


def _rename_knn(df: DataFrame, point_id: str, site_id: str) -> DataFrame:
    return df.select(F.col("_pid").alias(point_id), F.col("rank").cast("int").alias("rank"),
                     F.col("_sid").alias(site_id), "sphere_m",
                     F.col("_plat").alias("point_lat"), F.col("_plon").alias("point_lon"),
                     F.col("_slat").alias("site_lat"), F.col("_slon").alias("site_lon"))


def nearest_drivers(orders: DataFrame, drivers: DataFrame, k: int = K.NEAREST_DRIVERS_K) -> DataFrame:
    """The k nearest drivers of every order, with ellipsoidal km."""
    knn = k_nearest(orders.select("order_id", "lat", "lon"), drivers.select("driver_id", "lat", "lon"),
                    k, "order_id", "driver_id")
    return knn.select(
        "order_id", "rank", "driver_id",
        (geodesic_m(F.col("point_lat"), F.col("point_lon"), F.col("site_lat"), F.col("site_lon")) / 1000)
        .alias("distance_km"))

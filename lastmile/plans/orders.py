"""Named queries over landed and cleaned orders.

Each function takes a session and a table root and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.functions.geo import wkt_point, wkt_point_coords
from lastmile.functions.text import pseudonym
from lastmile.operators import clusters as CL
from lastmile.operators import order_files as OF
from lastmile.operators import orders as O
from lastmile.operators import quality as Q
from lastmile.operators import reports as REP
from lastmile.operators import sketches as SK
from lastmile.operators import spatial as SP
from lastmile.plans import inputs as IN
from lastmile.session import new_run_dir, session_param
from lastmile.sources.dated import DatedTable


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders of every run date that passes the drop-rate gate."""
    return IN.clean(spark, root)


def order_drop_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: raw rows, kept rows, drop rate and whether the gate passes."""
    raw = IN.parcels(spark, root)
    return O.drop_rates(raw)


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every landed order record with the validation rules it breaks."""
    return Q.validate_orders(IN.parcels(spark, root))


def validate_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Every courier report with the courier validation rules it breaks."""
    return Q.validate_couriers(IN.couriers(spark, root))


def validate_road_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Per map extract: element counts and the first failing structural rule."""
    return Q.validate_road_extracts(IN.extracts(spark, root))


def bronze_gate(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """Per run date: landed road elements and order records against the landing gate.

    With ``enforce``, dates that do not pass raise ``GateFailed``, which names each of them.
    """
    expected = int(session_param(spark, "expected_orders", "500"))
    gate = Q.bronze_gate(IN.extracts(spark, root), IN.parcels(spark, root), expected_orders=expected)
    if enforce:
        Q.require_passed(gate, "landing gate")
    return gate


def coordinate_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: share of records without coordinates, silver rows outside the box."""
    return Q.coordinate_quality(IN.parcels(spark, root))


def district_demand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per district over all dates: orders, metres to the central depot, load units."""
    return REP.district_demand_summary(IN.candidates(spark, root))


def repeated_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Order ids landed more than once: how often and across which run dates."""
    return REP.repeated_orders(IN.parcels(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders landed on a day other than their creation day, by lag in days."""
    return REP.late_arrivals(IN.candidates(spark, root))


def approx_district_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clean order ids per date and district (HyperLogLog++)."""
    return REP.approx_district_distinct(O.filter_orders(IN.parcels(spark, root)))


def pseudonymize_order_ids(spark: SparkSession, root: str, *, salt: str) -> DataFrame:
    """Clean orders with salted SHA-256 pseudonyms of their ids.

    Whoever knows the salt can link pseudonyms to ids, so the caller must choose it.
    """
    return IN.clean(spark, root).select("run_date", "order_id", pseudonym(F.col("order_id"), salt).alias("pseudo_id"))


def spatial_enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Gold orders: planar km from the city centre (UTM 36N) and grid cell."""
    return SP.enrich_orders(IN.clean(spark, root))


def district_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Gold hotspots: per date and district, count, centroid and 1 km coverage circle."""
    return SP.district_hotspots(IN.clean(spark, root))


def project_orders_utm(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders projected to UTM zone 36N metres."""
    return SP.with_utm(IN.clean(spark, root).select("run_date", "order_id", "lat", "lon")).select(
        "run_date", "order_id", "x", "y")


def order_location_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders' locations as WKT points, read back to numbers."""
    df = IN.clean(spark, root).select("run_date", "order_id", wkt_point(F.col("lon"), F.col("lat")).alias("location_wkt"))
    lon_back, lat_back = wkt_point_coords(F.col("location_wkt"))
    return df.select("run_date", "order_id", "location_wkt", lon_back.alias("lon_back"), lat_back.alias("lat_back"))


def heatmap_points(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse order positions for the heat map (``lastmile.run_date`` filters one date)."""
    orders = IN.warehouse_orders(spark, root)
    run_date = session_param(spark, "run_date")
    if run_date:
        orders = orders.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return orders.select("order_id", "run_date", "lat", "lon")


def district_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse orders per date and district, busiest first."""
    return REP.district_order_stats(IN.warehouse_orders(spark, root))


def density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse orders per 0.005-degree cell and date, busiest first."""
    return SP.density_grid(IN.warehouse_orders(spark, root))


def orders_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse orders within 5 km (ellipsoidal) of the centre, nearest first."""
    from lastmile import constants as K
    lat = float(session_param(spark, "point_lat", str(K.CENTRE_LAT)))
    lon = float(session_param(spark, "point_lon", str(K.CENTRE_LON)))
    radius = float(session_param(spark, "radius_m", str(K.RADIUS_SEARCH_M)))
    return SP.within_radius(IN.warehouse_orders(spark, root), lat, lon, radius)


def nearest_available_drivers(spark: SparkSession, root: str) -> DataFrame:
    """For every warehouse order, the five nearest available warehouse drivers."""
    drivers = IN.drivers(spark, root).where(F.col("status") == "available")
    return SP.nearest_drivers(IN.warehouse_orders(spark, root), drivers)


def assign_service_zones(spark: SparkSession, root: str) -> DataFrame:
    """The service zone and depot of each clean order by its position, and whether the typed district agrees."""
    return SP.assign_zone(IN.clean(spark, root), IN.zones(spark, root))


def delivery_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Dense delivery areas of each date, from order positions alone."""
    return CL.delivery_clusters(IN.clean(spark, root))


def approx_period_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct orders per district over the last 7 and 28 days, from stored daily summaries."""
    table = DatedTable(spark, new_run_dir(spark, "order_sketches"))
    SK.store_sketches(table, IN.parcels(spark, root))
    return SK.period_orders(table)


def cluster_order_files(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse orders stored in files that each cover a small area, with the file of each."""
    path = new_run_dir(spark, "order_files")
    OF.write_order_files(IN.warehouse_orders(spark, root), path, int(session_param(spark, "max_file_rows", str(OF.MAX_ROWS))))
    return OF.read_order_files(spark, path).select("order_id", "run_date", "lat", "lon", "file_id")

"""Named queries over landed route plans (whoever planned them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.geo import ecef, ecef_const, segment_geodesic_m, wkt_linestring
from lastmile.functions.parse import capacity_units
from lastmile.operators import couriers as C
from lastmile.operators import reports as REP
from lastmile.operators import routes as R
from lastmile.operators import streets as ST
from lastmile.operators.common import pairwise
from lastmile.plans import inputs as IN
from lastmile.session import session_param


def routes_for_date(spark: SparkSession, root: str) -> DataFrame:
    """Current route of each courier and date (``lastmile.run_date`` filters one date)."""
    cur = IN.current_plans(spark, root)
    run_date = session_param(spark, "run_date")
    if run_date:
        cur = cur.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return cur.select("run_date", "driver_id", "depot_id", F.col("stops").alias("stop_sequence"), "total_distance_m")


def route_stop_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per stop of each current route, with a short order reference."""
    stops = R.stop_rows(IN.current_plans(spark, root))
    return stops.select("run_date", "driver_id", "position", "sequence", "order_id",
                        F.substring("order_id", 1, 8).alias("short_id"), "lat", "lon")


def route_stop_json(spark: SparkSession, root: str) -> DataFrame:
    """Each current route's stops as JSON text and the count read from that text."""
    cur = IN.current_plans(spark, root).select(
        "run_date", "driver_id", F.to_json("stops", {"ignoreNullFields": "false"}).alias("stops_json"))
    return cur.withColumn("n_stops", F.json_array_length("stops_json").cast("int"))


def route_lines_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Each current route as a WKT line through its stops (no depot legs)."""
    cur = IN.current_plans(spark, root)
    located = F.forall("stops", lambda s: s["lat"].isNotNull() & s["lon"].isNotNull())
    wkt = F.when((F.size("stops") >= 2) & located, wkt_linestring(F.col("stops")))
    return cur.select("run_date", "driver_id", wkt.alias("route_wkt"), F.size("stops").cast("int").alias("n_points"))


def assemble_routes(spark: SparkSession, root: str) -> DataFrame:
    """Current routes rebuilt from their stops with recomputed metres and km."""
    return R.assembled_routes(IN.route_plans(spark, root), IN.depots(spark, root))


def route_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every leg of every current route, depot legs included, with running metres."""
    cur = R.with_depot_position(IN.current_plans(spark, root), IN.depots(spark, root)).where(F.size("stops") > 0)
    cur = R.add_legs(cur.withColumn("sorted", R.sorted_stops(F.col("stops"))))
    return cur.select("run_date", "driver_id", F.inline_outer("legs")).select(
        "run_date", "driver_id", "leg_no", "from_id", "to_id", "leg_m", "cum_m")


def road_route_distances(spark: SparkSession, root: str) -> DataFrame:
    """Every leg of every current route, measured along drivable streets."""
    return ST.road_legs(IN.current_plans(spark, root), IN.depots(spark, root), IN.street_ways(spark, root))


def _enriched(spark: SparkSession, root: str, with_replans: bool = False) -> DataFrame:
    return R.enriched_routes(IN.route_plans(spark, root), IN.clean(spark, root), IN.depots(spark, root),
                             with_replans=with_replans)


def _capacity(spark: SparkSession, root: str) -> DataFrame:
    latest = C.latest_reports(IN.couriers(spark, root))
    return latest.select("run_date", "driver_id", capacity_units(F.col("capacity_kg")).alias("capacity_units"))


def route_running_load(spark: SparkSession, root: str) -> DataFrame:
    """Running load and metres along every current route against capacity and cap."""
    routes = R.add_running_load(_enriched(spark, root))
    stops = routes.select("run_date", "driver_id", F.inline_outer("loaded")).where(F.col("position").isNotNull())
    with_cap = stops.join(_capacity(spark, root), ["run_date", "driver_id"], "left")
    return with_cap.select(
        "run_date", "driver_id", "position", "order_id", "load_units", "cum_load_units", "capacity_units",
        (F.col("cum_load_units") > F.col("capacity_units")).alias("over_capacity"), "cum_m",
        (F.col("cum_m") > K.MAX_ROUTE_M).alias("over_distance_cap"))


def route_time_window_feasibility(spark: SparkSession, root: str) -> DataFrame:
    """Whether some schedule meets every window of a current route, and where it first fails."""
    routes = _enriched(spark, root).withColumn("first_violation", R.window_check(F.col("visits")))
    return routes.select("run_date", "driver_id", F.size("stops").cast("int").alias("n_stops"),
                         F.col("first_violation").isNull().alias("feasible"), "first_violation")


def route_arrival_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per stop of every current plan (and its return), the reachable arrival minutes."""
    routes = _enriched(spark, root).withColumn("_windows", R.arrival_windows(F.col("visits")))
    ids = F.concat(F.transform("visits", lambda v: v["order_id"]), F.array(F.col("depot_id")))
    rows = routes.select("run_date", "driver_id", F.inline_outer(F.arrays_zip(
        F.col("_windows").alias("w"), ids.alias("node_id"))))
    return rows.where(F.col("w").isNotNull()).select(
        "run_date", "driver_id", F.col("w.position").alias("position"), "node_id",
        F.col("w.earliest_min").alias("earliest_min"), F.col("w.latest_min").alias("latest_min"))


def route_schedule(spark: SparkSession, root: str) -> DataFrame:
    """A timetable for every current route: when to leave, arrive and wait at each stop and for the return."""
    routes = _enriched(spark, root).where(F.size("visits") > 0)
    routes = (routes.withColumn("_windows", R.arrival_windows(F.col("visits")))
              .withColumn("_minutes", R.leg_minutes(F.col("visits")))
              .withColumn("_times", R.timetable(F.col("_windows"), F.col("_minutes"))))
    rows = routes.select("run_date", "driver_id", F.inline(F.arrays_zip(
        F.col("_times").alias("t"), F.transform("visits", lambda v: v["order_id"]).alias("order_id"))))
    return rows.select("run_date", "driver_id", F.col("t.position").alias("position"), "order_id",
                       *[F.col(f"t.{c}").cast("int").alias(c) for c in ("departure_min", "arrival_min", "wait_min")])


def route_plan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every current plan: length, load, windows and stop anomalies."""
    routes = _enriched(spark, root, with_replans=True).where(F.size("stops") > 0)
    routes = R.add_legs(routes, stops_col="sorted")
    routes = routes.withColumn("first_violation", R.window_check(F.col("visits")))
    recomputed = R.sum_field(F.col("legs"), "leg_m")
    load = R.sum_field(F.col("visits"), "load_units")
    ids = F.filter(F.transform("stops", lambda s: s["order_id"]), lambda x: x.isNotNull())
    audit = routes.select(
        "run_date", "driver_id", F.size("stops").cast("int").alias("n_stops"),
        recomputed.alias("recomputed_m"), F.col("total_distance_m").alias("reported_m"),
        load.alias("load_units"), F.col("first_violation").isNull().alias("window_feasible"),
        (F.size(ids) - F.size(F.array_distinct(ids))).cast("int").alias("repeated_stops"),
        F.size(F.filter("visits", lambda v: ~v["known"])).cast("int").alias("unknown_stops"),
        F.coalesce("replans", F.lit(0)).cast("int").alias("replans"))
    audit = audit.join(_capacity(spark, root), ["run_date", "driver_id"], "left")
    ratio = F.when((F.col("recomputed_m") != 0), F.col("reported_m") / F.col("recomputed_m"))
    return audit.select(
        "run_date", "driver_id", "n_stops", "recomputed_m", "reported_m", ratio.alias("detour_ratio"),
        "load_units", "capacity_units", (F.col("load_units") > F.col("capacity_units")).alias("over_capacity"),
        "window_feasible", "repeated_stops", "unknown_stops", "replans")


def routes_near_point(spark: SparkSession, root: str) -> DataFrame:
    """Current routes whose stop-to-stop line passes within a distance of a point."""
    lat = float(session_param(spark, "near_lat", str(K.NEAR_ROUTE_LAT)))
    lon = float(session_param(spark, "near_lon", str(K.NEAR_ROUTE_LON)))
    dist = float(session_param(spark, "near_m", str(K.NEAR_ROUTE_M)))
    p = ecef_const(lat, lon)
    cur = IN.current_plans(spark, root)
    located = F.forall("stops", lambda s: s["lat"].isNotNull() & s["lon"].isNotNull())
    cur = cur.where((F.size("stops") >= 2) & located).withColumn("stops", R.sorted_stops(F.col("stops")))
    cur = cur.withColumn("_xyz", F.transform("stops", lambda s: F.struct(*[
        c.alias(n) for c, n in zip(ecef(s["lat"], s["lon"]), ("x", "y", "z"))])))
    cur = cur.withColumn("_m", pairwise(F.col("_xyz"), lambda a, b: segment_geodesic_m(
        p, (a["x"], a["y"], a["z"]), (b["x"], b["y"], b["z"]))))
    hit = F.exists("_m", lambda m: m <= dist)
    return cur.where(hit).select(
        F.concat(F.date_format("run_date", "yyyy-MM-dd"), F.lit("/"), F.col("driver_id")).alias("route_id"),
        "run_date", "driver_id")


def long_routes(spark: SparkSession, root: str) -> DataFrame:
    """Couriers whose current planned distance on a date reaches 200 km."""
    threshold = float(session_param(spark, "long_route_km", str(K.LONG_ROUTE_KM)))
    return REP.long_routes(IN.current_plans(spark, root), threshold)


def unassigned_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders that no current plan of the same date serves."""
    return REP.unassigned_orders(IN.clean(spark, root), IN.current_plans(spark, root))


def orders_on_multiple_routes(spark: SparkSession, root: str) -> DataFrame:
    """Orders planned more than once on the same date."""
    return REP.orders_on_multiple_routes(IN.current_plans(spark, root))


def service_level_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Per date and district, the share of clean orders that a current plan serves."""
    return REP.service_level(IN.clean(spark, root), IN.current_plans(spark, root))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per date, what became of the planned orders at the door: missed, delivered, at the first try, on time."""
    return REP.delivery_performance(IN.attempts(spark, root), IN.current_plans(spark, root), IN.warehouse_orders(spark, root))


def depot_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per date and depot: routes, stops, km and stops per route."""
    return REP.depot_daily_kpis(IN.current_plans(spark, root))


def approx_route_km_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of reported route km per date."""
    return REP.approx_route_km_quantiles(IN.current_plans(spark, root))


def run_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: roads written, routes planned and their total km."""
    from lastmile.operators import roads as RD
    roads = RD.roads_written(RD.process_roads(IN.extracts(spark, root)))
    return REP.run_summaries(roads, IN.current_plans(spark, root))

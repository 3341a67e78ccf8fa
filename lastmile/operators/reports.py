"""Reports over cleaned orders, courier reports and current route plans.

Reports aggregate each input on its own keys first and only then join the
small per-key results, so no join multiplies one side by the other (the daily
KPI view counts every route once, not once per order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.geo import floor_haversine_m
from lastmile.functions.parse import capacity_units, load_units, utc_date, window_minutes
from lastmile.functions.text import decimal_ratio, round_half_up
from lastmile.operators.couriers import available_couriers, routing_couriers
from lastmile.operators.spatial import assign_depot


# --------------------------------------------------------------------------- orders

def district_demand_summary(candidates: DataFrame, depot_lat: float = K.CENTRE_LAT,
                            depot_lon: float = K.CENTRE_LON) -> DataFrame:
    """Per district over all dates: orders, whole metres to the depot (sum, max), load units."""
    measured = candidates.select(
        "district", floor_haversine_m(F.lit(depot_lat), F.lit(depot_lon), F.col("lat"), F.col("lon")).alias("m"),
        load_units(F.col("weight_kg")).alias("u"))
    return measured.groupBy("district").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("m").cast("long").alias("sum_depot_m"),
        F.max("m").cast("long").alias("max_depot_m"), F.sum("u").cast("long").alias("load_units"))


def district_order_stats(orders: DataFrame) -> DataFrame:
    """Orders per (run_date, district), busiest first."""
    counts = orders.groupBy("run_date", "district").agg(F.count(F.lit(1)).alias("total_orders"))
    return counts.orderBy(F.desc("total_orders"), F.asc_nulls_first("district"), "run_date")


def repeated_orders(parcels: DataFrame) -> DataFrame:
    """Order ids landed in more than one record, with how often and when."""
    rows = parcels.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    agg = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("run_date").alias("n_run_dates"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"))
    return agg.where(F.col("n_rows") > 1)


def late_arrivals(candidates: DataFrame) -> DataFrame:
    """Clean orders landed on a day other than their UTC creation day, by lag."""
    lagged = candidates.where(F.col("created_at").isNotNull()).select(
        "run_date", F.datediff("run_date", utc_date(F.col("created_at"))).cast("int").alias("lag_days"))
    return (lagged.where(F.col("lag_days") != 0)
            .groupBy("run_date", "lag_days").agg(F.count(F.lit(1)).alias("n_orders")))


def approx_district_distinct(filtered: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per (run_date, district)."""
    return filtered.groupBy("run_date", "district").agg(
        F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_orders"))


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per run date; ``orders`` has one row per order id."""
    return orders.groupBy("run_date").agg(F.count("order_id").alias("total_orders"))


# --------------------------------------------------------------------------- routes

def planned_stops(current: DataFrame) -> DataFrame:
    """Distinct (run_date, order_id) served by some current plan."""
    return (current.select("run_date", F.explode("stops").alias("s"))
            .select("run_date", F.col("s.order_id").alias("order_id"))
            .where(F.col("order_id").isNotNull()).distinct())


def delivery_performance(attempts: DataFrame, current: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per run date: orders planned, missed, tried, delivered, delivered at the first try and on time.

    Scans are first reduced to one row per date and order, so the look back at an
    order's earlier dates and the joins move no single scans.  Orders that
    ``warehouse`` lacks have the default delivery window.
    """
    delivered = F.lower(F.trim("outcome")) == "delivered"
    tried = attempts.where(F.col("order_id").isNotNull()).groupBy("run_date", "order_id").agg(
        F.min("attempted_at").alias("first_at"), F.min(F.when(delivered, F.col("attempted_at"))).alias("delivered_at"))
    tried = tried.withColumn("ever_first_at", F.min("first_at").over(Window.partitionBy("order_id")))
    windows = warehouse.select(
        "order_id", window_minutes(F.col("delivery_window_start"), K.DEFAULT_WINDOW_START_MIN).alias("start"),
        window_minutes(F.col("delivery_window_end"), K.DEFAULT_WINDOW_END_MIN).alias("end"))
    minute = F.floor(F.pmod(F.unix_seconds("delivered_at"), F.lit(86_400)) / 60)
    on_time = minute.between(F.coalesce("start", F.lit(K.DEFAULT_WINDOW_START_MIN)),
                             F.coalesce("end", F.lit(K.DEFAULT_WINDOW_END_MIN)))
    orders = (tried.join(windows, "order_id", "left").withColumn("on_time", on_time).withColumn("tried", F.lit(True))
              .join(planned_stops(current).withColumn("planned", F.lit(True)), ["run_date", "order_id"], "full_outer"))
    counts = orders.groupBy("run_date").agg(
        F.count("planned").alias("planned_orders"),
        F.count_if(F.col("planned") & F.col("tried").isNull()).alias("missed_orders"),
        F.count("tried").alias("attempted_orders"), F.count("delivered_at").alias("delivered_orders"),
        F.count_if(F.col("delivered_at") <= F.col("ever_first_at")).alias("first_try_orders"),
        F.count_if("on_time").alias("on_time_orders"))
    dates = attempts.select("run_date").union(current.select("run_date")).distinct()
    return dates.join(counts, "run_date", "left").fillna(0).withColumn(
        "delivered_pct", decimal_ratio(F.col("delivered_orders") * 100, F.col("attempted_orders"), 2))


def unassigned_orders(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Clean orders no current plan of the same date serves."""
    return clean.join(planned_stops(current), ["run_date", "order_id"], "left_anti").select(
        "run_date", "order_id", "district")


def service_level(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Per (run_date, district): clean orders and the share a current plan serves."""
    planned = planned_stops(current).withColumn("_planned", F.lit(1))
    joined = clean.select("run_date", "order_id", "district").join(planned, ["run_date", "order_id"], "left")
    agg = joined.groupBy("run_date", "district").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("_planned").alias("n_planned"))
    return agg.withColumn("pct_planned", decimal_ratio(F.col("n_planned") * 100, F.col("n_orders"), 2))


def orders_on_multiple_routes(current: DataFrame) -> DataFrame:
    """(run_date, order_id) planned more than once over the day's current plans."""
    stops = (current.select("run_date", "driver_id", F.explode("stops").alias("s"))
             .select("run_date", "driver_id", F.col("s.order_id").alias("order_id"))
             .where(F.col("order_id").isNotNull()))
    agg = stops.groupBy("run_date", "order_id").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("driver_id").alias("n_routes"))
    return agg.where(F.col("n_occurrences") > 1)


def long_routes(current: DataFrame, threshold_km: float = K.LONG_ROUTE_KM) -> DataFrame:
    km = F.col("total_distance_m") / 1000
    return current.where(F.col("total_distance_m").isNotNull() & (km >= threshold_km)).select(
        "run_date", "driver_id", km.alias("total_km"))


def depot_daily_kpis(current: DataFrame) -> DataFrame:
    agg = current.groupBy("run_date", "depot_id").agg(
        F.count(F.lit(1)).alias("routes"), F.sum(F.size("stops")).cast("long").alias("stops"),
        F.sum("total_distance_m").alias("_m"))
    return agg.select("run_date", "depot_id", "routes", "stops",
                      decimal_ratio(F.col("_m"), F.lit(1000), 2).alias("total_km"),
                      decimal_ratio(F.col("stops"), F.col("routes"), 2).alias("stops_per_route"))


def approx_route_km_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    routes = current.where(F.col("total_distance_m").isNotNull()).select(
        "run_date", (F.col("total_distance_m") / 1000).alias("km"))
    agg = routes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.percentile_approx("km", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("run_date", "n_routes", F.col("q")[0].alias("p50_km"),
                      F.col("q")[1].alias("p90_km"), F.col("q")[2].alias("p99_km"))


def run_summaries(roads_per_date: DataFrame, current: DataFrame) -> DataFrame:
    plans = current.groupBy("run_date").agg(F.count(F.lit(1)).alias("routes"),
                                            F.sum("total_distance_m").alias("_m"))
    both = roads_per_date.join(plans, "run_date", "full_outer").fillna(0, subset=["roads_written", "routes"])
    return both.select("run_date", F.col("roads_written").cast("long"), F.col("routes").cast("long"),
                       decimal_ratio(F.col("_m"), F.lit(1000), 1).alias("total_km"))


# --------------------------------------------------------------------------- KPIs

def daily_kpis(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Daily KPIs from warehouse orders and current routes, each aggregated first."""
    per_day_orders = daily_order_counts(orders)
    per_day_routes = current.groupBy("run_date").agg(
        F.count_distinct("driver_id").alias("active_drivers"),
        F.sum("total_distance_m").alias("_m"), F.count("total_distance_m").alias("_n"))
    kpis = per_day_orders.join(per_day_routes, "run_date", "left").fillna(0, subset=["active_drivers"])
    return kpis.select(
        "run_date", "total_orders", F.col("active_drivers").cast("long"),
        decimal_ratio(F.col("_m"), F.col("_n") * 1000, 2).alias("avg_route_km"),
        decimal_ratio(F.col("_m"), F.lit(1000), 2).alias("total_km_driven"),
        decimal_ratio(F.col("total_orders"), F.col("active_drivers"), 1).alias("avg_orders_per_driver"))


def latest_row(kpis: DataFrame) -> DataFrame:
    """The row of the greatest run_date (none when empty)."""
    return kpis.orderBy(F.desc("run_date")).limit(1)


# --------------------------------------------------------------------------- drivers

def driver_report(drivers: DataFrame, current: DataFrame) -> DataFrame:
    """Every stored driver on every route date, with that day's route if any.

    The route dates are a small per-day set, read once as a scalar array and
    exploded onto the driver table; the routes are then joined by key.
    """
    dates = current.select(F.sort_array(F.collect_set("run_date"))).scalar()
    grid = drivers.select("driver_id", "home_district", "capacity_kg",
                          F.explode(dates).alias("run_date"))
    routes = current.select("run_date", "driver_id",
                            (F.col("total_distance_m") / 1000).alias("route_km"),
                            F.size("stops").cast("int").alias("total_stops"))
    report = grid.join(routes, ["run_date", "driver_id"], "left")
    return report.select("run_date", "driver_id", "home_district", "capacity_kg", "route_km", "total_stops") \
        .orderBy(F.desc_nulls_last("route_km"), "driver_id", "run_date")


def driver_report_display(report: DataFrame) -> DataFrame:
    return report.select("run_date", "driver_id",
                         F.coalesce(round_half_up(F.col("route_km"), 1), F.lit(0.0)).alias("route_km_display"),
                         F.coalesce(F.col("total_stops"), F.lit(0)).cast("int").alias("stops_display"))


def fleet_utilisation(report: DataFrame) -> DataFrame:
    agg = report.groupBy("run_date").agg(F.count(F.lit(1)).alias("total_drivers"),
                                         F.count("total_stops").alias("active_drivers"))
    return agg.withColumn("idle_drivers", F.col("total_drivers") - F.col("active_drivers"))


def driver_daily_stats(couriers: DataFrame, current: DataFrame) -> DataFrame:
    reported = couriers.groupBy("driver_id").agg(F.count_distinct("run_date").alias("days_reported"))
    routed = current.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("days_routed"), F.sum(F.size("stops")).cast("long").alias("total_stops"),
        (F.sum("total_distance_m") / 1000).alias("total_km"))
    both = reported.join(routed, "driver_id", "full_outer").fillna(
        0, subset=["days_reported", "days_routed", "total_stops"])
    return both.select("driver_id", F.col("days_reported").cast("long"), F.col("days_routed").cast("long"),
                       F.col("total_stops").cast("long"), "total_km")


# --------------------------------------------------------------------------- depots

def _per_depot_orders(clean: DataFrame, zones: DataFrame) -> DataFrame:
    return assign_depot(clean, zones).groupBy("run_date", "depot_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(load_units(F.col("weight_kg"))).cast("long").alias("demand_units"))


def depot_capacity_vs_demand(clean: DataFrame, couriers: DataFrame, zones: DataFrame) -> DataFrame:
    orders = _per_depot_orders(clean, zones)
    fleet = assign_depot(available_couriers(couriers), zones).groupBy("run_date", "depot_id").agg(
        F.count(F.lit(1)).alias("n_couriers"),
        F.sum(capacity_units(F.col("capacity_kg"))).cast("long").alias("capacity_units"))
    both = orders.join(fleet, ["run_date", "depot_id"], "full_outer").fillna(
        0, subset=["n_orders", "demand_units", "n_couriers", "capacity_units"])
    return both.select("run_date", "depot_id", "n_orders", "demand_units", "n_couriers", "capacity_units",
                       F.greatest(F.lit(0).cast("long"), F.col("demand_units") - F.col("capacity_units"))
                       .alias("shortfall_units"))


def routing_input_check(clean: DataFrame, couriers: DataFrame, zones: DataFrame) -> DataFrame:
    orders = assign_depot(clean, zones).groupBy("run_date", "depot_id").agg(F.count(F.lit(1)).alias("n_orders"))
    fleet = assign_depot(routing_couriers(couriers), zones).groupBy("run_date", "depot_id").agg(
        F.count(F.lit(1)).alias("n_couriers"))
    both = orders.join(fleet, ["run_date", "depot_id"], "full_outer").fillna(0, subset=["n_orders", "n_couriers"])
    status = (F.when(F.col("n_orders") == 0, "fail_no_orders")
              .when(F.col("n_couriers") == 0, "fail_no_couriers")
              .when(F.col("n_couriers") > F.col("n_orders"), "warn_more_couriers")
              .otherwise("ok"))
    return both.select("run_date", "depot_id", F.col("n_orders").cast("long"),
                       F.col("n_couriers").cast("long"), status.alias("status"))

"""Named queries over couriers, the driver table, KPIs and depots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.parse import load_units, window_minutes
from lastmile.operators import couriers as C
from lastmile.operators import orders as O
from lastmile.operators import rebalancing as RB
from lastmile.operators import reports as REP
from lastmile.operators import spatial as SP
from lastmile.operators import travel_time as TT
from lastmile.plans import inputs as IN
from lastmile.session import new_run_dir


def upsert_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse driver table after applying every courier report date in order."""
    return IN.drivers(spark, root).select(*C.DRIVER_COLUMNS)


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, active drivers, route km and orders per driver."""
    return REP.daily_kpis(O.first_dates(IN.clean(spark, root)), IN.current_plans(spark, root))


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The KPI row of the most recent run date."""
    return REP.latest_row(daily_kpis(spark, root))


def driver_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored driver on every route date with that day's distance and stops."""
    return REP.driver_report(IN.drivers(spark, root), IN.current_plans(spark, root))


def driver_report_display(spark: SparkSession, root: str) -> DataFrame:
    """Driver report values as displayed: km to one place, zeros for missing."""
    return REP.driver_report_display(driver_report(spark, root))


def fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per date: stored drivers, drivers with a route, idle drivers."""
    return REP.fleet_utilisation(driver_report(spark, root))


def driver_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per courier over all dates: days reported and routed, stops and km."""
    return REP.driver_daily_stats(IN.couriers(spark, root), IN.current_plans(spark, root))


def depot_capacity_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per date and depot: order demand against available courier capacity."""
    return REP.depot_capacity_vs_demand(IN.clean(spark, root), IN.couriers(spark, root), IN.zones(spark, root))


def depot_fleet_rebalancing(spark: SparkSession, root: str) -> DataFrame:
    """Per date: how much courier capacity depots with some to spare should lend to depots that are short."""
    return RB.rebalance(depot_capacity_vs_demand(spark, root), IN.van_hires(spark, root), IN.depots(spark, root))


def travel_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Minutes to the next stop in the latest week, as a stored model of the weeks before predicts them."""
    legs = TT.driven_legs(IN.attempts(spark, root))
    earlier, latest = TT.split_latest(legs, IN.attempts(spark, root))
    path = new_run_dir(spark, "travel_time_model")
    TT.train(earlier).save(path)
    return TT.predict(latest, TT.load(path))


def routing_input_check(spark: SparkSession, root: str) -> DataFrame:
    """Per date and depot: whether routing has orders and couriers."""
    return REP.routing_input_check(IN.clean(spark, root), IN.couriers(spark, root), IN.zones(spark, root))


def routing_nodes_with_depot(spark: SparkSession, root: str) -> DataFrame:
    """Routing input: each clean order with load and window minutes, plus one depot node per group."""
    orders = SP.assign_depot(IN.clean(spark, root), IN.zones(spark, root))
    order_nodes = orders.select(
        "run_date", "depot_id", F.col("order_id").alias("node_id"), F.lit(False).alias("is_depot"), "lat", "lon",
        load_units(F.col("weight_kg")).alias("demand_units"),
        window_minutes(F.col("delivery_window_start"), K.DEFAULT_WINDOW_START_MIN).alias("window_start_min"),
        window_minutes(F.col("delivery_window_end"), K.DEFAULT_WINDOW_END_MIN).alias("window_end_min"))
    groups = order_nodes.select("run_date", "depot_id").distinct()
    depots = IN.depots(spark, root).select("depot_id", "lat", "lon")
    depot_nodes = groups.join(depots, "depot_id", "left").select(
        "run_date", "depot_id", F.col("depot_id").alias("node_id"), F.lit(True).alias("is_depot"), "lat", "lon",
        F.lit(0).cast("long").alias("demand_units"), F.lit(0).alias("window_start_min"),
        F.lit(K.DAY_MIN).alias("window_end_min"))
    return order_nodes.unionByName(depot_nodes)

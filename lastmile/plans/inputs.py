"""Shared inputs of the named queries, each read from a table root folder.

A table root holds one Parquet dataset per table (``parcels.parquet``,
``couriers.parquet``, ...).  Derived inputs are lazy DataFrames; Catalyst
prunes the columns each query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import couriers as C
from lastmile.operators import orders as O
from lastmile.operators import routes as R
from lastmile.session import session_param
from lastmile.sources import tables
from lastmile.sources.dated import DatedTable


def parcels(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "parcels")


def couriers(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "couriers")


def extracts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "road_extracts")


def route_plans(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "route_plans")


def attempts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "delivery_attempts")


def van_hires(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "van_hires")


def street_ways(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "street_ways")


def depots(spark: SparkSession, root: str) -> DataFrame:
    return tables.depots(spark, root)


def zones(spark: SparkSession, root: str) -> DataFrame:
    return tables.zones(spark, root)


def candidates(spark: SparkSession, root: str) -> DataFrame:
    """Filtered, parsed, de-duplicated orders (no drop-rate gate)."""
    return O.clean_candidates(parcels(spark, root))


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders: the gated output of cleaning.

    When the session setting ``lastmile.silver_orders`` names a silver table
    written by the daily run, it is read directly (with column pruning and
    run-date partition filters); otherwise cleaning runs on the landed
    parcels, which reads every order column because the keep rule picks
    whole records.
    """
    silver = session_param(spark, "silver_orders")
    if silver:
        return DatedTable(spark, silver).read().select(*O.ORDER_COLUMNS)
    return O.clean_orders(parcels(spark, root))


def warehouse_orders(spark: SparkSession, root: str) -> DataFrame:
    return O.warehouse_orders(clean(spark, root))


def current_plans(spark: SparkSession, root: str) -> DataFrame:
    return R.current_plans(route_plans(spark, root))


def drivers(spark: SparkSession, root: str) -> DataFrame:
    return C.driver_table(couriers(spark, root))

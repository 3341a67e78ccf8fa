"""Named queries over landed map extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import roads as RD
from lastmile.plans import inputs as IN


def process_roads(spark: SparkSession, root: str) -> DataFrame:
    """Silver roads: one row per element with a highway tag, with parsed speed."""
    return RD.process_roads(IN.extracts(spark, root))


def select_delivery_roads(spark: SparkSession, root: str) -> DataFrame:
    """Ways of the delivery road classes that touch the road extract box."""
    return RD.select_delivery_roads(IN.extracts(spark, root))


def latest_road_network(spark: SparkSession, root: str) -> DataFrame:
    """One current version of every way across extracts, tiles and dates."""
    return RD.latest_road_network(IN.extracts(spark, root))


def road_length_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Current network size per road class: ways, km and mean speed."""
    return RD.road_length_by_class(RD.latest_road_network(IN.extracts(spark, root)))

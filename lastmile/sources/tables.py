"""Readers for the landed tables and small reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.sources.schemas import TABLES

# Fixed reference tables (depots, zones) are joined by broadcast; their size is
# checked first and anything above this many rows is left to the planner.
SMALL_TABLE_MAX_ROWS = 100_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table root with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def checked_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger inputs are left to AQE.

    Used for the fixed reference tables.  The count runs on a tiny input, and a
    table that has grown past ``max_rows`` falls back to a shuffled join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def depots(spark: SparkSession, root: str) -> DataFrame:
    return checked_broadcast(read_table(spark, root, "depots"))


def zones(spark: SparkSession, root: str) -> DataFrame:
    return checked_broadcast(read_table(spark, root, "zones"))

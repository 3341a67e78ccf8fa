"""Courier reports: daily snapshots reduced to per-day reports and the driver table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.parse import is_finite
from lastmile.operators.common import pick_per_key

COURIER_COLUMNS = ["driver_id", "lat", "lon", "capacity_kg", "status", "district", "run_date", "reported_at"]
DRIVER_COLUMNS = ["driver_id", "lat", "lon", "home_district", "capacity_kg", "status", "last_updated_at"]
# Stored with each driver, so that a later load knows which run dates have been applied.
APPLIED_DATES = ["first_run_date", "last_run_date"]


def latest_reports(couriers: DataFrame) -> DataFrame:
    """One report per (run_date, driver_id): the latest ``reported_at``."""
    return pick_per_key(couriers.select(*COURIER_COLUMNS), ["run_date", "driver_id"],
                        [F.col("reported_at")], largest=True)


def routing_couriers(couriers: DataFrame) -> DataFrame:
    """Latest daily report of each courier with a usable capacity (> 0, not NaN)."""
    latest = latest_reports(couriers)
    return latest.where(is_finite(F.col("capacity_kg")) & (F.col("capacity_kg") > 0))


def available_couriers(couriers: DataFrame) -> DataFrame:
    """Routing couriers whose latest report says exactly 'available'."""
    return routing_couriers(couriers).where(F.col("status") == "available")


def positioned_reports(couriers: DataFrame) -> DataFrame:
    """Reports that can update the driver table: position present and not NaN."""
    return couriers.where(is_finite(F.col("lat")) & is_finite(F.col("lon")))


def driver_state(reports: DataFrame) -> DataFrame:
    """Per driver: the report that fixes district and capacity, and the latest one.

    Reports are positioned ones only.  The first is the latest report of the
    earliest run date, the last is the latest report of the latest run date;
    remaining ties break on the report's other fields so the pick is stable.
    Both are order-based aggregates, so they combine map-side and do not
    depend on arrival order (the streaming upsert uses the same state).
    """
    first_order = F.struct(F.col("run_date"), -F.unix_micros("reported_at"),
                           F.col("district"), F.col("capacity_kg"))
    last_order = F.struct(F.col("run_date"), F.col("reported_at"), F.col("status"), F.col("lat"), F.col("lon"))
    return positioned_reports(reports).groupBy("driver_id").agg(
        F.min_by(F.struct("district", "capacity_kg", "run_date"), first_order).alias("first"),
        F.max_by(F.struct("lat", "lon", "status", "reported_at", "run_date"), last_order).alias("last"))


def driver_rows(state: DataFrame) -> DataFrame:
    """Driver table rows from ``driver_state``; a null status is stored as 'available'."""
    return state.select(
        "driver_id", F.col("last.lat").alias("lat"), F.col("last.lon").alias("lon"),
        F.col("first.district").alias("home_district"), F.col("first.capacity_kg").alias("capacity_kg"),
        F.coalesce(F.col("last.status"), F.lit("available")).alias("status"),
        F.col("last.reported_at").alias("last_updated_at"),
        F.col("first.run_date").alias("first_run_date"), F.col("last.run_date").alias("last_run_date"))


def driver_table(couriers: DataFrame) -> DataFrame:
    """Warehouse driver table after applying every run date in ascending order.

    Each day contributes its latest positioned report.  A driver's first day
    fixes ``home_district`` and ``capacity_kg``; its last day sets position,
    status (null stored as 'available') and ``last_updated_at``.  Rerunning
    dates or changing their order does not change the result.
    """
    return driver_rows(driver_state(couriers))


def merge_driver_table(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a driver table built from new reports into a stored one.

    Stored drivers keep their district and capacity; position, status and
    ``last_updated_at`` move to the report of the later run date, then the later
    report time, as when all dates are loaded at once.  Merging the same
    updates twice gives the same table.
    """
    s = stored.select(*DRIVER_COLUMNS, *APPLIED_DATES).alias("s")
    u = updates.select(*DRIVER_COLUMNS, *APPLIED_DATES).alias("u")
    newer = F.col("s.driver_id").isNull() | (
        F.col("u.driver_id").isNotNull()
        & (F.struct("u.last_run_date", "u.last_updated_at") > F.struct("s.last_run_date", "s.last_updated_at")))
    joined = s.join(u, F.col("s.driver_id") == F.col("u.driver_id"), "full_outer")

    def pick(c):
        return F.when(newer, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    def keep_first(c):
        return F.when(F.col("s.driver_id").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"u.{c}")).alias(c)

    return joined.select(
        F.coalesce("s.driver_id", "u.driver_id").alias("driver_id"),
        pick("lat"), pick("lon"),
        keep_first("home_district"), keep_first("capacity_kg"),
        pick("status"), pick("last_updated_at"),
        F.least("s.first_run_date", "u.first_run_date").alias("first_run_date"), pick("last_run_date"))

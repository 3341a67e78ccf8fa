"""Order cleaning: landed parcels to the silver and warehouse order tables.

Cleaning keeps a landed record when it has a non-empty id and valid
coordinates, parses its creation time, and keeps one record per
``(run_date, order_id)``: the earliest created, unparseable times last.  Each
run date is then gated on its drop rate; a date that loses too many records is
not published at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.parse import in_valid_box, iso_timestamp_utc
from lastmile.functions.text import decimal_ratio

ORDER_COLUMNS = ["order_id", "lat", "lon", "district", "priority", "weight_kg", "created_at",
                 "delivery_window_start", "delivery_window_end", "run_date"]


def keep_condition(order_id: Column | None = None) -> Column:
    """Record-level cleaning rule: non-empty id and valid coordinates."""
    oid = order_id if order_id is not None else F.col("order_id")
    return oid.isNotNull() & (oid != "") & in_valid_box(F.col("lat"), F.col("lon"))


def filter_orders(raw: DataFrame) -> DataFrame:
    """Valid records with ``created_at`` parsed to a timestamp (null if unparseable)."""
    return (raw.where(keep_condition())
            .withColumn("created_at", iso_timestamp_utc(F.col("created_at"))))


# Columns that break ties between records created at the same time, so the
# pick is the same on every run even when such records differ.
TIE_BREAK = ["lat", "lon", "district", "priority", "weight_kg", "delivery_window_start", "delivery_window_end"]


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One record per (run_date, order_id): earliest created_at, nulls last.

    The record is its own sort order, so each column is shuffled once.
    """
    record = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", *TIE_BREAK)
    first = orders.groupBy("run_date", "order_id").agg(F.min(record).alias("first"))
    return first.select("run_date", "order_id", "first.*").select(*ORDER_COLUMNS)


def clean_candidates(raw: DataFrame) -> DataFrame:
    """Filtered, parsed and de-duplicated orders, before the drop-rate gate."""
    return dedup_orders(filter_orders(raw.select(*ORDER_COLUMNS))).select(*ORDER_COLUMNS)


def drop_rates(raw: DataFrame, max_drop_pct: float = K.MAX_DROP_RATE_PCT) -> DataFrame:
    """Per run date: raw rows, kept rows, drop rate (half up, 2 places), pass flag.

    Cleaning keeps one row per valid id, so both counts come from one pass over
    the ids; rejected records share the null id.
    """
    ids = raw.groupBy("run_date", F.when(keep_condition(), F.col("order_id")).alias("order_id")).agg(
        F.count(F.lit(1)).alias("n"))
    rates = (ids.groupBy("run_date").agg(F.sum("n").alias("raw_rows"), F.count("order_id").alias("clean_rows"))
             .withColumn("drop_rate_pct",
                         decimal_ratio((F.col("raw_rows") - F.col("clean_rows")) * 100, F.col("raw_rows"), 2)))
    return rates.select("run_date", "raw_rows", "clean_rows", "drop_rate_pct",
                        (F.col("drop_rate_pct") <= F.lit(max_drop_pct)).alias("passed"))


def of_passing_dates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders of the run dates that passed the drop-rate gate (``rates``: one row per date)."""
    passing = rates.where("passed").select("run_date")
    return orders.join(F.broadcast(passing), "run_date", "left_semi").select(*ORDER_COLUMNS)


def clean_orders(raw: DataFrame, max_drop_pct: float = K.MAX_DROP_RATE_PCT) -> DataFrame:
    """Silver orders: kept records of every run date that passes the drop-rate gate."""
    return of_passing_dates(clean_candidates(raw), drop_rates(raw, max_drop_pct))


def first_dates(clean: DataFrame) -> DataFrame:
    """``order_id`` and the earliest run date that delivers it."""
    return clean.groupBy("order_id").agg(F.min("run_date").alias("run_date"))


def warehouse_orders(clean: DataFrame) -> DataFrame:
    """One row per order id, taken from its earliest run date (first write wins).

    The first date per id is a two-column aggregate (combined map-side), and
    the rows are picked by a semi-join on (order_id, run_date), so a reader
    that needs few columns reads only those.  ``clean`` has one row per
    (run_date, order_id).
    """
    return clean.join(first_dates(clean), ["order_id", "run_date"], "left_semi").select(*ORDER_COLUMNS)

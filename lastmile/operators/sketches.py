"""Distinct orders over any span of dates, from small summaries of each day.

A sketch (HyperLogLog) keeps a few kilobytes however many orders a district has, and
the sketches of several days unite into that of the whole span.  So the orders of a day are read
once, when they land.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.orders import filter_orders
from lastmile.sources.dated import DatedTable

SKETCH_BITS = 14            # 2 ** 14 registers: a standard error below 1%


def daily_sketches(parcels: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct valid order ids per run date and district (null is one of them)."""
    return filter_orders(parcels).groupBy("run_date", "district").agg(F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"))


def store_sketches(table: DatedTable, parcels: DataFrame, dates: Iterable[dt.date] | None = None) -> None:
    """Replace the summaries of ``dates`` (default: all in ``parcels``); those of other dates stay."""
    if dates is None:
        dates = [row.run_date for row in parcels.select("run_date").distinct().collect()]
    else:
        parcels = parcels.where(F.col("run_date").isin(list(dates)))
    table.replace(daily_sketches(parcels), dates)


def period_orders(table: DatedTable, days: Iterable[int] = (7, 28)) -> DataFrame:
    """``days, to_date, district, approx_orders`` for the calendar days up to each stored run date.

    An order that landed on several dates of a period counts once.  Periods in which a district has no
    orders have no row.
    """
    ends = F.array(*[F.lit(date) for date in sorted(table.dates())])
    spans = table.read().withColumn("days", F.explode(F.array(*[F.lit(d) for d in days])))
    reached = F.filter(ends, lambda end: end.between(F.col("run_date"), F.date_add("run_date", F.col("days") - 1)))
    return (spans.withColumn("to_date", F.explode(reached)).groupBy("days", "to_date", "district")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders")))

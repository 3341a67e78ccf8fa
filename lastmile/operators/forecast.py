"""Daily order forecasts per district from past daily counts.

The model is a damped seasonal-naive one, fit per district with plain
aggregates and windows over the (small) table of daily counts:

    forecast(d) = level * weekday_factor(weekday(d))

``level`` is the mean daily count of the last ``level_days`` days and
``weekday_factor`` the ratio of the district's mean count on that weekday to
its overall mean (1 when the history is too short).  Days without orders
in a district count as zero; dates on which no district has any are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.parse import normalised_district


def daily_counts(orders: DataFrame) -> DataFrame:
    """Orders per (district, run_date), districts trimmed and case-folded,
    with zero rows for days inside a district's history that had none."""
    counts = (orders.select(F.coalesce(normalised_district(F.col("district")), F.lit("(none)")).alias("district"),
                            "run_date")
              .groupBy("district", "run_date").agg(F.count(F.lit(1)).alias("orders")))
    last_day = counts.agg(F.max("run_date")).scalar()
    spans = counts.groupBy("district").agg(F.min("run_date").alias("first_day"))
    days = spans.select("district", F.explode(F.sequence("first_day", last_day)).alias("run_date"))
    # Dates without any order at all were held back by a quality gate, not idle.
    days = days.join(counts.select("run_date").distinct(), "run_date", "left_semi")
    return days.join(counts, ["district", "run_date"], "left").fillna(0, subset=["orders"])


def forecast_orders(orders: DataFrame, horizon_days: int = 7, level_days: int = 14,
                    min_weeks: int = 2) -> DataFrame:
    """Forecast orders per district for the ``horizon_days`` after the last run date."""
    daily = daily_counts(orders).withColumn("dow", F.dayofweek("run_date"))
    last_day = daily.agg(F.max("run_date")).scalar()
    daily = daily.withColumn("_age", F.datediff(last_day, F.col("run_date")))
    stats = daily.groupBy("district").agg(
        F.avg("orders").alias("_mean"),
        F.avg(F.when(F.col("_age") < level_days, F.col("orders"))).alias("_level"),
        F.countDistinct("run_date").alias("_days"),
        F.max("run_date").alias("_last"))
    by_dow = daily.groupBy("district", "dow").agg(F.avg("orders").alias("_dow_mean"))
    ahead = stats.select("district", "_mean", "_level", "_days", "_last",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_days"))
    ahead = ahead.withColumn("forecast_date", F.date_add("_last", F.col("horizon_days"))) \
                 .withColumn("dow", F.dayofweek("forecast_date"))
    joined = ahead.join(by_dow, ["district", "dow"], "left")
    factor = F.when((F.col("_days") >= 7 * min_weeks) & (F.col("_mean") > 0) & F.col("_dow_mean").isNotNull(),
                    F.col("_dow_mean") / F.col("_mean")).otherwise(F.lit(1.0))
    return joined.select("district", "forecast_date", F.col("horizon_days").cast("int"),
                         (F.coalesce("_level", F.lit(0.0)) * factor).alias("forecast_orders"))

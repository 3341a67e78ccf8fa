"""How long a courier needs to the next stop, learnt from past scans at the door.

A linear regression with a speed for each hour of the day, on working days and on the
weekly day of rest.  It is solved exactly from sums over the legs, so training is one pass over
any number of them.  Everything it uses is known when the courier leaves.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.geo import arc_minutes, haversine_m

MAX_LEG_MIN = 60
REST_DAY = 6                # Friday, in Spark's count from Sunday = 1
FIRST_HOUR, LAST_HOUR = 8, 20       # hours with a speed of their own; earlier and later ones share these
LEAST_MIN = 0.5


def driven_legs(attempts: DataFrame) -> DataFrame:
    """``run_date, driver_id, left_at, to_order_id, km, minutes`` between consecutive scans of different orders.

    Scans without a position are skipped.  A leg takes more than 0 and at most 60 minutes.
    """
    located = attempts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    day = Window.partitionBy("run_date", "driver_id").orderBy("attempted_at", "order_id")
    after = F.lead(F.struct("order_id", "lat", "lon", "attempted_at")).over(day)
    legs = located.withColumn("next", after).where(F.col("next.order_id") != F.col("order_id"))
    seconds = (F.unix_micros("next.attempted_at") - F.unix_micros("attempted_at")) / 1_000_000
    return legs.select("run_date", "driver_id", F.col("attempted_at").alias("left_at"), F.col("next.order_id").alias("to_order_id"),
                       (haversine_m(F.col("lat"), F.col("lon"), F.col("next.lat"), F.col("next.lon")) / 1000).alias("km"),
                       (seconds / 60).alias("minutes")).where((F.col("minutes") > 0) & (F.col("minutes") <= MAX_LEG_MIN))


def split_latest(legs: DataFrame, attempts: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """The legs before the last ``days`` run dates that have scans, and those of these dates."""
    last = attempts.select("run_date").distinct().orderBy(F.desc("run_date")).limit(days).agg(F.min("run_date")).first()[0]
    return legs.where(F.col("run_date") < F.lit(last)), legs.where(F.col("run_date") >= F.lit(last))


def features(km: Column, left_at: Column) -> Column:
    """The distance in the slot of its hour and kind of day, and the wait until deliveries start."""
    hour = F.least(F.greatest(F.hour(left_at), F.lit(FIRST_HOUR)), F.lit(LAST_HOUR)) - FIRST_HOUR
    slot = 2 * hour + F.when(F.dayofweek(left_at) == REST_DAY, 1).otherwise(0)
    speeds = [F.when(slot == i, km).otherwise(0.0) for i in range(2 * (LAST_HOUR - FIRST_HOUR + 1))]
    minute = 60 * F.hour(left_at) + F.minute(left_at)
    wait = F.greatest(F.lit(0), K.DEFAULT_WINDOW_START_MIN - minute - arc_minutes(km * 1000))
    return array_to_vector(F.array(*speeds, wait.cast("double")))


def train(legs: DataFrame) -> LinearRegressionModel:
    """Fit the model; ``save`` stores it and ``load`` reads it back.  There must be at least one leg."""
    rows = legs.select(features(F.col("km"), F.col("left_at")).alias("features"), F.col("minutes").alias("label"))
    # The slight penalty settles the speed of hours that no leg was driven in.
    return LinearRegression(solver="normal", regParam=0.001).fit(rows)


def load(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)


def predict(legs: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """``run_date, driver_id, left_at, to_order_id, actual_minutes, predicted_minutes`` for each leg."""
    scored = model.transform(legs.withColumn("features", features(F.col("km"), F.col("left_at"))))
    return scored.select("run_date", "driver_id", "left_at", "to_order_id", F.col("minutes").alias("actual_minutes"),
                         F.greatest(F.col("prediction"), F.lit(LEAST_MIN)).alias("predicted_minutes"))

"""Which depots should lend courier capacity to which, at the least distance.

Demand and capacity are added up per date and depot by Spark.  What is left per date is a
transport problem between the few depots, solved as a minimum-cost flow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.geo import floor_haversine_m
from lastmile.functions.parse import capacity_units
from lastmile.session import send_package_code

FAR = np.iinfo(np.int64).max // 4


def cheapest_moves(spare: np.ndarray, short: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Whole units to move from each row to each column, as many as possible at the least total cost.

    Successive shortest paths: each round sends units along the cheapest way from a place that still has
    some to one that still lacks some.  A way may take back earlier moves, which is what keeps the total least.
    """
    spare, short = spare.copy(), short.copy()
    moved = np.zeros(cost.shape, np.int64)
    while spare.any() and short.any():
        # Cost of the cheapest way to each row and column, and the place before it (-1: the way starts there).
        row, row_from = np.where(spare > 0, 0, FAR), np.full(len(spare), -1)
        column, column_from = np.full(len(short), FAR), np.full(len(short), -1)
        changed = True
        while changed:
            there = row[:, None] + cost
            better = there.min(0) < column
            column[better], column_from[better] = there.min(0)[better], there.argmin(0)[better]
            back = np.where(moved > 0, column - cost, FAR)
            better = back.min(1) < row
            row[better], row_from[better] = back.min(1)[better], back.argmin(1)[better]
            changed = better.any()
        end = int(np.argmin(np.where(short > 0, column, FAR)))
        steps, at = [], end
        while at >= 0:
            start = column_from[at]
            steps.append((start, at, 1))
            at = row_from[start]
            if at >= 0:
                steps.append((start, at, -1))
        amount = min(spare[start], short[end], *(moved[i, j] for i, j, sign in steps if sign < 0))
        for i, j, sign in steps:
            moved[i, j] += sign * amount
        spare[start] -= amount
        short[end] -= amount
    return moved


def _plan_date(pairs: pd.DataFrame) -> pd.DataFrame:
    table = pairs.pivot(index="from_depot", columns="to_depot", values="distance_m")
    spare = pairs.groupby("from_depot")["spare_units"].first().loc[table.index].to_numpy()
    short = pairs.groupby("to_depot")["short_units"].first().loc[table.columns].to_numpy()
    moved = pd.DataFrame(cheapest_moves(spare, short, table.to_numpy()), table.index, table.columns).stack()
    return pairs.assign(move_units=moved.loc[pd.MultiIndex.from_frame(pairs[["from_depot", "to_depot"]])].to_numpy())


def rebalance(capacity: DataFrame, hires: DataFrame, depots: DataFrame) -> DataFrame:
    """Per date, what each depot with capacity to spare should lend to each one that is short.

    ``capacity`` has ``run_date, depot_id, demand_units, capacity_units``; hired vans add to it (none for
    a null, NaN, zero or negative load).  Every pair of a spare and a short depot has a row, also when
    nothing moves.  Depots that ``depots`` lacks are left out.
    """
    send_package_code()
    vans = hires.where(F.col("capacity_kg") > 0).groupBy("run_date", "depot_id").agg(F.sum(capacity_units(F.col("capacity_kg"))).alias("hired_units"))
    places = depots.select("depot_id", "lat", "lon")
    left = capacity.join(vans, ["run_date", "depot_id"], "full_outer").join(places, "depot_id").withColumn(
        "left_units", F.coalesce("capacity_units", F.lit(0)) + F.coalesce("hired_units", F.lit(0)) - F.coalesce("demand_units", F.lit(0)))
    spare = left.where(F.col("left_units") > 0).select("run_date", F.col("depot_id").alias("from_depot"), F.col("left_units").alias("spare_units"),
                                                       F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"))
    short = left.where(F.col("left_units") < 0).select("run_date", F.col("depot_id").alias("to_depot"), (-F.col("left_units")).alias("short_units"),
                                                       F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    # At most a quarter of the square of the few depots for each date.
    pairs = spare.join(short, "run_date").select(
        "run_date", "from_depot", "to_depot", "spare_units", "short_units",
        floor_haversine_m(F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon")).alias("distance_m"))
    return pairs.groupBy("run_date").applyInPandas(
        _plan_date, "run_date date, from_depot string, to_depot string, spare_units long, short_units long, distance_m long, move_units long")

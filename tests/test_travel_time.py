"""The travel time model against a straight line, and against its own future."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastmile.operators import travel_time
from lastmile.plans import fleet
from lastmile.plans import inputs as IN
from lastmile.sources.schemas import DELIVERY_ATTEMPTS


def test_error_is_at_most_four_fifths_of_a_straight_line(spark, sf001):
    attempts = IN.attempts(spark, sf001)
    earlier, latest = travel_time.split_latest(travel_time.driven_legs(attempts), attempts)
    known, unseen = earlier.toPandas(), latest.toPandas()
    slope, start = np.polyfit(known["km"], known["minutes"], 1)
    line = (unseen["minutes"] - start - slope * unseen["km"]).abs().mean()
    got = fleet.travel_time_model(spark, sf001).toPandas()
    assert len(got) == len(unseen) > 100 and not got.duplicated(["run_date", "driver_id", "left_at"]).any()
    assert (got["predicted_minutes"] > 0).all()
    assert (got["actual_minutes"] - got["predicted_minutes"]).abs().mean() <= 0.8 * line
    assert earlier.agg(F.max("run_date")).first()[0] < latest.agg(F.min("run_date")).first()[0]
    assert latest.select("run_date").distinct().count() == 7


def test_legs(spark):
    """Made-up scans: copies, a scan without a position, a long break, and a change at the same second."""
    day, t = dt.date(2025, 3, 3), dt.datetime(2025, 3, 3, 10)
    scans = [("a", 0, 30.0), ("a", 0, 30.0), ("a", 1, 30.0), ("lost", 3, None), ("b", 11, 30.01), ("c", 11, 30.01), ("d", 72, 30.0), ("e", 132, 30.02)]
    rows = [(o, "D1", lat, 31.2, "delivered", day, t + dt.timedelta(minutes=m)) for o, m, lat in scans]
    legs = travel_time.driven_legs(spark.createDataFrame(rows, DELIVERY_ATTEMPTS)).orderBy("left_at").collect()
    assert [(r.to_order_id, r.minutes) for r in legs] == [("b", 10.0), ("e", 60.0)]
    assert legs[0].km == pytest.approx(1.112, abs=0.001)

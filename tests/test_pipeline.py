"""The daily run and the demand forecast."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lastmile.operators import forecast as FC
from lastmile.plans import inputs as IN


def test_forecast_beats_naive_on_held_out_week(spark, sf001):
    clean = IN.clean(spark, sf001)
    last = clean.agg(F.max("run_date")).first()[0]
    cutoff = last - dt.timedelta(days=7)
    history = clean.where(F.col("run_date") <= cutoff)
    actual = {(r.district, r.run_date): r.orders for r in FC.daily_counts(clean).collect() if r.run_date > cutoff}
    forecast = {(r.district, r.forecast_date): r.forecast_orders for r in FC.forecast_orders(history).collect()}
    hist = FC.daily_counts(history)
    last_value = {r.district: r.orders for r in hist.where(F.col("run_date") == cutoff).collect()}
    keys = [k for k in actual if k in forecast]
    assert len(keys) >= 0.9 * len(actual)
    model_err = sum(abs(forecast[k] - actual[k]) for k in keys) / len(keys)
    naive_err = sum(abs(last_value.get(k[0], 0) - actual[k]) for k in keys) / len(keys)
    assert model_err < naive_err

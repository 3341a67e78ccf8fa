"""Sinks, versioned tables and warehouse merges: round trips and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lastmile.operators import couriers as C
from lastmile.plans import inputs as IN
from lastmile.sources.schemas import COURIERS

D1, D2 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="lastmile-store-")


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _report(driver, day, hour, lat=30.0, status="available", cap=30.0, district="Home"):
    return (driver, lat, 31.2, cap, status, district, day, dt.datetime(day.year, day.month, day.day, hour))


def test_driver_upsert_keeps_first_district_and_capacity(spark):
    reports = spark.createDataFrame([
        _report("d1", D1, 4, lat=30.0, status="busy", cap=30.0, district="Home"),
        _report("d1", D1, 6, lat=30.01, status=None, cap=30.0, district="Home"),
        _report("d1", D2, 5, lat=30.02, status="offline", cap=50.0, district="Away"),
        _report("d1", D2, 7, lat=None, status="available", cap=50.0, district="Away"),
        _report("d2", D2, 5, lat=30.03, status=None, cap=20.0, district=None)], COURIERS)
    table = {r.driver_id: r for r in C.driver_table(reports).collect()}
    d1 = table["d1"]
    assert (d1.lat, d1.status, d1.home_district, d1.capacity_kg) == (30.02, "offline", "Home", 30.0)
    assert table["d2"].status == "available" and table["d2"].home_district is None
    first = C.driver_table(reports.where(F.col("run_date") == D1))
    later = C.driver_table(reports.where(F.col("run_date") == D2))
    merged = C.merge_driver_table(first, later)
    same_rows(merged, C.driver_table(reports))
    same_rows(C.merge_driver_table(merged, later), merged)          # rerun changes nothing


def test_later_run_date_wins_although_its_report_is_older(spark):
    # Made-up reports: the second day's report carries a time of the day before.
    day1 = spark.createDataFrame([_report("d1", D1, 9, lat=30.0)], COURIERS)
    day2 = spark.createDataFrame([("d1", 30.5, 31.2, 30.0, "busy", "Home", D2, dt.datetime(2025, 3, 3, 8))], COURIERS)
    at_once = C.driver_table(day1.unionByName(day2))
    assert at_once.first().lat == 30.5
    same_rows(C.merge_driver_table(C.driver_table(day1), C.driver_table(day2)), at_once)
    same_rows(C.merge_driver_table(at_once, C.driver_table(day1)), at_once)


def test_route_stop_json_round_trips_with_nulls(spark, odd):
    import json
    import math
    from lastmile.plans import routes as PR
    got = {(r.run_date, r.driver_id): (r.stops_json, r.n_stops) for r in PR.route_stop_json(spark, odd).collect()}
    plans = {(r.run_date, r.driver_id): r.stops for r in IN.current_plans(spark, odd).collect()}
    assert got.keys() == plans.keys()
    for key, stops in plans.items():
        text, n = got[key]
        parsed = json.loads(text)
        assert n == len(parsed) == len(stops)
        for s, p in zip(stops, parsed):
            if s is None:
                assert p is None
                continue
            assert set(p) == {"order_id", "lat", "lon", "sequence"}
            for field in ("order_id", "sequence"):
                assert p[field] == s[field]
            for field in ("lat", "lon"):
                assert (p[field] is None and s[field] is None) or p[field] == s[field] or (
                    math.isnan(p[field]) and math.isnan(s[field]))

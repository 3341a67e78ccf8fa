"""Dated tables, stages that run alone, quarantine and route timetables."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.operators import routes as R
from lastmile.sources.dated import DatedTable

DAY = dt.date(2024, 5, 1)
NEXT = DAY + dt.timedelta(days=1)


def files(folder: str) -> set[tuple[str, int]]:
    return {(str(p), p.stat().st_mtime_ns) for p in Path(folder).rglob("*.parquet")}


def test_dated_table_replaces_whole_dates(spark):
    table = DatedTable(spark, tempfile.mkdtemp(prefix="lastmile-dated-") + "/t")
    with pytest.raises(ValueError):
        table.read()
    rows = spark.createDataFrame([(1, DAY), (2, NEXT)], "id int, run_date date")
    table.replace(rows, [DAY, NEXT])
    before = files(table.path)
    table.replace(rows.where("id = 1").withColumn("id", F.lit(3)), [DAY])
    assert sorted(map(tuple, table.read().collect())) == [(2, NEXT), (3, DAY)]
    table.replace(rows.where("false"), [DAY])
    assert list(map(tuple, table.read().collect())) == [(2, NEXT)]
    assert table.read([DAY]).count() == 0
    assert before <= files(table.path)          # nothing that was written has been touched
    rows.write.partitionBy("run_date").parquet(f"{table.path}/rows/write=unfinished")
    assert table.read().count() == 1            # rows that were never logged are not seen


def test_timetable_against_all_schedules(spark):
    # Routes made up for the test: (latitude, window start, window end) of each stop.
    routes = [[(30.05, 540, 600), (30.10, 560, 640), (30.02, 600, 700)], [(30.2, 0, 1440)], [(30.1, 600, 610), (30.1, 700, 720)],
              [(30.06, 600, 620), (30.07, 640, 645), (30.08, 676, 700)], [(30.3, 0, 20), (30.05, 0, 1440)]]
    rows = [(i, K.CENTRE_LAT, K.CENTRE_LON, [(lat, K.CENTRE_LON, ws, we) for lat, ws, we in stops]) for i, stops in enumerate(routes)]
    table = spark.createDataFrame(
        rows, "id int, depot_lat double, depot_lon double, visits array<struct<lat:double,lon:double,ws:int,we:int>>")
    table = table.withColumn("w", R.arrival_windows(F.col("visits"))).withColumn("m", R.leg_minutes(F.col("visits")))
    found = 0
    for r in table.withColumn("times", R.timetable(F.col("w"), F.col("m"))).collect():
        windows = [(0, 1440), *[(ws, we) for _, ws, we in routes[r.id]], (0, 1440)]
        reached = [set(range(1441))]
        for (start, end), minutes in zip(windows[1:], r.m):
            reached.append({t + minutes + wait for t in reached[-1] for wait in range(31)} & set(range(start, end + 1)))
        assert [t.position for t in r.times] == list(range(1, len(windows)))
        if not reached[-1]:
            assert all(t.arrival_min is None and t.departure_min is None and t.wait_min is None for t in r.times)
            continue
        found += 1
        usable = [{min(reached[-1])}]
        for times, minutes in zip(reached[-2::-1], r.m[::-1]):
            usable.insert(0, {t for t in times if any(t + minutes + wait in usable[0] for wait in range(31))})
        best = [max(times) for times in usable]
        assert [t.arrival_min for t in r.times] == best[1:]
        assert [t.departure_min for t in r.times] == [a - m for a, m in zip(best[1:], r.m)]
        assert [t.wait_min for t in r.times] == [a - m - b for a, b, m in zip(best[1:], best, r.m)]
    assert 0 < found < len(routes)

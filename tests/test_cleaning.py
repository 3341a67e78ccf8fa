"""Cleaning, validation and gates on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from lastmile.operators import orders as O
from lastmile.sources.schemas import PARCELS

D1 = dt.date(2025, 3, 3)
D2 = dt.date(2025, 3, 4)


def sphere_m(lat1, lon1, lat2, lon2, r=6_371_000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(a))


def parcel(order_id="a", lat=30.0, lon=31.2, district="X", priority="high", weight=2.0,
           created="2025-03-03T01:00:00", ws="09:00", we="21:00", run_date=D1):
    return (order_id, lat, lon, district, priority, weight, created, ws, we, run_date)


def test_filters_keep_inclusive_bounds_and_drop_bad_rows(spark):
    rows = [parcel("keep-lo", 29.5, 31.0), parcel("keep-hi", 30.5, 31.8), parcel(None),
            parcel("", 30.0, 31.2), parcel("nan-lat", float("nan"), 31.2), parcel("out", 30.5001, 31.2),
            parcel("null-lon", 30.0, None), parcel("bad-ts", created="x")]
    out = {r.order_id: r for r in O.clean_candidates(spark.createDataFrame(rows, PARCELS)).collect()}
    assert set(out) == {"keep-lo", "keep-hi", "bad-ts"}
    assert out["bad-ts"].created_at is None


def test_dedup_keeps_earliest_with_nulls_last_and_exact_ids(spark):
    rows = [parcel("a", created="2025-03-03T02:00:00", district="late"),
            parcel("a", created="2025-03-03T01:00:00", district="early"),
            parcel("a", created=None, district="none"),
            parcel("A", created="2025-03-03T00:00:00", district="upper"),
            parcel("b", created=None, district="only-null"),
            parcel("a", created="2025-03-02T00:00:00", district="other-date", run_date=D2)]
    out = {(r.run_date, r.order_id): r.district for r in O.clean_candidates(spark.createDataFrame(rows, PARCELS)).collect()}
    assert out == {(D1, "a"): "early", (D1, "A"): "upper", (D1, "b"): "only-null", (D2, "a"): "other-date"}


@pytest.mark.parametrize("dropped,passes", [(25, True), (26, False)])
def test_drop_rate_gate(spark, dropped, passes):
    rows = [parcel(f"o{i}") for i in range(500 - dropped)] + [parcel(None) for _ in range(dropped)]
    raw = spark.createDataFrame(rows, PARCELS)
    rate = O.drop_rates(raw).first()
    assert rate.raw_rows == 500 and rate.passed is passes
    assert rate.drop_rate_pct == pytest.approx(dropped / 5)
    assert O.clean_orders(raw).count() == (500 - dropped if passes else 0)


def test_repeats_across_dates_are_not_drops(spark):
    raw = spark.createDataFrame([parcel("a"), parcel("a", run_date=D2)], PARCELS)
    rates = {r.run_date: r.drop_rate_pct for r in O.drop_rates(raw).collect()}
    assert rates == {D1: 0.0, D2: 0.0}


def test_warehouse_orders_first_date_wins(spark):
    raw = spark.createDataFrame([parcel("a", district="first", run_date=D1),
                                 parcel("a", district="second", run_date=D2)], PARCELS)
    rows = O.warehouse_orders(O.clean_orders(raw)).collect()
    assert [(r.order_id, r.district, r.run_date) for r in rows] == [("a", "first", D1)]


def _extract(eid, elements, run_date=D1, fetched=dt.datetime(2025, 3, 3, 3, 0)):
    return (eid, run_date, "T1", fetched, elements)


def _way(wid, tags, geometry, kind="way"):
    return {"type": kind, "id": wid, "tags": tags, "geometry": geometry}

"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lastmile.operators import orders as O
from lastmile.plans import inputs as IN
from lastmile.plans import orders as PO
from lastmile.plans import routes as PR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_order_estimates_within_bound(spark, data_dir, folder):
    root = str(data_dir / folder)
    exact = {(r.run_date, r.district): r.n for r in O.filter_orders(IN.parcels(spark, root)).groupBy(
        "run_date", "district").agg(F.count_distinct("order_id").alias("n")).collect()}
    approx = {(r.run_date, r.district): r.approx_orders
              for r in PO.approx_district_distinct_orders(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        allowed = max(math.ceil(0.05 * n), 1)
        assert abs(approx[key] - n) <= allowed, (key, n, approx[key])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_route_km_quantiles_pick_a_route_near_the_exact_rank(spark, data_dir, folder):
    root = str(data_dir / folder)
    kms = {}
    for r in IN.current_plans(spark, root).where(F.col("total_distance_m").isNotNull()).collect():
        kms.setdefault(r.run_date, []).append(r.total_distance_m / 1000)
    for row in PR.approx_route_km_quantiles(spark, root).collect():
        values = sorted(kms[row.run_date])
        n = len(values)
        assert row.n_routes == n
        slack = max(math.ceil(0.01 * n), 1)
        for q, got in ((0.5, row.p50_km), (0.9, row.p90_km), (0.99, row.p99_km)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (row.run_date, q, got)

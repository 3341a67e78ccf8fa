"""Capacity moves between depots against an exhaustive search, and zones against a pairwise test."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np

from lastmile.operators.rebalancing import cheapest_moves, rebalance
from lastmile.operators.spatial import assign_zone
from lastmile.sources.schemas import DEPOTS, VAN_HIRES, ZONES

DATE = dt.date(2025, 3, 3)


def least_cost(spare, short, cost) -> int:
    """Every way to hand out the units, one row after the other."""
    if not len(spare):
        return 0
    best = {tuple(short): 0}
    total = min(sum(spare), sum(short))
    for i, units in enumerate(spare):
        nxt = {}
        for left, paid in best.items():
            for give in itertools.product(*[range(min(units, s) + 1) for s in left]):
                if sum(give) <= units:
                    key = tuple(s - g for s, g in zip(left, give))
                    value = paid + int(np.dot(give, cost[i]))
                    nxt[key] = min(nxt.get(key, value), value)
        best = nxt
    return min(paid for left, paid in best.items() if sum(short) - sum(left) == total)


def test_moves_cost_as_little_as_an_exhaustive_search_finds():
    rng = np.random.default_rng(2)
    for _ in range(150):
        spare, short = rng.integers(1, 6, rng.integers(1, 4)), rng.integers(1, 6, rng.integers(1, 4))
        cost = rng.integers(0, 9, (len(spare), len(short)))
        moved = cheapest_moves(spare, short, cost)
        assert (moved >= 0).all() and (moved.sum(1) <= spare).all() and (moved.sum(0) <= short).all()
        assert moved.sum() == min(spare.sum(), short.sum())
        assert (moved * cost).sum() == least_cost(spare.tolist(), short.tolist(), cost)


def test_rebalancing_counts_hired_vans_and_keeps_idle_pairs(spark):
    depots = spark.createDataFrame([("A", "", 30.0, 31.0), ("B", "", 30.0, 31.1), ("C", "", 30.0, 31.3)], DEPOTS)
    capacity = spark.createDataFrame([(DATE, "A", 0, 500), (DATE, "B", 900, 100), (DATE, "C", 100, 50), (DATE, "lost", 0, 9000)],
                                     "run_date date, depot_id string, demand_units long, capacity_units long")
    hires = spark.createDataFrame([("h1", "B", DATE, 60.0), ("h2", "B", DATE, float("nan")), ("h3", "B", DATE, None), ("h4", "A", DATE, -5.0),
                                   ("h5", "C", dt.date(2025, 3, 4), 10.0)], VAN_HIRES)
    rows = {(r.from_depot, r.to_depot): r for r in rebalance(capacity, hires, depots).collect()}
    assert {k: (r.spare_units, r.short_units, r.move_units) for k, r in rows.items()} == {("A", "B"): (500, 200, 200), ("A", "C"): (500, 50, 50)}
    assert 9600 < rows["A", "B"].distance_m < 9700


def test_zones_equal_the_pairwise_test(spark):
    rng = np.random.default_rng(4)
    zones = [(f"Zone {i}", f"D{i % 3}", a, a + 0.05, b, b + 0.07) for i, (a, b) in enumerate((30 + rng.integers(0, 20, (12, 2)) / 100).tolist())]
    typed = [None, "", " zone 3 ", "ZONE 7", "Zone 99"]
    orders = [(DATE, f"o{i}", 29.98 + float(a) / 100, 29.98 + float(b) / 100, typed[i % 5])     # many lie on the edges
              for i, (a, b) in enumerate(rng.integers(0, 32, (600, 2)))] + [(DATE, "lost", None, 30.0, "Zone 1")]

    def metres(lat, lon, z):
        p, q, r, s = map(math.radians, (lat, lon, (z[2] + z[3]) / 2, (z[4] + z[5]) / 2))
        return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    want = {}
    for _, order_id, lat, lon, district in orders:
        inside = [z for z in zones if lat is not None and z[2] <= lat <= z[3] and z[4] <= lon <= z[5]]
        own = (district or "").strip().lower()
        best = min(inside, key=lambda z: (z[0].lower() != own, round(metres(lat, lon, z), 6), z[0]), default=None)
        want[order_id] = (len(inside), best and best[0], best[1] if best else "DEP-01", bool(best) and best[0].lower() == own)
    table = spark.createDataFrame(orders, "run_date date, order_id string, lat double, lon double, district string")
    got = assign_zone(table, spark.createDataFrame(zones, ZONES)).collect()
    assert {r.order_id: (r.n_zones, r.zone, r.depot_id, r.typed_ok) for r in got} == want and len(got) == len(want)
    assert {n for n, *_ in want.values()} >= {0, 1, 2}

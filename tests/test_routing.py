"""Route planners: every plan they return must satisfy the constraints."""

from __future__ import annotations

import datetime as dt
import itertools
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from lastmile.sources.schemas import ZONES

D1 = dt.date(2025, 3, 3)
DEPOT = (30.0444, 31.2357)


def test_depot_assignment_folds_case_and_spaces(spark):
    from lastmile.operators.spatial import assign_depot
    zones = spark.createDataFrame([("Wadi Sarat", "DEP-02", 0.0, 1.0, 0.0, 1.0)], ZONES)
    df = spark.createDataFrame([(" wadi SARAT ",), ("Nowhere",), (None,)], "district string")
    got = {r.district: r.depot_id for r in assign_depot(df, zones).collect()}
    assert got == {" wadi SARAT ": "DEP-02", "Nowhere": "DEP-01", None: "DEP-01"}


# ------------------------------------------------------------------ local search


def trip_minutes(route, minutes, ws, we) -> int | None:
    """Total arc minutes of a trip, or None when no start and waits of up to 30 minutes meet every window."""
    reachable, total = set(range(1441)), 0
    for a, b in zip([0, *route], [*route, 0]):
        arc = int(minutes[a, b])
        reachable = {t + arc + wait for t in reachable for wait in range(31)} & set(range(int(ws[b]), int(we[b]) + 1))
        total += arc
    return total if reachable else None

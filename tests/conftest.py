"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from lastmile.session import build_session

TABLES = ["parcels", "couriers", "road_extracts", "route_plans", "delivery_attempts", "depots", "zones"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="lastmile-tests-")
    session = build_session(
        "lastmile-tests", master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if v is None or (not isinstance(v, (list, dict, str, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, (dt.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def frames_equal(spark_df, duck_df: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Assert two results hold the same rows (by key), doubles within tolerance."""
    left = spark_df.toPandas()
    assert sorted(left.columns) == sorted(duck_df.columns), (list(left.columns), list(duck_df.columns))
    cols = list(left.columns)
    right = duck_df[cols]
    assert len(left) == len(right), (len(left), len(right))

    def keyed(df):
        rows = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in key)
            assert k not in rows, f"duplicate key {k}"
            rows[k] = {c: _norm(rec[c]) for c in cols}
        return rows

    lk, rk = keyed(left), keyed(right)
    assert set(lk) == set(rk), (sorted(set(lk) - set(rk), key=str)[:5], sorted(set(rk) - set(lk), key=str)[:5])
    for k, lrow in lk.items():
        rrow = rk[k]
        for c in cols:
            a, b = lrow[c], rrow[c]
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or a == "NaN" or b == "NaN":
                    assert a == b, (k, c, a, b)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)

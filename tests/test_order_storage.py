"""Stored daily summaries and order files that each cover a small area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastmile.operators import order_files, sketches
from lastmile.operators.common import numbered
from lastmile.operators.orders import filter_orders
from lastmile.operators.spatial import within_radius
from lastmile.plans import inputs as IN
from lastmile.session import new_run_dir
from lastmile.sources.dated import DatedTable


def exact_counts(parcels, days) -> dict:
    found = {}
    for r in filter_orders(parcels).select("run_date", "district", "order_id").collect():
        found.setdefault((r.run_date, r.district), set()).add(r.order_id)
    ends = [r.run_date for r in parcels.select("run_date").distinct().collect()]
    want = {}
    for n in days:
        for end in ends:
            for (date, district), ids in found.items():
                if end - dt.timedelta(days=n - 1) <= date <= end:
                    want.setdefault((n, end, district), set()).update(ids)
    return {key: len(ids) for key, ids in want.items()}


def test_periods_from_stored_summaries(spark, odd):
    parcels = IN.parcels(spark, odd)
    dates = sorted(r.run_date for r in parcels.select("run_date").distinct().collect())
    table = DatedTable(spark, new_run_dir(spark, "sketches"))
    sketches.store_sketches(table, parcels.where(F.col("run_date") <= dates[40]).limit(50), dates[:41])      # a first, incomplete landing
    sketches.store_sketches(table, parcels, dates[:41])
    sketches.store_sketches(table, parcels, dates[41:])
    want = exact_counts(parcels, (1, 7, 28))
    got = {(r.days, r.to_date, r.district): r.approx_orders for r in sketches.period_orders(table, (1, 7, 28)).collect()}
    assert set(got) == set(want)
    for key, exact in want.items():
        assert abs(got[key] - exact) <= max(1, -(-exact // 20)), (key, got[key], exact)


def test_order_files_are_small_and_searches_skip_most(spark, sf001):
    orders = IN.warehouse_orders(spark, sf001)
    # Made-up orders that all lie at one point fill more than one file.
    orders = orders.unionByName(orders.limit(700).withColumn("order_id", F.concat(F.lit("x"), "order_id")).withColumns(
        {"lat": F.lit(30.05), "lon": F.lit(31.25)})).checkpoint()
    path = new_run_dir(spark, "order_files")
    order_files.write_order_files(orders, path, max_rows=300)
    stored = order_files.read_order_files(spark, path)
    assert stored.count() == orders.count() == stored.select("order_id").distinct().count()
    assert set(stored.columns) == {*orders.columns, "file_id"}
    boxes = spark.read.parquet(f"{path}/boxes").toPandas()
    assert boxes["n_orders"].max() <= 300 and len(boxes) <= 2 * -(-orders.count() // 300)
    whole = (boxes["north"].max() - boxes["south"].min()) * (boxes["east"].max() - boxes["west"].min())
    assert ((boxes["north"] - boxes["south"]) * (boxes["east"] - boxes["west"])).sum() <= 2 * whole
    assert stored.select("file_id", F.input_file_name()).distinct().count() == len(boxes)
    found = order_files.search_files(spark, path, 30.06, 31.24, 2000)
    assert found.collect() == within_radius(orders, 30.06, 31.24, 2000).collect() != []
    assert len(found.inputFiles()) > 0
    opened = order_files.search_files(spark, path, 30.06, 31.24, 2000)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [file_id" in opened


def test_rows_are_numbered_within_groups_of_any_size(spark):
    df = spark.range(5000).select((F.col("id") % 7 % 3).alias("g"), F.xxhash64("id").alias("v")).repartition(5)
    rows = numbered(df, ["g"], ["v"], "n").collect()
    for g in range(3):
        own = sorted((r.v, r.n) for r in rows if r.g == g)
        assert [n for _, n in own] == list(range(len(own)))


def test_orders_are_made_once_for_their_files(spark, sf001):
    orders = IN.warehouse_orders(spark, sf001)
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    order_files.write_order_files(orders.mapInPandas(count, orders.schema), new_run_dir(spark, "order_files"), max_rows=300)
    assert made.value == orders.count() > 0

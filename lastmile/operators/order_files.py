"""Order files that each cover a small area.

Orders are cut into strips by longitude and each strip into files by latitude
(sort-tile-recursive packing; Leutenegger et al., 1997), so the boxes of the files do not overlap.  A
table of the boxes tells a search which files it can skip.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators.common import numbered
from lastmile.operators.spatial import search_box, within_radius
from lastmile.session import shared_dir

MAX_ROWS = 5_000


def add_file_ids(orders: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Orders with the ``file_id`` of the file that each belongs to, at most ``max_rows`` in one.

    Orders at one point may fill several files.  There are at most twice as many files as needed.
    """
    shared_dir(orders.sparkSession)
    orders = orders.checkpoint()            # counted, cut and numbered, but made only once
    files = math.ceil(orders.count() / max_rows)
    strips = math.isqrt(max(files - 1, 0)) + 1
    cuts = F.percentile_approx("lon", [i / strips for i in range(1, strips)] or [0.5], 100 * strips)
    edges = orders.agg(cuts.alias("edges")).first().edges or []
    strip = sum((F.when(F.col("lon") > edge, 1).otherwise(0) for edge in edges[:strips - 1]), F.lit(0))
    placed = numbered(orders.withColumn("strip", strip), ["strip"], ["lat", "order_id"], "place")
    return placed.withColumn("file_id", F.format_string("s%05d-%07d", "strip", F.floor(F.col("place") / max_rows))).drop("strip", "place")


def write_order_files(orders: DataFrame, path: str, max_rows: int = MAX_ROWS) -> None:
    """Write the orders below ``path`` (a new folder), one file for each ``file_id``, and the box of each."""
    rows = f"{path}/orders"
    add_file_ids(orders, max_rows).repartition("file_id").write.partitionBy("file_id").parquet(rows)
    stored = read_order_files(orders.sparkSession, path)
    stored.groupBy("file_id").agg(
        F.count("*").alias("n_orders"), F.min("lat").alias("south"), F.max("lat").alias("north"),
        F.min("lon").alias("west"), F.max("lon").alias("east")).coalesce(1).write.parquet(f"{path}/boxes")


def read_order_files(spark: SparkSession, path: str, file_ids: list[str] | None = None) -> DataFrame:
    """All orders, or those of some files; only these files are opened."""
    rows = spark.read.parquet(f"{path}/orders")
    return rows if file_ids is None else rows.where(F.col("file_id").isin(file_ids))


def search_files(spark: SparkSession, path: str, lat: float, lon: float, radius_m: float) -> DataFrame:
    """The rows of ``within_radius``, from the files whose box the circle can touch."""
    south, north, west, east = search_box(lat, lon, radius_m)
    boxes = spark.read.parquet(f"{path}/boxes")
    touched = boxes.where((F.col("south") <= north) & (F.col("north") >= south) & (F.col("west") <= east) & (F.col("east") >= west))
    return within_radius(read_order_files(spark, path, [row.file_id for row in touched.select("file_id").collect()]), lat, lon, radius_m)

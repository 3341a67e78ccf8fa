"""Dense delivery areas by density clustering (DBSCAN; Ester et al., 1996).

The plane is cut into cells so small that all orders of a cell are near each other.
That keeps the work linear in the orders, however crowded a cell is:

* Orders at one position share their result and count as one position.
* A cell with enough orders has core orders only.  Just the few orders of the other,
  sparse cells are compared one by one with the orders around them.
* Core orders of a cell are one cluster, so clusters are joined between cells.  Two
  crowded cells are compared through a few orders of each first.  Only where those are not
  near each other, and no chain of other cells joins the two, does a search that rules out
  whole boxes of orders decide.

The number of cells of a date depends on the service area, not on the orders, so the cells of
a date are united in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.geo import EARTH_RADIUS_M, floor_haversine_m
from lastmile.session import send_package_code, shared_dir

SPOT = ["run_date", "lat", "lon"]
CELL = ["run_date", "cx", "cy"]
SAMPLES = 2                 # a crowded cell gives one order from each of SAMPLES x SAMPLES parts
METRES_PER_DEGREE = math.radians(1) * EARTH_RADIUS_M


def whole_metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Truncated great-circle metres."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(a)))


def any_near(a: np.ndarray, b: np.ndarray, radius: float) -> bool:
    """Whether some point of ``a`` lies within ``radius`` whole metres of one of ``b`` (rows of lat and lon).

    Halves the larger set along its longer side, and drops halves whose box is too far from the other box.
    """
    open_pairs = [(a, b)]
    while open_pairs:
        a, b = open_pairs.pop()
        apart = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0))) * METRES_PER_DEGREE
        shrink = math.cos(math.radians(max(np.abs(a[:, 0]).max(), np.abs(b[:, 0]).max())))
        if math.hypot(apart[0], apart[1] * shrink) * 0.999 > radius + 1:
            continue
        if len(a) * len(b) <= 10_000:
            if (whole_metres(a[:, :1], a[:, 1:], b[:, 0], b[:, 1]) <= radius).any():
                return True
            continue
        if len(a) < len(b):
            a, b = b, a
        middle = len(a) // 2
        order = np.argpartition(a[:, np.argmax(np.ptp(a, axis=0))], middle)
        open_pairs += [(a[order[:middle]], b), (a[order[middle:]], b)]
    return False


def united(cells: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Name the cluster of each cell of a date by the smallest first order among the cells linked with it."""
    number = pd.Series(np.arange(len(cells)), pd.MultiIndex.from_frame(cells[["cx", "cy"]]))
    a = number.reindex(pd.MultiIndex.from_frame(links[["x", "y"]])).to_numpy()
    b = number.reindex(pd.MultiIndex.from_frame(links[["x2", "y2"]])).to_numpy()
    root = np.arange(len(cells))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        np.minimum.at(least, root, least)       # what one cell of a group learns, its root learns
        least = least[least]
        if (least == root).all():
            break
        root = least
    # Python compares text by code point, which is the order of its UTF-8 bytes.
    return cells.assign(cluster_id=cells.groupby(root)["first_id"].transform("min"))[[*CELL, "cluster_id"]]


def _around(df: DataFrame, reach: int) -> DataFrame:
    """Each row once for every cell at most ``reach`` cells away, as ``cx2, cy2``."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    return df.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps)).withColumn(
        "cx2", F.col("cx") + F.col("dx")).withColumn("cy2", F.col("cy") + F.col("dy"))


def _unite(cells: DataFrame, links: DataFrame) -> DataFrame:
    """The cluster of each cell, as ``united`` names it, for every date."""
    return cells.groupBy("run_date").cogroup(links.toDF("date", "x", "y", "x2", "y2").groupBy("date")).applyInPandas(
        united, "run_date date, cx long, cy long, cluster_id string").checkpoint()


def _crowded_pairs(spots: DataFrame, dense: DataFrame, radius: int, reach: int, height: float, width: float) -> DataFrame:
    """Pairs of crowded cells that may hold orders near each other; ``met`` if a few orders of each show it."""
    part = [F.floor(F.col("lat") / (height / SAMPLES)), F.floor(F.col("lon") / (width / SAMPLES))]
    box = [F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east")]
    samples = (spots.join(dense, CELL, "left_semi").groupBy(*CELL, *part).agg(F.min(F.struct("lat", "lon")).alias("p"), *box)
               .groupBy(*CELL).agg(F.collect_list("p").alias("points"), F.min("south").alias("south"), F.max("north").alias("north"),
                                   F.min("west").alias("west"), F.max("east").alias("east")))
    other = samples.select("run_date", *[F.col(c).alias(f"{c}2") for c in samples.columns[1:]])
    later = (F.col("dx") > 0) | ((F.col("dx") == 0) & (F.col("dy") > 0))        # each pair once
    up = F.greatest(F.lit(0.0), F.col("south") - F.col("north2"), F.col("south2") - F.col("north"))
    across = F.greatest(F.lit(0.0), F.col("west") - F.col("east2"), F.col("west2") - F.col("east"))
    apart = F.hypot(up, across * F.cos(F.radians(F.greatest("north", "north2")))) * METRES_PER_DEGREE * 0.999
    met = F.exists("points", lambda p: F.exists("points2", lambda q: floor_haversine_m(p["lat"], p["lon"], q["lat"], q["lon"]) <= radius))
    return (_around(samples, reach).where(later).join(other, ["run_date", "cx2", "cy2"]).where(apart <= radius + 1)
            .select(*CELL, "cx2", "cy2", met.alias("met")).checkpoint())


def _apart(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """The pairs of cells that are in different clusters."""
    other = clusters.select("run_date", F.col("cx").alias("cx2"), F.col("cy").alias("cy2"), F.col("cluster_id").alias("cluster_id2"))
    return pairs.join(clusters, CELL).join(other, ["run_date", "cx2", "cy2"]).where(
        F.col("cluster_id") != F.col("cluster_id2")).select(*CELL, "cx2", "cy2")


def _near_pairs(unsure: DataFrame, spots: DataFrame, radius: int) -> DataFrame:
    """Those pairs of cells that hold orders near each other, judged by all their orders."""
    first = unsure.join(spots, CELL).withColumn("side", F.lit(0))
    second = unsure.join(spots.select("run_date", F.col("cx").alias("cx2"), F.col("cy").alias("cy2"), "lat", "lon"),
                         ["run_date", "cx2", "cy2"]).withColumn("side", F.lit(1))

    def compare(found: pd.DataFrame) -> pd.DataFrame:
        points, side = found[["lat", "lon"]].to_numpy(), found["side"].to_numpy()
        return found[[*CELL, "cx2", "cy2"]].head(int(any_near(points[side == 0], points[side == 1], radius)))

    columns = [*CELL, "cx2", "cy2"]
    return first.select(*columns, "lat", "lon", "side").unionByName(second.select(*columns, "lat", "lon", "side")).groupBy(
        *columns).applyInPandas(compare, unsure.schema)


def delivery_clusters(orders: DataFrame, radius: int = 500, min_orders: int = 5, south: float = K.VALID_LAT_MIN,
                      north: float = K.VALID_LAT_MAX) -> DataFrame:
    """``run_date, order_id, is_core, cluster_id`` for each order; every run date is clustered by itself.

    Orders are near when at most ``radius`` whole great-circle metres apart.  A core order has
    ``min_orders`` near orders, itself included.  Chains of near core orders are a cluster, named by its
    smallest core order.  Other orders join the nearest near core order, ties to the smaller id, or
    have no cluster.  Latitudes must lie between ``south`` and ``north`` (in the northern hemisphere).
    """
    send_package_code()
    shared_dir(orders.sparkSession)
    side = 0.999 * radius / math.sqrt(2)        # so the corners of a cell are near each other
    height, width = side / METRES_PER_DEGREE, side / METRES_PER_DEGREE / math.cos(math.radians(south))
    narrowest = side * math.cos(math.radians(north)) / math.cos(math.radians(south))
    reach = math.ceil((radius + 1) / narrowest)
    orders = orders.select("run_date", "order_id", "lat", "lon", F.floor(F.col("lat") / height).alias("cy"),
                           F.floor(F.col("lon") / width).alias("cx")).checkpoint()
    spots = orders.groupBy(*CELL, "lat", "lon").agg(F.count("*").alias("n"), F.min("order_id").alias("first_id")).checkpoint()
    cells = spots.groupBy(*CELL).agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id"))
    dense = cells.where(F.col("n") >= min_orders).drop("n").checkpoint()

    # Orders of sparse cells against all around them.  Of a crowded cell only its total and nearest order matter.
    flagged = spots.join(dense.select(*CELL, F.lit(True).alias("dense")), CELL, "left").select(
        *SPOT, "cx", "cy", "n", "first_id", F.coalesce("dense", F.lit(False)).alias("dense"))
    other = flagged.select("run_date", F.col("cx").alias("cx2"), F.col("cy").alias("cy2"), F.col("lat").alias("lat2"),
                           F.col("lon").alias("lon2"), "n", "first_id", "dense")
    metres = floor_haversine_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    touching = (_around(flagged.where(~F.col("dense")).select(*SPOT, "cx", "cy"), reach)
                .join(other, ["run_date", "cx2", "cy2"]).withColumn("metres", metres).where(F.col("metres") <= radius)
                .withColumn("spot2", F.when(~F.col("dense"), F.struct("lat2", "lon2")))
                .groupBy(*SPOT, "cx", "cy", "cx2", "cy2", "spot2")
                .agg(F.sum("n").alias("n"), F.min(F.struct("metres", "first_id")).alias("nearest"))).checkpoint()
    sparse_core = touching.groupBy(*SPOT, "cx", "cy").agg(F.sum("n").alias("n")).where(F.col("n") >= min_orders).select(
        *SPOT, "cx", "cy", F.lit(True).alias("core")).checkpoint()
    core_spots = sparse_core.select("run_date", F.struct(F.col("lat").alias("lat2"), F.col("lon").alias("lon2")).alias("spot2"),
                                    F.lit(True).alias("core2"))
    touching = touching.join(core_spots, ["run_date", "spot2"], "left").where(F.col("spot2").isNull() | F.col("core2"))
    touching = touching.join(sparse_core.select(*SPOT, "core"), SPOT, "left").checkpoint()

    sparse_cells = spots.join(sparse_core.select(*SPOT), SPOT, "left_semi").groupBy(*CELL).agg(F.min("first_id").alias("first_id"))
    core_cells = dense.unionByName(sparse_cells).checkpoint()
    pairs = _crowded_pairs(spots, dense, radius, reach, height, width)
    links = touching.where("core").select(*CELL, "cx2", "cy2").distinct().unionByName(pairs.where("met").drop("met")).checkpoint()
    # Cells that a chain joins already need no search: one more link would not change their cluster.
    unsure = _apart(pairs.where(~F.col("met")).drop("met"), _unite(core_cells, links)).checkpoint()
    clusters = _unite(core_cells, links.unionByName(_near_pairs(unsure, spots, radius)))

    # A border order takes the cluster of the cell that its nearest core order is in.
    border = touching.where(F.col("core").isNull()).groupBy(*SPOT).agg(F.min_by(F.struct("cx2", "cy2"), "nearest").alias("c")).select(
        *SPOT, F.col("c.cx2").alias("cx"), F.col("c.cy2").alias("cy")).join(clusters, CELL).select(*SPOT, "cluster_id", F.lit(False).alias("is_core"))
    core = sparse_core.join(clusters, CELL).select(*SPOT, "cluster_id", F.lit(True).alias("is_core"))
    crowded = clusters.join(dense, CELL, "left_semi").withColumnRenamed("cluster_id", "own_cluster")
    placed = orders.join(crowded, CELL, "left").join(core.unionByName(border), SPOT, "left")
    return placed.select("run_date", "order_id", F.coalesce(F.col("own_cluster").isNotNull() | F.col("is_core"), F.lit(False)).alias("is_core"),
                         F.coalesce("own_cluster", "cluster_id").alias("cluster_id"))

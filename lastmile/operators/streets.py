"""Driving distances along a street network.

The network is a reference table whose size does not depend on the orders: some
thousand ways of one service area.  It is sent to the tasks once, after a check of
its size.  Everything that grows stays distributed.  Positions find their junction through
the grid search of ``k_nearest``, and however many legs there are, a shortest path is
searched once for each distinct pair of junctions.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.geo import haversine_m
from lastmile.operators.common import pairwise
from lastmile.operators.routes import ROUTE_KEY, sorted_stops
from lastmile.operators.spatial import k_nearest
from lastmile.session import send_package_code, shared_dir

MAX_LINKS = 5_000_000       # street links that are sent to every task, about 100 MB

Links = dict[int, list[tuple[int, float]]]


def drivable(ways: DataFrame, classes: tuple[str, ...] = K.DELIVERY_ROAD_CLASSES) -> DataFrame:
    """Ways whose road type contains one of the delivery road classes."""
    return ways.where(reduce(Column.__or__, [F.contains("road_type", F.lit(c)) for c in classes]))


def junctions(ways: DataFrame) -> DataFrame:
    """``node_id, lat, lon`` of every node of the ways, once."""
    return ways.select(F.inline("nodes")).groupBy("node_id").agg(F.min_by(F.struct("lat", "lon"), F.struct("lat", "lon")).alias("p")).select(
        "node_id", "p.lat", "p.lon")


def street_links(ways: DataFrame) -> DataFrame:
    """``from_node, to_node, metres`` of every step that a vehicle can take, the shortest where ways repeat it.

    Ways run both ways, but only in node order when ``oneway`` is ``yes``, and only against it when it is ``-1``.
    """
    steps = ways.select("oneway", F.inline(pairwise(F.col("nodes"), lambda a, b: F.struct(
        a["node_id"].alias("a"), b["node_id"].alias("b"), haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]).alias("metres")))))
    along = steps.where(~F.col("oneway").eqNullSafe("-1")).select(F.col("a").alias("from_node"), F.col("b").alias("to_node"), "metres")
    against = steps.where(~F.col("oneway").eqNullSafe("yes")).select(F.col("b").alias("from_node"), F.col("a").alias("to_node"), "metres")
    return along.unionByName(against).groupBy("from_node", "to_node").agg(F.min("metres").alias("metres"))


def collect_links(links: DataFrame, max_links: int = MAX_LINKS) -> Links:
    """The links by their start, for a network of at most ``max_links``."""
    rows = links.limit(max_links + 1).collect()
    if len(rows) > max_links:
        raise ValueError(f"the street network has more than {max_links} links; pass the ways of one service area")
    found: Links = defaultdict(list)
    for start, end, metres in rows:
        found[start].append((end, metres))
    return dict(found)


def path_lengths(links: Links, start: int, ends: set[int]) -> dict[int, float]:
    """Metres of the shortest path from ``start`` to each of ``ends`` that can be reached (Dijkstra, 1959).

    The search goes outwards and stops when the last end is reached, so near ends are cheap.
    """
    found, seen = {}, set()
    missing = set(ends)
    heap = [(0.0, start)]
    best = {start: 0.0}
    while heap and missing:
        metres, node = heapq.heappop(heap)
        if node in seen:
            continue
        seen.add(node)
        if node in missing:
            missing.remove(node)
            found[node] = metres
        for after, step in links.get(node, ()):
            there = metres + step
            if there < best.get(after, float("inf")):
                best[after] = there
                heapq.heappush(heap, (there, after))
    return found


def shortest_paths(pairs: DataFrame, links: Links) -> DataFrame:
    """``from_node, to_node, road_m`` for each distinct pair that a path joins.

    All ends of one start share a search, so there are at most as many searches as junctions.
    """
    send_package_code()
    network = pairs.sparkSession.sparkContext.broadcast(links)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, ends in zip(batch["from_node"], batch["ends"]):
                found = path_lengths(network.value, start, set(ends))
                yield pd.DataFrame({"from_node": start, "to_node": list(found), "road_m": list(found.values())})

    starts = pairs.groupBy("from_node").agg(F.collect_set("to_node").alias("ends"))
    # Few bytes but much work: keep the searches spread over all tasks.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(parts, "from_node").mapInPandas(search, "from_node long, to_node long, road_m double")


def nearest_junctions(points: DataFrame, point_id: str, nodes: DataFrame) -> DataFrame:
    """``point_id, node_id`` of each located point: the nearest junction, ties to the smaller id.

    Points without a position have no row.
    """
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    return k_nearest(located, nodes, 1, point_id, "node_id").select(point_id, "node_id")


def road_legs(current: DataFrame, depots: DataFrame, ways: DataFrame) -> DataFrame:
    """Every leg of the given plans, depot legs included, along the streets.

    Returns ``run_date, driver_id, leg_no, from_node, to_node, road_m``.  Each end stands at its nearest
    junction (null without a position).  ``road_m`` is 0 between equal junctions, and null when no path
    joins them or one is null.  Plans without stops have no legs.
    """
    shared_dir(current.sparkSession)
    streets = drivable(ways)
    nodes = junctions(streets).checkpoint()
    routes = current.where(F.size("stops") > 0).select(*ROUTE_KEY, "depot_id", sorted_stops(F.col("stops")).alias("stops")).checkpoint()
    stops = routes.select(*ROUTE_KEY, F.posexplode("stops").alias("place", "stop")).select(
        F.struct(*ROUTE_KEY, "place").alias("stop_id"), "stop.lat", "stop.lon")
    at_stops = nearest_junctions(stops, "stop_id", nodes).groupBy(*[F.col(f"stop_id.{c}").alias(c) for c in ROUTE_KEY]).agg(
        F.map_from_entries(F.collect_list(F.struct("stop_id.place", "node_id"))).alias("nodes"))
    at_depots = nearest_junctions(depots, "depot_id", nodes).withColumnRenamed("node_id", "depot_node")
    placed = routes.join(F.broadcast(at_depots), "depot_id", "left").join(at_stops, ROUTE_KEY, "left")
    depot = F.array("depot_node")
    visited = F.concat(depot, F.transform("stops", lambda _, place: F.try_element_at("nodes", place)), depot)
    legs = placed.withColumn("visited", visited).select(*ROUTE_KEY, F.posexplode(pairwise(
        F.col("visited"), lambda a, b: F.struct(a.alias("from_node"), b.alias("to_node")))).alias("place", "leg")).select(
        *ROUTE_KEY, (F.col("place") + 1).cast("int").alias("leg_no"), "leg.*").checkpoint()
    moves = legs.where(F.col("from_node") != F.col("to_node")).select("from_node", "to_node")
    paths = shortest_paths(moves, collect_links(street_links(streets)))
    return legs.join(paths, ["from_node", "to_node"], "left").select(
        *ROUTE_KEY, "leg_no", "from_node", "to_node",
        F.when(F.col("from_node") == F.col("to_node"), 0.0).otherwise(F.col("road_m")).alias("road_m"))

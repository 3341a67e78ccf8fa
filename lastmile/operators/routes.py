"""Route plans: current plans, stop order, legs, loads and time-window checks.

A route table may hold several plans for one courier and day (re-plans and
landed copies).  The current plan is the latest ``planned_at``.  Everything
that walks a route (legs, running sums, window propagation) runs inside the
route's own row with higher-order functions, so it needs no shuffle; only the
lookups of stop orders in the order table are joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import constants as K
from lastmile.functions.geo import arc_minutes, floor_haversine_m
from lastmile.functions.parse import load_units, window_minutes
from lastmile.operators.common import pairwise

ROUTE_KEY = ["run_date", "driver_id"]
PLAN_COLUMNS = ["driver_id", "stops", "total_distance_m", "total_distance_km", "depot_id", "run_date", "planned_at"]


def current_plans(plans: DataFrame, with_replans: bool = False) -> DataFrame:
    """One plan per (run_date, driver_id): the latest ``planned_at``.

    The latest time per key is a small aggregate; plans are joined to it on
    the key (rows tied on the time are copies, so any one is kept).  Readers
    that need only some columns - KPIs need no stops - read only those.  With
    ``with_replans`` it also counts the distinct ``planned_at`` values of the
    pair minus one (re-plans), computed in a separate pass.
    """
    plans = plans.select(*PLAN_COLUMNS)
    latest = plans.groupBy(*ROUTE_KEY).agg(F.max("planned_at").alias("_latest"))
    current = (plans.join(latest, ROUTE_KEY, "inner").where(F.col("planned_at") == F.col("_latest"))
               .drop("_latest").dropDuplicates(ROUTE_KEY).select(*PLAN_COLUMNS))
    if not with_replans:
        return current
    replans = (plans.select(*ROUTE_KEY, "planned_at").distinct()
               .groupBy(*ROUTE_KEY).agg((F.count(F.lit(1)) - 1).cast("int").alias("replans")))
    return current.join(replans, ROUTE_KEY, "left")


def sorted_stops(stops: Column) -> Column:
    """Stops ordered by ``sequence``, ties by array position."""
    keyed = F.transform(stops, lambda s, i: F.struct(s["sequence"].alias("k"), i.alias("p"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda x: x["s"])


def with_depot_position(routes: DataFrame, depots: DataFrame) -> DataFrame:
    """Add ``depot_lat``/``depot_lon`` from the depot table (null when unknown)."""
    d = depots.select("depot_id", F.col("lat").alias("depot_lat"), F.col("lon").alias("depot_lon"))
    return routes.join(d, "depot_id", "left")


def _node(node_id: Column, lat: Column, lon: Column) -> Column:
    return F.struct(node_id.alias("id"), lat.alias("lat"), lon.alias("lon"))


def route_nodes(stops: Column) -> Column:
    """Depot, the stops in visiting order, depot again (needs depot columns)."""
    depot = _node(F.col("depot_id"), F.col("depot_lat"), F.col("depot_lon"))
    inner = F.transform(stops, lambda s: _node(s["order_id"], s["lat"], s["lon"]))
    return F.concat(F.array(depot), inner, F.array(depot))


def add_legs(df: DataFrame, stops_col: str = "sorted", out: str = "legs") -> DataFrame:
    """Add the legs of a depot round trip as an array column.

    Each leg has leg_no, from_id, to_id, whole metres and running metres.
    ``stops_col`` must hold the stops in visiting order and the frame must have
    depot_id, depot_lat and depot_lon.  A leg with a missing coordinate has
    null metres, and the running total is null from there on.
    """
    df = df.withColumn("_nodes", route_nodes(F.col(stops_col)))
    legs = pairwise(F.col("_nodes"), lambda a, b: F.struct(
        a["id"].alias("from_id"), b["id"].alias("to_id"),
        floor_haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]).alias("leg_m")))
    df = df.withColumn("_legs", legs)
    legs = F.col("_legs")
    df = df.withColumn(out, F.transform(legs, lambda leg, i: F.struct(
        (i + 1).cast("int").alias("leg_no"), leg["from_id"].alias("from_id"), leg["to_id"].alias("to_id"),
        leg["leg_m"].alias("leg_m"), sum_field(F.slice(legs, 1, i + 1), "leg_m").alias("cum_m"))))
    return df.drop("_nodes", "_legs")


def sum_field(arr: Column, field: str) -> Column:
    """Sum of one field over an array of structs; null if any value is null."""
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x[field].cast("long"))


def route_minutes(legs: Column) -> Column:
    """Sum of arc minutes over a route's legs; null if any leg is unknown."""
    return F.aggregate(legs, F.lit(0).cast("long"), lambda acc, x: acc + arc_minutes(x["leg_m"]).cast("long"))


def assembled_routes(plans: DataFrame, depots: DataFrame) -> DataFrame:
    """Current plans with sorted stops, recomputed metres and kilometres."""
    cur = with_depot_position(current_plans(plans), depots).where(F.size("stops") > 0)
    cur = add_legs(cur.withColumn("sorted", sorted_stops(F.col("stops"))))
    total = sum_field(F.col("legs"), "leg_m")
    return cur.select(
        "run_date", "driver_id", "depot_id", F.col("sorted").alias("stops"),
        total.alias("total_distance_m"),
        (F.floor((total + 5) / 10) / 100).alias("total_distance_km"))


def stop_rows(plans: DataFrame) -> DataFrame:
    """One row per stop of the given plans, with its array position (from 1)."""
    return plans.select(*ROUTE_KEY, F.posexplode("stops").alias("pos", "stop")).select(
        *ROUTE_KEY, (F.col("pos") + 1).cast("int").alias("position"),
        F.col("stop.sequence").alias("sequence"), F.col("stop.order_id").alias("order_id"),
        F.col("stop.lat").alias("lat"), F.col("stop.lon").alias("lon"))


def enriched_routes(plans: DataFrame, clean: DataFrame, depots: DataFrame,
                    with_replans: bool = False) -> DataFrame:
    """Current plans whose stops carry the facts of the order they serve.

    Stops are put in visiting order, looked up in the clean order table of the
    same run date (load units, delivery window, whether the order is known)
    and gathered back into one row per route.  A route's stops are already one
    row of the input, so gathering them back is bounded by that row.
    """
    cur = current_plans(plans, with_replans=with_replans)
    cur = with_depot_position(cur, depots).withColumn("sorted", sorted_stops(F.col("stops")))
    stops = cur.select(*ROUTE_KEY, F.posexplode("sorted").alias("pos", "s")).select(
        *ROUTE_KEY, (F.col("pos") + 1).cast("int").alias("position"),
        F.col("s.order_id").alias("order_id"), F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"),
        F.col("s.sequence").alias("sequence"))
    facts = clean.select(
        "run_date", "order_id", F.lit(True).alias("known"),
        load_units(F.col("weight_kg")).alias("order_units"),
        window_minutes(F.col("delivery_window_start"), K.DEFAULT_WINDOW_START_MIN).alias("ws"),
        window_minutes(F.col("delivery_window_end"), K.DEFAULT_WINDOW_END_MIN).alias("we"))
    joined = stops.join(facts, ["run_date", "order_id"], "left")
    gathered = joined.groupBy(*ROUTE_KEY).agg(F.array_sort(F.collect_list(F.struct(
        "position", "order_id", "lat", "lon", "sequence",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("order_units", F.lit(int(K.DEFAULT_WEIGHT_KG * 10)).cast("long")).alias("load_units"),
        F.coalesce("ws", F.lit(K.DEFAULT_WINDOW_START_MIN)).alias("ws"),
        F.coalesce("we", F.lit(K.DEFAULT_WINDOW_END_MIN)).alias("we")))).alias("visits"))
    out = cur.join(gathered, ROUTE_KEY, "left")
    return out.withColumn("visits", F.coalesce("visits", F.array().cast(gathered.schema["visits"].dataType)))


def _window_step(acc, ws, we, lat, lon):
    """One step of the arrival-interval propagation (see ``window_check``)."""
    pos = acc["pos"] + 1
    arc = arc_minutes(floor_haversine_m(acc["plat"], acc["plon"], lat, lon)).cast("long")
    lo = F.greatest(acc["lo"] + arc, ws.cast("long"))
    hi = F.least(acc["hi"] + arc + K.MAX_WAIT_MIN, we.cast("long"))
    bad = arc.isNull() | (lo > hi)
    return F.struct(lo.alias("lo"), hi.alias("hi"), lat.alias("plat"), lon.alias("plon"),
                    pos.alias("pos"), F.coalesce(acc["viol"], F.when(bad, pos)).alias("viol"))


def _window_init():
    return F.struct(
        F.lit(0).cast("long").alias("lo"), F.lit(K.DAY_MIN).cast("long").alias("hi"),
        F.col("depot_lat").alias("plat"), F.col("depot_lon").alias("plon"),
        F.lit(0).alias("pos"), F.lit(None).cast("int").alias("viol"))


def window_check(visits: Column) -> Column:
    """First position at which no schedule meets all windows so far, or null.

    Start time at the depot is free in [0, 1440]; each arc takes its travel
    minutes plus up to 30 minutes of waiting.  The reachable arrival times at
    each stop form an interval, propagated as
    ``lo = max(lo + arc, start)``, ``hi = min(hi + arc + wait, end)``; the
    route fails where ``lo > hi``.  The return to the depot is position n + 1
    with window [0, 1440].  A missing coordinate fails at that position.
    """
    return F.aggregate(
        visits, _window_init(), lambda acc, v: _window_step(acc, v["ws"], v["we"], v["lat"], v["lon"]),
        lambda acc: _window_step(acc, F.lit(0), F.lit(K.DAY_MIN), F.col("depot_lat"), F.col("depot_lon"))["viol"])


def arrival_windows(visits: Column) -> Column:
    """Per stop and the return, the earliest and latest reachable arrival minute.

    The interval at a stop is over every schedule that meets the windows of
    the stops before it and its own; both bounds are null from the first
    stop that no schedule can meet.
    """
    item = "struct<position:int,earliest_min:bigint,latest_min:bigint>"

    def record(state):
        ok = state["viol"].isNull()
        return F.array(F.struct(state["pos"].alias("position"), F.when(ok, state["lo"]).alias("earliest_min"),
                                F.when(ok, state["hi"]).alias("latest_min")))

    init = _window_init().withField("out", F.array().cast(f"array<{item}>"))

    def merge(acc, v):
        nxt = _window_step(acc, v["ws"], v["we"], v["lat"], v["lon"])
        return nxt.withField("out", F.concat(acc["out"], record(nxt).cast(f"array<{item}>")))

    def finish(acc):
        back = _window_step(acc, F.lit(0), F.lit(K.DAY_MIN), F.col("depot_lat"), F.col("depot_lon"))
        return F.concat(acc["out"], record(back).cast(f"array<{item}>"))

    return F.aggregate(visits, init, merge, finish)


def leg_minutes(visits: Column) -> Column:
    """Arc minutes from the depot to the first stop, between stops, and back."""
    depot = F.struct(F.col("depot_lat").alias("lat"), F.col("depot_lon").alias("lon"))
    points = F.concat(F.array(depot), F.transform(visits, lambda v: F.struct(v["lat"], v["lon"])), F.array(depot))
    return pairwise(points, lambda a, b: arc_minutes(floor_haversine_m(a["lat"], a["lon"], b["lat"], b["lon"])).cast("long"))


def timetable(windows: Column, minutes: Column) -> Column:
    """One schedule per route: ``(position, departure_min, arrival_min, wait_min)`` per stop and the return.

    ``windows`` are the ``arrival_windows``, ``minutes`` the ``leg_minutes``.  The
    schedule returns as early as possible.  Walking back from there, each node is
    left as late as its window and the next arrival allow, so there is little
    waiting.  All times are null where no schedule meets every window.
    """
    item = "struct<position:int,departure_min:bigint,arrival_min:bigint,wait_min:bigint>"
    before = F.concat(F.array(F.lit(K.DAY_MIN).cast("long")), F.transform(windows, lambda w: w["latest_min"]))
    legs = F.reverse(F.transform(windows, lambda w, i: F.struct(
        w["position"].alias("position"), F.get(minutes, i).alias("minutes"), F.get(before, i).alias("latest_before"))))
    back = F.element_at(windows, -1)["earliest_min"]

    def step(acc: Column, leg: Column) -> Column:
        departure = acc["at"] - leg["minutes"]
        time_before = F.least(departure, leg["latest_before"])
        row = F.struct(leg["position"], departure, acc["at"], departure - time_before).cast(item)
        none = F.struct(leg["position"], *[F.lit(None).cast("long")] * 3).cast(item)
        return F.struct(time_before.alias("at"),
                        F.concat(F.array(F.when(back.isNull(), none).otherwise(row)), acc["rows"]).alias("rows"))

    start = F.struct(back.alias("at"), F.array().cast(f"array<{item}>").alias("rows"))
    return F.aggregate(legs, start, step, lambda acc: acc["rows"])


def add_running_load(df: DataFrame, visits_col: str = "visits", out: str = "loaded") -> DataFrame:
    """Add visits with leg metres, running load units and running metres."""
    depot = F.struct(F.col("depot_lat").alias("lat"), F.col("depot_lon").alias("lon"))
    points = F.concat(F.array(depot), F.transform(F.col(visits_col), lambda v: F.struct(v["lat"], v["lon"])))
    df = df.withColumn("_leg_m", pairwise(points, lambda a, b: floor_haversine_m(a["lat"], a["lon"], b["lat"], b["lon"])))
    df = df.withColumn("_with_leg", F.zip_with(F.col(visits_col), F.col("_leg_m"), lambda v, m: v.withField("leg_m", m)))
    with_leg = F.col("_with_leg")
    df = df.withColumn(out, F.transform(with_leg, lambda v, i: v
                       .withField("cum_load_units", sum_field(F.slice(with_leg, 1, i + 1), "load_units"))
                       .withField("cum_m", sum_field(F.slice(with_leg, 1, i + 1), "leg_m"))))
    return df.drop("_leg_m", "_with_leg")

"""Declared schemas of every input and stored table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PARCELS = _struct(
    ("order_id", S), ("lat", D), ("lon", D), ("district", S), ("priority", S),
    ("weight_kg", D), ("created_at", S), ("delivery_window_start", S),
    ("delivery_window_end", S), ("run_date", DT))

COURIERS = _struct(
    ("driver_id", S), ("lat", D), ("lon", D), ("capacity_kg", D), ("status", S),
    ("district", S), ("run_date", DT), ("reported_at", TS))

NODE = _struct(("lat", D), ("lon", D))
GEOMETRY = T.ArrayType(NODE, True)
ELEMENT = _struct(
    ("type", S), ("id", L), ("tags", T.MapType(S, S, True)), ("geometry", GEOMETRY))
ROAD_EXTRACTS = _struct(
    ("extract_id", L), ("run_date", DT), ("tile", S), ("fetched_at", TS),
    ("elements", T.ArrayType(ELEMENT, True)))

STOP = _struct(("order_id", S), ("lat", D), ("lon", D), ("sequence", I))
STOPS = T.ArrayType(STOP, True)
ROUTE_PLANS = _struct(
    ("driver_id", S), ("stops", STOPS), ("total_distance_m", L), ("total_distance_km", D),
    ("depot_id", S), ("run_date", DT), ("planned_at", TS))

DELIVERY_ATTEMPTS = _struct(
    ("order_id", S), ("driver_id", S), ("lat", D), ("lon", D), ("outcome", S),
    ("run_date", DT), ("attempted_at", TS))

DEPOTS = _struct(("depot_id", S), ("depot_name", S), ("lat", D), ("lon", D))
ZONES = _struct(
    ("district", S), ("depot_id", S), ("lat_min", D), ("lat_max", D),
    ("lon_min", D), ("lon_max", D))

VAN_HIRES = _struct(("hire_id", S), ("depot_id", S), ("run_date", DT), ("capacity_kg", D))
STREET_NODE = _struct(("node_id", L), ("lat", D), ("lon", D))
STREET_WAYS = _struct(("way_id", S), ("nodes", T.ArrayType(STREET_NODE, True)), ("road_type", S), ("oneway", S))

TABLES = {
    "parcels": PARCELS,
    "couriers": COURIERS,
    "road_extracts": ROAD_EXTRACTS,
    "route_plans": ROUTE_PLANS,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "depots": DEPOTS,
    "zones": ZONES,
    "van_hires": VAN_HIRES,
    "street_ways": STREET_WAYS,
}

# Silver orders: landed columns with a parsed creation time.
SILVER_ORDERS = _struct(
    ("order_id", S), ("lat", D), ("lon", D), ("district", S), ("priority", S),
    ("weight_kg", D), ("created_at", TS), ("delivery_window_start", S),
    ("delivery_window_end", S), ("run_date", DT))

# Warehouse driver table.
DRIVERS = _struct(
    ("driver_id", S), ("lat", D), ("lon", D), ("home_district", S), ("capacity_kg", D),
    ("status", S), ("last_updated_at", TS))

# Live status of an order, one row for each micro-batch that changed it.
DELIVERY_STATUS = _struct(
    ("order_id", S), ("status", S), ("n_attempts", L), ("first_attempt_at", TS), ("last_attempt_at", TS),
    ("delivered_at", TS), ("batch", L))

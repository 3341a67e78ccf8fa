"""Physical-plan checks of the named queries."""

from __future__ import annotations

from functools import partial

import pytest
from lastmile.plans import fleet, orders, roads, routes

QUERIES = {
    **{n: getattr(orders, n) for n in (
        "clean_orders", "order_drop_rates", "validate_orders", "validate_couriers", "validate_road_extracts",
        "bronze_gate", "coordinate_quality_gate", "district_demand_summary", "repeated_order_report",
        "late_arrival_report", "approx_district_distinct_orders",
        "spatial_enrich_orders", "district_hotspots", "project_orders_utm", "order_location_wkt",
        "heatmap_points", "district_order_stats", "density_grid", "orders_within_radius",
        "nearest_available_drivers")},
    **{n: getattr(roads, n) for n in (
        "process_roads", "select_delivery_roads", "latest_road_network", "road_length_by_class")},
    **{n: getattr(routes, n) for n in (
        "routes_for_date", "route_stop_listing", "route_stop_json", "route_lines_wkt", "assemble_routes",
        "route_legs", "route_running_load", "route_time_window_feasibility", "route_arrival_windows",
        "route_plan_audit", "routes_near_point", "long_routes", "unassigned_orders", "orders_on_multiple_routes",
        "service_level_by_district", "depot_daily_kpis", "approx_route_km_quantiles", "run_summaries")},
    **{n: getattr(fleet, n) for n in (
        "upsert_drivers", "daily_kpis", "latest_kpis", "driver_report", "driver_report_display",
        "fleet_utilisation", "driver_daily_stats", "depot_capacity_vs_demand", "routing_input_check",
        "routing_nodes_with_depot")},
    "pseudonymize_order_ids": partial(orders.pseudonymize_order_ids, salt="made up for the test"),
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "MapInArrow", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_pairing_of_all_rows(spark, sf0001, name):
    plan = physical(QUERIES[name](spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_python_runs_only_in_route_planning(spark, sf0001, name):
    plan = physical(QUERIES[name](spark, sf0001))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == name.startswith("plan_routes"), name


def test_keyed_picks_combine_before_the_shuffle(spark, sf0001):
    plan = physical(orders.clean_orders(spark, sf0001))
    assert "partial_min(" in plan
    plan = physical(routes.routes_for_date(spark, sf0001))
    assert "partial_max(planned_at" in plan


def test_kpis_do_not_read_route_stops(spark, sf0001):
    plan = physical(fleet.daily_kpis(spark, sf0001))
    scans = [line for line in plan.splitlines() if "route_plans.parquet" in line]
    assert scans and all("stops" not in line.split("ReadSchema")[-1] for line in scans)


def test_date_filter_reaches_the_scan(spark, sf0001):
    spark.conf.set("lastmile.run_date", "2025-03-10")
    try:
        plan = physical(routes.routes_for_date(spark, sf0001))
    finally:
        spark.conf.unset("lastmile.run_date")
    scans = [line for line in plan.splitlines() if "route_plans.parquet" in line]
    assert scans and all("EqualTo(run_date,2025-03-10)" in line.split("PushedFilters")[-1] for line in scans)


def test_reference_tables_are_broadcast(spark, sf0001):
    plan = physical(fleet.routing_input_check(spark, sf0001))
    assert "BroadcastHashJoin" in plan

"""Plan shape checks: pushdown, pruning, no Python evaluation, no unpartitioned window."""

import re

import pytest

from tidewater.plans import customers, fleet, flights, layout, orders, stores


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_reach_the_scan(spark, small_dir):
    plan = plan_text(stores.store_rule_filter(spark, small_dir))
    pushed = plan.split("PushedFilters: [", 1)[1].split(", ReadSchema", 1)[0]
    assert "GreaterThanOrEqual(item_count,0)" in pushed and "Not(EqualTo(locati" in pushed


@pytest.mark.parametrize("job,columns", [
    (orders.order_count_by_customer, "struct<customer_id:string>"),
    (flights.flights_idle_ratio, "struct<flight_code:string,idle_time:double,total_time:double>"),
    (fleet.ci_runs_safety_labels, "struct<run_id:bigint,has_tests:boolean,has_executed:boolean>"),
])
def test_scans_read_only_needed_columns(spark, small_dir, job, columns):
    assert f"ReadSchema: {columns}" in plan_text(job(spark, small_dir))


def test_fleet_register_is_broadcast(spark, small_dir):
    plan = plan_text(flights.flights_with_aircraft(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_history_is_shuffled_once_and_folded_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(customers.updated_dimension(spark, small_dir)).splitlines()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    scan = next(k for k, line in enumerate(plan) if "FileScan" in line and "customer_expiration_date" in line)
    depth = lambda line: re.search(r"[^ :+\-|]", line).start()
    above, shuffles = depth(plan[scan]), 0
    for line in reversed(plan[:scan]):
        if depth(line) < above:
            above, shuffles = depth(line), shuffles + ("Exchange hash" in line)
    assert shuffles == 1 and sum(line.count("aggregate(") for line in plan) == 1

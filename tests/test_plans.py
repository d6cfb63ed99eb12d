"""Physical plans stay on built-in operators: no cartesian products, no nested-loop
joins, no row-at-a-time Python, and scans read only the columns they need."""

from __future__ import annotations

import pytest

from parcelmart.plans import analytics, extract, marts

READ_QUERIES = {
    **{n: getattr(marts, n) for n in (
        "orders_daily", "orders_daily_net_of_delivery", "orders_daily_drop_replaced", "orders_daily_v1",
        "product_sales_daily", "product_sales_daily_total_basis", "product_sales_daily_v1",
        "item_popularity_ranks", "orders_monthly", "product_sales_monthly", "top_products_monthly",
        "orders_recent", "product_sales_recent", "order_financials", "order_summary", "latest_orders",
        "daily_best_sellers", "mart_coverage", "cancellation_reasons_daily", "courier_daily_workload",
        "delivery_time_by_store_day", "item_replacements", "customer_order_history", "delivery_cities")},
    **{n: getattr(extract, n) for n in (
        "extract_users", "extract_items", "extract_orders", "extract_order_items",
        "extract_delivery_history", "courier_assignments", "orders_daily_basic", "product_sales_basic",
        "payment_type_mix", "status_change_log", "row_rule_violations", "orphan_references",
        "duplicate_keys")},
    "approx_unique_customers_daily": analytics.approx_unique_customers_daily,
    "approx_delivery_minutes_quantiles": analytics.approx_delivery_minutes_quantiles,
    "approx_top_items_monthly": analytics.approx_top_items_monthly,
    "sample_extract_by_store": analytics.sample_extract_by_store,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_QUERIES))
def test_plan_uses_builtin_operators(spark, sf0001, name):
    plan = _plan(READ_QUERIES[name](spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    # every window is partitioned: a window line lists expressions, partition keys and order;
    # without partition keys it lists only two groups and all rows go to one task
    for line in plan.splitlines():
        if "Window [" in line:
            assert line.count("], [") >= 2, f"{name} plans an unpartitioned window: {line.strip()}"
    if name != "approx_top_items_monthly":
        assert "MapInPandas" not in plan and "MapInArrow" not in plan


def test_scans_are_pruned_and_filtered(spark, sf0001):
    plan = _plan(marts.orders_recent(spark, sf0001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "address_text" in plan and "order_discount" not in plan
    lines = _plan(marts.product_sales_daily(spark, sf0001))
    assert "PushedFilters: [IsNull(item_replaced_id)" in lines


def test_window_check_catches_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    lines = lambda df: [ln for ln in _plan(df).splitlines() if "Window [" in ln]
    assert all(ln.count("], [") < 2 for ln in lines(bad))
    assert all(ln.count("], [") >= 2 for ln in lines(good))


def test_forbidden_operator_names_are_the_ones_spark_prints(spark):
    from pyspark.sql import functions as F

    left, right = spark.range(3), spark.range(4).withColumnRenamed("id", "j")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "CartesianProduct" in _plan(left.crossJoin(right))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastNestedLoopJoin" in _plan(left.join(right, F.col("id") < F.col("j")))
    plus_one = F.udf(lambda x: x + 1, "long")  # a row-at-a-time Python function, made up for the test
    assert "BatchEvalPython" in _plan(left.select(plus_one("id")))


def test_phones_addresses_and_titles_are_found_without_sorting_the_extract(spark, sf0001):
    for name in ("extract_users", "extract_stores", "extract_items", "extract_drivers"):
        lowest = [ln for ln in _plan(getattr(extract, name)(spark, sf0001)).splitlines() if "Aggregate(" in ln][-1]
        assert "HashAggregate(" in lowest, f"{name} sorts the extract: {lowest.strip()[:80]}"


def test_reference_check_keeps_few_counters_for_each_key(spark, sf0001):
    plan = _plan(extract.orphan_references(spark, sf0001))
    counted = next(ln for ln in plan.splitlines() if "Aggregate(keys=[parent" in ln)
    assert 0 < counted.count("count(") <= 3  # the key itself, and the two tables that refer to it at most

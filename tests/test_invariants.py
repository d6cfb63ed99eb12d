"""Invariants of the marts that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelmart.functions.columns import from_x100
from parcelmart.operators import marts
from parcelmart.sources.extract import read_warehouse


def test_one_top_and_one_worst_per_store_day_and_month(spark, sf001):
    w = read_warehouse(spark, sf001)
    for basis in ("day_row", "item_total"):
        daily = marts.product_sales_daily(w.order_items, w.items, w.orders, w.stores, monthly_basis=basis)
        per_day = daily.groupBy("sale_date", "store_id").agg(
            F.sum("is_daily_top_product").alias("t"), F.sum("is_daily_worst_product").alias("w"))
        assert per_day.where((F.col("t") != 1) | (F.col("w") != 1)).count() == 0
        per_month = daily.groupBy("sale_year", "sale_month", "store_id").agg(
            F.sum("is_monthly_top_product").alias("t"), F.sum("is_monthly_worst_product").alias("w"))
        assert per_month.where((F.col("t") != 1) | (F.col("w") != 1)).count() == 0


def test_monthly_sums_equal_daily_sums(spark, sf001):
    w = read_warehouse(spark, sf001)
    daily = marts.orders_daily(w.orders, w.order_items, w.delivery_history, w.stores)
    monthly = marts.orders_monthly(daily)
    cols = ["total_orders", "paid_orders", "canceled_orders", "turnover", "revenue", "profit",
            "orders_with_driver_change"]
    a = daily.agg(*[F.sum(c).alias(c) for c in cols]).first()
    b = monthly.agg(*[F.sum(c).alias(c) for c in cols]).first()
    assert a == b


def test_both_marts_have_the_same_exact_turnover(spark, sf001):
    w = read_warehouse(spark, sf001)
    by_order = marts.order_money(w.orders, w.order_items).agg(F.sum("turnover")).first()[0]
    by_item = marts.daily_product_metrics(marts.exclude_replaced(w.order_items), w.orders) \
        .agg(F.sum(from_x100(F.col("turnover_x100")))).first()[0]
    assert by_order == by_item


def test_results_do_not_depend_on_partitioning(spark, sf001):
    w = read_warehouse(spark, sf001)
    a = marts.orders_daily(w.orders, w.order_items, w.delivery_history, w.stores)
    b = marts.orders_daily(w.orders.repartition(7, "user_id"), w.order_items.repartition(3),
                           w.delivery_history.repartition(11), w.stores.repartition(2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    p = marts.product_sales_daily(w.order_items, w.items, w.orders, w.stores)
    q = marts.product_sales_daily(w.order_items.repartition(5, "item_id"), w.items, w.orders.repartition(4),
                                  w.stores)
    assert p.exceptAll(q).count() == 0 and q.exceptAll(p).count() == 0

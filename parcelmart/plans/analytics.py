"""Approximate dashboards, sampling, courier groups and learned scores over a folder
of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators import approx, graph, marts, models, normalize, recommend, store_reports
from parcelmart.operators.operations import delivery_minutes
from parcelmart.sources.extract import read_extract, read_warehouse


def approx_unique_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store and creation day (exact for small days)."""
    days = store_reports.customer_sketches(read_warehouse(spark, folder).orders)
    return days.select("order_date", "store_id", F.theta_sketch_estimate("customers").cast("double").alias("estimated_customers"))


def approx_delivery_minutes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile delivery minutes per store (rank error ≤ 1e-4)."""
    rows = delivery_minutes(read_warehouse(spark, folder).orders)
    q = approx.approx_quantiles(rows, ["store_id"], "minutes")
    return q.select("store_id", F.col("n").alias("delivered_orders"),
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_items_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's ten best-selling items per month, from mergeable per-task summaries."""
    w = read_warehouse(spark, folder)
    lines = (w.order_items.where(F.col("item_replaced_id").isNull())
             .select("order_id", "item_id", "item_quantity")
             .join(w.orders.select("order_id", "store_id",
                                   F.trunc(F.to_date("created_at"), "month").alias("sale_month")), "order_id"))
    top = approx.top_k_heavy_hitters(lines, ["sale_month", "store_id"], "item_id", "item_quantity", k=10)
    return top.select("sale_month", "store_id", "item_id", F.col("estimated").alias("estimated_units"))


def sample_extract_by_store(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """All rows of a one-percent sample of orders (per-order coin flips, whole orders kept)."""
    raw = read_extract(spark, folder, "deliveries_raw")
    rows = raw.where(F.col("order_id").isNotNull() & F.col("store_id").isNotNull())
    return approx.order_sample(rows, fraction, seed)


def courier_handoff_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of couriers who share orders."""
    return graph.courier_handoff_groups(read_warehouse(spark, folder).delivery_history)


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation risk of each order in the extract, learned from the warehouse orders."""
    w = read_warehouse(spark, folder)
    raw = read_extract(spark, folder, "deliveries_raw")
    recent = normalize.extract_orders(raw)
    recent_lines = normalize.extract_order_items(raw).withColumn(
        "item_quantity", F.col("item_quantity").cast("int"))
    return models.cancellation_risk(w.orders, w.order_items, recent, recent_lines)


def delivery_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delivery minutes for warehouse orders not yet delivered."""
    w = read_warehouse(spark, folder)
    return models.delivery_duration(w.orders, w.order_items, w.delivery_history)


def item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's units per store and item from the daily product mart."""
    w = read_warehouse(spark, folder)
    daily = marts.product_sales_daily(w.order_items, w.items, w.orders, w.stores)
    return models.weekly_demand_forecast(daily)



def recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items for every customer that they have not bought yet but probably would."""
    w = read_warehouse(spark, folder)
    return recommend.recommend_items(w.orders, w.order_items, w.items)

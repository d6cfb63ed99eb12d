"""Operational analytics over orders, lines and courier history.

Each report is one or two partially aggregated group-bys. Where a report needs
several distinct counts, rows are first reduced to one per (group, order) so
the final aggregate holds at most one distinct count and no ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import (
    canonical_payment_type, city_by_prefix, exact_ratio, minutes_between, money,
)
from parcelmart.operators.marts import order_money


def cancellation_reasons_daily(orders: DataFrame) -> DataFrame:
    """Canceled orders per cancel day, store and reason (byte-exact, NULL a reason too),
    with those canceled after delivery and those that were the service's fault."""
    return (orders.where(F.col("canceled_at").isNotNull())
            .groupBy(F.to_date("canceled_at").alias("cancel_date"), "store_id",
                     F.col("order_cancellation_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("canceled_orders"),
                 F.count_if(F.col("canceled_at") > F.col("delivered_at")).alias("after_delivery"),
                 F.count_if(F.col("order_cancellation_reason").isin(*schemas.SERVICE_ERROR_REASONS))
                 .alias("service_error")))


def courier_daily_workload(delivery_history: DataFrame, orders: DataFrame) -> DataFrame:
    """Per courier and day of assignment: orders taken and finished, stores served and
    busy minutes. Rerun copies of an assignment (same order, courier, time) count once."""
    assignments = (delivery_history.where(F.col("driver_id").isNotNull())
                   .groupBy("order_id", "driver_id", "assigned_at")
                   .agg(F.max("removed_at").alias("removed_at"),
                        F.bool_or(F.coalesce("is_final_driver", F.lit(False))).alias("is_final")))
    with_store = assignments.join(orders.select("order_id", "store_id"), "order_id", "left")
    per_order = with_store.groupBy(
        "driver_id", F.to_date("assigned_at").alias("work_date"), "order_id").agg(
        F.bool_or("is_final").alias("is_final"),
        F.max("store_id").alias("store_id"),
        F.sum(minutes_between("assigned_at", "removed_at")).alias("minutes"))
    return per_order.groupBy("driver_id", "work_date").agg(
        F.count(F.lit(1)).alias("orders_assigned"),
        F.count_if("is_final").alias("orders_finished"),
        F.count_distinct("store_id").alias("stores"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("busy_minutes"))


def delivery_minutes(orders: DataFrame) -> DataFrame:
    """Delivered orders (delivered not before created) with minutes from creation to delivery."""
    return (orders.where(F.col("delivered_at").isNotNull() & F.col("created_at").isNotNull()
                         & (F.col("delivered_at") >= F.col("created_at")))
            .withColumn("minutes", minutes_between("created_at", "delivered_at")))


def delivery_time_by_store_day(orders: DataFrame) -> DataFrame:
    """Delivery speed per store and creation day: count, mean and longest minutes, and
    the share delivered within 60 minutes inclusive."""
    return (delivery_minutes(orders)
            .groupBy(F.to_date("created_at").alias("order_date"), "store_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg("minutes").alias("avg_minutes"),
                 F.max("minutes").alias("max_minutes"),
                 F.avg(F.when(F.col("minutes") <= 60.0, 1.0).otherwise(0.0)).alias("within_hour_share")))


def item_replacements(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (item, replacement item): lines, distinct orders, units and distinct stores,
    over lines whose order exists."""
    lines = (order_items.where(F.col("item_replaced_id").isNotNull())
             .select("order_id", "item_id", "item_replaced_id", "item_quantity")
             .join(orders.select("order_id", "store_id"), "order_id"))
    per_order = lines.groupBy("item_id", "item_replaced_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("item_quantity").alias("units"),
        F.max("store_id").alias("store_id"))
    return per_order.groupBy("item_id", "item_replaced_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("store_id").alias("stores"))


def status_change_log(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Status times that differ (NULL-safely) between two versions of the same orders."""
    o = old_orders.select("order_id", *[F.col(c).alias(f"old_{c}") for c in schemas.STATUS_COLUMNS])
    n = new_orders.select("order_id", *[F.col(c).alias(f"new_{c}") for c in schemas.STATUS_COLUMNS])
    both = o.join(n, "order_id")
    changes = F.array(*[
        F.struct(F.lit(c).alias("status_column"), F.col(f"old_{c}").alias("old_value"),
                 F.col(f"new_{c}").alias("new_value"))
        for c in schemas.STATUS_COLUMNS])
    return (both.select("order_id", F.explode(changes).alias("ch"))
            .where(~F.col("ch.old_value").eqNullSafe(F.col("ch.new_value")))
            .select("order_id", "ch.status_column", "ch.old_value", "ch.new_value"))


def customer_order_history(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer: orders, paid orders, first and last order time, stores and revenue
    (sum of unrounded order revenue, rounded once)."""
    m = order_money(orders.select("order_id", "user_id", "store_id", "created_at", "paid_at",
                                  "order_discount", "delivery_cost"), order_items)
    return m.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("paid_at").isNotNull()).alias("paid_orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count_distinct("store_id").alias("stores"),
        money(F.sum("revenue"), 25, 2).alias("revenue"))


def delivery_cities(orders: DataFrame) -> DataFrame:
    """Orders and customers per cleaned delivery city (NULL is one group)."""
    return (orders.groupBy(city_by_prefix("address_text", strip=True).alias("city"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("customers")))


def payment_type_mix(raw: DataFrame) -> DataFrame:
    """Each raw payment spelling with its canonical type, rows and distinct orders."""
    return (raw.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"))
            .select("payment_type", canonical_payment_type("payment_type").alias("canonical_type"),
                    "rows", "orders"))


def store_hourly_load(orders: DataFrame) -> DataFrame:
    """Per store and hour of creation: orders, days with orders, orders per such day,
    delivered orders and their mean minutes from creation to delivery (for staffing)."""
    o = orders.where(F.col("created_at").isNotNull()).withColumn("hour", F.hour("created_at"))
    delivered = (F.col("delivered_at").isNotNull() & (F.col("delivered_at") >= F.col("created_at")))
    minutes = F.when(delivered, minutes_between("created_at", "delivered_at"))
    agg = o.groupBy("store_id", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.to_date("created_at")).alias("days"),
        F.count_if(delivered).alias("delivered_orders"),
        F.avg(minutes).alias("avg_delivery_minutes"))
    return agg.select(
        "store_id", "hour", "orders", "days",
        exact_ratio(F.col("orders"), F.col("days"), 2, 10).alias("orders_per_day"),
        "delivered_orders", "avg_delivery_minutes")


def courier_peak_load(delivery_history: DataFrame) -> DataFrame:
    """Per courier and day of assignment: assignments, and the most orders the courier held at
    the same time that day, those still held and those carried over midnight included. Each
    assignment is the half-open interval from take to release; a sweep over the courier's take
    and release events keeps a running count, so no two intervals are ever paired."""
    a = (delivery_history.where(F.col("driver_id").isNotNull() & F.col("assigned_at").isNotNull())
         .groupBy("order_id", "driver_id", "assigned_at").agg(F.max("removed_at").alias("removed_at")))
    counts = (a.groupBy("driver_id", F.to_date("assigned_at").alias("work_date"))
              .agg(F.count(F.lit(1)).alias("assignments")))
    held = a.where(F.col("removed_at").isNull() | (F.col("removed_at") >= F.col("assigned_at")))
    events = held.select("driver_id", F.inline(F.array(
        F.struct(F.col("assigned_at").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("removed_at").alias("t"), F.lit(-1).alias("delta"))))).where(F.col("t").isNotNull())
    sweep = Window.partitionBy("driver_id").orderBy("t", "delta") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What was held just before an event counts too: the day may begin with more than it ends with.
    peaks = (events.withColumn("open", F.sum("delta").over(sweep))
             .groupBy("driver_id", F.to_date("t").alias("work_date"))
             .agg(F.max(F.greatest(F.col("open"), F.col("open") - F.col("delta"))).cast("bigint").alias("peak_concurrent")))
    return (counts.join(peaks, ["driver_id", "work_date"], "left")
            .select("driver_id", "work_date", "assignments",
                    F.coalesce("peak_concurrent", F.lit(0).cast("bigint")).alias("peak_concurrent")))

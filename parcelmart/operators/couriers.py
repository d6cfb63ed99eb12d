"""Couriers' working shifts and the money they collect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import canonical_payment_type, money
from parcelmart.operators.marts import order_money


def courier_shifts(history: DataFrame, idle_hours: int = 4) -> DataFrame:
    """One row per courier and shift: ``driver_id``, ``shift_start``, ``shift_end``, ``orders``.

    A courier is busy with an order from taking it to giving it back, or only when taking it if
    that time is missing or earlier. A pause of more than ``idle_hours`` ends a shift; one of exactly
    so long doesn't. Rows without a courier or a start are left out, and repeated rows change
    nothing. Sessions are merged inside every task before they are shuffled."""
    end = F.greatest("assigned_at", "removed_at")
    held = (history.where("driver_id IS NOT NULL AND assigned_at IS NOT NULL")
            .select("driver_id", "order_id", "assigned_at", end.alias("until")).distinct())
    busy = F.timestamp_diff("MICROSECOND", F.col("assigned_at"), F.col("until")) + idle_hours * 3_600_000_000
    gap = F.make_interval(secs=(busy / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return (held.groupBy("driver_id", F.session_window("assigned_at", gap).alias("shift"))
            .agg(F.min("assigned_at").alias("shift_start"), F.max("until").alias("shift_end"),
                 F.size(F.collect_set("order_id")).cast("long").alias("orders"))
            .select("driver_id", "shift_start", "shift_end", "orders"))


def courier_cash_due(orders: DataFrame, order_items: DataFrame, history: DataFrame) -> DataFrame:
    """Per courier and day of delivery: orders to be paid on delivery, how many of them are still
    unpaid, and the money collected for the others.

    An order belongs to its last final courier; orders without one form a group of their own."""
    due = order_money(orders.where(F.col("delivered_at").isNotNull() & (canonical_payment_type() == schemas.PAY_ON_DELIVERY)), order_items)
    final = (history.where("is_final_driver").groupBy("order_id")
             .agg(F.max(F.struct("assigned_at", "driver_id"))["driver_id"].alias("driver_id")))
    return (due.join(final, "order_id", "left").groupBy("driver_id", F.to_date("delivered_at").alias("delivery_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("paid_at").isNull()).alias("unpaid_orders"),
                 money(F.sum("revenue"), 25).alias("cash_due")))

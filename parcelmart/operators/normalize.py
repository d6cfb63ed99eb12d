"""Splitting the wide extract into the normalized tables.

"Latest row wins" is expressed as ``max(struct(created_at, attributes...))``
grouped by key rather than as a window: the aggregate is computed partially
on every map task before the shuffle, so a key that holds a large share of
the rows never lands whole in one task. Spark sorts the rows for such a maximum,
so a key, which fills many rows with few different values, first keeps one row
for each of them. In a struct comparison NULL sorts
lowest, which gives "NULL created_at counts as earliest" and "NULLs last"
tie-breaks for free; strings compare by UTF-8 bytes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import canonical_payment_type, ts_literal


def _latest(rows: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """Per key, ``_best``: the latest ``created_at`` with its attributes, ties to the greatest ones."""
    # The latest time of each different value needs no sort, and leaves few rows for the one that follows.
    values = rows.groupBy(*keys, *attributes).agg(F.max("created_at").alias("created_at"))
    return values.groupBy(*keys).agg(F.max(F.struct("created_at", *attributes)).alias("_best"))


def _latest_attributes(raw: DataFrame, key: str, attributes: list[str], required: list[str],
                       load_ts: datetime) -> DataFrame:
    rows = raw.where(F.col(key).isNotNull())
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    return _latest(rows, [key], attributes).select(
        key, *[F.col(f"_best.{a}").alias(a) for a in attributes],
        ts_literal(load_ts).alias("created_at"),
    )


def extract_users(raw: DataFrame, load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """One phone per user: the phone of the user's latest row, ties to the greatest phone."""
    return _latest_attributes(raw, "user_id", ["user_phone"], ["user_phone"], load_ts)


def extract_stores(raw: DataFrame, load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """One address per store: the address of the store's latest row."""
    return _latest_attributes(raw, "store_id", ["store_address"], ["store_address"], load_ts)


def extract_items(raw: DataFrame, load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """One title and category per item, both from the item's latest row."""
    return _latest_attributes(raw, "item_id", ["item_title", "item_category"], ["item_title"], load_ts)


def extract_drivers(raw: DataFrame, load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """One phone per courier: the phone of the courier's latest row."""
    return _latest_attributes(raw, "driver_id", ["driver_phone"], ["driver_phone"], load_ts)


# Output columns of an order other than its key and creation time, in output order;
# they break ties between rows with the same latest creation time.
ORDER_TIEBREAK = [
    "user_id", "store_id", "address_text", "paid_at", "delivery_started_at", "delivered_at",
    "canceled_at", "payment_type", "order_discount", "order_cancellation_reason", "delivery_cost",
]


def order_candidates(raw: DataFrame) -> DataFrame:
    """Extract rows that can become orders (order, user and store ids present), with the
    payment type canonicalised and a NULL discount or delivery cost turned into 0."""
    return (raw.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()
                      & F.col("store_id").isNotNull())
            .select(
                "order_id", "user_id", "store_id", "address_text", "created_at", "paid_at",
                "delivery_started_at", "delivered_at", "canceled_at",
                canonical_payment_type("payment_type").alias("payment_type"),
                F.coalesce("order_discount", F.lit(0).cast("decimal(5,2)")).alias("order_discount"),
                "order_cancellation_reason",
                F.coalesce("delivery_cost", F.lit(0).cast("decimal(10,2)")).alias("delivery_cost"),
                *[c for c in raw.columns if c.startswith("_")],
            ))


def latest_order_rows(candidates: DataFrame, group_keys: list[str]) -> DataFrame:
    """One order row per group: the latest ``created_at`` (NULL last), ties broken by the
    other output columns in output order, each descending with NULLs last."""
    return _latest(candidates, group_keys, ORDER_TIEBREAK).select(
        *group_keys, *[F.col(f"_best.{c}").alias(c) for c in schemas.ORDERS_OUTPUT_COLUMNS[1:-1]])


def extract_orders(raw: DataFrame, load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """One row per order, taken whole from its latest row.

    Needs order, user and store ids. Payment type is canonicalised and a NULL
    discount or delivery cost becomes 0; everything else is kept byte-exact."""
    rows = latest_order_rows(order_candidates(raw), ["order_id"])
    return rows.select(*schemas.ORDERS_OUTPUT_COLUMNS[:-1], ts_literal(load_ts).alias("created_at_meta"))


def extract_order_items(raw: DataFrame) -> DataFrame:
    """One line per (order, item): quantities summed, price and discount averaged.

    Every row counts, repeats included: a line repeated once per courier is
    counted again, as the source does, because the extract does not say which
    repeats are genuine. Means treat NULL as 0 and are rounded half away from
    zero to 2 decimals; the replaced id is the greatest one present."""
    zero2 = F.lit(0).cast("decimal(10,2)")
    n = F.count(F.lit(1)).cast("decimal(20,0)")
    return (raw.where(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
            .groupBy("order_id", "item_id")
            .agg(
                F.sum(F.coalesce(F.col("item_quantity").cast("bigint"), F.lit(0).cast("bigint"))).alias("item_quantity"),
                F.sum(F.coalesce(F.col("item_canceled_quantity").cast("bigint"), F.lit(0).cast("bigint"))).alias("item_canceled_quantity"),
                F.round(F.sum(F.coalesce("item_price", zero2)) / n, 2).cast("decimal(10,2)").alias("item_price"),
                F.round(F.sum(F.coalesce(F.col("item_discount").cast("decimal(10,2)"), zero2)) / n, 2)
                .cast("decimal(5,2)").alias("item_discount"),
                F.max("item_replaced_id").alias("item_replaced_id"),
            ))


def extract_delivery_history(raw: DataFrame) -> DataFrame:
    """Courier history per (order, courier): first take, last release, and whether
    any of its rows was delivered. Repeated rows change nothing."""
    return (raw.where(F.col("order_id").isNotNull() & F.col("driver_id").isNotNull())
            .groupBy("order_id", "driver_id")
            .agg(
                F.min(F.coalesce("delivery_started_at", "created_at")).alias("assigned_at"),
                F.max(F.coalesce("delivered_at", "canceled_at")).alias("removed_at"),
                F.bool_or(F.col("delivered_at").isNotNull()).alias("is_final_driver"),
            ))


def courier_assignments(raw: DataFrame) -> DataFrame:
    """Distinct (order, courier, take time, delivered) tuples of rows with a courier.

    The four columns identify an assignment, so loading the same extract twice
    adds nothing."""
    return (raw.where(F.col("driver_id").isNotNull())
            .select(
                "order_id", "driver_id",
                F.coalesce("delivery_started_at", "created_at").alias("assigned_at"),
                F.col("delivered_at").isNotNull().alias("is_final_driver"),
            )
            .distinct())


SPLIT_ORDER_COLUMNS = (
    "order_id", "user_id", "address_text", "created_at", "paid_at", "delivery_started_at",
    "delivered_at", "canceled_at", "payment_type", "order_discount",
    "order_cancellation_reason", "delivery_cost", "store_id",
)


def split_distinct_orders(raw: DataFrame) -> DataFrame:
    """The distinct order rows of the extract, values unchanged and NULL keys kept;
    an order with several row variants keeps one row per variant."""
    return raw.select(*SPLIT_ORDER_COLUMNS).distinct()


def split_distinct_items(raw: DataFrame) -> DataFrame:
    """The distinct (item_id, item_title, item_category) rows of the extract."""
    return raw.select("item_id", "item_title", "item_category").distinct()

"""Queries over the wide extract of a folder: normalization steps, checks and
marts built straight from the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators import contacts, insights, keys, marts, normalize, operations, quality
from parcelmart.sources.extract import read_extract, read_warehouse


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "deliveries_raw")


def extract_users(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension from the extract: one phone per user (latest row wins)."""
    return normalize.extract_users(_raw(spark, folder))


def extract_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension from the extract: one address per store (latest row wins)."""
    return normalize.extract_stores(_raw(spark, folder))


def extract_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item dimension from the extract: one title and category per item, from one row."""
    return normalize.extract_items(_raw(spark, folder))


def extract_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Courier dimension from the extract: one phone per courier (latest row wins)."""
    return normalize.extract_drivers(_raw(spark, folder))


def extract_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders from the extract: each order's latest row, canonical payment type, zero defaults."""
    return normalize.extract_orders(_raw(spark, folder))


def extract_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines from the extract: quantities summed and prices averaged per order and item."""
    return normalize.extract_order_items(_raw(spark, folder))


def extract_delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Courier history from the extract: take and release times and final courier per order."""
    return normalize.extract_delivery_history(_raw(spark, folder))


def courier_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct courier assignment tuples of the extract, without release times."""
    return normalize.courier_assignments(_raw(spark, folder))


def split_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order rows of the extract, unchanged, as the direct raw-to-mart path keeps them."""
    return normalize.split_distinct_orders(_raw(spark, folder))


def number_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt order lines numbered 1..n in (order_id, item_id) order."""
    lines = normalize.extract_order_items(_raw(spark, folder))
    return keys.assign_surrogate_key(lines, "order_item_id", ["order_id", "item_id"])


def orders_daily_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Basic daily order counts straight from the extract (no stored middle layer)."""
    return marts.orders_daily_basic(normalize.split_distinct_orders(_raw(spark, folder)))


def product_sales_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Basic daily product sales straight from the extract (no stored middle layer)."""
    raw = _raw(spark, folder)
    return marts.product_sales_basic(raw, normalize.split_distinct_orders(raw),
                                     normalize.split_distinct_items(raw))


def raw_to_basic_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Both basic marts straight from the extract, with no stored middle layer."""
    raw = _raw(spark, folder)
    orders = normalize.split_distinct_orders(raw)
    return {"orders_daily_basic": marts.orders_daily_basic(orders),
            "product_sales_basic": marts.product_sales_basic(raw, orders, normalize.split_distinct_items(raw))}


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of payment spellings: canonical type, rows and orders per raw value."""
    return operations.payment_type_mix(_raw(spark, folder))


def status_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Status times that changed between the extract and the next day's extract."""
    old = normalize.extract_orders(_raw(spark, folder))
    new = normalize.extract_orders(read_extract(spark, folder, "delivery_updates"))
    return operations.status_change_log(old, new)


def normalized_from_extract(raw: DataFrame) -> dict[str, DataFrame]:
    """The seven tables built from one extract by the extraction rules (no merge)."""
    return {
        "users": normalize.extract_users(raw),
        "stores": normalize.extract_stores(raw),
        "items": normalize.extract_items(raw),
        "drivers": normalize.extract_drivers(raw),
        "orders": normalize.extract_orders(raw),
        "order_items": normalize.extract_order_items(raw),
        "delivery_history": normalize.extract_delivery_history(raw),
    }


def row_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations of the tables freshly built from the extract."""
    return quality.row_rule_violations(normalized_from_extract(_raw(spark, folder)))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned references across the foreign keys of the freshly built tables."""
    return quality.orphan_references(normalized_from_extract(_raw(spark, folder)))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key and uniqueness breaks in the warehouse tables and the extract."""
    w = read_warehouse(spark, folder)
    rules = [
        ("wh_users", w.users, ["user_id"]),
        ("wh_stores", w.stores, ["store_id"]),
        ("wh_products", w.items, ["item_id"]),
        ("wh_couriers", w.drivers, ["driver_id"]),
        ("wh_orders", w.orders, ["order_id"]),
        ("wh_order_lines", w.order_items, ["order_item_id"]),
        ("wh_order_lines", w.order_items, ["order_id", "item_id"]),
        ("wh_delivery_history", w.delivery_history, ["delivery_id"]),
        ("wh_delivery_history", w.delivery_history,
         ["order_id", "driver_id", "assigned_at", "is_final_driver"]),
        ("deliveries_raw", _raw(spark, folder), ["order_id", "item_id", "driver_id"]),
    ]
    return quality.duplicate_key_counts(rules)


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which phone or address each customer, courier and store had from when to when."""
    return insights.dimension_history(_raw(spark, folder))


def order_contacts_as_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the customer phone and store address that held when it was placed."""
    raw = _raw(spark, folder)
    return contacts.contacts_as_ordered(normalize.extract_orders(raw), insights.dimension_history(raw))


def respelled_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of delivery addresses that are probably different spellings of one place."""
    return contacts.respelled_addresses(_raw(spark, folder))

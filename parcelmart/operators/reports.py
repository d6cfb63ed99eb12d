"""Post-load reports: order summaries, top-k lists, counts and mart profiles.

Every report is a distributed aggregate or a distributed top-k
(``orderBy().limit()`` plans as ``TakeOrderedAndProject``, which keeps only k
rows per task); nothing is collected to the driver to be computed there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_summary(orders: DataFrame, users: DataFrame, stores: DataFrame,
                  order_items: DataFrame) -> DataFrame:
    """One row per order found in users and stores: phone, store address, time, payment,
    delivery cost, distinct items, units and undiscounted total (replaced lines included)."""
    lines = order_items.groupBy("order_id").agg(
        F.count_distinct("item_id").alias("items_count"),
        F.sum("item_quantity").cast("bigint").alias("total_items"),
        F.sum(F.col("item_price") * F.col("item_quantity")).cast("decimal(20,2)").alias("order_total"))
    return (orders.select("order_id", "user_id", "store_id", "created_at", "payment_type", "delivery_cost")
            .join(users.select("user_id", "user_phone"), "user_id")
            .join(stores.select("store_id", "store_address"), "store_id")
            .join(lines, "order_id", "left")
            .select("order_id", "user_phone", "store_address", "created_at", "payment_type",
                    "delivery_cost",
                    F.coalesce("items_count", F.lit(0).cast("bigint")).alias("items_count"),
                    "total_items", "order_total"))


def latest_orders(orders: DataFrame, users: DataFrame, stores: DataFrame, order_items: DataFrame,
                  k: int = 5) -> DataFrame:
    """The k newest order summaries, ties to the greater order id.

    The orders are chosen first, so only their own lines are added up."""
    newest = [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()]
    chosen = (orders.join(users.select("user_id"), "user_id", "left_semi")
              .join(stores.select("store_id"), "store_id", "left_semi").orderBy(*newest).limit(k))
    lines = order_items.join(chosen.select("order_id"), "order_id", "left_semi")
    return order_summary(chosen, users, stores, lines).orderBy(*newest)


def daily_best_sellers(product_daily: DataFrame, k: int = 10) -> DataFrame:
    """The first k daily top rows by date, then units descending, then store."""
    return (product_daily.where(F.col("is_daily_top_product") == 1)
            .orderBy(F.col("sale_date").asc(), F.col("total_ordered_quantity").desc(),
                     F.col("store_id").asc(), F.col("item_id").asc())
            .limit(k)
            .select("sale_date", "store_id", "item_id", "item_title", "category",
                    "total_ordered_quantity", "item_turnover", "is_daily_top_product"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, all counted in one union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_coverage(orders_daily_mart: DataFrame, product_daily_mart: DataFrame) -> DataFrame:
    """Row count and date range of each daily mart."""
    a = orders_daily_mart.agg(F.count(F.lit(1)).alias("row_count"), F.min("order_date").alias("min_date"),
                              F.max("order_date").alias("max_date"))
    b = product_daily_mart.agg(F.count(F.lit(1)).alias("row_count"), F.min("sale_date").alias("min_date"),
                               F.max("sale_date").alias("max_date"))
    return (a.select(F.lit("orders_daily").alias("mart_name"), "row_count", "min_date", "max_date")
            .unionByName(b.select(F.lit("product_sales_daily").alias("mart_name"), "row_count",
                                  "min_date", "max_date")))


def orders_mart_profile(orders_daily_mart: DataFrame) -> DataFrame:
    """Rows, date range, distinct stores and cities, total orders and revenue of the order mart."""
    return orders_daily_mart.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("city").alias("cities"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(25,2)").alias("total_revenue"))


def product_mart_profile(product_daily_mart: DataFrame) -> DataFrame:
    """Rows, date range, distinct items and categories, units and turnover of the product mart."""
    return product_daily_mart.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("category").alias("categories"),
        F.sum("total_ordered_quantity").cast("bigint").alias("total_units"),
        F.sum("item_turnover").cast("decimal(25,2)").alias("total_turnover"))


def preview(df: DataFrame, n: int, cols: list[str] | None = None,
            order_by: list[str] | None = None) -> DataFrame:
    """The first n rows of the chosen columns, in a repeatable order when given one."""
    out = df.select(*cols) if cols else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def reading_order(mart: str) -> list[Column]:
    """The order in which people page through a mart."""
    orders = {
        "orders_daily": ["order_date", "store_id"],
        "product_sales_daily": ["sale_date", "store_id", F.desc("total_ordered_quantity"), "item_id"],
        "orders_recent": [F.desc("report_date"), "city", "store_id"],
        "product_sales_recent": [F.desc("report_date"), "city", "store_id", "item_id"],
        "orders_monthly": ["order_year", "order_month", "city", "store_id"],
        "product_sales_monthly": ["sale_year", "sale_month", "city", "store_id",
                                  F.desc("total_ordered_quantity"), "item_id"],
    }
    return [F.asc(c) if isinstance(c, str) else c for c in orders[mart]]


def sort_mart(df: DataFrame, mart: str) -> DataFrame:
    """Order a mart for presentation; applied as the last step only."""
    return df.orderBy(*reading_order(mart))

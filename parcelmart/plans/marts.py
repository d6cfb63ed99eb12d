"""Mart and report queries over a folder of warehouse tables.

Each function takes a session and the folder holding the ``wh_*`` tables (and
the extracts) and returns a lazy DataFrame; nothing is computed until the
caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.operators import couriers, insights, marts, operations, reports, store_reports
from parcelmart.sources.extract import read_warehouse


def orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily store mart from the warehouse tables."""
    w = read_warehouse(spark, folder)
    return marts.orders_daily(w.orders, w.order_items, w.delivery_history, w.stores)


def orders_daily_net_of_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Daily store mart with profit = revenue − delivery cost."""
    w = read_warehouse(spark, folder)
    return marts.orders_daily(w.orders, w.order_items, w.delivery_history, w.stores,
                              profit_rule="less_delivery")


def orders_daily_drop_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Daily store mart without orders whose every line was replaced."""
    w = read_warehouse(spark, folder)
    return marts.orders_daily(w.orders, w.order_items, w.delivery_history, w.stores,
                              drop_fully_replaced=True)


def orders_daily_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Older daily order mart layout, by delivery-address city."""
    w = read_warehouse(spark, folder)
    return marts.orders_daily(w.orders, w.order_items, w.delivery_history, w.stores, layout="v1")


def product_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily product mart, monthly flags by single item-days."""
    w = read_warehouse(spark, folder)
    return marts.product_sales_daily(w.order_items, w.items, w.orders, w.stores)


def product_sales_daily_total_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily product mart, monthly flags by the item's monthly total."""
    w = read_warehouse(spark, folder)
    return marts.product_sales_daily(w.order_items, w.items, w.orders, w.stores,
                                     monthly_basis="item_total")


def product_sales_daily_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Older product mart layout with popularity ranks."""
    w = read_warehouse(spark, folder)
    return marts.product_sales_daily_v1(w.order_items, w.items, w.orders)


def item_popularity_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly popularity ranks of each item within its store."""
    return marts.item_popularity_ranks(product_sales_daily(spark, folder))


def orders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly store view over the daily order mart."""
    return marts.orders_monthly(orders_daily(spark, folder))


def product_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly item view over the daily product mart."""
    return marts.product_sales_monthly(product_sales_daily(spark, folder))


def top_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's items ranked within a month by units and by turnover."""
    return marts.top_products_monthly(product_sales_monthly(spark, folder))


def orders_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts per day, delivery city and store over the trailing 30 days."""
    w = read_warehouse(spark, folder)
    return marts.orders_recent(w.orders)


def product_sales_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Item units per day, delivery city and store over the trailing 30 days."""
    w = read_warehouse(spark, folder)
    return marts.product_sales_recent(w.orders, w.order_items, w.items)


def order_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order turnover, revenue and profit under the mart's money rules."""
    w = read_warehouse(spark, folder)
    return marts.order_financials(w.orders, w.order_items)


def store_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each store with the city named in its address."""
    return marts.store_cities(read_warehouse(spark, folder).stores)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order: phone, store, time, payment, delivery cost and basket."""
    w = read_warehouse(spark, folder)
    return reports.order_summary(w.orders, w.users, w.stores, w.order_items)


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest order summaries."""
    w = read_warehouse(spark, folder)
    return reports.latest_orders(w.orders, w.users, w.stores, w.order_items)


def daily_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten daily best-seller rows of the product mart, earliest days first."""
    return reports.daily_best_sellers(product_sales_daily(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each warehouse table, as the post-load report prints it."""
    from parcelmart.schemas import WAREHOUSE_TABLES
    from parcelmart.sources.extract import read_parquet_table
    return reports.table_counts({stored: read_parquet_table(spark, folder, stored)
                                 for stored in WAREHOUSE_TABLES.values()})


def mart_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and date range of each daily mart."""
    return reports.mart_coverage(orders_daily(spark, folder), product_sales_daily(spark, folder))


def orders_mart_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the daily order mart."""
    return reports.orders_mart_profile(orders_daily(spark, folder))


def product_mart_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the daily product mart."""
    return reports.product_mart_profile(product_sales_daily(spark, folder))


def cancellation_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations per day, store and stated reason."""
    return operations.cancellation_reasons_daily(read_warehouse(spark, folder).orders)


def courier_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Orders taken and finished, stores and busy minutes per courier and day."""
    w = read_warehouse(spark, folder)
    return operations.courier_daily_workload(w.delivery_history, w.orders)


def delivery_time_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery speed per store and day."""
    return operations.delivery_time_by_store_day(read_warehouse(spark, folder).orders)


def item_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """How often each item is swapped for another."""
    w = read_warehouse(spark, folder)
    return operations.item_replacements(w.order_items, w.orders)


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, paid orders, first and last order, stores and revenue per customer."""
    w = read_warehouse(spark, folder)
    return operations.customer_order_history(w.orders, w.order_items)


def delivery_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and customers per cleaned delivery city."""
    return operations.delivery_cities(read_warehouse(spark, folder).orders)


def store_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and delivery speed per store and hour of day."""
    return operations.store_hourly_load(read_warehouse(spark, folder).orders)


def courier_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Most orders each courier held at once, per day."""
    return operations.courier_peak_load(read_warehouse(spark, folder).delivery_history)


def item_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose usual price changed from one day with sales to the next."""
    w = read_warehouse(spark, folder)
    return insights.item_price_changes(w.order_items, w.orders)


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items customers order together, and how much more often than by chance."""
    return insights.items_bought_together(read_warehouse(spark, folder).order_items)


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers' working shifts, from the orders they carried."""
    return couriers.courier_shifts(read_warehouse(spark, folder).delivery_history)


def courier_cash_due(spark: SparkSession, folder: str) -> DataFrame:
    """Money that each courier collected per day for orders paid on delivery."""
    w = read_warehouse(spark, folder)
    return couriers.courier_cash_due(w.orders, w.order_items, w.delivery_history)


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per category with subtotals per store and city and a grand total."""
    w = read_warehouse(spark, folder)
    return store_reports.sales_subtotals(w.order_items, w.items, w.orders, w.stores)


def unusual_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a store's orders or revenue were far from those of its last four weeks."""
    return store_reports.unusual_store_days(orders_daily(spark, folder))

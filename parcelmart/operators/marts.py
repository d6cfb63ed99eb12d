"""Daily and monthly marts over the normalized tables.

Plan shape, chosen for large inputs:

* Lines and courier history are aggregated to one row per order *before* they
  meet the orders (partial aggregation on the map side, then a shuffle on
  ``order_id``), so the order join never fans out and all three inputs are
  co-partitioned on ``order_id`` for a single sort-merge pass.
* Store-day groups use partial aggregation, and exactly one distinct count per
  aggregate, so no ``Expand`` multiplies the rows. Distinct counts over lines
  are done in two levels (per order first), which also spreads a hot store or
  item across many tasks.
* Small dimensions (stores, items) are joined *after* aggregation, when the
  rows are few; adaptive execution broadcasts them when their measured size is
  under the broadcast threshold and falls back to a shuffle join otherwise.
* Best and worst sellers are found with ``max``/``min`` over structs per
  store-day or store-month (again partially aggregated), and the winners are
  joined back on the mart key the aggregate is already partitioned by.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import (
    city_by_keyword, city_by_prefix, day_name, exact_ratio, flag, from_x100,
    line_turnover_x100, money, order_profit, order_revenue, ts_literal, week_start,
)


# --- per-order money -------------------------------------------------------------

def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Per order: 100 × turnover of its unreplaced lines, and line counts."""
    replaced = F.col("item_replaced_id").isNotNull()
    return order_items.groupBy("order_id").agg(
        F.sum(F.when(~replaced, line_turnover_x100())).alias("turnover_x100"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(replaced).alias("n_replaced_lines"),
    )


def order_money(orders: DataFrame, order_items: DataFrame, profit_rule: str = "margin") -> DataFrame:
    """Orders with exact, unrounded ``turnover``, ``revenue`` and ``profit`` columns.

    Turnover sums price × quantity × (1 − line discount) over unreplaced lines
    (0 without lines); revenue applies the order discount and adds delivery
    cost for paid orders only; profit follows ``profit_rule``."""
    totals = order_line_totals(order_items)
    o = orders.join(totals, "order_id", "left")
    x100 = F.coalesce(F.col("turnover_x100"), F.lit(0).cast("decimal(24,4)"))
    revenue = order_revenue(x100, F.col("paid_at").isNotNull())
    return (o.withColumn("turnover", from_x100(x100))
             .withColumn("revenue", revenue)
             .withColumn("profit", order_profit(F.col("revenue"), profit_rule)))


def order_financials(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per order: ``is_paid`` and turnover, revenue and profit rounded half-up to cents."""
    m = order_money(orders, order_items)
    return m.select(
        "order_id",
        F.col("paid_at").isNotNull().alias("is_paid"),
        money(F.col("turnover")).alias("turnover"),
        money(F.col("revenue")).alias("revenue"),
        money(F.col("profit")).alias("profit"),
    )


def store_cities(stores: DataFrame) -> DataFrame:
    """Each store with the city named in its address."""
    return stores.select("store_id", "store_address", city_by_keyword("store_address").alias("city"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on key columns where NULL matches NULL (group keys may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def exclude_replaced(lines: DataFrame) -> DataFrame:
    """Lines whose item was not swapped for another."""
    return lines.where(F.col("item_replaced_id").isNull())


def enrich_orders(orders: DataFrame, order_items: DataFrame, stores: DataFrame | None = None,
                  drop_fully_replaced: bool = False, profit_rule: str = "margin") -> DataFrame:
    """Orders with exact money columns and, given stores, the store's city.

    ``drop_fully_replaced`` leaves out orders that have lines, all of them replaced;
    orders without lines stay and, if paid, earn their delivery cost."""
    o = order_money(orders, order_items, profit_rule)
    if drop_fully_replaced:
        o = o.where(~(F.coalesce(F.col("n_lines"), F.lit(0)) > 0)
                    | (F.col("n_lines") != F.col("n_replaced_lines")))
    if stores is not None:
        o = o.join(store_cities(stores).select("store_id", "city"), "store_id", "left").withColumn(
            "city", F.coalesce(F.col("city"), F.lit(schemas.UNKNOWN_CITY)))
    return o


def sales_lines(order_items: DataFrame, orders: DataFrame, include_replaced: bool = False) -> DataFrame:
    """Lines with their order's store and creation day (``sale_date``); unreplaced only
    unless ``include_replaced``."""
    lines = order_items if include_replaced else exclude_replaced(order_items)
    return lines.join(
        orders.select("order_id", "store_id", "address_text", F.to_date("created_at").alias("sale_date")),
        "order_id")


# --- orders_daily ------------------------------------------------------------------

def orders_daily(
    orders: DataFrame,
    order_items: DataFrame,
    delivery_history: DataFrame,
    stores: DataFrame,
    run_ts: datetime = schemas.DEFAULT_RUN_TS,
    profit_rule: str = "margin",
    drop_fully_replaced: bool = False,
    layout: str = "v2",
) -> DataFrame:
    """The daily store mart.

    ``layout="v2"`` groups by (order_date, store) with the store's city;
    ``layout="v1"`` groups by (report_date, delivery-address city, store) and
    uses the older column names. ``drop_fully_replaced`` leaves out orders
    that have lines and whose every line was replaced."""
    o = enrich_orders(
        orders.select("order_id", "user_id", "store_id", "address_text", "created_at", "paid_at",
                      "delivered_at", "canceled_at", "order_cancellation_reason",
                      "order_discount", "delivery_cost"),
        order_items, stores if layout == "v2" else None, drop_fully_replaced, profit_rule)
    o = o.withColumn("order_date", F.to_date("created_at"))

    if layout == "v2":
        keys = ["order_date", "store_id"]
        carried = ["city"]
    elif layout == "v1":
        o = o.withColumn("city", city_by_prefix("address_text"))
        keys = ["order_date", "city", "store_id"]
        carried = []
    else:
        raise ValueError(f"unknown layout {layout!r}")

    agg = o.groupBy(*keys, *carried).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("paid_at").isNotNull()).alias("paid_orders"),
        F.count_if(F.col("delivered_at").isNotNull()).alias("delivered_orders"),
        F.count_if(F.col("canceled_at").isNotNull()).alias("canceled_orders"),
        F.count_if(F.col("canceled_at") > F.col("delivered_at")).alias("canceled_after_delivery"),
        F.count_if(F.col("order_cancellation_reason").isin(*schemas.SERVICE_ERROR_REASONS))
        .alias("service_error_cancels"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("turnover").alias("_turnover"),
        F.sum("revenue").alias("_revenue"),
        F.sum("profit").alias("_profit"),
    )
    # Courier activity from one join of history rows to their order's group keys: rows per
    # order give the driver changes, distinct couriers per group the active drivers.
    history = delivery_history.select("order_id", "driver_id").join(o.select("order_id", *keys), "order_id")
    changes = (history.groupBy(*keys, "order_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*keys).agg(F.count_if(F.col("n") > 1).alias("orders_with_driver_change")))
    drivers = (history.where(F.col("driver_id").isNotNull())
               .groupBy(*keys).agg(F.count_distinct("driver_id").alias("active_drivers")))
    agg = null_safe_join(null_safe_join(agg, changes, keys, "left"), drivers, keys, "left")

    metrics = {
        "total_orders": F.col("total_orders"),
        "paid_orders": F.col("paid_orders"),
        "delivered_orders": F.col("delivered_orders"),
        "canceled_orders": F.col("canceled_orders"),
        "canceled_after_delivery": F.col("canceled_after_delivery"),
        "service_error_cancels": F.col("service_error_cancels"),
        "unique_customers": F.col("unique_customers"),
        "turnover": money(F.col("_turnover")),
        "revenue": money(F.col("_revenue")),
        "profit": money(F.col("_profit")),
        "avg_check": exact_ratio(F.col("_revenue"), F.col("total_orders"), 2, 15),
        "orders_per_customer": exact_ratio(F.col("total_orders"), F.col("unique_customers"), 2, 10),
        "revenue_per_customer": exact_ratio(F.col("_revenue"), F.col("unique_customers"), 2, 15),
        "orders_with_driver_change": F.coalesce(F.col("orders_with_driver_change"), F.lit(0).cast("bigint")),
        "active_drivers": F.coalesce(F.col("active_drivers"), F.lit(0).cast("bigint")),
    }
    if layout == "v2":
        return agg.select(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            "order_date", "city", "store_id",
            *[c.alias(n) for n, c in metrics.items()],
            day_name("order_date").alias("day_of_week"),
            ts_literal(run_ts).alias("created_at"),
        )
    return agg.select(
        F.col("order_date").alias("report_date"), "city", "store_id",
        metrics["turnover"].alias("turnover"),
        metrics["revenue"].alias("revenue"),
        metrics["profit"].alias("profit"),
        metrics["total_orders"].alias("orders_created"),
        metrics["delivered_orders"].alias("orders_delivered"),
        metrics["canceled_orders"].alias("orders_canceled"),
        metrics["canceled_after_delivery"].alias("canceled_after_delivery"),
        metrics["service_error_cancels"].alias("canceled_service_error"),
        metrics["unique_customers"].alias("unique_customers"),
        exact_ratio(F.col("_revenue"), F.col("total_orders"), 2, 10).alias("avg_order_value"),
        metrics["orders_per_customer"].alias("orders_per_customer"),
        metrics["revenue_per_customer"].alias("revenue_per_customer"),
        metrics["orders_with_driver_change"].alias("driver_changes_count"),
        metrics["active_drivers"].alias("active_drivers_count"),
        ts_literal(run_ts).alias("updated_at"),
    )


# --- product_sales_daily ------------------------------------------------------------

def seller_flags(daily: DataFrame, monthly_basis: str = "day_row") -> DataFrame:
    """Add best/worst seller flags (0 or 1) to product-day rows.

    Daily: within a store-day, order by ordered units descending, then item id; the first row
    is top and the last worst. Monthly, ``day_row``: the same over a store-month's item-day
    rows, ties then by date. Monthly, ``item_total``: rows ordered by the item's monthly total
    instead of the day's units. A window holds a store-period's rows, which the item catalogue
    bounds. Rows without a date form a period of their own."""
    month = [F.year("sale_date"), F.month("sale_date"), F.col("store_id")]
    if monthly_basis == "day_row":
        units = F.col("total_ordered_quantity")
    elif monthly_basis == "item_total":
        whole_month = (Window.partitionBy(*month, "item_id").orderBy("sale_date")
                       .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        units = F.sum("total_ordered_quantity").over(whole_month)
    else:
        raise ValueError(f"unknown monthly basis {monthly_basis!r}")
    out = daily.withColumn("_month_units", units)
    periods = {"daily": (["sale_date", "store_id"], "total_ordered_quantity", ["item_id"]),
               "monthly": (month, "_month_units", ["item_id", "sale_date"])}
    for period, (keys, by, ties) in periods.items():
        best_first = [F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]
        worst_first = [F.col(by).asc_nulls_first(), *[F.col(c).desc_nulls_first() for c in ties]]
        for kind, order in (("top", best_first), ("worst", worst_first)):
            place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            out = out.withColumn(f"is_{period}_{kind}_product", (place == 1).cast("int"))
    return out.drop("_month_units")


def _marked_first(rows: DataFrame, same: list[str], marker: str, *before: Column) -> DataFrame:
    """Mark one row of each order's rows that are equal in ``same``, the first by ``before``.

    Rows are sorted by order, as the join of orders and lines needs them anyway."""
    values = F.struct(*same)
    previous = F.lag(values).over(Window.partitionBy("order_id").orderBy(*same, *before))
    return rows.where(F.col("order_id").isNotNull()).withColumn(marker, ~values.eqNullSafe(previous))


def daily_product_metrics(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (sale_date, store_id, item_id): units, canceled units, distinct orders,
    distinct orders with canceled units, and exact 100 × turnover.

    An order counts once for an item however many lines name it. Its first line stands for the
    others, so no task has to remember every order and item it has seen."""
    has_canceled = F.coalesce(F.col("item_canceled_quantity") > 0, F.lit(False))
    lines = _marked_first(lines.select("order_id", "item_id", "item_quantity", "item_canceled_quantity",
                                       "item_price", "item_discount"), ["item_id"], "_first_line", has_canceled.desc())
    placed = orders.select("order_id", "store_id", F.to_date("created_at").alias("sale_date"))
    placed = _marked_first(placed, ["store_id", "sale_date"], "_first_place")
    first = F.col("_first_line") & F.col("_first_place")
    return lines.join(placed, "order_id").groupBy("sale_date", "store_id", "item_id").agg(
        F.sum("item_quantity").alias("total_ordered_quantity"),
        F.sum("item_canceled_quantity").alias("total_canceled_quantity"),
        F.count_if(first).alias("orders_with_item"),
        F.count_if(first & has_canceled).alias("orders_with_canceled_items"),
        F.sum(line_turnover_x100()).alias("turnover_x100"))


def cancel_rate(canceled: Column, ordered: Column) -> Column:
    """Canceled ÷ ordered units, half-up to 4 decimals; 0 unless something was ordered.

    Canceled units are not bounded by ordered units in the source, so a rate
    too large for decimal(5,4) becomes NULL instead of failing the job."""
    ratio = F.round(canceled.cast("decimal(30,10)") / ordered.cast("decimal(20,0)"), 4)
    return F.when(ordered > 0, ratio.try_cast("decimal(5,4)")).otherwise(
        F.lit(0).cast("decimal(5,4)"))


def product_sales_daily(
    order_items: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    run_ts: datetime = schemas.DEFAULT_RUN_TS,
    monthly_basis: str = "day_row",
) -> DataFrame:
    """The daily product mart per store and item (unreplaced lines only)."""
    daily = daily_product_metrics(exclude_replaced(order_items), orders)
    # Flags go to rows that the mart shows, so items and stores are joined first.
    enriched = (daily
                .join(items.select("item_id", "item_title", F.col("item_category").alias("category")),
                      "item_id")
                .join(store_cities(stores).select("store_id", "city"), "store_id"))
    return seller_flags(enriched, monthly_basis).select(
        F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"),
        "sale_date", "city", "store_id", "item_id", "item_title", "category",
        "total_ordered_quantity", "total_canceled_quantity", "orders_with_item",
        "orders_with_canceled_items",
        money(from_x100(F.col("turnover_x100"))).alias("item_turnover"),
        cancel_rate(F.col("total_canceled_quantity"), F.col("total_ordered_quantity"))
        .alias("cancel_rate"),
        "is_daily_top_product", "is_daily_worst_product",
        "is_monthly_top_product", "is_monthly_worst_product",
        ts_literal(run_ts).alias("created_at"),
    )


# --- ranks over periods -----------------------------------------------------------------

def popularity_ranks(df: DataFrame, date_col: str, group_cols: list[str], units_col: str,
                     item_col: str = "item_id") -> DataFrame:
    """Add daily, weekly (Monday-started) and monthly dense ranks of each item's units
    within its group; 1 is the most units and equal totals share a rank.

    Each period's totals are aggregated to one row per item first, so a rank
    window only ever holds one row per item of a store-period."""
    out = df.withColumn("_week", week_start(date_col)).withColumn("_month", F.trunc(date_col, "month"))
    for label, period in (("daily", date_col), ("weekly", "_week"), ("monthly", "_month")):
        keys = [period, *group_cols]
        totals = out.groupBy(*keys, item_col).agg(F.sum(units_col).alias("_total"))
        ranked = totals.withColumn(
            f"popularity_rank_{label}",
            F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.col("_total").desc_nulls_last()))
            .cast("bigint")).drop("_total")
        out = null_safe_join(out, ranked, [*keys, item_col], "left")
    return out.drop("_week", "_month")


def item_popularity_ranks(product_daily: DataFrame) -> DataFrame:
    """Day, week and month popularity ranks of each product-mart row within its store."""
    ranked = popularity_ranks(
        product_daily.select("sale_date", "city", "store_id", "item_id", "total_ordered_quantity"),
        "sale_date", ["city", "store_id"], "total_ordered_quantity")
    return ranked.select("sale_date", "city", "store_id", "item_id", "total_ordered_quantity",
                         "popularity_rank_daily", "popularity_rank_weekly", "popularity_rank_monthly")


def product_sales_daily_v1(order_items: DataFrame, items: DataFrame, orders: DataFrame,
                           run_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """The older product mart: every line (replaced ones included), undiscounted
    turnover, grouped by delivery-address city, with popularity ranks."""
    joined = (order_items.select("order_id", "item_id", "item_quantity", "item_canceled_quantity",
                                 "item_price")
              .join(orders.select("order_id", "store_id", F.to_date("created_at").alias("report_date"),
                                  city_by_prefix("address_text").alias("city")), "order_id"))
    keys = ["report_date", "city", "store_id", "item_id"]
    per_order = joined.groupBy(*keys, "order_id").agg(
        F.sum(F.col("item_price") * F.col("item_quantity")).alias("t"),
        F.sum("item_quantity").alias("q"),
        F.sum("item_canceled_quantity").alias("c"),
        F.max(F.col("item_canceled_quantity") > 0).alias("has_c"))
    agg = per_order.groupBy(*keys).agg(
        F.sum("t").cast("decimal(15,2)").alias("turnover"),
        F.sum("q").alias("ordered_units"),
        F.sum("c").alias("canceled_units"),
        F.count(F.lit(1)).alias("orders_with_item"),
        F.count_if(F.col("has_c")).alias("orders_with_canceled_item"))
    agg = agg.join(items.select("item_id", "item_category"), "item_id")
    ranked = popularity_ranks(agg, "report_date", ["city", "store_id"], "ordered_units")
    return ranked.select(
        "report_date", "city", "store_id", "item_category", "item_id", "turnover",
        "ordered_units", "canceled_units", "orders_with_item", "orders_with_canceled_item",
        "popularity_rank_daily", "popularity_rank_weekly", "popularity_rank_monthly",
        ts_literal(run_ts).alias("updated_at"))


# --- monthly views ---------------------------------------------------------------------

def _mean(c: str, scale: int, precision: int) -> Column:
    return exact_ratio(F.sum(c), F.count(c), scale, precision)


def orders_monthly(orders_daily_mart: DataFrame) -> DataFrame:
    """Monthly store view: sums of the daily counts and money, plain means of the daily
    averages (every day weighs the same)."""
    sums = ["total_orders", "paid_orders", "delivered_orders", "canceled_orders",
            "canceled_after_delivery", "service_error_cancels"]
    agg = orders_daily_mart.groupBy("order_year", "order_month", "city", "store_id").agg(
        *[F.sum(c).alias(c) for c in sums],
        _mean("unique_customers", 2, 10).alias("avg_unique_customers"),
        F.sum("turnover").cast("decimal(15,2)").alias("turnover"),
        F.sum("revenue").cast("decimal(15,2)").alias("revenue"),
        F.sum("profit").cast("decimal(15,2)").alias("profit"),
        _mean("avg_check", 2, 15).alias("avg_check"),
        _mean("orders_per_customer", 2, 10).alias("orders_per_customer"),
        _mean("revenue_per_customer", 2, 15).alias("revenue_per_customer"),
        F.sum("orders_with_driver_change").alias("orders_with_driver_change"),
        _mean("active_drivers", 2, 10).alias("avg_active_drivers"),
    )
    return agg


def product_sales_monthly(product_daily: DataFrame) -> DataFrame:
    """Monthly item view: summed units, orders and turnover, mean daily cancel rate,
    and the monthly flags (greatest daily value)."""
    return product_daily.groupBy(
        "sale_year", "sale_month", "city", "store_id", "item_id", "item_title", "category"
    ).agg(
        F.sum("total_ordered_quantity").alias("total_ordered_quantity"),
        F.sum("total_canceled_quantity").alias("total_canceled_quantity"),
        F.sum("orders_with_item").alias("orders_with_item"),
        F.sum("orders_with_canceled_items").alias("orders_with_canceled_items"),
        F.sum("item_turnover").cast("decimal(15,2)").alias("item_turnover"),
        _mean("cancel_rate", 4, 5).alias("avg_cancel_rate"),
        F.max("is_monthly_top_product").alias("is_monthly_top_product"),
        F.max("is_monthly_worst_product").alias("is_monthly_worst_product"),
    )


def top_products_monthly(product_monthly: DataFrame) -> DataFrame:
    """Items of each store-month ranked by units and by turnover (ties: smaller item id).

    Keeps rows flagged monthly top or with units; no top-N cut. A rank window
    holds one row per item of a store-month."""
    keys = ["sale_year", "sale_month", "city", "store_id"]
    rows = product_monthly.where((F.col("is_monthly_top_product") == 1)
                                 | (F.col("total_ordered_quantity") > 0))
    by_q = Window.partitionBy(*keys).orderBy(F.col("total_ordered_quantity").desc_nulls_last(),
                                             F.col("item_id").asc())
    by_t = Window.partitionBy(*keys).orderBy(F.col("item_turnover").desc_nulls_last(),
                                             F.col("item_id").asc())
    return rows.select(
        *keys, "item_id", "item_title", "category", "total_ordered_quantity", "item_turnover",
        F.row_number().over(by_q).alias("rank_by_quantity"),
        F.row_number().over(by_t).alias("rank_by_turnover"))


# --- marts straight from the extract, and trailing-window marts -------------------------

def orders_daily_basic(distinct_orders: DataFrame) -> DataFrame:
    """Daily order-row counts by delivery-address city and store, from distinct order rows.

    An order with two row variants counts twice, as the rows are counted."""
    return distinct_orders.groupBy(
        F.to_date("created_at").alias("report_date"),
        city_by_prefix("address_text").alias("city"),
        "store_id",
    ).agg(
        F.count(F.lit(1)).alias("orders_created"),
        F.count_if(F.col("delivered_at").isNotNull()).alias("orders_delivered"),
        F.count_if(F.col("canceled_at").isNotNull()).alias("orders_canceled"),
        F.count_distinct("user_id").alias("unique_customers"),
    )


def product_sales_basic(raw: DataFrame, distinct_orders: DataFrame, distinct_items: DataFrame) -> DataFrame:
    """Undiscounted daily product sales straight from the extract.

    Lines are every extract row, joined to every variant of their order and of
    their item, so each variant repeats the line. The join to item variants is
    done after aggregation, as a multiplicity per (item, category): a hot item
    never meets a large join input."""
    lines = raw.select("order_id", "item_id", "item_quantity", "item_price", "item_canceled_quantity")
    with_orders = lines.join(
        distinct_orders.select("order_id", F.to_date("created_at").alias("report_date"),
                               city_by_prefix("address_text").alias("city"), "store_id"),
        "order_id")
    keys = ["report_date", "city", "store_id", "item_id"]
    agg = with_orders.groupBy(*keys).agg(
        F.sum(F.col("item_quantity") * F.col("item_price")).alias("t"),
        F.sum("item_quantity").alias("q"),
        F.sum("item_canceled_quantity").alias("c"),
        F.count_distinct("order_id").alias("orders_with_item"))
    variants = (distinct_items.where(F.col("item_id").isNotNull())
                .groupBy("item_id", "item_category").agg(F.count(F.lit(1)).alias("k")))
    joined = agg.join(variants, "item_id")
    return joined.select(
        "report_date", "city", "store_id", "item_category", "item_id",
        (F.col("t") * F.col("k")).cast("decimal(15,2)").alias("turnover"),
        (F.col("q") * F.col("k")).cast("bigint").alias("ordered_units"),
        (F.col("c") * F.col("k")).cast("bigint").alias("canceled_units"),
        "orders_with_item")


def trailing_days(orders: DataFrame, as_of: datetime = schemas.DEFAULT_AS_OF,
                  days: int = schemas.DEFAULT_RECENT_DAYS) -> DataFrame:
    """Orders created at or after midnight of ``as_of − days``, with no upper bound."""
    start = F.date_sub(F.lit(as_of.date().isoformat()).cast("date"), days).cast("timestamp_ntz")
    return orders.where(F.col("created_at") >= start)


def orders_recent(orders: DataFrame, as_of: datetime = schemas.DEFAULT_AS_OF,
                  days: int = schemas.DEFAULT_RECENT_DAYS) -> DataFrame:
    """Distinct order counts per day, delivery city and store over the trailing window."""
    recent = trailing_days(orders, as_of, days)
    per_order = recent.groupBy(
        F.to_date("created_at").alias("report_date"), city_by_prefix("address_text").alias("city"),
        "store_id", "order_id").agg(
        F.max(F.col("delivered_at").isNotNull()).alias("d"),
        F.max(F.col("canceled_at").isNotNull()).alias("c"))
    counts = per_order.groupBy("report_date", "city", "store_id").agg(
        F.count(F.lit(1)).alias("orders_created"),
        F.count_if("d").alias("orders_delivered"),
        F.count_if("c").alias("orders_canceled"))
    customers = recent.groupBy(
        F.to_date("created_at").alias("report_date"), city_by_prefix("address_text").alias("city"),
        "store_id").agg(F.count_distinct("user_id").alias("unique_customers"))
    return null_safe_join(counts, customers, ["report_date", "city", "store_id"], "left").select(
        "report_date", "city", "store_id", "orders_created", "orders_delivered", "orders_canceled",
        F.coalesce("unique_customers", F.lit(0).cast("bigint")).alias("unique_customers"))


def product_sales_recent(orders: DataFrame, order_items: DataFrame, items: DataFrame,
                         as_of: datetime = schemas.DEFAULT_AS_OF,
                         days: int = schemas.DEFAULT_RECENT_DAYS) -> DataFrame:
    """Item units per day, delivery city and store over the trailing window, all lines."""
    recent = trailing_days(orders, as_of, days).select(
        "order_id", "store_id", F.to_date("created_at").alias("report_date"),
        city_by_prefix("address_text").alias("city"))
    joined = order_items.select("order_id", "item_id", "item_quantity", "item_canceled_quantity") \
        .join(recent, "order_id")
    keys = ["report_date", "city", "store_id", "item_id"]
    per_order = joined.groupBy(*keys, "order_id").agg(
        F.sum("item_quantity").alias("q"), F.sum("item_canceled_quantity").alias("c"))
    agg = per_order.groupBy(*keys).agg(
        F.sum("q").alias("ordered_units"), F.sum("c").alias("canceled_units"),
        F.count(F.lit(1)).alias("orders_with_item"))
    return agg.join(items.select("item_id", "item_category"), "item_id").select(
        "report_date", "city", "store_id", "item_category", "item_id",
        "ordered_units", "canceled_units", "orders_with_item")

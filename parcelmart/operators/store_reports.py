"""Reports on stores: sales with subtotals, unusual days, and customers of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.columns import from_x100, line_turnover_x100, money
from parcelmart.operators.marts import sales_lines, store_cities

#: Levels of the sales report by the number of columns that they leave out of city, store and category.
LEVELS = ("category", "store", "city", "total")


def sales_subtotals(order_items: DataFrame, items: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly units, orders and turnover per category, with subtotals per store and city and a total.

    ``level`` names what a row adds up; columns it does not group by are NULL. Items without a category
    are a group of their own, told from a subtotal by ``level``. Lines are added up per order and
    category first, so a hot store meets no task whole."""
    lines = (sales_lines(order_items, orders)
             .join(items.select("item_id", F.col("item_category").alias("category")), "item_id")
             .groupBy("order_id", "store_id", F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"), "category")
             .agg(F.sum("item_quantity").alias("q"), F.sum("item_canceled_quantity").alias("c"), F.sum(line_turnover_x100()).alias("t"))
             .join(store_cities(stores).select("store_id", "city"), "store_id"))
    month, group = ["sale_year", "sale_month"], ["city", "store_id", "category"]
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (F.bit_count(F.grouping_id()) + 1).cast("int"))
    columns = [F.col(c) for c in month + group]
    sets = [columns[:len(columns) - left_out] for left_out in range(4)]
    sums = lines.groupingSets(sets, *columns).agg(
        level.alias("level"), F.coalesce(F.sum("q"), F.lit(0)).alias("units"), F.coalesce(F.sum("c"), F.lit(0)).alias("canceled_units"),
        F.count_distinct("order_id").alias("orders"), money(from_x100(F.sum("t")), 25).alias("turnover"))
    return sums.select(*month, "level", *group, "units", "canceled_units", "orders", "turnover")


def unusual_store_days(orders_daily: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Store-days whose orders or revenue lie far from those of the ``days`` days before.

    A day without a row in the mart counts as one without orders. ``expected`` is the mean of the days
    before; a value is unusual if it differs from it by more than ``deviations`` standard deviations (plus
    a thousandth, so that rounding never decides). A store's first ``days`` days are not judged."""
    known = orders_daily.where("order_date IS NOT NULL").select("store_id", "order_date", "total_orders", "revenue")
    last = F.lit(known.agg(F.max("order_date")).first()[0]).cast("date")
    opened = known.groupBy("store_id").agg(F.min("order_date").alias("first"))
    calendar = opened.select(F.col("store_id").alias("_store"), F.explode(F.sequence("first", last)).alias("_date"), "first")
    filled = (calendar.join(known, F.col("_store").eqNullSafe(F.col("store_id")) & (F.col("_date") == F.col("order_date")), "left")
              .select(F.col("_store").alias("store_id"), F.col("_date").alias("order_date"), "first",
                      F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m).cast("decimal(15,2)"), F.lit(0)).cast("decimal(15,2)").alias("value"))
                                         for m in ("total_orders", "revenue")]))))
    before = Window.partitionBy("store_id", "measure").orderBy(F.unix_date("order_date")).rangeBetween(-days, -1)
    value = F.col("value").cast("double")
    return (filled.withColumn("expected", F.avg(value).over(before)).withColumn("_spread", F.stddev_pop(value).over(before))
            .where((F.date_diff("order_date", "first") >= days) & (F.abs(value - F.col("expected")) > deviations * F.col("_spread") + 0.001))
            .select("store_id", "order_date", "measure", "value", "expected"))


def customer_sketches(orders: DataFrame) -> DataFrame:
    """One mergeable summary of the customers of every store and day (theta sketches). It is exact for up
    to 16,384 customers, and then off by less than 1 % as a rule."""
    return (orders.withColumn("order_date", F.to_date("created_at")).groupBy("store_id", "order_date")
            .agg(F.theta_sketch_agg("user_id", 14).alias("customers")))


def unique_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated customers of each week (from Monday), month and year, per store and, with a NULL
    ``store_id``, of all stores together, from daily summaries alone."""
    periods = F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("order_date", p).alias("period_start")) for p in ("week", "month", "year")]))
    by_store = (sketches.where("order_date IS NOT NULL").select("store_id", "customers", periods)
                .groupBy("period", "period_start", "store_id").agg(F.theta_union_agg("customers", 14).alias("customers")))
    overall = (by_store.groupBy("period", "period_start").agg(F.theta_union_agg("customers", 14).alias("customers"))
               .withColumn("store_id", F.lit(None).cast("bigint")))
    return by_store.unionByName(overall).select(
        "period", "period_start", "store_id", F.theta_sketch_estimate("customers").cast("double").alias("estimated_customers"))

"""Changes over time and customer habits: value histories, item prices, shared baskets
and monthly retention.

Rows are reduced by partial aggregation before any window or join, so a store,
item or customer with a large share of the rows never meets one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.columns import exact_ratio

# Entities whose attribute is followed over time: (entity, id column, value column).
TRACKED_VALUES = (
    ("user", "user_id", "user_phone"),
    ("driver", "driver_id", "driver_phone"),
    ("store", "store_id", "store_address"),
)


def _changes_only(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose value differs from the one before them in their group, first rows included."""
    previous = F.lag("value").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return (rows.withColumn("_previous", previous)
            .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("value"))).drop("_previous"))


def dimension_history(raw: DataFrame) -> DataFrame:
    """One row per period during which a customer's phone, a courier's phone or a store's
    address held: entity, entity_id, value, valid_from and valid_to (NULL for the last).

    Rows without an id, a value or a creation time are skipped; of several values at one time
    the greatest counts. Days are thinned to their changes first, so that the window over a
    whole history sees only one row per day and change, however busy the store."""
    tracked = F.inline(F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), F.col(value).alias("value"))
        for entity, key, value in TRACKED_VALUES]))
    observed = (raw.select(F.col("created_at").alias("valid_from"), tracked)
                .where(F.col("valid_from").isNotNull() & F.col("entity_id").isNotNull()
                       & F.col("value").isNotNull())
                .groupBy("entity", "entity_id", "valid_from").agg(F.max("value").alias("value"))
                .withColumn("_day", F.to_date("valid_from")))
    periods = _changes_only(_changes_only(observed, ["entity", "entity_id", "_day"]), ["entity", "entity_id"])
    following = F.lead("valid_from").over(Window.partitionBy("entity", "entity_id").orderBy("valid_from"))
    return periods.select("entity", "entity_id", "value", "valid_from", following.alias("valid_to"))


def item_price_changes(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items and days whose usual price differs from that of the item's previous day with lines.

    The usual price is the one on most of the day's lines over all stores, the lowest on a tie."""
    dated = orders.select("order_id", F.to_date("created_at").alias("price_date")).where("price_date IS NOT NULL")
    counted = (order_items.select("order_id", "item_id", "item_price").join(dated, "order_id")
               .groupBy("item_id", "price_date", "item_price").agg(F.count(F.lit(1)).alias("lines")))
    usual = (counted.groupBy("item_id", "price_date")
             .agg(F.max(F.struct("lines", (-F.col("item_price")).alias("negated"))).alias("most"))
             .select("item_id", "price_date", (-F.col("most.negated")).cast("decimal(10,2)").alias("new_price")))
    days = Window.partitionBy("item_id").orderBy("price_date")
    return (usual.withColumn("previous_date", F.lag("price_date").over(days))
            .withColumn("old_price", F.lag("new_price").over(days))
            .where(F.col("previous_date").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
            .select("item_id", "price_date", "previous_date", "old_price", "new_price"))


def items_bought_together(order_items: DataFrame) -> DataFrame:
    """Pairs of items found in one order, with the orders of both and of each, and the lift:
    how many times more often than by chance they meet. Replaced lines don't count.

    Pairs form inside an order, whose items are few, and are counted on the map side first."""
    baskets = (order_items.where(F.col("item_replaced_id").isNull() & F.col("order_id").isNotNull()
                                 & F.col("item_id").isNotNull())
               .select("order_id", "item_id").distinct())
    all_baskets = baskets.select(F.count_distinct("order_id")).scalar()
    singles = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_orders"))
    others = baskets.select("order_id", F.col("item_id").alias("other_item_id"))
    pairs = (baskets.join(others, "order_id").where(F.col("item_id") < F.col("other_item_id"))
             .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("orders_together")))
    other_singles = singles.select(F.col("item_id").alias("other_item_id"),
                                   F.col("item_orders").alias("other_item_orders"))
    by_chance = F.col("item_orders").cast("double") * F.col("other_item_orders")
    return (pairs.join(singles, "item_id").join(other_singles, "other_item_id")
            .select("item_id", "other_item_id", "orders_together", "item_orders", "other_item_orders",
                    (F.col("orders_together").cast("double") * all_baskets / by_chance).alias("lift")))


def customer_retention_monthly(orders: DataFrame) -> DataFrame:
    """How many of each month's new customers order again in every later month, months
    without orders included, up to the month of the latest order."""
    months = (orders.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", F.trunc(F.to_date("created_at"), "month").alias("month")).distinct())
    joined = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(joined, "user_id").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    last_month = orders.select(F.trunc(F.to_date(F.max("created_at")), "month")).scalar()
    grid = (joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
            .withColumn("last_month", last_month)
            .select("cohort_month", "customers", F.explode(F.sequence(
                F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))).alias("months_since")))
    active_customers = F.coalesce("active_customers", F.lit(0).cast("bigint"))
    return (grid.join(active, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "customers", active_customers.alias("active_customers"),
                    exact_ratio(active_customers, F.col("customers"), 4, 5).alias("retention")))

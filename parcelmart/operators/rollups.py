"""Monthly tables that can be kept current by adding and taking off single days.

Instead of finished figures they hold, for every month, store and so on, sums and counts of
the daily values. A changed day is taken off with its old values and added with its new ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.columns import exact_ratio


@dataclass(frozen=True)
class Rollup:
    """How a daily mart is added up by month."""

    year: str
    month: str
    keys: tuple[str, ...]
    #: Output column -> (daily column, result type), in output order. The result is a ``mean`` with so
    #: many decimals, a sum, or for 0-or-1 columns whether ``any`` day has a 1.
    figures: dict[str, tuple]


def _same(*names: str, kind: str = "sum", type_: str = "bigint") -> dict[str, tuple]:
    return {n: (n, kind, type_) for n in names}


MONTHLY = {
    "orders_daily": Rollup("order_year", "order_month", ("order_year", "order_month", "city", "store_id"), {
        **_same("total_orders", "paid_orders", "delivered_orders", "canceled_orders", "canceled_after_delivery", "service_error_cancels"),
        "avg_unique_customers": ("unique_customers", "mean", (2, 10)),
        **_same("turnover", "revenue", "profit", type_="decimal(15,2)"),
        "avg_check": ("avg_check", "mean", (2, 15)),
        "orders_per_customer": ("orders_per_customer", "mean", (2, 10)),
        "revenue_per_customer": ("revenue_per_customer", "mean", (2, 15)),
        **_same("orders_with_driver_change"),
        "avg_active_drivers": ("active_drivers", "mean", (2, 10)),
    }),
    "product_sales_daily": Rollup("sale_year", "sale_month", ("sale_year", "sale_month", "city", "store_id", "item_id", "item_title", "category"), {
        **_same("total_ordered_quantity", "total_canceled_quantity", "orders_with_item", "orders_with_canceled_items"),
        **_same("item_turnover", type_="decimal(15,2)"),
        "avg_cancel_rate": ("cancel_rate", "mean", (4, 5)),
        **_same("is_monthly_top_product", "is_monthly_worst_product", kind="any", type_="int"),
    }),
}


def _columns(rule: Rollup) -> list[str]:
    return ["days", *[f"{side}_{daily}" for daily, *_ in rule.figures.values() for side in ("sum", "count")]]


def summed(daily: DataFrame, rule: Rollup) -> DataFrame:
    """Sums and counts of each month's daily values, with the part that holds the month."""
    month = F.coalesce(F.format_string("%04d_%02d", rule.year, rule.month), F.lit("none"))
    part = F.when(F.col(rule.year).isNull(), "none").otherwise(month)
    return daily.groupBy(*rule.keys, part.alias("part")).agg(
        F.count(F.lit(1)).alias("days"),
        *[f for c, *_ in rule.figures.values() for f in (
            F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(f"sum_{c}"), F.count(c).alias(f"count_{c}"))])


def negative(sums: DataFrame, rule: Rollup) -> DataFrame:
    """Sums of days that are to be taken off."""
    return sums.withColumns({c: -F.col(c) for c in _columns(rule)})


def added_up(sums: DataFrame, rule: Rollup) -> DataFrame:
    """One row per group from several; groups that have lost their last day are gone."""
    return (sums.groupBy(*rule.keys, "part").agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in _columns(rule)])
            .where("days > 0"))


def monthly_view(sums: DataFrame, rule: Rollup) -> DataFrame:
    """The finished monthly figures."""
    def figure(daily: str, kind: str, form):
        total, count = F.col(f"sum_{daily}"), F.col(f"count_{daily}")
        if kind == "mean":
            return exact_ratio(total, count, *form)
        return F.when(count > 0, (total > 0).cast(form) if kind == "any" else total.cast(form))

    return sums.select(*rule.keys, *[figure(*f).alias(name) for name, f in rule.figures.items()])

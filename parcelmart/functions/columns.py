"""Column expressions for the business rules.

All functions return native Spark ``Column``s, so they stay inside whole-stage
code generation. Money is exact decimal arithmetic throughout; precision is
narrowed before each multiplication so no step silently rounds, and values
are rounded half away from zero only once, when a result is stored.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelmart import schemas


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def dec(text: str, precision: int, scale: int) -> Column:
    """An exact decimal literal of the given type."""
    return F.lit(text).cast(f"decimal({precision},{scale})")


# --- payment, cities, calendar -------------------------------------------------

def canonical_payment_type(c: str | Column = "payment_type") -> Column:
    """'Сразу' when the lower-cased text contains 'сразу'; everything else, NULL included,
    is pay-on-delivery."""
    lowered = F.lower(col(c))
    return (
        F.when(lowered.contains(schemas.PAY_UPFRONT_MARKER), F.lit(schemas.PAY_UPFRONT))
        .otherwise(F.lit(schemas.PAY_ON_DELIVERY))
    )


def city_by_keyword(
    c: str | Column = "store_address",
    cities: Iterable[str] = schemas.CITY_KEYWORDS,
    default: str = schemas.UNKNOWN_CITY,
) -> Column:
    """First city keyword found as a case-sensitive substring, else the default
    (also for NULL or empty text)."""
    expr = None
    for city in cities:
        cond = F.coalesce(col(c).contains(city), F.lit(False))
        expr = F.when(cond, F.lit(city)) if expr is None else expr.when(cond, F.lit(city))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def city_by_prefix(c: str | Column = "address_text", strip: bool = False) -> Column:
    """Text before the first comma, or all of it without a comma, byte-exact.

    With ``strip=True`` Unicode white space (tabs and no-break spaces included)
    is removed at both ends and an empty result becomes NULL."""
    prefix = F.split_part(col(c), F.lit(","), F.lit(1))
    if not strip:
        return prefix
    stripped = F.regexp_replace(prefix, r"(?U)^\s+|\s+$", "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def day_name(d: str | Column) -> Column:
    """English day name such as 'Monday'."""
    return F.date_format(col(d), "EEEE")


def week_start(d: str | Column) -> Column:
    """Monday of the week holding the date."""
    return F.date_trunc("week", col(d)).cast("date")


# --- money ---------------------------------------------------------------------

PERCENT_FACTOR_TYPE = "decimal(6,2)"


def percent_remaining(discount: str | Column) -> Column:
    """100 − discount, NULL discount counting as 0; exact decimal(6,2)."""
    return (F.lit(100).cast("decimal(3,0)") - F.coalesce(col(discount), F.lit(0).cast("decimal(5,2)"))).cast(
        PERCENT_FACTOR_TYPE
    )


def line_turnover_x100(
    price: str | Column = "item_price",
    quantity: str | Column = "item_quantity",
    discount: str | Column = "item_discount",
) -> Column:
    """price × quantity × (100 − discount): one hundred times the line turnover, exact."""
    return col(price) * col(quantity).cast("decimal(12,0)") * percent_remaining(discount)


def from_x100(sum_x100: Column) -> Column:
    """Divide an exact ×100 amount by 100 without leaving decimal arithmetic."""
    return sum_x100.cast("decimal(24,4)") * dec("0.01", 3, 2)


def order_revenue(
    turnover_x100: Column,
    is_paid: Column,
    order_discount: str | Column = "order_discount",
    delivery_cost: str | Column = "delivery_cost",
) -> Column:
    """If paid: turnover × (100 − order discount)/100 + delivery cost; else 0. Exact, scale 10."""
    delivery = F.coalesce(col(delivery_cost), F.lit(0).cast("decimal(10,2)"))
    paid_value = (
        turnover_x100.cast("decimal(24,4)") * percent_remaining(order_discount) * dec("0.0001", 5, 4)
        + delivery
    )
    return F.when(is_paid, paid_value).otherwise(F.lit(0).cast("decimal(10,2)")).cast("decimal(36,10)")


def order_profit(revenue: Column, rule: str = "margin", margin: str = schemas.DEFAULT_MARGIN,
                 delivery_cost: str | Column = "delivery_cost") -> Column:
    """Profit of an order: ``margin`` × revenue, or revenue less delivery cost
    (``rule="less_delivery"``, applied to every order, paid or not)."""
    if rule == "margin":
        # Narrow enough that the product keeps all its decimals.
        return revenue.cast("decimal(33,10)") * dec(margin, 4, 3)
    if rule == "less_delivery":
        delivery = F.coalesce(col(delivery_cost), F.lit(0).cast("decimal(10,2)"))
        return (revenue - delivery).cast("decimal(38,13)")
    raise ValueError(f"unknown profit rule {rule!r}")


def money(c: Column, precision: int = 15, scale: int = 2) -> Column:
    """Round half away from zero once and store at the given decimal type."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def exact_ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """numerator ÷ denominator rounded half-up to ``scale``; NULL when the denominator is 0 or NULL."""
    num = numerator.cast("decimal(30,10)")
    den = denominator.cast("decimal(20,0)")
    return F.when(den != 0, F.round(num / den, scale)).cast(f"decimal({precision},{scale})")


def flag(cond: Column) -> Column:
    """0/1 integer flag; NULL conditions count as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from start to end, with fractions, as a double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / F.lit(60_000_000.0)

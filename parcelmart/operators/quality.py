"""Integrity checks that a relational database would enforce on write.

Parquet tables carry no key or check constraints, so the rules are evaluated
as distributed aggregates and anti-joins before a layer is published:
duplicate keys, row rules (NOT NULL, domains, ranges, lengths) and foreign keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart import schemas


class IntegrityError(RuntimeError):
    """Raised when a layer breaks a rule and the caller did not ask only to report."""


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values on more than one row (rows with a NULL key part are ignored)."""
    rows = df
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def duplicate_key_counts(rules: list[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Per rule: distinct duplicated key values and rows beyond the first per such key."""
    out = None
    for name, df, key in rules:
        dup = check_unique(df, key).agg(
            F.count(F.lit(1)).alias("duplicated_keys"),
            F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("excess_rows"))
        part = dup.select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                          "duplicated_keys", "excess_rows")
        out = part if out is None else out.unionByName(part)
    return out


def failed_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row breaks, in ascending order.

    Each rule is a condition that is true when the row breaks it; a NULL
    condition (a NULL value under a range or length rule) passes."""
    names = sorted(rules)
    flagged = F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names])
    return F.filter(flagged, lambda x: x.isNotNull())


def _longer(c: str, n: int) -> Column:
    return F.char_length(F.col(c)) > n


def raw_row_rules() -> dict[str, Column]:
    """Rules a row of the extract must pass to load into the warehouse."""
    return {
    "null_order_id": F.col("order_id").isNull(),
    "null_user_id": F.col("user_id").isNull(),
    "null_store_id": F.col("store_id").isNull(),
    "null_item_id": F.col("item_id").isNull(),
    "null_created_at": F.col("created_at").isNull(),
    "null_address_text": F.col("address_text").isNull(),
    "null_item_quantity": F.col("item_quantity").isNull(),
    "null_item_price": F.col("item_price").isNull(),
    "quantity_not_positive": F.col("item_quantity") <= 0,
    "canceled_negative": F.col("item_canceled_quantity") < 0,
    "long_user_phone": _longer("user_phone", 50),
    "long_driver_phone": _longer("driver_phone", 50),
    "long_payment_type": _longer("payment_type", 50),
    "long_item_title": _longer("item_title", 255),
    "long_reason": _longer("order_cancellation_reason", 255),
    "long_item_category": _longer("item_category", 100),
    }


def validate_rows(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Every row with a ``failed_rules`` array; empty for rows that break nothing."""
    return df.withColumn("failed_rules", failed_rules(rules or raw_row_rules()))


def normalized_row_rules() -> list[tuple[str, str, Column]]:
    """Rules of the normalized tables: (table, rule name, condition marking a violation)."""
    return [
    ("orders", "null_address_text", F.col("address_text").isNull()),
    ("orders", "null_created_at", F.col("created_at").isNull()),
    ("orders", "bad_payment_type", ~F.col("payment_type").isin(*schemas.PAYMENT_TYPES)),
    ("order_items", "quantity_not_positive", F.col("item_quantity") <= 0),
    ("order_items", "canceled_negative", F.col("item_canceled_quantity") < 0),
    ("users", "long_user_phone", _longer("user_phone", 50)),
    ("drivers", "long_driver_phone", _longer("driver_phone", 50)),
    ("items", "long_item_category", _longer("item_category", 255)),
    ]


def row_rule_violations(tables: dict[str, DataFrame],
                        rules: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """Violating row counts per (table, rule), zeros included; one pass per table."""
    rules = rules if rules is not None else normalized_row_rules()
    out = None
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, rule, cond in rules:
        by_table.setdefault(table, []).append((rule, cond))
    for table, table_rules in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule)
                                     for rule, cond in table_rules])
        part = counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"),
                     F.col(rule).alias("violating_rows")) for rule, _ in table_rules])))
        out = part if out is None else out.unionByName(part)
    return out


# Foreign keys of the normalized layer: (name, child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("orders.user_id", "orders", "user_id", "users", "user_id"),
    ("orders.store_id", "orders", "store_id", "stores", "store_id"),
    ("order_items.order_id", "order_items", "order_id", "orders", "order_id"),
    ("order_items.item_id", "order_items", "item_id", "items", "item_id"),
    ("order_items.item_replaced_id", "order_items", "item_replaced_id", "items", "item_id"),
    ("delivery_history.order_id", "delivery_history", "order_id", "orders", "order_id"),
    ("delivery_history.driver_id", "delivery_history", "driver_id", "drivers", "driver_id"),
]


def orphan_references(tables: dict[str, DataFrame], fks=FOREIGN_KEYS) -> DataFrame:
    """Per foreign key: child rows whose non-NULL reference has no parent, and the
    distinct such references.

    Every table is read once: its rows name the keys they are and the keys they refer to. All names
    are counted together, first inside the tasks, and those that no row is are orphans. A key has a
    counter only for each foreign key to its own table, so that many keys fit into a task's memory."""
    referring: dict[str, list[str]] = {}
    for name, _, _, parent, _ in fks:
        referring.setdefault(parent, []).append(name)
    parents = list(referring)

    def mark(parent: str, column: str, place: int) -> Column:
        # Place 0 is the parent's own key, later ones are the foreign keys to it.
        return F.struct(F.lit(parents.index(parent)).alias("parent"), F.col(column).cast("bigint").alias("value"), F.lit(place).alias("place"))

    named = None
    for table, df in tables.items():
        marks = [mark(parent, key, 0) for parent, key in sorted({fk[3:] for fk in fks}) if parent == table]
        marks += [mark(parent, column, referring[parent].index(name) + 1) for name, child, column, parent, _ in fks if child == table]
        if marks:
            part = df.select(F.inline(F.array(*marks))).where("value IS NOT NULL")
            named = part if named is None else named.unionByName(part)
    places = range(max(map(len, referring.values())) + 1)
    orphans = named.groupBy("parent", "value").agg(*[F.count_if(F.col("place") == k).alias(f"_{k}") for k in places]).where("_0 = 0")
    sums = []
    for k, (name, _, _, parent, _) in enumerate(fks):
        rows = F.when(F.col("parent") == parents.index(parent), F.col(f"_{referring[parent].index(name) + 1}"))
        sums += [F.coalesce(F.sum(rows), F.lit(0)).alias(f"_rows{k}"), F.count_if(rows > 0).alias(f"_values{k}")]
    return orphans.agg(*sums).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("fk_name"), F.col(f"_rows{k}").alias("orphan_rows"), F.col(f"_values{k}").alias("orphan_values"))
        for k, (name, *_) in enumerate(fks)])))


def raise_on_violations(report: DataFrame, count_columns: Sequence[str], what: str) -> None:
    """Raise ``IntegrityError`` when any count in a (small) report is above zero."""
    cond = None
    for c in count_columns:
        x = F.col(c) > 0
        cond = x if cond is None else cond | x
    bad = report.where(cond).limit(20).collect()
    if bad:
        raise IntegrityError(f"{what}: {[r.asDict() for r in bad]}")

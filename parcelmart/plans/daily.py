"""Successive daily loads, each continuing from the state the last one published.

The seven tables are kept by month of order and both marts by day. A state of the warehouse is
one small manifest that lists the files of all of them, and publishing a load means switching
to its manifest. A load therefore writes only the months and days that it changes, a load that
stops leaves the old state as it was, and older states stay readable.

A load is named by its run time and the content of its extract, so repeating one changes
nothing. Its files are also named by the state it builds on, so that a resumed load never
mixes two.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import ts_literal
from parcelmart.operators import keys, marts, merge, quality, rollups
from parcelmart.plans.extract import normalized_from_extract
from parcelmart.plans.jobs import check_layer, write_all
from parcelmart.session import work_dir
from parcelmart.sources import monthly, tables
from parcelmart.sources.extract import read_extract, read_warehouse, table_path

FIRST_DAY, SECOND_DAY = datetime(2025, 3, 1), schemas.DEFAULT_RUN_TS
DIMENSIONS = ("users", "stores", "items", "drivers")
#: Tables kept by month, with their ids and the order of those.
LINES = {"order_items": ("order_item_id", ["order_id", "item_id"]), "delivery_history": ("delivery_id", ["order_id", "driver_id"])}
MARTS = {"orders_daily": "order_date", "product_sales_daily": "sale_date"}


@dataclass(frozen=True)
class State:
    """What a warehouse consists of after a load."""

    tables: dict[str, monthly.Parts]
    #: The greatest id in use in each table of ``LINES``.
    ids: dict[str, int]
    #: Names of all loads so far, the last one's run time, the pointer of the state before it, and of
    #: the state that it corrected.
    loads: list[str] = field(default_factory=list)
    at: str = ""
    before: str | None = None
    corrected: str | None = None

    def named(self) -> str:
        return tables.path_id(json.dumps([self.tables, self.loads], sort_keys=True))


def published(spark: SparkSession, root: str, pointer: str | None = None) -> tuple[str, State] | None:
    """Pointer and content of the current state, or of the one with the given pointer."""
    found = tables.current_pointer(spark, root, pointer)
    return found and (found[0], State(**json.loads(found[1])))


def _rows(spark: SparkSession, root: str, state: State, name: str, parts: list[str] | None = None) -> DataFrame:
    """A table as it is stored, or some of its parts; without rows if it has none of them."""
    found = monthly.read_parts(spark, f"{root}/{name}", state.tables[name], parts)
    return monthly.read_parts(spark, f"{root}/{name}", state.tables[name]).limit(0) if found is None else found


def read_table(spark: SparkSession, root: str, state: State, name: str) -> DataFrame:
    """A table or mart of a state as users see it; a mart bears the time of the last load."""
    rows = _rows(spark, root, state, name).drop("part")
    return rows.withColumn("created_at", ts_literal(datetime.fromisoformat(state.at))) if name in MARTS else rows


def _snapshot(spark: SparkSession, folder: str, root: str) -> State:
    """The warehouse snapshot of ``folder``, stored by month, from which the first load starts."""
    version = tables.fingerprint(spark, [table_path(folder, n) for n in schemas.WAREHOUSE_TABLES.values()], "snapshot")
    source = read_warehouse(spark, folder).as_dict()
    placed = {name: source[name].withColumn("part", F.lit("all")) for name in DIMENSIONS}
    placed["orders"] = monthly.with_part(source["orders"])
    for name in LINES:
        placed[name] = _in_month_of_order(source[name], placed["orders"])
    parts = {name: monthly.write_parts(df, f"{root}/{name}", version) for name, df in placed.items()}
    ids = {name: source[name].agg(F.max(column)).first()[0] or 0 for name, (column, _) in LINES.items()}
    return State(parts, ids)


def _in_month_of_order(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines or courier history with the part of their order; those without an order share one."""
    return rows.join(orders.select("order_id", "part"), "order_id", "left").fillna("none", ["part"]).select(*rows.columns, "part")


def merge_load(spark: SparkSession, root: str, base: State, new: dict[str, DataFrame], version: str,
               run_ts: datetime) -> tuple[State, list[str], dict[str, DataFrame]]:
    """Merge normalized tables into a state, writing only the months that hold their orders.

    Dimensions and orders are merged by key; lines and courier history are replaced for the orders
    in ``new["loaded"]`` and kept for all others. The new tables are read several times, so they have to
    be stored. Returns the new state without marts, the months
    touched and the dimension rows that are new or changed."""
    def stored(name: str, months: list[str] | None = None) -> DataFrame:
        return _rows(spark, root, base, name, months)

    def write(name: str, df: DataFrame, replaced: list[str]) -> None:
        parts[name] = monthly.write_parts(df, f"{root}/{name}", version, parts[name], replaced=replaced)

    parts, changed = dict(base.tables), {}
    for name in DIMENSIONS:
        existing, key = stored(name).drop("part"), list(schemas.NORMALIZED_KEYS[name])
        values = [c for c in existing.columns if c != "created_at"]
        changed[name] = new[name].select(*values).subtract(existing.select(*values)).checkpoint()
        if not changed[name].isEmpty():
            write(name, merge.upsert(existing, changed[name], key, run_ts).withColumn("part", F.lit("all")), ["all"])

    known = stored("orders").select("order_id", "part").join(new["loaded"], "order_id", "left_semi")
    added = monthly.with_part(new["orders"]).select("order_id", "part").join(known, "order_id", "left_anti")
    # A short name for each month.
    months = sorted({r[0] for r in known.unionByName(added).select("part").distinct().collect()} | {"none"})
    write("orders", monthly.with_part(merge.upsert_order_status(stored("orders", months).drop("part"), new["orders"], run_ts)), months)
    ids = dict(base.ids)
    orders = _rows(spark, root, State(parts, ids), "orders", months)
    for name, (column, order) in LINES.items():
        kept = stored(name, months).join(new["loaded"], "order_id", "left_anti")
        numbered = (keys.assign_surrogate_key(new[name], column, order, stored=True).withColumn(column, F.col(column) + F.lit(base.ids[name]))
                    .withColumn("created_at", ts_literal(run_ts)))
        rows = _in_month_of_order(numbered, orders)
        write(name, kept.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in kept.schema.fields])), months)
        top = _rows(spark, root, State(parts, ids), name, months).agg(F.max(column)).first()[0]
        ids[name] = max(top or 0, base.ids[name])
    return State(parts, ids), months, changed


def _months_shown_anew(spark: SparkSession, root: str, state: State, changed: dict[str, DataFrame]) -> set[str]:
    """Months whose marts show a store or an item that the load has changed or first named."""
    found = set()
    for table, dimension, key in (("orders", "stores", "store_id"), ("order_items", "items", "item_id")):
        if not changed[dimension].isEmpty():
            rows = _rows(spark, root, state, table)
            found |= {r[0] for r in rows.join(changed[dimension], key, "left_semi").select("part").distinct().collect()}
    return found


def _refresh_marts(spark: SparkSession, root: str, base: State, state: State, months: set[str] | None, version: str,
                   run_ts: datetime) -> dict[str, monthly.Parts]:
    """Build both marts for some months (None: all) and write the days that differ from the stored ones."""
    def of(name: str) -> DataFrame:
        chosen = None if name in DIMENSIONS or months is None else sorted(months)
        return _rows(spark, root, state, name, chosen).drop("part")

    built = {
        "orders_daily": marts.orders_daily(of("orders"), of("order_items"), of("delivery_history"), of("stores"), run_ts),
        "product_sales_daily": marts.product_sales_daily(of("order_items"), of("items"), of("orders"), of("stores"), run_ts),
    }
    def refresh(name: str) -> monthly.Parts:
        rows, current = monthly.with_part(built[name].drop("created_at"), MARTS[name], monthly.DAY), base.tables.get(name, {})
        old = monthly.read_parts(spark, f"{root}/{name}", current, [p for p in current if months is None or p[:7] in months])
        days: list[str] = []
        if old is not None:
            rows, old = rows.checkpoint(), old.select(*rows.columns)
            changes = rows.exceptAll(old).unionByName(old.exceptAll(rows))
            days = [r[0] for r in changes.select("part").distinct().collect()]
            rows = rows.where(F.col("part").isin(days))
        return monthly.write_parts(rows, f"{root}/{name}", version, current, replaced=days)

    with ThreadPoolExecutor(len(MARTS)) as pool:  # two Spark jobs at once
        return dict(zip(MARTS, pool.map(refresh, MARTS)))


def load_day(spark: SparkSession, folder: str, extract: str | DataFrame, run_ts: datetime, root: str,
             on_violation: str = "raise", instead_of_last: bool = False) -> State:
    """Merge one extract into the published tables, check what changed, bring both marts up to date and
    publish all nine together. Returns the state, whose check reports lie under ``checks/``.

    With ``instead_of_last`` the extract takes the place of the last load's: it is merged into the
    state before that load, so nothing of the replaced extract remains."""
    raw = read_extract(spark, folder, extract) if isinstance(extract, str) else extract
    load = f"{run_ts:%Y%m%dT%H%M%S}-{tables.extract_id(raw)}"
    current = published(spark, root)
    if current and load in current[1].loads:
        return current[1]
    corrected = None
    if instead_of_last:
        if not current:
            raise ValueError("no load to replace")
        corrected, before = current[0], current[1].before
        current = published(spark, root, before) if before else None
    base = current[1] if current else _snapshot(spark, folder, root)
    version = f"{load}-{base.named()}"

    new = normalized_from_extract(raw)
    new["loaded"] = raw.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    new = write_all(new, f"{root}/extracts/{version}")
    state, months, changed = merge_load(spark, root, base, new, version, run_ts)
    check_changed(spark, root, state, months, version, on_violation)
    shown = None if "orders_daily" not in base.tables else {*months} | _months_shown_anew(spark, root, state, changed)
    built = _refresh_marts(spark, root, base, state, shown, version, run_ts)
    state = State({**state.tables, **built}, state.ids, [*base.loads, load], run_ts.isoformat(),
                  current[0] if current else None, corrected)
    tables.set_current(spark, root, json.dumps(asdict(state), sort_keys=True))
    return state


def check_changed(spark: SparkSession, root: str, state: State, months: list[str], version: str, on_violation: str) -> None:
    """Check the months that a load has written, with all dimensions; other months were checked before."""
    layer = {name: _rows(spark, root, state, name, None if name in DIMENSIONS else months).drop("part")
             for name in schemas.NORMALIZED_TABLES}
    check_layer(layer, on_violation, store_at=f"{root}/checks/{version}")


def _folder_root(spark: SparkSession, folder: str, root: str | None, job: str = "daily_warehouse") -> str:
    """One warehouse per source folder, so that different sources never mix."""
    return f"{root or work_dir(spark, job)}/{tables.path_id(folder)}"


def _two_days(spark: SparkSession, folder: str, root: str) -> tuple[State, State]:
    """The states after the first extract, and after the next day's."""
    load_day(spark, folder, "deliveries_raw", FIRST_DAY, root, on_violation="report")
    second = load_day(spark, folder, "delivery_updates", SECOND_DAY, root, on_violation="report")
    return published(spark, root, second.before)[1], second


def continue_warehouse_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The daily order mart after two successive loads, the second building on the tables the
    first published. Rule violations are stored with each load and logged."""
    root = _folder_root(spark, folder, root)
    return read_table(spark, root, _two_days(spark, folder, root)[1], "orders_daily")


# --- what a load has changed --------------------------------------------------------------

def changed_days(spark: SparkSession, root: str, old: State, new: State, mart: str) -> tuple[DataFrame, DataFrame]:
    """The days of a mart that differ between two states, as they stand in each. No other day is read."""
    parts = [{p: v for p, v in a.tables[mart].items() if b.tables[mart].get(p) != v} for a, b in ((old, new), (new, old))]
    found = [monthly.read_parts(spark, f"{root}/{mart}", p) for p in parts]
    some = next((df for df in found if df is not None), None)
    if some is None:
        some = monthly.read_parts(spark, f"{root}/{mart}", new.tables[mart])
    return tuple((some.limit(0) if df is None else df).drop("part") for df in found)


def changed_store_days(old: DataFrame, new: DataFrame, sides: tuple[str, str] = ("old", "new"),
                       shown: tuple[str, ...] = ("total_orders", "canceled_orders", "revenue"), how: str = "left") -> DataFrame:
    """Store-days of the order mart that are new or differ in any figure, with some figures of both
    sides; with ``how="full"`` also those that are gone. A missing date is a date of its own."""
    figures = [c for c in new.columns if c not in ("order_date", "store_id", "created_at")]
    before = old.select(F.col("order_date").alias("_date"), F.col("store_id").alias("_store"), F.struct(*figures).alias("_old"))
    after = new.select("order_date", "store_id", F.struct(*figures).alias("_new"))
    met = after.join(before, F.col("order_date").eqNullSafe(F.col("_date")) & F.col("store_id").eqNullSafe(F.col("_store")), how)
    here = F.col("_new").isNotNull()
    return (met.where(~F.col("_new").eqNullSafe(F.col("_old")))
            .select(F.when(here, F.col("order_date")).otherwise(F.col("_date")).alias("order_date"),
                    F.when(here, F.col("store_id")).otherwise(F.col("_store")).alias("store_id"),
                    *[F.col(f"{side}.{c}").alias(f"{name}_{c}") for c in shown for side, name in zip(("_old", "_new"), sides)]))


def refresh_changed_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """After the next day's extract, write only the days of the stored order mart that it
    changed, and return the changed store-days with old and new figures."""
    root = _folder_root(spark, folder, root)
    return changed_store_days(*changed_days(spark, root, *_two_days(spark, folder, root), "orders_daily"))


def correct_faulty_load(spark: SparkSession, folder: str, faulty: DataFrame, root: str | None = None) -> DataFrame:
    """Load a faulty extract after the first one, then the right one in its place, and return the
    store-days whose figures were wrong. Readers see either the faulty state or the corrected one."""
    root = _folder_root(spark, folder, root, "corrected_warehouse")
    load_day(spark, folder, "deliveries_raw", FIRST_DAY, root, on_violation="report")
    if not published(spark, root)[1].corrected:
        load_day(spark, folder, faulty, SECOND_DAY, root, on_violation="report")
    right = load_day(spark, folder, "delivery_updates", SECOND_DAY, root, on_violation="report", instead_of_last=True)
    days = changed_days(spark, root, published(spark, root, right.corrected)[1], right, "orders_daily")
    return changed_store_days(*days, sides=("faulty", "corrected"), shown=("total_orders", "revenue"), how="full")


# --- monthly tables -----------------------------------------------------------------------

def refresh_monthly_tables(spark: SparkSession, root: str) -> dict[str, monthly.Parts]:
    """Bring the stored monthly tables up to date with the current marts and return their make-up.

    The first time they are added up from all days. Later, the old figures of changed days are taken
    off and the new ones added, so no unchanged day is read."""
    table_dir, (pointer, state) = f"{root}/monthly", published(spark, root)
    stored = tables.current_pointer(spark, table_dir)
    held = json.loads(stored[1]) if stored else {"of": None, "tables": {}}
    if held["of"] == pointer:
        return held["tables"]
    version, parts = f"{pointer}-after-{held['of']}", {}
    for mart, rule in rollups.MONTHLY.items():
        current = held["tables"].get(mart, {})
        if held["of"]:
            old, new = changed_days(spark, root, published(spark, root, held["of"])[1], state, mart)
            changes = rollups.summed(new, rule).unionByName(rollups.negative(rollups.summed(old, rule), rule))
            months = [r[0] for r in changes.select("part").distinct().collect()]
            before = monthly.read_parts(spark, f"{table_dir}/{mart}", current, months)
            rows = rollups.added_up(changes if before is None else changes.unionByName(before), rule)
        else:
            rows, months = rollups.summed(_rows(spark, root, state, mart), rule), []
        parts[mart] = monthly.write_parts(rows, f"{table_dir}/{mart}", version, current, replaced=months)
    tables.set_current(spark, table_dir, json.dumps({"of": pointer, "tables": parts}, sort_keys=True))
    return parts


def refresh_monthly_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The monthly order table after two successive loads, kept current from the days each changed."""
    root = _folder_root(spark, folder, root, "monthly_warehouse")
    for extract, run_ts in (("deliveries_raw", FIRST_DAY), ("delivery_updates", SECOND_DAY)):
        load_day(spark, folder, extract, run_ts, root, on_violation="report")
        parts = refresh_monthly_tables(spark, root)
    return rollups.monthly_view(monthly.read_parts(spark, f"{root}/monthly/orders_daily", parts["orders_daily"]), rollups.MONTHLY["orders_daily"])


# --- loading only valid orders ------------------------------------------------------------

def _known(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    return existing.select(key).unionByName(new.select(key)).distinct()


def broken_order_rules(new: dict[str, DataFrame], existing: dict[str, DataFrame]) -> DataFrame:
    """Every order of a load that breaks a rule, with the names of those rules in order.

    An order is judged as a whole: by its own row, its lines and its courier history."""
    orders, lines, history = new["orders"], new["order_items"], new["delivery_history"]
    known = {name: _known(existing[name], new[name], schemas.NORMALIZED_KEYS[name][0])
             for name in ("users", "stores", "items", "drivers")}

    def broken(rows: DataFrame, rule: str) -> DataFrame:
        return rows.select("order_id", F.lit(rule).alias("rule"))

    def unknown(rows: DataFrame, column: str, parent: str, rule: str) -> DataFrame:
        parents = known[parent].toDF(column)
        return broken(rows.where(F.col(column).isNotNull()).join(parents, column, "left_anti"), rule)

    found = [
        broken(lines.select("order_id").unionByName(history.select("order_id"))
               .join(orders.select("order_id"), "order_id", "left_anti"), "no_order_row"),
        broken(orders.where(F.col("address_text").isNull()), "null_address_text"),
        broken(orders.where(F.col("created_at").isNull()), "null_created_at"),
        unknown(orders, "user_id", "users", "unknown_user"),
        unknown(orders, "store_id", "stores", "unknown_store"),
        broken(lines.where(F.col("item_quantity") <= 0), "quantity_not_positive"),
        broken(lines.where(F.col("item_canceled_quantity") < 0), "canceled_negative"),
        unknown(lines, "item_id", "items", "unknown_item"),
        unknown(lines, "item_replaced_id", "items", "unknown_replaced_item"),
        broken(history.where(F.col("assigned_at").isNull()), "null_assigned_at"),
        unknown(history, "driver_id", "drivers", "unknown_driver"),
    ]
    rules = found[0]
    for part in found[1:]:
        rules = rules.unionByName(part)
    return rules.groupBy("order_id").agg(F.sort_array(F.collect_set("rule")).alias("failed_rules"))


def load_valid_orders(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                      root: str | None = None) -> DataFrame:
    """Quarantine the orders of the extract that break a rule and load all others strictly.

    Dimension rows with overlong values stay out too. Raises if a loaded order still breaks a
    rule; returns the orders set aside with their broken rules."""
    root = _folder_root(spark, folder, root, "load_valid_orders")
    base, raw = _snapshot(spark, folder, root), read_extract(spark, folder, "deliveries_raw")
    version = f"{run_ts:%Y%m%dT%H%M%S}-{tables.extract_id(raw)}-{base.named()}"
    extracted = normalized_from_extract(raw)
    for table, _, condition in quality.normalized_row_rules():
        if table in DIMENSIONS:
            extracted[table] = extracted[table].where(~F.coalesce(condition, F.lit(False)))
    new = write_all(extracted, f"{root}/extracts/{version}")
    existing = {name: read_table(spark, root, base, name) for name in schemas.NORMALIZED_TABLES}
    set_aside = spark.read.parquet(tables.write_whole(broken_order_rules(new, existing), f"{root}/quarantine/{version}"))

    rejected = set_aside.select("order_id")
    valid = {name: df.join(rejected, "order_id", "left_anti") if "order_id" in df.columns else df
             for name, df in new.items()}
    valid["loaded"] = valid["orders"].select("order_id")
    state, months, _ = merge_load(spark, root, base, valid, version, run_ts)
    layer = {name: _rows(spark, root, state, name, None if name in DIMENSIONS else months).drop("part") for name in schemas.NORMALIZED_TABLES}
    check_layer({name: df.join(valid["loaded"], "order_id", "left_semi") if "order_id" in df.columns else df
                 for name, df in layer.items()}, store_at=f"{root}/checks/{version}")
    state = State(state.tables, state.ids, [version], run_ts.isoformat())
    text = json.dumps(asdict(state), sort_keys=True)
    if not tables.was_current(spark, root, text):
        tables.set_current(spark, root, text)
    return set_aside

"""Jobs that write tables: staging loads, quarantines, merges and the daily run.

Written tables live under ``<spark.checkpoint.dir>/parcelmart/<job>`` (or a
root the caller passes), a folder every executor shares. Every table version
is published whole by rename (see ``sources.tables``), and versions are named
from a fingerprint of the inputs and the run stamp, so:

* a rerun over the same inputs reuses what is already complete and writes the
  rest (a stopped run resumes where it stopped, nothing is counted twice);
* a failure before the final switch leaves the previously published layer in
  place, so readers see either the old tables or the new ones, never a mix.

Reading a written table back also cuts the lineage before the next step.
"""

from __future__ import annotations

import json
import logging
import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import ts_literal
from parcelmart.operators import insights, keys, marts, merge, normalize, privacy, quality, reports, store_reports
from parcelmart.session import work_dir
from parcelmart.sources import monthly, tables
from parcelmart.sources.extract import (
    conform_raw, read_extract, read_raw, read_warehouse, repeatable_sample, table_path,
)
from parcelmart.sources.text import read_tsv, write_tsv

log = logging.getLogger(__name__)

LAYER_TABLES = schemas.NORMALIZED_TABLES


def _stamp(ts: datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S")


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or work_dir(spark, job)


# --- staging -------------------------------------------------------------------------

def load_staging(spark: SparkSession, extract_path: str, root: str, name: str = "staging") -> DataFrame:
    """Read an extract with the fixed schema, conform it and replace the staging table.

    Returns the table as read back from storage."""
    version = tables.fingerprint(spark, [extract_path], "staging")
    staged = conform_raw(read_raw(spark, extract_path))
    path = tables.replace_table(staged, root, name, version)
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(path)


def load_raw_extract(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the extract of ``folder`` into the staging table and return the staged rows."""
    return load_staging(spark, table_path(folder, "deliveries_raw"), _root(spark, "load_raw_extract", root))


def reconcile_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows in the extract versus rows read back from the staging table after loading."""
    source = read_raw(spark, table_path(folder, "deliveries_raw"))
    staged = load_staging(spark, table_path(folder, "deliveries_raw"),
                          _root(spark, "reconcile_load", root))
    source_rows, target_rows = source.count(), staged.count()
    return spark.createDataFrame([(source_rows, target_rows, source_rows == target_rows)],
                                 "source_rows bigint, target_rows bigint, counts_match boolean")


def validate_raw_extract(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Split the extract into a quarantine table (rows breaking any load rule, with the
    rule names) and a clean table; returns the quarantined rows.

    The checked rows are written once, partitioned by whether they passed, and the
    two tables are the two partition folders, so the extract is written a single time.
    The clean table therefore also carries ``failed_rules``, always empty there."""
    root = _root(spark, "validate_raw_extract", root)
    path = table_path(folder, "deliveries_raw")
    version = tables.fingerprint(spark, [path], "validate")
    checked = quality.validate_rows(read_extract(spark, folder, "deliveries_raw")) \
        .withColumn("passed", F.size("failed_rules") == 0)
    written = tables.write_whole(checked, f"{root}/checked/{version}", partition_by=("passed",))
    for name, passed in (("quarantine", "false"), ("clean", "true")):
        tables.set_current(spark, f"{root}/{name}", f"../checked/{version}/passed={passed}")
    bad_path = f"{written}/passed=false"
    schema = checked.drop("passed").schema
    if not tables.is_complete(spark, written) or not tables._FS(spark, bad_path).exists(bad_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(bad_path)


def load_sample_extract(spark: SparkSession, folder: str, n: int = 1000,
                        root: str | None = None) -> DataFrame:
    """Trial load of a repeatable n-row slice of the extract into a test staging table."""
    root = _root(spark, "load_sample_extract", root)
    path = table_path(folder, "deliveries_raw")
    version = tables.fingerprint(spark, [path], f"sample{n}")
    sample = repeatable_sample(read_extract(spark, folder, "deliveries_raw"), n)
    out = spark.read.parquet(tables.replace_table(sample, root, "staging_sample", version))
    log.info("sample staging table holds %d rows", out.count())
    return out


def tsv_round_trip(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the extract as headerless tab-separated text and read it back."""
    root = _root(spark, "tsv_round_trip", root)
    path = table_path(folder, "deliveries_raw")
    version = tables.fingerprint(spark, [path], "tsv")
    target = f"{root}/{version}"
    if not tables.is_complete(spark, target):
        tmp = f"{root}/_tmp-{version}-{tables.new_run_token()}"
        write_tsv(read_raw(spark, path), tmp, mode="errorifexists")
        fs = tables._FS(spark, root)
        if not fs.rename(tmp, target) and not tables.is_complete(spark, target):
            raise OSError(f"could not publish {target}")
    return read_tsv(spark, target, schemas.RAW_SCHEMA)


def append_extract_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Staging built from the first extract, then the next day's extract appended as a
    new batch; existing batches are never rewritten and a repeated append is a no-op."""
    # Each folder has a staging table of its own, so that extracts of different sources never mix.
    table_dir = f"{_root(spark, 'append_extract_batch', root)}/{tables.path_id(folder)}/staging"
    for name in ("deliveries_raw", "delivery_updates"):
        extract = read_extract(spark, folder, name)
        tables.append_batch(extract, table_dir, f"{name}-{tables.extract_id(extract)}")
    return spark.read.parquet(table_dir).drop("batch")


def load_extracts(spark: SparkSession, paths: list[str], root: str) -> DataFrame:
    """Load several extracts into one staging table, replacing any earlier one.

    Columns are matched by name and take the fixed types, so an extract that stores its
    numbers as floating point, in another column order, loads like any other."""
    staged = conform_raw(read_raw(spark, paths[0]))
    for path in paths[1:]:
        staged = staged.unionByName(conform_raw(read_raw(spark, path)))
    path = tables.replace_table(staged, root, "staging", tables.fingerprint(spark, paths, "extracts"))
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(path)


MASKING_SECRET = "spark.parcelmart.maskingSecret"


def mask_personal_data(spark: SparkSession, folder: str, secret: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Write a copy of the extract for outside analysts: phones become keyed tokens and
    delivery addresses only their city.

    The secret comes from the caller or the session setting ``spark.parcelmart.maskingSecret``.
    Without either, a random one serves this run alone, so its tokens match no other copy."""
    given = secret or spark.conf.get(MASKING_SECRET, None)
    key = given.encode() if given else secrets.token_bytes(32)
    masked = privacy.mask_personal_data(read_extract(spark, folder, "deliveries_raw"), key)
    # Each copy has a random name: one derived from the secret would help to guess it.
    path = tables.replace_table(masked, _root(spark, "mask_personal_data", root), "masked", tables.new_run_token())
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(path)


def profile_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Per data file of an extract: base name, bytes, rows and the schema's column names."""
    df = spark.read.parquet(path)
    names = F.array(*[F.lit(c) for c in df.columns])
    return (df.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_size").alias("file_bytes"))
            .groupBy("file_path", "file_name", "file_bytes").agg(F.count(F.lit(1)).alias("row_count"))
            .select("file_name", F.col("file_bytes").cast("bigint"), "row_count",
                    names.alias("column_names")))


def profile_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Files, sizes, row counts and column names of the folder's extract."""
    return profile_dataset(spark, table_path(folder, "deliveries_raw"))


# --- merges --------------------------------------------------------------------------

def _merged_table(spark: SparkSession, job: str, root: str | None, name: str, df: DataFrame,
                  inputs: list[str], *extra: str) -> DataFrame:
    root = _root(spark, job, root)
    version = tables.fingerprint(spark, inputs, *extra)
    return spark.read.parquet(tables.replace_table(df, root, name, version))


def upsert_users(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                 root: str | None = None) -> DataFrame:
    """Warehouse users merged with the extract's users (new inserted, phones overwritten)."""
    raw = read_extract(spark, folder, "deliveries_raw")
    merged = merge.upsert(read_warehouse(spark, folder).users, normalize.extract_users(raw, run_ts),
                          ["user_id"], run_ts)
    return _merged_table(spark, "upsert_users", root, "users", merged,
                         [table_path(folder, "wh_users"), table_path(folder, "deliveries_raw")],
                         _stamp(run_ts))


def upsert_stores(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                  root: str | None = None) -> DataFrame:
    """Warehouse stores merged with the extract's stores (new inserted, addresses overwritten)."""
    raw = read_extract(spark, folder, "deliveries_raw")
    merged = merge.upsert(read_warehouse(spark, folder).stores, normalize.extract_stores(raw, run_ts),
                          ["store_id"], run_ts)
    return _merged_table(spark, "upsert_stores", root, "stores", merged,
                         [table_path(folder, "wh_stores"), table_path(folder, "deliveries_raw")],
                         _stamp(run_ts))


def _stored_orders(spark: SparkSession, folder: str, table_dir: str) -> monthly.Parts:
    """The warehouse orders of ``folder``, stored by creation month but not published."""
    base = tables.fingerprint(spark, [table_path(folder, "wh_orders")], "base")
    return monthly.write_parts(monthly.with_part(read_warehouse(spark, folder).orders), table_dir, base)


def _publish_orders(spark: SparkSession, table_dir: str, parts: monthly.Parts) -> monthly.Parts:
    """Make this the current orders table, unless it is or once was: a repeated batch changes nothing,
    and readers never see an older table again."""
    text = json.dumps(parts, sort_keys=True)
    if not tables.was_current(spark, table_dir, text):
        tables.set_current(spark, table_dir, text)
    return parts


def merge_order_months(spark: SparkSession, table_dir: str, months: monthly.Parts, batch: DataFrame,
                       load_ts: datetime, version: str) -> monthly.Parts:
    """Merge a batch of orders into the stored ones, rewriting only the months that hold its orders."""
    stored = monthly.read_parts(spark, table_dir, months)
    ids = batch.select("order_id")
    new = monthly.with_part(batch).join(stored.select("order_id"), "order_id", "left_anti")
    touched = [r[0] for r in stored.join(ids, "order_id", "left_semi").select("part")
               .unionByName(new.select("part")).distinct().collect()]  # one short name a month
    merged = merge.upsert_order_status(stored.where(F.col("part").isin(touched)).drop("part"), batch, load_ts)
    return monthly.write_parts(monthly.with_part(merged), table_dir, version, months)


def _read_orders(spark: SparkSession, table_dir: str, months: monthly.Parts) -> DataFrame:
    return monthly.read_parts(spark, table_dir, months).select(*schemas.ORDERS_OUTPUT_COLUMNS)


def upsert_order_status(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                        root: str | None = None) -> DataFrame:
    """Warehouse orders merged with the extract's orders: new orders inserted, known
    orders take only the four status times from the extract."""
    return _merge_order_batches(spark, folder, "upsert_order_status", root, [("deliveries_raw", run_ts)])


def apply_delivery_updates(spark: SparkSession, folder: str,
                           first_ts: datetime = datetime(2025, 3, 1),
                           second_ts: datetime = schemas.DEFAULT_RUN_TS,
                           root: str | None = None) -> DataFrame:
    """Merge the first extract, then the next day's extract, into the warehouse orders,
    writing the months that each batch touches."""
    return _merge_order_batches(spark, folder, "apply_delivery_updates", root,
                                [("deliveries_raw", first_ts), ("delivery_updates", second_ts)])


def _merge_order_batches(spark: SparkSession, folder: str, job: str, root: str | None,
                         batches: list[tuple[str, datetime]]) -> DataFrame:
    """Merge the orders of some extracts into the warehouse orders, one after the other.

    A merge reads its batch several times, so the orders are taken from the extract once and stored."""
    folder_dir = f"{_root(spark, job, root)}/{tables.path_id(folder)}"
    table_dir = f"{folder_dir}/orders"
    months = _stored_orders(spark, folder, table_dir)
    inputs, stamps = [table_path(folder, "wh_orders")], []
    for name, ts in batches:
        inputs.append(table_path(folder, name))
        stamps.append(_stamp(ts))
        version = tables.fingerprint(spark, inputs, *stamps)
        batch = spark.read.parquet(tables.write_whole(
            normalize.extract_orders(read_extract(spark, folder, name), ts), f"{folder_dir}/batches/{version}"))
        months = _publish_orders(spark, table_dir, merge_order_months(spark, table_dir, months, batch, ts, version))
    return _read_orders(spark, table_dir, months)


def insert_new_orders(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                      root: str | None = None) -> DataFrame:
    """Warehouse orders plus the extract's orders the warehouse does not know yet, which are
    appended without rewriting any stored order."""
    table_dir = f"{_root(spark, 'insert_new_orders', root)}/{tables.path_id(folder)}/orders"
    months = _stored_orders(spark, folder, table_dir)
    batch = normalize.extract_orders(read_extract(spark, folder, "deliveries_raw"), run_ts)
    new = merge.new_rows_for_keys(_read_orders(spark, table_dir, months), batch, ["order_id"])
    version = tables.fingerprint(spark, [table_path(folder, n) for n in ("wh_orders", "deliveries_raw")], _stamp(run_ts))
    months = monthly.write_parts(monthly.with_part(new), table_dir, version, months, append=True)
    return _read_orders(spark, table_dir, _publish_orders(spark, table_dir, months))


def customer_retention_monthly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each month's new customers and how many of them order again in every later month,
    from the warehouse orders merged with both extracts."""
    return insights.customer_retention_monthly(apply_delivery_updates(spark, folder, root=root))


def unique_customers_by_period(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Estimated customers of every week, month and year, per store and overall.

    The orders are read once, to store a summary for each store and day; all periods are answered
    from the stored summaries."""
    root = _root(spark, "unique_customers_by_period", root)
    version = tables.fingerprint(spark, [table_path(folder, "wh_orders")], "customers")
    path = tables.write_whole(store_reports.customer_sketches(read_warehouse(spark, folder).orders), f"{root}/customers/{version}")
    return store_reports.unique_customers_by_period(spark.read.parquet(path))


def replay_daily_loads(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                       root: str | None = None) -> DataFrame:
    """The warehouse orders after merging the extract one creation day at a time, oldest
    first (rows without a creation time last), written as the resulting orders table."""
    raw = read_extract(spark, folder, "deliveries_raw")
    merged = merge.replay_daily_batches(read_warehouse(spark, folder).orders, raw, run_ts)
    return _merged_table(spark, "replay_daily_loads", root, "orders", merged,
                         [table_path(folder, "wh_orders"), table_path(folder, "deliveries_raw")],
                         _stamp(run_ts))


def delete_orders_cascade(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Remove orders canceled before delivery with their lines and courier history,
    write the three tables, and report rows before, deleted and after."""
    root = _root(spark, "delete_orders_cascade", root)
    w = read_warehouse(spark, folder)
    remove = w.orders.where(F.col("canceled_at").isNotNull() & F.col("delivered_at").isNull())
    kept = merge.delete_orders_cascade(w.orders, w.order_items, w.delivery_history, remove)
    sources = {"orders": w.orders, "order_items": w.order_items, "delivery_history": w.delivery_history}
    inputs = [table_path(folder, n) for n in ("wh_orders", "wh_order_lines", "wh_delivery_history")]
    version = tables.fingerprint(spark, inputs, "cascade")
    rows = []
    for name in ("orders", "order_items", "delivery_history"):
        after = spark.read.parquet(tables.replace_table(kept[name], root, name, version)).count()
        before = sources[name].count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


# --- the normalized layer --------------------------------------------------------------

def build_normalized(raw: DataFrame, existing: dict[str, DataFrame],
                     run_ts: datetime = schemas.DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The seven normalized tables after merging one complete extract.

    Dimensions and orders are merged into the existing tables by key; order lines
    and courier history are rebuilt from the extract alone (the extract is taken
    to be complete), with dense ids in key order."""
    lines = keys.assign_surrogate_key(normalize.extract_order_items(raw), "order_item_id",
                                      ["order_id", "item_id"])
    history = keys.assign_surrogate_key(normalize.extract_delivery_history(raw), "delivery_id",
                                        ["order_id", "driver_id"])
    stamp = ts_literal(run_ts)
    return {
        "users": merge.upsert(existing["users"], normalize.extract_users(raw, run_ts), ["user_id"], run_ts),
        "stores": merge.upsert(existing["stores"], normalize.extract_stores(raw, run_ts), ["store_id"], run_ts),
        "items": merge.upsert(existing["items"], normalize.extract_items(raw, run_ts), ["item_id"], run_ts),
        "drivers": merge.upsert(existing["drivers"], normalize.extract_drivers(raw, run_ts), ["driver_id"], run_ts),
        "orders": merge.upsert_order_status(existing["orders"], normalize.extract_orders(raw, run_ts), run_ts),
        "order_items": lines.select("order_item_id", "order_id", "item_id",
                                    F.col("item_quantity").cast("int").alias("item_quantity"),
                                    "item_price", "item_discount",
                                    F.col("item_canceled_quantity").cast("int").alias("item_canceled_quantity"),
                                    "item_replaced_id", stamp.alias("created_at")),
        "delivery_history": history.select("delivery_id", "order_id", "driver_id", "assigned_at",
                                           "removed_at", "is_final_driver", stamp.alias("created_at")),
    }


def integrity_reports(layer: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Key, required-value and reference checks of a normalized layer, and of its
    range, domain and length rules."""
    dup = quality.duplicate_key_counts(
        [(name, layer[name], list(schemas.NORMALIZED_KEYS[name])) for name in LAYER_TABLES]
        + [("order_items", layer["order_items"], ["order_id", "item_id"])])
    required = {
        "users": ["user_phone"], "stores": ["store_address"], "items": ["item_title"],
        "drivers": ["driver_phone"],
        "orders": ["user_id", "store_id", "address_text", "created_at"],
        "order_items": ["order_id", "item_id", "item_quantity", "item_price"],
        "delivery_history": ["order_id", "driver_id", "assigned_at"],
    }
    rules = [(t, f"null_{c}", F.col(c).isNull()) for t, cols in required.items() for c in cols]
    stated = {(table, rule) for table, rule, _ in rules}
    rules += [r for r in quality.normalized_row_rules() if r[:2] not in stated]
    return {
        "duplicate_keys": dup,
        "row_rules": quality.row_rule_violations(layer, rules),
        "references": quality.orphan_references(layer),
    }


def check_layer(layer: dict[str, DataFrame], on_violation: str = "raise",
                store_at: str | None = None) -> dict[str, DataFrame]:
    """Run the integrity checks; raise on any violation unless ``on_violation="report"``.

    With ``store_at`` each report is written there once and inspected from the
    stored copy, so the checks are computed a single time."""
    if on_violation not in ("raise", "report"):
        raise ValueError(f"unknown on_violation {on_violation!r}")
    reports_ = integrity_reports(layer)
    if store_at:
        reports_ = write_all(reports_, store_at)
    if on_violation == "raise":
        quality.raise_on_violations(reports_["duplicate_keys"], ["duplicated_keys"], "duplicate keys")
        quality.raise_on_violations(reports_["row_rules"], ["violating_rows"], "required values")
        quality.raise_on_violations(reports_["references"], ["orphan_rows"], "orphan references")
    else:
        for name, report in reports_.items():
            count_col = {"duplicate_keys": "duplicated_keys", "row_rules": "violating_rows",
                         "references": "orphan_rows"}[name]
            for row in report.where(F.col(count_col) > 0).collect():
                log.warning("integrity check %s: %s", name, row.asDict())
    return reports_


MART_LAYOUT = {
    # mart: (partition folders, extra distribution keys, sort order within files)
    "orders_daily": (("order_year", "order_month"), (), ("order_date", "store_id")),
    "product_sales_daily": (("sale_year", "sale_month"), ("store_id",), ("sale_date", "store_id", "item_id")),
}


def write_mart(df: DataFrame, path: str, mart: str) -> DataFrame:
    """Write a mart partitioned by year and month, files sorted by date and store, so
    readers prune months and row groups; returns it as read back, in its own column order."""
    parts, spread, order = MART_LAYOUT[mart]
    laid_out = df.repartition(*parts, *spread).sortWithinPartitions(*order)
    written = tables.write_whole(laid_out, path, partition_by=parts)
    return df.sparkSession.read.parquet(written).select(*df.columns)


def write_all(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs (each whole, complete ones
    reused) and return them as read back. Any failure is raised once all jobs end."""
    from concurrent.futures import ThreadPoolExecutor

    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    with ThreadPoolExecutor(max_workers=min(8, len(frames))) as pool:
        futures = {name: pool.submit(tables.write_whole, df, f"{folder}/{name}")
                   for name, df in frames.items()}
        paths = {name: f.result() for name, f in futures.items()}
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def write_layer(layer: dict[str, DataFrame], root: str, version: str) -> dict[str, DataFrame]:
    """Write every table of a layer under ``<root>/runs/<version>`` and return them as read back."""
    return write_all(layer, f"{root}/runs/{version}")


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a fully written run the current one (a single pointer switch)."""
    tables.set_current(spark, root, f"runs/{version}")


def _count_report(written: dict[str, DataFrame]) -> DataFrame:
    return reports.table_counts(written)


def normalize_warehouse(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                        root: str | None = None) -> DataFrame:
    """Normalize the extract into the seven tables (merging into the warehouse snapshot
    of ``folder``), publish them together, and report their row counts."""
    root = _root(spark, "normalize_warehouse", root)
    inputs = [table_path(folder, "deliveries_raw")] + [
        table_path(folder, stored) for stored in schemas.WAREHOUSE_TABLES.values()]
    version = tables.fingerprint(spark, inputs, _stamp(run_ts))
    raw = read_extract(spark, folder, "deliveries_raw")
    layer = build_normalized(raw, read_warehouse(spark, folder).as_dict(), run_ts)
    written = write_layer(layer, root, version)
    publish_version(spark, root, version)
    return _count_report(written)


def normalize_insert_only(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                          root: str | None = None) -> DataFrame:
    """Insert-only load: existing rows always win, new keys are appended as a batch.

    The warehouse snapshot is the first batch of each table; the extract's new
    keys go in a batch named after the extract, so loading it again adds nothing."""
    root = f"{_root(spark, 'normalize_insert_only', root)}/{tables.path_id(folder)}"
    base = read_warehouse(spark, folder).as_dict()
    raw = read_extract(spark, folder, "deliveries_raw")
    batch_id = tables.extract_id(raw)
    stamp = ts_literal(run_ts)
    out = {}
    for name in LAYER_TABLES:
        table_dir = f"{root}/{name}"
        tables.append_batch(base[name], table_dir, "base")
        load_dir = f"{table_dir}/batch=load-{batch_id}"
        if not tables.is_complete(spark, load_dir):
            current = spark.read.parquet(table_dir).drop("batch")
            tables.write_whole(_insert_only_rows(name, current, raw, stamp), load_dir)
        out[name] = spark.read.parquet(table_dir).drop("batch")
    return _count_report(out)


def _insert_only_rows(name: str, current: DataFrame, raw: DataFrame, stamp) -> DataFrame:
    """The rows an insert-only load adds to one table, in that table's columns."""
    cols = current.columns
    candidates = {
        "users": (raw.select("user_id", "user_phone", stamp.alias("created_at")), ["user_id"]),
        "stores": (raw.select("store_id", "store_address", stamp.alias("created_at")), ["store_id"]),
        "items": (raw.select("item_id", "item_title", "item_category", stamp.alias("created_at")),
                  ["item_id"]),
        "drivers": (raw.select("driver_id", "driver_phone", stamp.alias("created_at")), ["driver_id"]),
        "orders": (raw.select(*schemas.ORDER_COLUMNS, stamp.alias("created_at_meta")), ["order_id"]),
    }
    if name in candidates:
        batch, key = candidates[name]
        return merge.new_rows_for_keys(current, batch, key)
    if name == "order_items":
        lines = raw.select(F.lit(None).cast("bigint").alias("order_item_id"), "order_id", "item_id",
                           "item_quantity", "item_price", "item_discount", "item_canceled_quantity",
                           "item_replaced_id", stamp.alias("created_at"))
        new = merge.new_rows_for_keys(current, lines, ["order_id", "item_id"]).drop("order_item_id")
        return _continue_ids(new, current, "order_item_id", ["order_id", "item_id"]).select(*cols)
    if name == "delivery_history":
        tuple_cols = ["order_id", "driver_id", "assigned_at", "is_final_driver"]
        new = merge.rows_not_present(current, normalize.courier_assignments(raw), tuple_cols)
        new = new.select("order_id", "driver_id", "assigned_at",
                         F.lit(None).cast("timestamp_ntz").alias("removed_at"), "is_final_driver",
                         stamp.alias("created_at"))
        return _continue_ids(new, current, "delivery_id", tuple_cols).select(*cols)
    raise KeyError(name)


def _continue_ids(new: DataFrame, current: DataFrame, id_col: str, order_by: list[str]) -> DataFrame:
    numbered = keys.assign_surrogate_key(new, "_n", order_by)
    top = current.agg(F.max(id_col)).first()[0] or 0
    return numbered.withColumn(id_col, F.lit(int(top)).cast("bigint") + F.col("_n")).drop("_n")


# --- the daily run ---------------------------------------------------------------------

def run_warehouse(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                  root: str | None = None, on_violation: str = "raise",
                  stop_after: str | None = None) -> DataFrame:
    """The whole daily run: stage the extract, normalize and merge it, check the new
    tables, build and publish both daily marts, and report the written row counts.

    Every table is written whole under a run folder named from the inputs and
    ``run_ts``; rerunning after a stop reuses the complete tables and writes the
    rest, and the run becomes visible only through one final pointer switch.
    ``stop_after`` names a step after which to stop, to exercise that recovery."""
    root = _root(spark, "run_warehouse", root)
    inputs = [table_path(folder, "deliveries_raw")] + [
        table_path(folder, stored) for stored in schemas.WAREHOUSE_TABLES.values()]
    version = tables.fingerprint(spark, inputs, _stamp(run_ts))
    run_dir = f"{root}/runs/{version}"

    staged_path = tables.write_whole(conform_raw(read_raw(spark, table_path(folder, "deliveries_raw"))),
                                     f"{run_dir}/staging")
    staged = spark.read.schema(schemas.RAW_SCHEMA).parquet(staged_path)
    _maybe_stop(stop_after, "staging")

    layer = build_normalized(staged, read_warehouse(spark, folder).as_dict(), run_ts)
    written = write_all(layer, run_dir)
    for name in layer:
        _maybe_stop(stop_after, name)

    check_layer(written, on_violation, store_at=f"{run_dir}/checks")

    od = marts.orders_daily(written["orders"], written["order_items"], written["delivery_history"],
                            written["stores"], run_ts)
    psd = marts.product_sales_daily(written["order_items"], written["items"], written["orders"],
                                    written["stores"], run_ts)
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = {name: pool.submit(write_mart, df, f"{run_dir}/{name}", name)
                   for name, df in (("orders_daily", od), ("product_sales_daily", psd))}
        mart_tables = {name: f.result() for name, f in futures.items()}
    for name in mart_tables:
        _maybe_stop(stop_after, name)
    publish_version(spark, root, version)
    return _count_report({"staging": staged, **written, **mart_tables})


class StopRequested(RuntimeError):
    """Raised by ``run_warehouse(stop_after=...)`` to simulate a stopped run."""


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise StopRequested(f"stopped after {step}")


def resume_warehouse_run(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                         root: str | None = None, on_violation: str = "raise") -> DataFrame:
    """Finish a daily run that stopped part-way; its complete tables are reused as they are."""
    return run_warehouse(spark, folder, run_ts, root=_root(spark, "run_warehouse", root),
                         on_violation=on_violation)


def run_warehouse_reporting(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The daily run with integrity violations logged and stored instead of raised."""
    return run_warehouse(spark, folder, root=root, on_violation="report")


def resume_warehouse_run_reporting(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Resume the daily run with integrity violations logged and stored instead of raised."""
    return resume_warehouse_run(spark, folder, root=root, on_violation="report")


# --- publishing for SQL users ----------------------------------------------------------

def publish_layer(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                  root: str | None = None, normalized_db: str = "normalized",
                  datamart_db: str = "datamart") -> DataFrame:
    """Publish the warehouse tables and both daily marts into two namespaces with table
    comments, and the three monthly views; report each object's row count."""
    root = _root(spark, "publish_layer", root)
    w = read_warehouse(spark, folder).as_dict()
    inputs = [table_path(folder, s) for s in schemas.WAREHOUSE_TABLES.values()]
    version = tables.fingerprint(spark, inputs, _stamp(run_ts))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{normalized_db}`")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{datamart_db}`")
    written = write_layer(w, f"{root}/{normalized_db}", version)
    for name in LAYER_TABLES:
        path = f"{root}/{normalized_db}/runs/{version}/{name}"
        tables.register_table(spark, f"{normalized_db}.{name}", path, schemas.TABLE_COMMENTS[name])
    od = marts.orders_daily(written["orders"], written["order_items"], written["delivery_history"],
                            written["stores"], run_ts)
    psd = marts.product_sales_daily(written["order_items"], written["items"], written["orders"],
                                    written["stores"], run_ts)
    for name, df in (("orders_daily", od), ("product_sales_daily", psd)):
        path = f"{root}/{datamart_db}/runs/{version}/{name}"
        write_mart(df, path, name)
        tables.register_table(spark, f"{datamart_db}.{name}", path, schemas.TABLE_COMMENTS[name],
                              partitioned=True)
    create_monthly_views(spark, datamart_db)
    objects = [(normalized_db, n, "table") for n in LAYER_TABLES]
    objects += [(datamart_db, n, "table") for n in ("orders_daily", "product_sales_daily")]
    objects += [(datamart_db, n, "view") for n in ("orders_monthly", "product_sales_monthly",
                                                   "top_products_monthly")]
    out = None
    for db, name, kind in objects:
        part = spark.table(f"`{db}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(db).alias("namespace"), F.lit(name).alias("object_name"),
            F.lit(kind).alias("object_type"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


MONTHLY_VIEW_SQL = {
    # Monthly store view: sums of daily counts and money, plain means of daily averages.
    "orders_monthly": """
        SELECT order_year, order_month, city, store_id,
               SUM(total_orders) AS total_orders, SUM(paid_orders) AS paid_orders,
               SUM(delivered_orders) AS delivered_orders, SUM(canceled_orders) AS canceled_orders,
               SUM(canceled_after_delivery) AS canceled_after_delivery,
               SUM(service_error_cancels) AS service_error_cancels,
               CAST(ROUND(SUM(unique_customers) / CAST(COUNT(unique_customers) AS DECIMAL(20,0)), 2)
                    AS DECIMAL(10,2)) AS avg_unique_customers,
               CAST(SUM(turnover) AS DECIMAL(15,2)) AS turnover,
               CAST(SUM(revenue) AS DECIMAL(15,2)) AS revenue,
               CAST(SUM(profit) AS DECIMAL(15,2)) AS profit,
               CAST(ROUND(SUM(avg_check) / CAST(COUNT(avg_check) AS DECIMAL(20,0)), 2) AS DECIMAL(15,2)) AS avg_check,
               CAST(ROUND(SUM(orders_per_customer) / CAST(COUNT(orders_per_customer) AS DECIMAL(20,0)), 2)
                    AS DECIMAL(10,2)) AS orders_per_customer,
               CAST(ROUND(SUM(revenue_per_customer) / CAST(COUNT(revenue_per_customer) AS DECIMAL(20,0)), 2)
                    AS DECIMAL(15,2)) AS revenue_per_customer,
               SUM(orders_with_driver_change) AS orders_with_driver_change,
               CAST(ROUND(SUM(active_drivers) / CAST(COUNT(active_drivers) AS DECIMAL(20,0)), 2)
                    AS DECIMAL(10,2)) AS avg_active_drivers
        FROM {db}.orders_daily
        GROUP BY order_year, order_month, city, store_id""",
    # Monthly item view: summed units, orders and turnover, mean cancel rate, monthly flags.
    "product_sales_monthly": """
        SELECT sale_year, sale_month, city, store_id, item_id, item_title, category,
               SUM(total_ordered_quantity) AS total_ordered_quantity,
               SUM(total_canceled_quantity) AS total_canceled_quantity,
               SUM(orders_with_item) AS orders_with_item,
               SUM(orders_with_canceled_items) AS orders_with_canceled_items,
               CAST(SUM(item_turnover) AS DECIMAL(15,2)) AS item_turnover,
               CAST(ROUND(SUM(cancel_rate) / CAST(COUNT(cancel_rate) AS DECIMAL(20,0)), 4) AS DECIMAL(5,4))
                    AS avg_cancel_rate,
               MAX(is_monthly_top_product) AS is_monthly_top_product,
               MAX(is_monthly_worst_product) AS is_monthly_worst_product
        FROM {db}.product_sales_daily
        GROUP BY sale_year, sale_month, city, store_id, item_id, item_title, category""",
    # Items of each store-month ranked by units and by turnover, ties to the smaller item id.
    "top_products_monthly": """
        SELECT sale_year, sale_month, city, store_id, item_id, item_title, category,
               total_ordered_quantity, item_turnover,
               ROW_NUMBER() OVER (PARTITION BY sale_year, sale_month, city, store_id
                                  ORDER BY total_ordered_quantity DESC NULLS LAST, item_id) AS rank_by_quantity,
               ROW_NUMBER() OVER (PARTITION BY sale_year, sale_month, city, store_id
                                  ORDER BY item_turnover DESC NULLS LAST, item_id) AS rank_by_turnover
        FROM {db}.product_sales_monthly
        WHERE is_monthly_top_product = 1 OR total_ordered_quantity > 0""",
}


def create_monthly_views(spark: SparkSession, db: str = "datamart") -> None:
    """Create (or replace) the three monthly views over the daily marts of ``db``."""
    for name, sql in MONTHLY_VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {sql.format(db=f'`{db}`')}")


def sorted_product_mart(spark: SparkSession, folder: str, run_ts: datetime = schemas.DEFAULT_RUN_TS,
                        root: str | None = None) -> DataFrame:
    """Write the daily product mart in reading order, best sellers first within each store
    and day, with each row's ``position`` from 1, and show its first five rows.

    Files follow one another in that order, so a filter on ``position`` reads few of them."""
    root = _root(spark, "sorted_product_mart", root)
    w = read_warehouse(spark, folder)
    mart = marts.product_sales_daily(w.order_items, w.items, w.orders, w.stores, run_ts)
    numbered = keys.assign_surrogate_key(mart, "position", reports.reading_order("product_sales_daily"))
    inputs = [table_path(folder, schemas.WAREHOUSE_TABLES[n]) for n in ("order_items", "items", "orders", "stores")]
    path = tables.replace_table(numbered, root, "product_sales_daily", tables.fingerprint(spark, inputs, _stamp(run_ts)))
    written = spark.read.parquet(path)
    reports.preview(written.where(F.col("position") <= 5), 5, order_by=["position"]).show()
    return written.orderBy("position")


# --- JDBC export ------------------------------------------------------------------------

def export_marts_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                      properties: dict[str, str] | None = None,
                      run_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """Write both daily marts to a database in batches of 10,000 rows, truncating the
    targets so their definitions stay, read them back and compare as multisets.

    Without ``url`` the database is an in-memory embedded one that only this
    process sees."""
    from parcelmart.sources import jdbc

    url = url or "jdbc:derby:memory:parcelmart;create=true"
    properties = properties or {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    w = read_warehouse(spark, folder)
    od = marts.orders_daily(w.orders, w.order_items, w.delivery_history, w.stores, run_ts)
    psd = marts.product_sales_daily(w.order_items, w.items, w.orders, w.stores, run_ts)
    rows = []
    for name, df in (("orders_daily", od), ("product_sales_daily", psd)):
        jdbc.write_jdbc(df, url, name.upper(), properties, batchsize=10000)
        back = jdbc.read_jdbc_table(spark, url, name.upper(), properties)
        back = back.select(*[F.col(c.upper()).cast(df.schema[c].dataType).alias(c) for c in df.columns])
        written, read = df.count(), back.count()
        differing = df.exceptAll(back).unionByName(back.exceptAll(df)).limit(1).count()
        rows.append((name, written, read, differing == 0 and written == read))
    return spark.createDataFrame(
        rows, "table_name string, written_rows bigint, read_rows bigint, rows_match boolean")

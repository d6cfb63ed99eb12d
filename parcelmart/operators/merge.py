"""Keyed merges of a batch into a target table.

The target is split by the batch's keys; only the touched rows meet the batch
in a full outer join with presence markers (so a batch value overwrites the
target even when it is NULL), and the untouched rows are carried over as they
are. Batches hold one row per key (the extract operators guarantee it).
Merging the same batch twice gives the same table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import ts_literal


def _marked(df: DataFrame, marker: str) -> DataFrame:
    return df.withColumn(marker, F.lit(True))


def _split_by_batch(target: DataFrame, batch: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Target rows whose key the batch holds, and the rest.

    Both are semi/anti joins against the batch's keys alone: when a daily batch
    is small next to the table, adaptive execution broadcasts those keys (its
    measured size decides), so the untouched bulk of the table is neither
    shuffled nor rewritten by a join, only carried over."""
    keys = batch.select(*key)
    return target.join(keys, key, "left_semi"), target.join(keys, key, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, key: list[str], load_ts: datetime,
           stamp: str = "created_at") -> DataFrame:
    """Insert new keys and overwrite every attribute of known ones.

    Target rows the batch does not touch stay as they are; a known key keeps
    the target's first load stamp, a new key gets ``load_ts``."""
    attributes = [c for c in target.columns if c not in key and c != stamp]
    touched, untouched = _split_by_batch(target.select(*key, *attributes, stamp), batch, key)
    t = _marked(touched, "_in_target").alias("t")
    b = _marked(batch.select(*key, *attributes), "_in_batch").alias("b")
    joined = t.join(b, on=key, how="full")
    in_b = F.coalesce(F.col("b._in_batch"), F.lit(False))
    in_t = F.coalesce(F.col("t._in_target"), F.lit(False))
    merged = joined.select(
        *key,
        *[F.when(in_b, F.col(f"b.{a}")).otherwise(F.col(f"t.{a}")).alias(a) for a in attributes],
        F.when(in_t, F.col(f"t.{stamp}")).otherwise(ts_literal(load_ts)).alias(stamp),
    )
    return untouched.unionByName(merged)


def upsert_order_status(target: DataFrame, batch: DataFrame,
                        load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """Insert new orders whole; for known orders take only the four status times
    from the batch, NULLs included. Every other column keeps the target's value."""
    columns = list(schemas.ORDERS_OUTPUT_COLUMNS)
    others = [c for c in columns if c not in ("order_id", "created_at_meta") + schemas.STATUS_COLUMNS]
    touched, untouched = _split_by_batch(target.select(*columns), batch, ["order_id"])
    t = _marked(touched, "_in_target").alias("t")
    b = _marked(batch.select(*columns[:-1]), "_in_batch").alias("b")
    joined = t.join(b, on="order_id", how="full")
    in_b = F.coalesce(F.col("b._in_batch"), F.lit(False))
    in_t = F.coalesce(F.col("t._in_target"), F.lit(False))
    out = {"order_id": F.col("order_id")}
    for c in others:
        out[c] = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}"))
    for c in schemas.STATUS_COLUMNS:
        out[c] = F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
    out["created_at_meta"] = F.when(in_t, F.col("t.created_at_meta")).otherwise(ts_literal(load_ts))
    return untouched.unionByName(joined.select(*[out[c].alias(c) for c in columns]))


def new_rows_for_keys(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """One batch row for each non-NULL key the target lacks, in the target's columns.

    The batch may hold several rows per new key; which one is kept is left open
    (the greatest by a key-wise ``max`` over the other columns, so it is repeatable)."""
    cols = target.columns
    b = batch.select(*cols)
    for k in key:
        b = b.where(F.col(k).isNotNull())
    others = [c for c in cols if c not in key]
    if others:
        b = (b.groupBy(*key).agg(F.max(F.struct(*others)).alias("_row"))
             .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]))
    else:
        b = b.distinct()
    return b.join(target.select(*key), on=key, how="left_anti").select(*cols)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Existing rows win; one batch row is added for each non-NULL key the target lacks."""
    return target.unionByName(new_rows_for_keys(target, batch, key))


def rows_not_present(target: DataFrame, batch: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct batch tuples over ``cols`` that the target does not hold (NULLs compare equal)."""
    return batch.select(*cols).subtract(target.select(*cols))


def delete_orders_cascade(orders: DataFrame, order_items: DataFrame, delivery_history: DataFrame,
                          remove: DataFrame) -> dict[str, DataFrame]:
    """Remove the orders whose ids are in ``remove`` together with their lines and history."""
    ids = remove.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return {
        "orders": orders.join(ids, "order_id", "left_anti"),
        "order_items": order_items.join(ids, "order_id", "left_anti"),
        "delivery_history": delivery_history.join(ids, "order_id", "left_anti"),
    }


def replay_daily_batches(target: DataFrame, raw: DataFrame,
                         load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """The orders table after merging the extract one creation day at a time, oldest
    first, with rows lacking a creation time as one last batch.

    Sequential ``upsert_order_status`` merges fold per order: an order's
    non-status columns come from the target, else from the first day's batch
    holding it; its status times come from the last day's batch holding it,
    else from the target. Each day's batch picks the order's row by the
    extract rules. The fold is evaluated for all days in one pass: one
    aggregate per (order, day), then one per order; no per-day rewrite of the
    whole table, and no task ever holds more than one order's rows."""
    from parcelmart.operators.normalize import latest_order_rows, order_candidates

    # Day rank: the creation date as days since the epoch, NULL dates after every real day.
    day_rank = F.coalesce(F.unix_date(F.to_date("created_at")), F.lit(2**31 - 1))
    daily = latest_order_rows(order_candidates(raw.withColumn("_day", day_rank)), ["order_id", "_day"])
    others = [c for c in schemas.ORDERS_OUTPUT_COLUMNS[1:-1] if c not in schemas.STATUS_COLUMNS]
    folded = daily.groupBy("order_id").agg(
        F.min(F.struct("_day", *others)).alias("first"),
        F.max(F.struct("_day", *schemas.STATUS_COLUMNS)).alias("last"))
    batch = folded.select(
        "order_id",
        *[(F.col(f"last.{c}") if c in schemas.STATUS_COLUMNS else F.col(f"first.{c}")).alias(c)
          for c in schemas.ORDERS_OUTPUT_COLUMNS[1:-1]])
    return upsert_order_status(target, batch, load_ts)


def replay_daily_batches_sequential(target: DataFrame, raw: DataFrame,
                                    load_ts: datetime = schemas.DEFAULT_RUN_TS) -> DataFrame:
    """The same replay done literally: one merge per creation day, oldest first.

    Each step is checkpointed to cut the lineage. It rewrites the whole table
    once per day, so it is meant for checking ``replay_daily_batches`` on
    small inputs, not for production volumes."""
    from parcelmart.operators.normalize import extract_orders

    day = F.to_date("created_at")
    days = [r[0] for r in raw.select(day.alias("d")).distinct().orderBy(F.col("d").asc_nulls_last()).collect()]
    current = target
    for d in days:
        batch_rows = raw.where(day.isNull()) if d is None else raw.where(day == F.lit(d))
        current = upsert_order_status(current, extract_orders(batch_rows, load_ts), load_ts).checkpoint()
    return current

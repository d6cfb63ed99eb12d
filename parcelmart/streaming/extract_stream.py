"""Structured Streaming over extract files as they arrive.

Each job keeps its progress in a checkpoint folder, so a restart resumes from
the last committed micro-batch; nothing is lost or counted twice:

* Deduplication uses the streaming state store (``dropDuplicates`` without a
  watermark keeps every key seen, so a repeat is dropped however late it comes)
  and the exactly-once file sink.
* Order status keeps one aggregate per (order, source extract) in the state
  store; ``max`` over a struct is idempotent, so a file seen twice changes
  nothing. Changed groups of each micro-batch are written to a folder named
  after the batch id, so a replayed batch overwrites itself.
* Unsent orders keep the earliest time of each step of an order. These only ever get earlier, so the
  least of all recorded changes is the current state, in whatever order rows and files arrive.
* Daily counts are additive over *new distinct* order rows and *new distinct*
  (day, city, store, customer) pairs; each micro-batch writes its deltas to its
  own batch folder and the current result is their sum, which also updates
  days already reported when late rows arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import city_by_prefix, ts_literal
from parcelmart.operators.normalize import SPLIT_ORDER_COLUMNS, ORDER_TIEBREAK, order_candidates
from parcelmart.sources import tables


def extract_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of extract rows from files matching ``pattern`` (a path or glob); all files that
    have arrived make one micro-batch unless a limit is given."""
    reader = spark.readStream.schema(schemas.RAW_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _run(writer, wait: bool = True):
    """Start a query that processes every file available now, then stops.

    Deduplication keeps every key it has seen, so unless the session already
    chose a state store, this query gets RocksDB, which keeps state on local
    disk (and in the checkpoint) rather than on the executors' heap."""
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get(_STATE_PROVIDER, _DEFAULT_PROVIDER)
    if previous == _DEFAULT_PROVIDER:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(_STATE_PROVIDER, previous)
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_whole(transform(batch), f"{out_dir}/batch_id={batch_id}")
    return write


def dedup_extract(spark: SparkSession, pattern: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Write each distinct extract row once (first arrival kept) and return the output."""
    stream = extract_stream(spark, pattern).dropDuplicates()
    _run(stream.writeStream.format("parquet").outputMode("append")
         .option("path", out_dir).option("checkpointLocation", checkpoint))
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(out_dir)


def _group_columns() -> list[Column]:
    return [F.to_date("created_at").alias("report_date"),
            city_by_prefix("address_text").alias("city"), F.col("store_id")]


_GROUP = ["report_date", "city", "store_id"]


def orders_daily_counts(spark: SparkSession, pattern: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep the basic daily order counts current while extract files arrive."""
    rows = extract_stream(spark, pattern)
    distinct_orders = rows.select(*SPLIT_ORDER_COLUMNS).dropDuplicates()
    order_counts = distinct_orders.select(
        *_group_columns(),
        F.col("delivered_at").isNotNull().cast("int").alias("d"),
        F.col("canceled_at").isNotNull().cast("int").alias("c"))

    def count_rows(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*_GROUP).agg(
            F.count(F.lit(1)).alias("orders_created"), F.sum("d").cast("bigint").alias("orders_delivered"),
            F.sum("c").cast("bigint").alias("orders_canceled"))

    pairs = (rows.where(F.col("user_id").isNotNull())
             .select(*_group_columns(), "user_id").dropDuplicates())

    def count_pairs(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("unique_customers"))

    _run(order_counts.writeStream.outputMode("append")
         .foreachBatch(_batch_writer(f"{out_dir}/rows", count_rows))
         .option("checkpointLocation", f"{checkpoint}/rows"))
    _run(pairs.writeStream.outputMode("append")
         .foreachBatch(_batch_writer(f"{out_dir}/customers", count_pairs))
         .option("checkpointLocation", f"{checkpoint}/customers"))
    return current_daily_counts(spark, out_dir)


def current_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sum the per-batch deltas written so far into the current daily counts."""
    from parcelmart.operators.marts import null_safe_join

    counts = spark.read.parquet(f"{out_dir}/rows").groupBy(*_GROUP).agg(
        F.sum("orders_created").cast("bigint").alias("orders_created"),
        F.sum("orders_delivered").cast("bigint").alias("orders_delivered"),
        F.sum("orders_canceled").cast("bigint").alias("orders_canceled"))
    customers_path = f"{out_dir}/customers"
    if tables._FS(spark, customers_path).exists(customers_path):
        customers = spark.read.parquet(customers_path).groupBy(*_GROUP).agg(
            F.sum("unique_customers").cast("bigint").alias("unique_customers"))
        counts = null_safe_join(counts, customers, _GROUP, "left")
    else:
        counts = counts.withColumn("unique_customers", F.lit(None).cast("bigint"))
    return counts.select(*_GROUP, "orders_created", "orders_delivered", "orders_canceled",
                         F.coalesce("unique_customers", F.lit(0).cast("bigint")).alias("unique_customers"))


def order_status(spark: SparkSession, pattern: str, later_prefix: str, out_dir: str,
                 checkpoint: str) -> DataFrame:
    """Current status of every order as the first extract and then the next day's extract
    stream in. Rows of files whose name starts with ``later_prefix`` belong to the later
    extract: their status times win; every other column comes from the earlier extract."""
    rows = extract_stream(spark, pattern).withColumn(
        "_source", F.col("_metadata.file_name").startswith(later_prefix).cast("int"))
    best = (order_candidates(rows).groupBy("order_id", "_source")
            .agg(F.max(F.struct("created_at", *ORDER_TIEBREAK)).alias("best")))
    _run(best.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(f"{out_dir}/changes", lambda b: b))
         .option("checkpointLocation", checkpoint))
    return current_order_status(spark, out_dir)


def current_order_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fold the recorded changes: the latest batch's row per (order, source), then status
    times from the later source and the other columns from the earlier one."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    latest = changes.groupBy("order_id", "_source").agg(
        F.max(F.struct("batch_id", "best")).alias("x")).select("order_id", "_source", "x.best")
    others = [c for c in schemas.ORDERS_OUTPUT_COLUMNS[1:-1] if c not in schemas.STATUS_COLUMNS]
    folded = latest.groupBy("order_id").agg(
        F.min(F.struct("_source", *[F.col(f"best.{c}").alias(c) for c in others])).alias("first"),
        F.max(F.struct("_source", *[F.col(f"best.{c}").alias(c) for c in schemas.STATUS_COLUMNS]))
        .alias("last"))
    return folded.select("order_id", *[
        (F.col(f"last.{c}") if c in schemas.STATUS_COLUMNS else F.col(f"first.{c}")).alias(c)
        for c in schemas.ORDERS_OUTPUT_COLUMNS[1:-1]])


def unsent_orders(spark: SparkSession, pattern: str, out_dir: str, checkpoint: str, as_of: datetime, limit_minutes: int = 40) -> DataFrame:
    """One row for each paid order that was neither sent nor canceled ``limit_minutes`` after payment.

    An order's times are the earliest that any of its rows shows, so a payment that a later extract
    no longer has still counts. ``alert_at`` is when the limit was over; later ones than ``as_of`` are
    still open. An alert is withdrawn only if a row that arrives late shows that the order was sent in time."""
    steps = ("paid_at", "delivery_started_at", "canceled_at", "store_id")
    earliest = (extract_stream(spark, pattern).where(F.col("order_id").isNotNull())
                .groupBy("order_id").agg(*[F.min(c).alias(c) for c in steps]))
    _run(earliest.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(f"{out_dir}/changes", lambda b: b)).option("checkpointLocation", checkpoint))
    orders = spark.read.parquet(f"{out_dir}/changes").groupBy("order_id").agg(*[F.min(c).alias(c) for c in steps])
    late = lambda c: F.coalesce(F.col(c) > F.col("alert_at"), F.lit(True))
    return (orders.withColumn("alert_at", F.col("paid_at") + F.make_dt_interval(mins=F.lit(limit_minutes)))
            .where((F.col("alert_at") <= ts_literal(as_of)) & late("delivery_started_at") & late("canceled_at"))
            .select("order_id", "store_id", "paid_at", "alert_at"))

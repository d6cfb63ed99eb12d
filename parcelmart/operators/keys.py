"""Dense surrogate keys 1..n in key order, without a single-partition window.

The rows are range-partitioned and sorted on the ordering columns, which puts
them in global order across partitions. The result is checkpointed so that
partition contents stay fixed, each row's position inside its partition is
taken from ``monotonically_increasing_id``, and a per-partition offset table
(one row per partition, so its size is bounded by the partition count) is
broadcast to turn positions into global numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.session import checkpoint_dir


#: Rows that a range is meant to hold; a range is sorted in one task.
ROWS_PER_RANGE = 1_000_000


def assign_surrogate_key(df: DataFrame, name: str, order_by: list[str | Column],
                         rows_per_range: int = ROWS_PER_RANGE, stored: bool = False) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_by``: names ascending (NULLs first), or
    sort expressions as they are.

    The ordering columns must identify rows for the numbering to be
    repeatable; the same input then gets the same ids whatever its
    partitioning. Numbering restarts at 1 on every call. The number of ranges follows from the
    number of rows, so a range stays near ``rows_per_range`` whatever the table's size.
    The rows are read three times: to count, to find the ranges and to sort. They are kept for that
    first, unless they are ``stored`` already."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    df = df if stored else df.checkpoint()
    parts = max(spark.sparkContext.defaultParallelism, -(-df.count() // rows_per_range))
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    ordered = (df.repartitionByRange(parts, *order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = per_part.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint"))
    return numbered.select(name, *df.columns)

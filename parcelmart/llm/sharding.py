"""Balanced shards: contiguous runs of documents with nearly equal byte sizes, written as files.

Documents are put in id order and stored. Every stored range adds up its own sizes, the few totals
are turned into the byte position at which each range starts, and the whole corpus is then cut at
equal byte distances. Texts are shuffled once; the cuts are found from sizes alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.session import new_run_token, work_dir


def byte_balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                         folder: str | None = None) -> DataFrame:
    """Write every document into its shard and return the rows of all shards, read back.

    Each shard is a folder ``shard=0``, ``shard=1``, ... of Parquet files below ``folder`` (by default
    a new one in the work folder). Its rows have the columns of ``docs``, the id as ``doc_id``, and
    their ``slot`` (0, 1, ... inside the shard). The result adds ``shard`` and, taken from the stored
    text, ``size`` (UTF-8 bytes plus 1) and ``text_crc32``. Given columns of these names are replaced.

    A document goes to the shard in whose byte range its middle lies, so a shard misses its
    equal share by at most one document's size. A null text counts as empty and null ids come
    first. Rows with equal ids are ordered by checksum and size. Shards may stay empty when
    there are few documents; an empty table gives an empty result."""
    spark = docs.sparkSession
    run = work_dir(spark, "shards", new_run_token())
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size, checksum = F.length(body).cast("long") + 1, F.crc32(body)
    given = [F.col(c) for c in docs.columns if c not in ("doc_id", "size", "text_crc32", "shard", "slot")]
    order = ["doc.doc_id", "checksum", "size"]
    ordered = (docs.select(F.struct(F.col(id_col).alias("doc_id"), *given).alias("doc"), size.alias("size"), checksum.alias("checksum"))
               .repartitionByRange(*order).sortWithinPartitions(*order).drop("checksum")
               .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    ordered.write.parquet(f"{run}/ordered")
    placed = spark.read.schema(ordered.schema).parquet(f"{run}/ordered")

    # One row per partition, so these running totals and the broadcast are bounded by their number.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    cut = (placed.select("part", "at", "size")
           .withColumn("bytes_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
           .withColumn("rows_inside", F.count("size").over(inside))
           .join(F.broadcast(starts), "part")
           .withColumn("middle_twice", 2 * (F.col("bytes_before") + F.col("bytes_inside")) + F.col("size"))
           .select("part", "at", (F.col("rows_before") + F.col("rows_inside")).alias("place"),
                   F.expr(f"int(middle_twice * {int(shards)} div (2 * all_bytes))").alias("shard")))
    # A run of rows for each partition and shard that meet: no more than partitions and shards together.
    runs = (cut.groupBy("part", "shard").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("place").alias("place"))
            .withColumn("first_slot", F.col("place") - F.min("place").over(Window.partitionBy("shard"))))
    dealt = (placed.join(F.broadcast(runs.drop("place")), "part").where("at BETWEEN first AND last")
             .select("doc.*", (F.col("first_slot") + F.col("at") - F.col("first")).alias("slot"), "shard"))
    target = folder or f"{run}/shards"
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(target)
    return spark.read.schema(dealt.schema).parquet(target).withColumns({"size": size, "text_crc32": checksum})

"""Tables kept in parts, so that a load writes only the parts it touches.

A part is a month, or a day of a mart. Rows live in ``version=<v>/part=<p>`` folders, and which
versions make up each part of a table is a small mapping. Whoever publishes a table writes this
mapping whole, so files of parts that a change leaves alone are never copied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.sources import tables

#: Part -> the versions that hold its rows.
Parts = dict[str, list[str]]
MONTH, DAY = "yyyy_MM", "yyyy_MM_dd"


def with_part(df: DataFrame, time_column: str = "created_at", form: str = MONTH) -> DataFrame:
    """Rows with the part they are kept in; those without a time share one of their own."""
    return df.withColumn("part", F.coalesce(F.date_format(time_column, form), F.lit("none")))


def write_parts(df: DataFrame, table_dir: str, version: str, current: Parts | None = None,
                append: bool = False, replaced: Iterable[str] = ()) -> Parts:
    """Write rows, which have a column ``part``, as a version and return the table's new make-up.

    The parts they fall in are replaced, or with ``append`` added to. Parts in ``replaced`` that get
    no rows are gone; all others stay. Nothing is published."""
    spark = df.sparkSession
    # Rebalancing gathers a part's rows in few files, and splits a part too large for one task.
    path = tables.write_whole(df.hint("rebalance", F.col("part")), f"{table_dir}/version={version}", partition_by=("part",))
    names = [n.removeprefix("part=") for n in tables._FS(spark, path).list_names(path) if n.startswith("part=")]
    parts = {p: versions for p, versions in (current or {}).items() if p not in set(replaced)}
    for name in names:
        parts[name] = [*parts.get(name, []), version] if append else [version]
    return parts


def read_parts(spark: SparkSession, table_dir: str, parts: Parts, only: Iterable[str] | None = None) -> DataFrame | None:
    """The table of this make-up, or some of its parts, with the column ``part``; None if it has no such part."""
    chosen = parts if only is None else {p: parts[p] for p in only if p in parts}
    paths = [f"{table_dir}/version={v}/part={p}" for p, versions in sorted(chosen.items()) for v in versions]
    if not paths:
        return None
    rows = spark.read.option("basePath", table_dir).parquet(*paths).drop("version")
    return rows.withColumn("part", F.col("part").cast("string"))

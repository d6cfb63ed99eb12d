"""Reading the wide extract and the warehouse snapshot tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelmart import schemas


def table_path(folder: str, name: str) -> str:
    """Path of a table's Parquet file in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of a folder as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_SCHEMA) -> DataFrame:
    """Scan an extract with the fixed 25-column schema, matched by column name.

    Some tools store ids and quantities with gaps as floating point; such columns are read as
    stored and cast, NaN becoming NULL."""
    stored = spark.read.parquet(path)
    floating = {f.name for f in stored.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    if not floating:
        return spark.read.schema(schema).parquet(path)
    kinds = {f.name: f.dataType for f in schema.fields}
    present = T.StructType([f if f.name not in floating else T.StructField(f.name, stored.schema[f.name].dataType)
                            for f in schema.fields])
    return spark.read.schema(present).parquet(path).select(*[
        (F.when(~F.isnan(c), F.col(c)).cast(kinds[c]) if c in floating else F.col(c)).alias(c) for c in kinds])


def conform_raw(df: DataFrame, schema: T.StructType = schemas.RAW_SCHEMA) -> DataFrame:
    """Cast each column to its staging type; exactly-empty text and NaN become NULL.

    White space, case and Unicode are kept byte-exact: text of only spaces stays."""
    out: list[Column] = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source_type = present[field.name]
        c = F.col(field.name)
        if isinstance(source_type, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        if isinstance(source_type, T.StringType):
            c = F.nullif(c, F.lit(""))
        out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_extract(spark: SparkSession, folder: str, name: str = "deliveries_raw") -> DataFrame:
    """The named extract of a folder, read with the fixed schema, values unchanged."""
    return read_raw(spark, table_path(folder, name))


@dataclass(frozen=True)
class Warehouse:
    """The seven normalized tables as DataFrames, under their normalized names."""

    users: DataFrame
    stores: DataFrame
    items: DataFrame
    drivers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    delivery_history: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.NORMALIZED_TABLES}


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse snapshot of a folder (``wh_*`` Parquet tables)."""
    return Warehouse(**{
        name: read_parquet_table(spark, folder, stored)
        for name, stored in schemas.WAREHOUSE_TABLES.items()
    })


def repeatable_sample(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first.

    Equal rows are interchangeable, so the result does not depend on the
    input's partitioning. Planned as a distributed top-k."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)

"""Approximate aggregates with stated error bounds, and order-level sampling.

* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``, which returns
  values from the data with a bounded rank error.
* Heavy hitters use mergeable counters (Misra-Gries): each task keeps a fixed
  number of counters per group, sized from the stated error, and trims them
  after each batch of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Per group: row count and approximate quantiles (values from the data; rank
    error at most 1/accuracy)."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def _trimmed(counters, keys: list[str], capacity: int):
    """At most ``capacity`` counters per group, each lowered by the largest one left out.

    Lowering all of them alike is what keeps the error of many trims together under
    1 / (capacity + 1) of the group's total. Counters lowered to zero stay, so that a group
    never runs short of items."""
    counters = counters.sort_values(ascending=False, kind="stable")
    rank = counters.groupby(level=keys, dropna=False, sort=False).cumcount()
    left_out = counters.where(rank == capacity, 0.0).groupby(level=keys, dropna=False, sort=False).transform("max")
    return (counters - left_out)[rank < capacity]


def top_k_heavy_hitters(df: DataFrame, keys: list[str], item: str, weight: str,
                        k: int = 10, error: float = 0.005) -> DataFrame:
    """Up to k items per group with the largest estimated total ``weight``.

    An estimate is never above the item's true total and at most ``error`` times the group's
    total below it. Each task holds at most 1/error counters per group beside one batch of
    rows, however many items there are."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out_schema = ", ".join([f"{c} {types[c]}" for c in [*keys, item]] + ["partial double"])
    capacity = math.ceil(1 / error)

    def summarise(batches):
        import pandas as pd

        counters = None
        for rows in batches:
            sums = rows.groupby([*keys, item], dropna=False, sort=False)[weight].sum()
            if counters is not None:
                sums = pd.concat([counters, sums]).groupby(level=[*keys, item], dropna=False, sort=False).sum()
            counters = _trimmed(sums, keys, capacity)
        if counters is not None:
            yield counters.rename("partial").reset_index()

    rows = df.select(*keys, item, F.col(weight).cast("double").alias(weight))
    estimates = (rows.mapInPandas(summarise, out_schema)
                 .groupBy(*keys, item).agg(F.sum("partial").alias("estimated")))
    order = Window.partitionBy(*keys).orderBy(F.col("estimated").desc(), F.col(item).asc())
    return estimates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


def order_sample(df: DataFrame, fraction: float, seed: int = 42, key: str = "order_id") -> DataFrame:
    """Rows of a pseudo-random subset of orders: each order is kept whole or not at all,
    with probability ``fraction``, decided by a seeded hash of its id alone (so the
    choice is independent of the order's size and repeatable for a seed)."""
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    return df.where(u < F.lit(fraction))

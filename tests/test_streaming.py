"""Streams over files that arrive one by one, with restarts between arrivals, late rows of
earlier days and repeats spread across files. The arriving files are cut by the test from
the small extract."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from parcelmart.operators import merge, normalize
from parcelmart.plans import extract
from parcelmart.sources.extract import read_extract
from parcelmart.streaming import extract_stream


def _rows(df):
    def key(row):
        return tuple((1, v) if v is not None else (0,) for v in row)
    return sorted((tuple(r) for r in df.collect()), key=key)


def _arrivals(spark, sf0001, landing):
    """Three files: late rows (oldest days) arrive last, and some rows of the first file
    arrive again in the last one."""
    raw = read_extract(spark, sf0001).withColumn("_k", F.xxhash64(*read_extract(spark, sf0001).columns))
    day = F.unix_date(F.to_date("created_at"))
    cut = raw.select(F.percentile_approx(day, 0.3).alias("c")).first().c
    older = raw.where(day < cut)
    newer = raw.where((day >= cut) | F.col("created_at").isNull())
    parts = [newer.where(F.col("_k") % 2 == 0),
             newer.where(F.col("_k") % 2 != 0),
             older.unionByName(newer.where(F.col("_k") % 2 == 0).limit(50))]
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(landing, f"part{i}")
        part.drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, landing, i):
    # Move the i-th prepared file into the landing folder under a stable name.
    src = [f for f in os.listdir(paths[i]) if f.endswith(".parquet")][0]
    os.rename(os.path.join(paths[i], src), os.path.join(landing, f"deliveries_raw-{i}.parquet"))


def test_daily_counts_and_dedup_across_arrivals_and_restarts(spark, sf0001, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    paths = _arrivals(spark, sf0001, os.path.join(workdir, "prepared"))
    pattern = os.path.join(landing, "deliveries_raw-*.parquet")
    for i in range(len(paths)):
        _arrive(paths, landing, i)
        counts = extract_stream.orders_daily_counts(spark, pattern, f"{workdir}/out", f"{workdir}/ckpt")
        distinct = extract_stream.dedup_extract(spark, pattern, f"{workdir}/dedup", f"{workdir}/dckpt")
    want = extract.orders_daily_basic(spark, sf0001)
    assert _rows(counts.select(*want.columns)) == _rows(want)
    whole = read_extract(spark, sf0001).distinct()
    assert _rows(distinct) == _rows(whole)


def test_order_status_across_arrivals(spark, sf0001, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    first = read_extract(spark, sf0001)
    later = read_extract(spark, sf0001, "delivery_updates")
    for i, (name, df) in enumerate([("deliveries_raw-a", first.where(F.col("order_id") % 2 == 0)),
                                    ("delivery_updates-a", later),
                                    ("deliveries_raw-b", first.where(F.col("order_id") % 2 != 0))]):
        tmp = os.path.join(workdir, f"prep{i}")
        df.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, src), os.path.join(landing, f"{name}.parquet"))
        got = extract_stream.order_status(spark, os.path.join(landing, "*.parquet"), "delivery_updates",
                                          f"{workdir}/out", f"{workdir}/ckpt")
    want = merge.upsert_order_status(normalize.extract_orders(first), normalize.extract_orders(later)) \
        .drop("created_at_meta")
    assert _rows(got.select(*want.columns)) == _rows(want)

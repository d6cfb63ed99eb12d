"""Loads that must hold across folders, upgrades and odd column types; couriers who keep orders overnight."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.operators import marts, operations
from parcelmart.plans import jobs
from parcelmart.sources import tables
from parcelmart.sources.extract import read_extract, read_raw, read_warehouse


def test_appends_of_two_folders_do_not_mix_and_survive_an_upgrade(spark, data_dir, sf0001, workdir, monkeypatch):
    def rows(folder):
        return sum(read_extract(spark, folder, n).count() for n in ("deliveries_raw", "delivery_updates"))

    odd = os.path.join(data_dir, "odd")
    for digest in ("one", "two"):
        monkeypatch.setattr(tables, "_CODE_DIGEST", [digest])
        for folder in (sf0001, odd):
            assert jobs.append_extract_batch(spark, folder, root=workdir).count() == rows(folder)


def test_extracts_with_floating_ids_get_the_fixed_types(spark, sf0001, workdir):
    raw = read_extract(spark, sf0001).limit(200)
    floating = ["order_id", "driver_id", "item_quantity", "item_price"]
    raw.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) if c in floating else F.col(c)
                 for c in raw.columns]).write.parquet(f"{workdir}/extract")
    back = read_raw(spark, f"{workdir}/extract")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in schemas.RAW_SCHEMA]
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.collect()))


def test_peak_load_counts_held_orders_and_those_carried_over_midnight(spark):
    t = lambda day, hour: datetime(2025, 1, day, hour)
    rows = [(1, 7, t(1, 22), t(2, 9)), (2, 7, t(1, 23), t(2, 9)), (3, 7, t(2, 10), t(2, 11)),  # two held overnight
            (4, 8, t(1, 10), None), (5, 8, t(1, 12), t(1, 13))]  # one never given back
    history = spark.createDataFrame(rows, "order_id long, driver_id long, assigned_at timestamp_ntz, removed_at timestamp_ntz")
    found = {(r.driver_id, r.work_date.day): (r.assignments, r.peak_concurrent) for r in operations.courier_peak_load(history).collect()}
    assert found == {(7, 1): (2, 2), (7, 2): (1, 2), (8, 1): (2, 2)}


def test_every_store_day_has_one_best_seller_even_without_dates_or_items(spark, sf0001):
    w = read_warehouse(spark, sf0001)
    orders = w.orders.withColumn("created_at", F.when(F.col("order_id") % 5 != 0, F.col("created_at")))
    best = marts.product_sales_daily(w.order_items, w.items.where("item_id != 100007"), orders, w.stores)
    uneven = best.groupBy("sale_date", "store_id").agg(
        F.sum("is_daily_top_product").alias("top"), F.sum("is_daily_worst_product").alias("worst")).where("top != 1 or worst != 1")
    assert best.where("sale_date is null").count() > 0 and uneven.count() == 0


def test_merges_leave_untouched_months_alone(spark, sf0001, workdir):
    table_dir = f"{workdir}/orders"
    months = jobs._stored_orders(spark, sf0001, table_dir)
    november = read_warehouse(spark, sf0001).orders.where("month(created_at) = 11").withColumn("paid_at", F.col("created_at"))
    merged = jobs.merge_order_months(spark, table_dir, months, november, jobs.schemas.DEFAULT_RUN_TS, "later")
    assert [m for m in months if merged[m] != months[m]] == ["2024_11"] and len(months) > 1
    again = jobs._read_orders(spark, table_dir, merged)
    assert again.count() == read_warehouse(spark, sf0001).orders.count()
    assert again.where("month(created_at) = 11 AND NOT paid_at <=> created_at").count() == 0


def test_new_orders_are_appended(spark, sf0001, workdir):
    before = read_warehouse(spark, sf0001).orders
    after = jobs.insert_new_orders(spark, sf0001, root=workdir)
    assert before.exceptAll(after).count() == 0
    assert len({f.split("version=")[1].split("/")[0] for f in after.inputFiles()}) == 2

"""Shifts, periods, respelled addresses, reference checks and ids. Small rows are made up."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parcelmart.functions.columns import order_profit
from parcelmart.operators import contacts, couriers, keys, quality
from parcelmart.plans import analytics, jobs
from parcelmart.sources.extract import read_extract, read_warehouse


def test_a_pause_of_exactly_four_hours_continues_a_shift(spark):
    t, us = datetime(2025, 1, 1, 20), timedelta(microseconds=1)
    h = timedelta(hours=1)
    rows = [(1, 1, t, t + h), (1, 2, t + 5 * h, None), (1, 2, t + 5 * h, None), (1, 3, t + 9 * h + us, t), (2, 4, t, t + 10 * h), (2, 5, t + h, t + 2 * h),
            (2, 6, t + 14 * h, None), (None, 7, t, None), (3, 8, None, t)]
    history = spark.createDataFrame(rows, "driver_id long, order_id long, assigned_at timestamp_ntz, removed_at timestamp_ntz")
    found = sorted(tuple(r) for r in couriers.courier_shifts(history).collect())
    assert found == [(1, t, t + 5 * h, 2), (1, t + 9 * h + us, t + 9 * h + us, 1), (2, t, t + 14 * h, 3)]


def test_customers_of_any_period_are_estimated_from_stored_days(spark, sf001, workdir):
    orders = read_warehouse(spark, sf001).orders
    found = {(r.period, r.period_start, r.store_id): r.estimated_customers for r in jobs.unique_customers_by_period(spark, sf001, root=workdir).collect()}
    exact = {}
    for period in ("week", "month", "year"):
        start = F.trunc("created_at", period).alias("start")
        for r in orders.groupBy(start, "store_id").agg(F.count_distinct("user_id").alias("n")).collect():
            exact[period, r.start, r.store_id] = r.n
        for r in orders.groupBy(start).agg(F.count_distinct("user_id").alias("n")).collect():
            exact[period, r.start, None] = r.n
    assert found == exact  # none has more customers than a summary keeps
    many = spark.range(400_000).select((F.col("id") % 100_000).alias("user_id"), (F.col("id") % 7).alias("store_id"),
                                       F.lit(datetime(2025, 1, 1)).cast("timestamp_ntz").alias("created_at"))
    for r in jobs.store_reports.unique_customers_by_period(jobs.store_reports.customer_sketches(many)).collect():
        assert r.estimated_customers == pytest.approx(100_000 if r.store_id is None else 57_143, rel=0.05)


def matching(texts, least=0.8):
    plain = {t: re.sub(r"[\W_]+", " ", t.lower()).strip() for t in texts}
    pieces = {t: {p[k:k + 3] for k in range(len(p) - 2)} for t, p in plain.items()}
    found = {}
    for a in texts:
        for b in texts:
            if a < b and pieces[a] and pieces[b] and re.findall("[0-9]+", plain[a]) == re.findall("[0-9]+", plain[b]):
                similarity = len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b])
                if similarity >= least:
                    found[a, b] = similarity
    return found


def test_respelled_addresses_are_found_and_right(spark, sf0001):
    known = [r[0] for r in read_extract(spark, sf0001).select("address_text").distinct().orderBy("address_text").limit(150).collect() if r[0]]
    # Made-up respellings: case, punctuation, a letter, an added word, another number.
    changes = (str.upper, lambda t: f" {t.replace(',', ';')}.", lambda t: t.replace("ая", "oя", 1), lambda t: f"г. {t}", lambda t: t + "1")
    texts = sorted({*known, *(change(t) for k, t in enumerate(known) for change in changes[k % 2:])})
    rows = [(None if k % 13 == 0 else k % 200, t) for k, t in enumerate(texts * 2)] + [(1, None), (2, ""), (3, "ab")]
    raw = spark.createDataFrame(rows, "order_id long, address_text string")
    orders = {t: len({i for i, x in rows if x == t and i is not None}) for t in texts}
    want, got = matching(texts), contacts.respelled_addresses(raw).collect()
    assert len(got) == len({(r.address, r.other_address) for r in got}) and len(got) >= 0.9 * len(want) > 100
    for r in got:
        assert want[r.address, r.other_address] == pytest.approx(r.similarity)
        assert (r.orders, r.other_orders) == (orders[r.address], orders[r.other_address])


def test_stored_address_bands_hold_texts_alone(spark):
    texts = spark.range(50).select(F.col("id").alias("order_id"), F.concat(F.lit("Main Street "), "id").alias("address_text"))  # made up
    plan = contacts.respelled_addresses(texts)._jdf.queryExecution().sparkPlan().toString()
    stored = [line for line in plan.splitlines() if "ExistingRDD" in line]
    assert any("band#" in line for line in stored) and not any("pieces#" in line for line in stored)


def test_references_are_checked_in_one_reading_of_each_table(spark, sf0001):
    tables = read_warehouse(spark, sf0001).as_dict()
    report = quality.orphan_references(tables)
    assert {r.fk_name: (r.orphan_rows, r.orphan_values) for r in report.collect()} == {name: (0, 0) for name, *_ in quality.FOREIGN_KEYS}
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == len(tables)
    without = tables | {"items": tables["items"].where("item_id != 100007")}
    lines = tables["order_items"].where("item_id = 100007").count()
    found = {r.fk_name: (r.orphan_rows, r.orphan_values) for r in quality.orphan_references(without).collect()}
    assert found["order_items.item_id"] == (lines, 1) and found["orders.user_id"] == (0, 0)


def test_ids_are_the_same_for_any_size_of_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(6)
    for size in (100, 3000, 10**6):
        found = keys.assign_surrogate_key(rows, "n", ["k"], rows_per_range=size)
        assert found.where("n != k + 1").count() == 0 and found.count() == 5000


def test_profit_keeps_all_decimals(spark):
    row = spark.range(1).select(order_profit(F.lit("1.0000000005").cast("decimal(36,10)")).alias("p")).first()
    assert float(row.p) == pytest.approx(0.30000000015, abs=1e-13)


def test_daily_customers_are_exact_for_small_days(spark, sf001):
    exact = {(r.d, r.store_id): r.n for r in read_warehouse(spark, sf001).orders.groupBy(F.to_date("created_at").alias("d"), "store_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert {(r.order_date, r.store_id): r.estimated_customers for r in analytics.approx_unique_customers_daily(spark, sf001).collect()} == exact

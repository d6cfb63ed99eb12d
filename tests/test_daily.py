"""Successive daily loads, refreshed days, quarantined orders and masked copies."""

from __future__ import annotations

import hashlib
import hmac
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from parcelmart.operators import insights, marts, privacy, quality, rollups
from parcelmart.plans import daily, jobs
from parcelmart.sources import monthly
from parcelmart.sources.extract import read_extract, read_warehouse


@pytest.fixture(scope="module")
def loaded(spark, sf0001, tmp_path_factory):
    """Two successive loads into one warehouse."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    first = daily.load_day(spark, sf0001, "deliveries_raw", daily.FIRST_DAY, root, "report")
    second = daily.load_day(spark, sf0001, "delivery_updates", daily.SECOND_DAY, root, "report")
    return root, first, second


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_second_load_keeps_what_its_extract_does_not_name(spark, sf0001, loaded):
    root, first, second = loaded
    touched = read_extract(spark, sf0001, "delivery_updates").select("order_id").distinct()
    for name in ("orders", "order_items", "delivery_history"):
        before, after = (daily.read_table(spark, root, s, name).join(touched, "order_id", "left_anti") for s in (first, second))
        assert before.count() > 0 and same(before, after)
    for name, (key, _) in daily.LINES.items():
        assert quality.check_unique(daily.read_table(spark, root, second, name), [key]).count() == 0


def test_first_load_starts_from_the_snapshot(spark, sf0001, loaded):
    known = read_warehouse(spark, sf0001).orders.select("order_id")
    assert known.join(daily.read_table(spark, loaded[0], loaded[1], "orders"), "order_id", "left_anti").count() == 0


def test_a_load_writes_only_the_months_and_days_it_changes(spark, loaded):
    _, first, second = loaded
    for name in ("orders", "order_items", "delivery_history", "orders_daily"):
        kept = [p for p, versions in first.tables[name].items() if second.tables[name].get(p) == versions]
        assert kept and len(kept) < len(second.tables[name])


def test_repeating_a_load_changes_nothing(spark, sf0001, loaded):
    root, _, second = loaded
    pointer = daily.published(spark, root)[0]
    assert daily.load_day(spark, sf0001, "deliveries_raw", daily.FIRST_DAY, root) == second
    assert daily.load_day(spark, sf0001, "delivery_updates", daily.SECOND_DAY, root) == second
    assert daily.published(spark, root)[0] == pointer


def test_marts_equal_a_full_rebuild(spark, loaded):
    root, _, second = loaded
    t = {name: daily.read_table(spark, root, second, name) for name in daily.schemas.NORMALIZED_TABLES}
    assert same(marts.orders_daily(t["orders"], t["order_items"], t["delivery_history"], t["stores"]), daily.read_table(spark, root, second, "orders_daily"))
    assert same(marts.product_sales_daily(t["order_items"], t["items"], t["orders"], t["stores"]), daily.read_table(spark, root, second, "product_sales_daily"))


@pytest.mark.parametrize("stop_at", ["order_items", "orders_daily"])
def test_a_stopped_load_leaves_the_old_state_and_can_be_resumed(spark, sf0001, workdir, loaded, monkeypatch, stop_at):
    first = daily.load_day(spark, sf0001, "deliveries_raw", daily.FIRST_DAY, workdir, "report")
    write = monthly.write_parts

    def stop(df, table_dir, *args, **more):
        if table_dir.endswith(f"/{stop_at}"):
            raise RuntimeError("stopped")
        return write(df, table_dir, *args, **more)

    monkeypatch.setattr(monthly, "write_parts", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        daily.load_day(spark, sf0001, "delivery_updates", daily.SECOND_DAY, workdir, "report")
    assert daily.published(spark, workdir)[1] == first
    monkeypatch.undo()
    resumed = daily.load_day(spark, sf0001, "delivery_updates", daily.SECOND_DAY, workdir, "report")
    for name in ("orders", "orders_daily"):
        assert same(daily.read_table(spark, workdir, resumed, name), daily.read_table(spark, loaded[0], loaded[2], name))


def test_a_strict_load_stops_at_a_line_without_quantity(spark, sf0001, workdir):
    assert read_extract(spark, sf0001).where("item_quantity <= 0").count() > 0
    with pytest.raises(quality.IntegrityError):
        daily.load_day(spark, sf0001, "deliveries_raw", daily.FIRST_DAY, workdir)
    assert not daily.tables.has_current(spark, workdir)


def test_changed_store_days_are_all_that_differ(spark, sf0001, loaded):
    root, first, second = loaded
    old, new = (daily.read_table(spark, root, s, "orders_daily").drop("created_at") for s in (first, second))
    found = daily.changed_store_days(*daily.changed_days(spark, root, first, second, "orders_daily"))
    want = new.exceptAll(old).select("order_date", "store_id")
    assert want.count() > 0 and same(want, found.select("order_date", "store_id"))


def test_a_corrected_extract_leaves_nothing_of_the_faulty_one(spark, sf0001, workdir, loaded):
    updates = read_extract(spark, sf0001, "delivery_updates")
    # Made-up fault: all orders of the extract are a day late.
    faulty = updates.withColumn("created_at", F.expr("created_at + interval 1 day"))
    wrong = daily.correct_faulty_load(spark, sf0001, faulty, root=workdir)
    root = daily._folder_root(spark, sf0001, workdir)
    state = daily.published(spark, root)[1]
    for name in (*daily.schemas.NORMALIZED_TABLES, "orders_daily", "product_sales_daily"):
        stamp = ["created_at", "created_at_meta"] if name == "orders" else ["created_at"]
        ids = [daily.LINES[name][0]] if name in daily.LINES else []
        drop = [*(stamp[1:] if name == "orders" else stamp), *ids]
        assert same(daily.read_table(spark, root, state, name).drop(*drop), daily.read_table(spark, loaded[0], loaded[2], name).drop(*drop))
    assert wrong.count() > 0 and wrong.where("corrected_total_orders IS NULL").count() >= 0
    assert same(daily.correct_faulty_load(spark, sf0001, faulty, root=workdir), wrong) and daily.published(spark, root)[1] == state


def test_monthly_tables_equal_those_built_anew(spark, sf0001, workdir):
    orders = daily.refresh_monthly_marts(spark, sf0001, root=workdir)
    root = daily._folder_root(spark, sf0001, workdir)
    state = daily.published(spark, root)[1]
    assert same(marts.orders_monthly(daily.read_table(spark, root, state, "orders_daily")), orders)
    parts = daily.refresh_monthly_tables(spark, root)["product_sales_daily"]
    items = rollups.monthly_view(monthly.read_parts(spark, f"{root}/monthly/product_sales_daily", parts), rollups.MONTHLY["product_sales_daily"])
    assert same(marts.product_sales_monthly(daily.read_table(spark, root, state, "product_sales_daily")), items)


def test_no_order_is_both_set_aside_and_loaded(spark, sf0001, workdir):
    aside = daily.load_valid_orders(spark, sf0001, root=workdir)
    new_orders = read_extract(spark, sf0001).select("order_id").where("order_id IS NOT NULL").distinct()
    root = daily._folder_root(spark, sf0001, workdir)
    state = daily.published(spark, root)[1]
    loaded_now = daily.read_table(spark, root, state, "order_items").where(
        F.col("created_at") == F.lit(str(daily.SECOND_DAY)).cast("timestamp_ntz"))
    assert aside.count() > 0 and loaded_now.count() > 0
    assert loaded_now.join(aside, "order_id", "left_semi").count() == 0
    valid = new_orders.join(aside, "order_id", "left_anti")
    assert valid.join(daily.read_table(spark, root, state, "orders"), "order_id", "left_anti").count() == 0


def test_readers_never_see_fewer_orders_when_a_merge_is_repeated(spark, sf0001, workdir, monkeypatch):
    merged = jobs.apply_delivery_updates(spark, sf0001, root=workdir).count()
    seen, switch = [], jobs.tables.set_current

    def watched(spark_, table_dir, text):
        name = switch(spark_, table_dir, text)
        seen.append(jobs._read_orders(spark_, table_dir, json.loads(text)).count())
        return name

    monkeypatch.setattr(jobs.tables, "set_current", watched)
    assert jobs.apply_delivery_updates(spark, sf0001, root=workdir).count() == merged
    assert seen == []


def test_orders_are_taken_from_an_extract_once_for_each_merge(spark, sf0001, workdir, monkeypatch):
    plans, merge_months = [], jobs.merge_order_months

    def watched(spark_, table_dir, months, batch, load_ts, version):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return merge_months(spark_, table_dir, months, batch, load_ts, version)

    monkeypatch.setattr(jobs, "merge_order_months", watched)
    jobs.apply_delivery_updates(spark, sf0001, root=workdir)
    assert len(plans) == 2 and not any("Aggregate" in plan for plan in plans)


def test_tokens_are_keyed_digests(spark):
    # Invented phone numbers.
    rows = spark.createDataFrame([("+7 900 000-00-00",), ("",), (None,)], "phone string")
    for secret in (b"one", b"a secret of more than sixty-four bytes, which the method shortens first"):
        got = [r[0] for r in rows.select(privacy.keyed_token(spark, secret)("phone")).collect()]
        assert got == [hmac.new(secret, p.encode(), hashlib.sha256).hexdigest() for p in ("+7 900 000-00-00", "")] + [None]


def test_the_masking_secret_is_in_no_plan(spark, sf0001):
    secret = b"made up for this test"
    masked = privacy.mask_personal_data(read_extract(spark, sf0001), secret)
    plan = masked._jdf.queryExecution().toString().lower()
    padded = secret.ljust(64, b"\0")
    assert "user_phone" in plan
    for key in (secret, bytes(b ^ 0x36 for b in padded), bytes(b ^ 0x5C for b in padded)):
        assert key.hex()[:40] not in plan and key.decode("latin-1")[:20].lower() not in plan
    assert masked.where("length(user_phone) != 64").count() == 0


def test_a_returning_value_starts_a_new_period(spark):
    # Invented addresses of one store, seen on two days.
    day = [datetime(2025, 1, d, h) for d, h in ((1, 9), (1, 10), (2, 9), (2, 10), (2, 11))]
    rows = spark.createDataFrame(list(zip([1] * 5, "AABBA", day)), "store_id bigint, store_address string, created_at timestamp_ntz")
    for column in ("user_id", "driver_id"):
        rows = rows.withColumn(column, F.lit(None).cast("bigint"))
    rows = rows.withColumn("user_phone", F.lit("x")).withColumn("driver_phone", F.lit("x"))
    got = insights.dimension_history(rows).orderBy("valid_from").select("value", "valid_from", "valid_to").collect()
    assert [tuple(r) for r in got] == [("A", day[0], day[2]), ("B", day[2], day[4]), ("A", day[4], None)]

"""Checks for queries whose result SQL cannot state exactly: error bounds, brute-force
equivalents, round trips, reruns and restarts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelmart.operators import keys, merge, normalize
from parcelmart.plans import analytics, extract, jobs, marts
from parcelmart.sources.extract import read_extract, read_warehouse


def _rows(df, *cols):
    def key(row):
        return tuple((1, v) if v is not None else (0,) for v in row)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=key)


def test_approx_unique_customers_bounds(spark, sf001):
    est = {(r.order_date, r.store_id): r.estimated_customers
           for r in analytics.approx_unique_customers_daily(spark, sf001).collect()}
    orders = read_warehouse(spark, sf001).orders
    exact = {(r.d, r.store_id): r.n for r in orders.groupBy(F.to_date("created_at").alias("d"), "store_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    within = 0
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        rel = abs(est[k] - n) / max(n, 1)
        assert rel <= 0.10
        within += rel <= 0.05
    assert within >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.store_id: r for r in analytics.approx_delivery_minutes_quantiles(spark, sf001).collect()}
    orders = read_warehouse(spark, sf001).orders
    values = defaultdict(list)
    for r in orders.where(F.col("delivered_at") >= F.col("created_at")).select(
            "store_id", ((F.unix_micros(F.col("delivered_at").cast("timestamp"))
                          - F.unix_micros(F.col("created_at").cast("timestamp"))) / 6e7).alias("m")).collect():
        values[r.store_id].append(r.m)
    assert set(got) == set(values)
    for store, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[store]
        assert row.delivered_orders == n
        assert row.p50 <= row.p90 <= row.p99
        for target, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if abs(x - v) < 1e-9]
            assert ranks, "quantile is not one of the values"
            assert any(abs(rk / n - target) <= 0.01 + 1.0 / n for rk in ranks)


def test_approx_top_items_bounds(spark, sf001):
    got = analytics.approx_top_items_monthly(spark, sf001).collect()
    w = read_warehouse(spark, sf001)
    lines = (w.order_items.where(F.col("item_replaced_id").isNull())
             .join(w.orders.select("order_id", "store_id", F.trunc(F.to_date("created_at"), "month").alias("m")),
                   "order_id")
             .groupBy("m", "store_id", "item_id").agg(F.sum("item_quantity").alias("u")).collect())
    truth = defaultdict(dict)
    for r in lines:
        truth[(r.m, r.store_id)][r.item_id] = r.u
    returned = defaultdict(dict)
    for r in got:
        returned[(r.sale_month, r.store_id)][r.item_id] = r.estimated_units
    assert set(returned) == set(truth)
    for g, items in truth.items():
        total = sum(items.values())
        tenth = sorted(items.values(), reverse=True)[min(9, len(items) - 1)]
        assert len(returned[g]) == min(10, len(items))
        for item, est in returned[g].items():
            assert abs(est - items[item]) <= 0.01 * total
            assert items[item] >= tenth - 0.02 * total
        for item, u in items.items():
            if u > tenth + 0.01 * total:
                assert item in returned[g]


def test_sample_by_store_is_whole_orders_and_bounded(spark, sf001):
    sample = analytics.sample_extract_by_store(spark, sf001)
    raw = read_extract(spark, sf001).where(F.col("order_id").isNotNull() & F.col("store_id").isNotNull())
    chosen = {r.order_id for r in sample.select("order_id").distinct().collect()}
    # every row of a chosen order is kept, unchanged
    assert sample.count() == raw.where(F.col("order_id").isin(list(chosen))).count() if chosen else True
    again = {r.order_id for r in analytics.sample_extract_by_store(spark, sf001).select("order_id").distinct().collect()}
    assert again == chosen
    per_store = defaultdict(lambda: [0, 0])
    for r in raw.select("store_id", "order_id").distinct().collect():
        per_store[r.store_id][0] += 1
        per_store[r.store_id][1] += r.order_id in chosen
    p = 0.01
    for n, k in per_store.values():
        assert abs(k - n * p) <= 3 * math.sqrt(n * p * (1 - p)) + 1


def test_courier_groups_match_union_find(spark, sf001):
    got = {r.driver_id: (r.group_id, r.group_size) for r in analytics.courier_handoff_groups(spark, sf001).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for r in read_warehouse(spark, sf001).delivery_history.select("order_id", "driver_id").collect():
        parent.setdefault(r.driver_id, r.driver_id)
        by_order[r.order_id].append(r.driver_id)
    for ds in by_order.values():
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for d in parent:
        members[find(d)].append(d)
    want = {d: (min(ms), len(ms)) for ms in members.values() for d in ms}
    assert got == want


def test_surrogate_keys_ignore_partitioning(spark, sf0001):
    lines = normalize.extract_order_items(read_extract(spark, sf0001))
    a = keys.assign_surrogate_key(lines.repartition(3), "order_item_id", ["order_id", "item_id"])
    b = keys.assign_surrogate_key(lines.repartition(7, "item_id"), "order_item_id", ["order_id", "item_id"])
    ra, rb = _rows(a, "order_item_id", "order_id", "item_id"), _rows(b, "order_item_id", "order_id", "item_id")
    assert ra == rb
    assert [r[0] for r in ra] == list(range(1, len(ra) + 1))
    assert [r[1:] for r in ra] == sorted(r[1:] for r in ra)


def test_merges_are_idempotent(spark, sf0001):
    w = read_warehouse(spark, sf0001)
    batch = normalize.extract_orders(read_extract(spark, sf0001))
    once = merge.upsert_order_status(w.orders, batch)
    twice = merge.upsert_order_status(once, batch)
    assert _rows(once, *once.columns) == _rows(twice, *twice.columns)
    users = normalize.extract_users(read_extract(spark, sf0001))
    u1 = merge.upsert(w.users, users, ["user_id"], jobs.schemas.DEFAULT_RUN_TS)
    u2 = merge.upsert(u1, users, ["user_id"], jobs.schemas.DEFAULT_RUN_TS)
    assert _rows(u1, *u1.columns) == _rows(u2, *u2.columns)


def test_replay_fold_equals_day_by_day_merges(spark, sf0001):
    w = read_warehouse(spark, sf0001)
    raw = read_extract(spark, sf0001)
    folded = merge.replay_daily_batches(w.orders, raw)
    sequential = merge.replay_daily_batches_sequential(w.orders, raw)
    assert _rows(folded, *folded.columns) == _rows(sequential, *sequential.columns)


def test_resumed_run_equals_uninterrupted_run(spark, sf0001, workdir):
    stopped_root, clean_root = f"{workdir}/stopped", f"{workdir}/clean"
    for step in ("staging", "orders", "delivery_history"):
        with pytest.raises(jobs.StopRequested):
            jobs.run_warehouse(spark, sf0001, root=stopped_root, on_violation="report", stop_after=step)
    resumed = jobs.run_warehouse(spark, sf0001, root=stopped_root, on_violation="report")
    clean = jobs.run_warehouse(spark, sf0001, root=clean_root, on_violation="report")
    assert _rows(resumed, "table_name", "row_count") == _rows(clean, "table_name", "row_count")
    for name in ("orders", "order_items", "orders_daily", "product_sales_daily"):
        a = spark.read.parquet(jobs.tables.current_path(spark, stopped_root, "") + f"/{name}")
        b = spark.read.parquet(jobs.tables.current_path(spark, clean_root, "") + f"/{name}")
        assert _rows(a, *a.columns) == _rows(b, *b.columns)


def test_strict_run_raises_on_violations(spark, sf0001, workdir):
    with pytest.raises(jobs.quality.IntegrityError):
        jobs.run_warehouse(spark, sf0001, root=workdir, on_violation="raise")


def test_insert_only_load_twice_adds_nothing(spark, sf0001, workdir):
    first = {r.table_name: r.row_count for r in jobs.normalize_insert_only(spark, sf0001, root=workdir).collect()}
    second = {r.table_name: r.row_count for r in jobs.normalize_insert_only(spark, sf0001, root=workdir).collect()}
    assert first == second
    base = read_warehouse(spark, sf0001).as_dict()
    for name, df in base.items():
        assert first[name] >= df.count()


def test_normalize_rerun_gives_same_tables(spark, sf0001, workdir):
    a = jobs.normalize_warehouse(spark, sf0001, root=workdir)
    b = jobs.normalize_warehouse(spark, sf0001, root=workdir)
    assert _rows(a, "table_name", "row_count") == _rows(b, "table_name", "row_count")


def test_publish_layer_objects(spark, sf0001, workdir):
    out = {(r.namespace, r.object_name): (r.object_type, r.row_count)
           for r in jobs.publish_layer(spark, sf0001, root=workdir).collect()}
    assert len(out) == 12
    assert out[("normalized", "orders")][1] == read_warehouse(spark, sf0001).orders.count()
    assert out[("datamart", "orders_monthly")][0] == "view"
    daily_rows = analytics.marts.orders_daily(*[getattr(read_warehouse(spark, sf0001), t) for t in
                                                ("orders", "order_items", "delivery_history", "stores")]).count()
    assert out[("datamart", "orders_daily")][1] == daily_rows > 0
    from parcelmart.operators import marts as mart_ops
    views = {
        "orders_monthly": mart_ops.orders_monthly(spark.table("datamart.orders_daily")),
        "product_sales_monthly": mart_ops.product_sales_monthly(spark.table("datamart.product_sales_daily")),
    }
    views["top_products_monthly"] = mart_ops.top_products_monthly(views["product_sales_monthly"])
    for name, expected in views.items():
        got = spark.table(f"datamart.{name}")
        assert got.columns == expected.columns
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_export_round_trip(spark, sf0001):
    rows = jobs.export_marts_jdbc(spark, sf0001).collect()
    assert {r.table_name for r in rows} == {"orders_daily", "product_sales_daily"}
    assert all(r.rows_match and r.written_rows == r.read_rows for r in rows)


def test_tsv_round_trip_keeps_awkward_text(spark, workdir):
    from parcelmart import schemas
    from parcelmart.sources.text import read_tsv, write_tsv

    # Made-up rows for the test: text with tabs, newlines, quotes and backslashes.
    values = ["a\tb", "line1\nline2", 'say "hi"', "back\\slash", "", "  padded  "]
    data = [tuple([i] + [None] * 2 + [v] + [None] * 21) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, schemas.RAW_SCHEMA)
    write_tsv(df, f"{workdir}/tsv")
    back = {r.order_id: r.address_text for r in read_tsv(spark, f"{workdir}/tsv", schemas.RAW_SCHEMA).collect()}
    assert back == {i: (v if v != "" else None) for i, v in enumerate(values)}


def test_no_text_file_is_larger_than_asked(spark, workdir):
    from parcelmart.sources.text import write_tsv

    write_tsv(spark.range(1000).coalesce(1), f"{workdir}/tsv", rows_per_file=300)
    sizes = [r["count"] for r in spark.read.text(f"{workdir}/tsv").groupBy("_metadata.file_name").count().collect()]
    assert sorted(sizes) == [100, 300, 300, 300]


def test_cancellation_risk_tells_later_orders_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    risk = analytics.cancellation_risk_model(spark, folder)
    r = risk.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.isnan("risk")).alias("nan"), F.min("risk").alias("lo"),
                 F.max("risk").alias("hi"), F.count_if("predicted_cancel").alias("canceled"),
                 F.first("holdout_auc").alias("auc")).first()
    known = read_warehouse(spark, folder).orders
    new = normalize.extract_orders(read_extract(spark, folder)).join(known, "order_id", "left_anti").count()
    assert r.n == new and r.nan == 0 and 0.0 <= r.lo <= r.hi <= 1.0
    assert r.auc >= 0.55 and r.canceled > 0


def test_delivery_minutes_beat_the_mean(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    duration = analytics.delivery_duration_model(spark, folder)
    pending = read_warehouse(spark, folder).orders.where("delivered_at IS NULL AND canceled_at IS NULL").count()
    d = duration.agg(F.count(F.lit(1)).alias("n"), F.min("predicted_minutes").alias("lo"),
                     F.first("holdout_rmse").alias("rmse"), F.first("baseline_rmse").alias("base")).first()
    assert d.n == pending > 0 and d.lo >= 0.0 and d.rmse < d.base


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_near_recent_weeks_and_beats_repeating_the_last(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    f = analytics.item_demand_forecast(spark, folder).agg(
        F.sum("forecast_units").alias("units"), F.min("forecast_units").alias("lo"), F.first("week_start").alias("week"),
        F.first("holdout_rmse").alias("rmse"), F.first("naive_rmse").alias("naive")).first()
    daily = marts.product_sales_daily(spark, folder)
    age = F.datediff(F.lit(f.week), "sale_date")
    recent = daily.where((age > 0) & (age <= 28)).agg(F.sum("total_ordered_quantity")).first()[0] / 4
    assert f.lo >= 0.0 and abs(f.units - recent) <= 0.3 * recent and f.rmse < f.naive


def test_bounded_counters_keep_their_error_with_many_more_items(spark):
    from parcelmart.operators.approx import top_k_heavy_hitters

    # 20,000 items against 100 counters, in batches of 1,000 rows; item i < 12 sells 1,000 more than item i + 1.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        rare = spark.range(100_000).select(F.lit(1).alias("g"), (F.col("id") % 20_000 + 100).alias("item"), F.lit(1).alias("n"))
        often = spark.range(12).select(F.lit(1).alias("g"), F.col("id").alias("item"), F.explode(F.sequence(
            F.lit(1), (F.lit(13) - F.col("id")) * 10)).alias("n")).withColumn("n", F.lit(100))
        rows = rare.unionByName(often).repartition(4)
        total = rows.agg(F.sum("n")).first()[0]
        top = {r["item"]: r.estimated for r in top_k_heavy_hitters(rows, ["g"], "item", "n", error=0.01).collect()}
        one_each = top_k_heavy_hitters(rare.limit(20_000), ["g"], "item", "n", error=0.01).count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(top) == 10 and one_each == 10
    for item, estimate in top.items():
        true = (13 - item) * 1000 if item < 12 else 5
        assert true - 0.01 * total <= estimate <= true
    assert set(range(8)) <= set(top)


def test_profile_matches_files(spark, sf0001):
    import os

    rows = jobs.profile_extract(spark, sf0001).collect()
    path = os.path.join(sf0001, "deliveries_raw.parquet")
    assert len(rows) == 1
    row = rows[0]
    assert row.file_name == "deliveries_raw.parquet"
    assert row.file_bytes == os.path.getsize(path)
    assert row.row_count == read_extract(spark, sf0001).count()
    assert row.column_names == list(jobs.schemas.RAW_COLUMNS)


def test_quarantine_and_clean_split_the_extract(spark, sf0001, workdir):
    bad = jobs.validate_raw_extract(spark, sf0001, root=workdir)
    clean = jobs.tables.read_current(spark, workdir, "clean").drop("failed_rules")
    total = read_extract(spark, sf0001).count()
    assert bad.count() + clean.count() == total
    assert bad.where(F.size("failed_rules") == 0).count() == 0


def test_repeated_append_adds_nothing(spark, sf0001, workdir):
    first = jobs.append_extract_batch(spark, sf0001, root=workdir).count()
    second = jobs.append_extract_batch(spark, sf0001, root=workdir).count()
    expected = read_extract(spark, sf0001).count() + read_extract(spark, sf0001, "delivery_updates").count()
    assert first == second == expected


def test_raw_to_basic_marts_equals_the_two_basic_queries(spark, sf0001):
    both = extract.raw_to_basic_marts(spark, sf0001)
    for name in ("orders_daily_basic", "product_sales_basic"):
        want = getattr(extract, name)(spark, sf0001)
        assert both[name].exceptAll(want).count() == 0 and want.exceptAll(both[name]).count() == 0

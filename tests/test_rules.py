"""Business rules on small rows built here, odd ones included.

All addresses, phones and orders below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import canonical_payment_type, city_by_keyword, city_by_prefix
from parcelmart.operators import marts, merge, normalize

T0 = datetime(2025, 1, 6, 10, 0)
T1 = datetime(2025, 1, 6, 11, 0)


def raw_rows(spark, rows):
    """Extract rows from dicts; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in schemas.RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_SCHEMA)


def test_store_city_keywords(spark):
    cases = {
        "г. Москва, ул. Ленина 1": "Москва",
        "москва, ул. Ленина 1": "Неизвестно",          # case-sensitive
        "Казань и Москва": "Москва",                   # first keyword in the fixed order
        "Московский проспект 5": "Неизвестно",         # not the whole word
        "Санкт-Петербург Невский 2": "Санкт-Петербург",
        "Россия, Казань": "Казань",
        "": "Неизвестно",
        None: "Неизвестно",
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: r.city for r in df.select("a", city_by_keyword("a").alias("city")).collect()}
    assert got == cases


def test_payment_type_spellings(spark):
    cases = {"Сразу": "Сразу", "сразу": "Сразу", "СРАЗУ картой": "Сразу", " Сразу ": "Сразу",
             "Сразу (СБП)": "Сразу", "постоплата курьеру": "постоплата курьеру",
             "Постоплата курьеру ": "постоплата курьеру", "наличные курьеру": "постоплата курьеру",
             None: "постоплата курьеру"}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.c for r in df.select("p", canonical_payment_type("p").alias("c")).collect()}
    assert got == cases


def test_delivery_city_prefix(spark):
    rows = ["Москва, ул. Мира 3", "Казань", "\tКазань , д. 4", " Москва , кв. 1",
            ", без города", "Санкт-Петербург,Невский", None]
    df = spark.createDataFrame([(r,) for r in rows], "a string")
    got = [(r.raw, r.clean) for r in df.select(city_by_prefix("a").alias("raw"),
                                               city_by_prefix("a", strip=True).alias("clean")).collect()]
    assert got == [("Москва", "Москва"), ("Казань", "Казань"), ("\tКазань ", "Казань"),
                   (" Москва ", "Москва"), ("", None),
                   ("Санкт-Петербург", "Санкт-Петербург"), (None, None)]


def test_latest_phone_wins_with_ties_and_null_times(spark):
    raw = raw_rows(spark, [
        {"user_id": 1, "user_phone": "+7 900 000-00-01", "created_at": T0},
        {"user_id": 1, "user_phone": "+7 900 000-00-02", "created_at": T1},
        {"user_id": 1, "user_phone": "+7 900 000-00-03", "created_at": None},   # NULL time is earliest
        {"user_id": 2, "user_phone": "8900", "created_at": T0},
        {"user_id": 2, "user_phone": "8901", "created_at": T0},                 # tie: greatest phone
        {"user_id": 3, "user_phone": None, "created_at": T1},                   # no phone: absent
        {"user_id": None, "user_phone": "x", "created_at": T1},
    ])
    got = {r.user_id: r.user_phone for r in normalize.extract_users(raw).collect()}
    assert got == {1: "+7 900 000-00-02", 2: "8901"}


def test_latest_order_row_and_defaults(spark):
    raw = raw_rows(spark, [
        {"order_id": 10, "user_id": 1, "store_id": 5, "created_at": T0, "address_text": "A",
         "payment_type": "СРАЗУ картой"},
        {"order_id": 10, "user_id": 1, "store_id": 5, "created_at": T1, "address_text": "B",
         "payment_type": None, "paid_at": T1},
        {"order_id": 11, "user_id": 2, "store_id": 5, "created_at": None, "address_text": "C"},
        {"order_id": 11, "user_id": 2, "store_id": 5, "created_at": T0, "address_text": "D",
         "order_discount": Decimal("5.00"), "delivery_cost": Decimal("99.00")},
        {"order_id": 12, "user_id": None, "store_id": 5, "created_at": T0},      # no user: dropped
    ])
    got = {r.order_id: r for r in normalize.extract_orders(raw).collect()}
    assert set(got) == {10, 11}
    assert got[10].address_text == "B" and got[10].payment_type == "постоплата курьеру"
    assert got[10].order_discount == Decimal("0.00") and got[10].delivery_cost == Decimal("0.00")
    assert got[11].address_text == "D" and got[11].delivery_cost == Decimal("99.00")
    assert got[11].created_at_meta == datetime(2025, 3, 2)


def test_the_latest_order_row_is_found_without_sorting_the_extract(spark):
    plan = normalize.extract_orders(raw_rows(spark, []))._jdf.queryExecution().sparkPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert "HashAggregate(" in aggregates[-1]  # the one next to the extract; the others sort


def test_order_lines_sum_and_round_half_up(spark):
    raw = raw_rows(spark, [
        {"order_id": 1, "item_id": 7, "item_quantity": 2, "item_price": Decimal("1.00"),
         "item_canceled_quantity": 1, "item_discount": Decimal("10.00")},
        {"order_id": 1, "item_id": 7, "item_quantity": None, "item_price": Decimal("1.01"),
         "item_replaced_id": 9},
        {"order_id": 1, "item_id": 8, "item_quantity": 1, "item_price": None},
    ])
    got = {r.item_id: r for r in normalize.extract_order_items(raw).collect()}
    assert got[7].item_quantity == 2 and got[7].item_canceled_quantity == 1
    assert got[7].item_price == Decimal("1.01")          # mean 1.005 rounds half away from zero
    assert got[7].item_discount == Decimal("5.00")       # NULL discount counts as 0
    assert got[7].item_replaced_id == 9
    assert got[8].item_price == Decimal("0.00")


def test_history_final_courier_and_times(spark):
    raw = raw_rows(spark, [
        {"order_id": 1, "driver_id": 3, "created_at": T0, "delivery_started_at": None},
        {"order_id": 1, "driver_id": 3, "created_at": T0, "delivery_started_at": T1, "delivered_at": T1},
        {"order_id": 1, "driver_id": 4, "created_at": T0, "canceled_at": T1},
        {"order_id": None, "driver_id": 4, "created_at": T0},
    ])
    got = {r.driver_id: r for r in normalize.extract_delivery_history(raw).collect()}
    assert got[3].assigned_at == T0 and got[3].removed_at == T1 and got[3].is_final_driver
    assert got[4].removed_at == T1 and not got[4].is_final_driver


def _orders(spark, rows):
    cols = schemas.ORDERS_OUTPUT_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.ORDERS_SCHEMA)


def _lines(spark, rows):
    schema = ("order_item_id bigint, order_id bigint, item_id bigint, item_quantity int, "
              "item_price decimal(10,2), item_discount decimal(5,2), item_canceled_quantity int, "
              "item_replaced_id bigint, created_at timestamp_ntz")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def test_order_money_rules(spark):
    orders = _orders(spark, [
        {"order_id": 1, "user_id": 1, "store_id": 1, "address_text": "x", "created_at": T0, "paid_at": T0,
         "order_discount": Decimal("10.00"), "delivery_cost": Decimal("50.00")},
        {"order_id": 2, "user_id": 1, "store_id": 1, "address_text": "x", "created_at": T0},      # unpaid
        {"order_id": 3, "user_id": 1, "store_id": 1, "address_text": "x", "created_at": T0, "paid_at": T0,
         "canceled_at": T1, "delivery_cost": Decimal("1.00")},                                    # no lines
    ])
    lines = _lines(spark, [
        {"order_item_id": 1, "order_id": 1, "item_id": 1, "item_quantity": 3, "item_price": Decimal("33.35"),
         "item_discount": Decimal("5.00")},
        {"order_item_id": 2, "order_id": 1, "item_id": 2, "item_quantity": 1, "item_price": Decimal("100.00"),
         "item_replaced_id": 5},                                                                  # replaced: ignored
        {"order_item_id": 3, "order_id": 2, "item_id": 1, "item_quantity": 1, "item_price": Decimal("10.00")},
    ])
    got = {r.order_id: r for r in marts.order_financials(orders, lines).collect()}
    # 3 × 33.35 × 0.95 = 95.0475 → 95.05; revenue 95.0475 × 0.9 + 50 = 135.54275 → 135.54
    assert got[1].turnover == Decimal("95.05") and got[1].revenue == Decimal("135.54")
    assert got[1].profit == Decimal("40.66")            # 0.3 × 135.54275 = 40.662825
    assert got[2].turnover == Decimal("10.00") and got[2].revenue == Decimal("0.00")
    assert got[3].turnover == Decimal("0.00") and got[3].revenue == Decimal("1.00")


def test_seller_flags_ties_and_lone_items(spark):
    daily = spark.createDataFrame([
        (date(2025, 1, 6), 1, 10, 5), (date(2025, 1, 6), 1, 11, 5), (date(2025, 1, 6), 1, 12, 1),
        (date(2025, 1, 7), 1, 10, 2),                                  # lone item of its day
        (date(2025, 1, 6), 2, 10, 3),
    ], "sale_date date, store_id bigint, item_id bigint, total_ordered_quantity bigint")
    flags = {(r.sale_date.day, r.store_id, r.item_id): r for r in marts.seller_flags(daily).collect()}
    assert flags[(6, 1, 10)].is_daily_top_product == 1          # tie on 5 units: smaller id first
    middle = flags[(6, 1, 11)]
    assert not any(middle[c] for c in middle.asDict() if c.startswith("is_"))
    assert flags[(6, 1, 12)].is_daily_worst_product == 1
    assert flags[(7, 1, 10)].is_daily_top_product == 1 and flags[(7, 1, 10)].is_daily_worst_product == 1
    assert flags[(6, 1, 10)].is_monthly_top_product == 1          # 5 units, item 10, earliest day
    assert flags[(6, 1, 12)].is_monthly_worst_product == 1
    total = {(r.sale_date.day, r.store_id, r.item_id): r for r in marts.seller_flags(daily, "item_total").collect()}
    assert total[(6, 1, 10)].is_monthly_top_product == 1          # item 10 totals 7 units in the month
    assert total[(6, 1, 12)].is_monthly_worst_product == 1


def test_an_order_counts_once_for_an_item_that_several_lines_name(spark):
    lines = spark.createDataFrame(
        [(1, 7, 2, 0, 10), (1, 7, 1, 1, 10), (1, 8, 1, None, 5), (2, 7, 1, 0, 10), (None, 7, 9, 0, 10)],
        "order_id long, item_id long, item_quantity int, item_canceled_quantity int, price int") \
        .withColumn("item_price", F.col("price").cast("decimal(10,2)")).withColumn("item_discount", F.lit(0).cast("decimal(5,2)")) \
        .withColumn("item_replaced_id", F.lit(None).cast("long"))
    orders = spark.createDataFrame([(1, 5, "A", T0), (2, 5, "A", T1), (2, 5, "A", T1)],  # the second one is given twice
                                   "order_id long, store_id long, address_text string, created_at timestamp_ntz")
    found = marts.daily_product_metrics(lines, orders)
    assert {(r.item_id, r.total_ordered_quantity, r.orders_with_item, r.orders_with_canceled_items) for r in found.collect()} \
        == {(7, 5, 2, 1), (8, 1, 1, 0)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    grouped = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "keys=[" in line]
    assert grouped and not any("order_id" in keys for keys in grouped)  # no task remembers every order


def test_cancel_rate_edges(spark):
    df = spark.createDataFrame([(0, 3), (2, 0), (4, 3), (1, 30), (None, 2)], "q bigint, c bigint")
    got = [r.rate for r in df.select(marts.cancel_rate(F.col("c"), F.col("q")).alias("rate")).collect()]
    assert got == [Decimal("0.0000"), Decimal("0.0000"), Decimal("0.7500"), None, Decimal("0.0000")]


def test_status_merge_takes_null_from_batch(spark):
    target = _orders(spark, [{"order_id": 1, "user_id": 1, "store_id": 1, "address_text": "old",
                              "created_at": T0, "paid_at": T0, "created_at_meta": datetime(2025, 1, 1)}])
    batch = _orders(spark, [{"order_id": 1, "user_id": 9, "store_id": 9, "address_text": "new",
                             "created_at": T1, "paid_at": None, "delivered_at": T1},
                            {"order_id": 2, "user_id": 2, "store_id": 2, "address_text": "n2", "created_at": T1}])
    got = {r.order_id: r for r in merge.upsert_order_status(target, batch).collect()}
    assert got[1].paid_at is None and got[1].delivered_at == T1            # payment reversed
    assert got[1].address_text == "old" and got[1].created_at_meta == datetime(2025, 1, 1)
    assert got[2].created_at_meta == datetime(2025, 3, 2)

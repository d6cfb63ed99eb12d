"""Phones and addresses: what held when an order was placed, and different spellings of one address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ten groups of four: at a similarity of 0.8, a pair is missed once in about two hundred times.
BANDS, ROWS = 10, 4


def contacts_as_ordered(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with the customer's phone and the store's address of the time it was placed, and with
    the customer's latest phone. ``history`` holds periods as ``dimension_history`` gives them.

    Periods are spread over the months they cover, so an order only meets those of its own month and
    the orders of a busy store are dealt out by month."""
    last = F.lit(str(orders.agg(F.max("created_at")).first()[0] or "1970-01-01")).cast("timestamp_ntz")
    month = lambda c: F.trunc(F.to_date(c), "month")
    until = F.greatest("valid_from", F.least(F.coalesce("valid_to", last), last))
    spread = history.withColumn(
        "_month", F.explode(F.sequence(month("valid_from"), month(until), F.make_ym_interval(months=F.lit(1)))))
    found = orders.select("order_id", "user_id", "store_id", "created_at").withColumn("_in", month("created_at"))
    for entity, key, column in (("user", "user_id", "user_phone"), ("store", "store_id", "store_address")):
        periods = spread.where(F.col("entity") == entity).select(
            F.col("entity_id").alias("_id"), "_month", F.col("value").alias(column), "valid_from", "valid_to")
        met = ((F.col(key) == F.col("_id")) & (F.col("_in") == F.col("_month")) & (F.col("valid_from") <= F.col("created_at"))
               & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
        found = found.join(periods, met, "left").drop("_id", "_month", "valid_from", "valid_to")
    latest = history.where("entity = 'user' AND valid_to IS NULL").select(F.col("entity_id").alias("user_id"), F.col("value").alias("latest_phone"))
    return found.drop("_in").join(latest, "user_id", "left").select(
        "order_id", "user_id", "store_id", "created_at", "user_phone", "store_address", "latest_phone")


def respelled_addresses(raw: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of delivery addresses that are probably spellings of one place, with their orders.

    Texts match if they hold the same numbers in the same order and share at least ``least`` of their
    pieces of three characters, case and punctuation aside. Candidates come from MinHash bands within
    equal numbers, so a few pairs near the limit can be missed; each returned pair is checked. Texts
    that differ in case or punctuation only are compared as one and paired at the end.

    All bands come from one expression over their numbers; written out one by one, they would make a plan
    that takes the driver longer to prepare."""
    counted = (raw.where("address_text IS NOT NULL").groupBy("address_text").agg(F.count_distinct("order_id").alias("orders")))
    plain = F.trim(F.regexp_replace(F.lower("address_text"), r"[^\p{L}\p{N}]+", " "))
    spelled = counted.withColumn("plain", plain).where(F.length("plain") >= 3).checkpoint()
    pieces = lambda c: F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(c) - 2), lambda k: F.substring(c, k, F.lit(3))))
    numbers = lambda c: F.array_join(F.regexp_extract_all(c, F.lit("([0-9]+)")), " ")
    texts = spelled.select("plain").distinct().withColumn("pieces", pieces("plain")).withColumn("numbers", numbers("plain"))
    smallest = lambda seed: F.array_min(F.transform("pieces", lambda p: F.xxhash64(p, seed)))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, "numbers", *[smallest(b * ROWS + r) for r in range(ROWS)]))
    signed = texts.select("plain", F.explode(bands).alias("band")).checkpoint()
    met = (signed.withColumnRenamed("plain", "a").join(signed.withColumnRenamed("plain", "b"), "band")
           .where("a < b").select("a", "b").distinct())
    both = lambda p: F.size(F.array_intersect(p.a, p.b))
    sides = F.array(F.struct(pieces("a").alias("a"), pieces("b").alias("b")))  # named in a lambda, they are made once a pair
    shared = F.transform(sides, lambda p: both(p) / (F.size(p.a) + F.size(p.b) - both(p)))[0]
    similar = met.withColumn("similarity", shared).where((F.col("similarity") >= least) & (numbers("a") == numbers("b")))
    same = spelled.groupBy("plain").count().where("count > 1").select(F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(1.0).alias("similarity"))
    left = spelled.select(F.col("plain").alias("a"), F.col("address_text").alias("x"), F.col("orders").alias("x_orders"))
    right = spelled.select(F.col("plain").alias("b"), F.col("address_text").alias("y"), F.col("orders").alias("y_orders"))
    pairs = similar.unionByName(same).join(left, "a").join(right, "b").where("a != b OR x < y")
    first = F.col("x") < F.col("y")
    return pairs.select(F.least("x", "y").alias("address"), F.greatest("x", "y").alias("other_address"), "similarity",
                        F.when(first, F.col("x_orders")).otherwise(F.col("y_orders")).alias("orders"),
                        F.when(first, F.col("y_orders")).otherwise(F.col("x_orders")).alias("other_orders"))

"""Items that customers have not bought yet but probably would, learned from all purchases."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.operators import keys
from parcelmart.operators.models import split_by_time
from parcelmart.session import checkpoint_dir

#: Customers are served in groups by how much they have bought; each group's bound is this many times the last one's.
GROUP_GROWTH = 8
#: Numbers of tastes to try. With a single one, customers differ only in what they have bought already.
RANKS = (1, 8)


def purchases(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each customer's items and in how many orders they bought them.

    Canceled orders, replaced lines and lines canceled whole are no purchases."""
    bought = order_items.where(F.col("item_replaced_id").isNull() & F.col("item_id").isNotNull()
                               & (F.col("item_quantity") > F.coalesce("item_canceled_quantity", F.lit(0))))
    kept = orders.where(F.col("canceled_at").isNull() & F.col("user_id").isNotNull()).select("order_id", "user_id")
    return (bought.select("order_id", "item_id").distinct().join(kept, "order_id")
            .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("times")))


def most_bought(bought: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the most customers; the smaller id goes first among equals."""
    return bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("customers")).orderBy(F.desc("customers"), "item_id").limit(k)


def suggestions(bought: DataFrame, k: int, rank: int, seed: int = 7) -> DataFrame:
    """Up to ``k`` items for each customer in ``bought`` that they have not bought, best first.

    A customer with n purchases can find at most n of them among their best k + n items, so asking for
    that many always leaves k new ones while the catalogue lasts. Output: user_id, item_id, score, place."""
    users = keys.assign_surrogate_key(bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user", ["user_id"]).checkpoint()
    items = keys.assign_surrogate_key(bought.select("item_id").distinct(), "item", ["item_id"]).checkpoint()
    rated = (bought.join(users, "user_id").join(items, "item_id")
             .select(F.col("user").cast("int"), F.col("item").cast("int"), F.col("times").cast("float"))).checkpoint()
    most = users.agg(F.max("n")).first()[0]
    if most is None:
        return bought.select("user_id", "item_id", F.lit(0.0).alias("score"), F.lit(0).alias("place"))
    model = ALS(rank=rank, maxIter=8, regParam=0.5, alpha=2.0, implicitPrefs=True, userCol="user", itemCol="item",
                ratingCol="times", checkpointInterval=4, seed=seed).fit(rated)
    found, below, bound = None, 0, GROUP_GROWTH
    while below < most:
        group = users.where((F.col("n") > below) & (F.col("n") <= bound)).select(F.col("user").cast("int"))
        best = model.recommendForUserSubset(group, k + min(bound, most)).select("user", F.inline("recommendations"))
        found = best if found is None else found.unionByName(best)
        below, bound = bound, bound * GROUP_GROWTH
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "item"))
    return (found.join(rated, ["user", "item"], "left_anti").withColumn("place", place).where(F.col("place") <= k)
            .join(users, "user").join(items, "item")
            .select("user_id", "item_id", F.col("rating").cast("double").alias("score"), "place").checkpoint())


def _popular_suggestions(customers: DataFrame, bought: DataFrame, k: int) -> DataFrame:
    """The most bought items, for customers of whom nothing else is known."""
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("customers")).alias("order"), "item_id")))
    top = most_bought(bought, k).agg(ranked).scalar()  # k short rows
    return (customers.select("user_id", F.posexplode(top).alias("at", "found"))
            .select("user_id", "found.item_id", F.lit(None).cast("double").alias("score"), (F.col("at") + 1).alias("place")))


def found_later(suggested: DataFrame, later: DataFrame) -> float:
    """Share of customers' later first-time purchases that had been suggested to them."""
    hits = later.join(suggested.select("user_id", "item_id", F.lit(1).alias("hit")), ["user_id", "item_id"], "left")
    return float(hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0] or 0)


def recommend_items(orders: DataFrame, order_items: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``k`` items for every customer that they have not bought yet, best first.

    Learned by factorising who bought what how often, into as many tastes as find most purchases of the
    latest fifth of orders. Customers without a purchase get the most bought items, with no score. A
    customer who has bought nearly everything gets fewer than ``k``.
    Output: user_id, place, item_id, item_title, score, and how well the method did on those latest
    orders: holdout_recall is the share of first-time purchases that it had suggested, popular_recall
    the same for suggesting the most bought items to everybody, bought before or not. The number of
    tastes is chosen on the same orders, so holdout_recall is slightly optimistic."""
    checkpoint_dir(orders.sparkSession)
    earlier, later = (purchases(part, order_items).checkpoint() for part in split_by_time(orders.where(F.col("canceled_at").isNull())))
    new = later.join(earlier, ["user_id", "item_id"], "left_anti").join(earlier.select("user_id").distinct(), "user_id").checkpoint()
    recall, rank = max(((found_later(suggestions(earlier, k, r), new), r) for r in RANKS), key=lambda tried: tried[0])
    popular = found_later(_popular_suggestions(new.select("user_id").distinct(), earlier, k), new)

    bought = purchases(orders, order_items).checkpoint()
    without = orders.where(F.col("user_id").isNotNull()).select("user_id").distinct().join(bought, "user_id", "left_anti")
    return (suggestions(bought, k, rank).unionByName(_popular_suggestions(without, bought, k))
            .join(items.select("item_id", "item_title"), "item_id", "left")
            .select("user_id", "place", "item_id", "item_title", "score",
                    F.lit(recall).alias("holdout_recall"), F.lit(popular).alias("popular_recall")))

"""Learned scores: cancellation risk, delivery minutes and next-week demand.

Features are built with DataFrame aggregations and joins, models are trained
with Spark ML (distributed over the executors), and every model reports a
held-out metric next to its predictions so a reader can judge it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart import schemas
from parcelmart.functions.columns import flag, minutes_between, week_start
from parcelmart.session import checkpoint_dir


def _basket(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("item_quantity"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.sum(F.col("item_price") * F.col("item_quantity")), F.lit(0)).cast("double").alias("basket_value"),
        F.count_if(F.col("item_replaced_id").isNotNull()).cast("double").alias("replaced_lines"))


def _order_features(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return (orders.join(_basket(order_items), "order_id", "left")
            .fillna(0.0, subset=["units", "basket_value", "replaced_lines"]).fillna(0, subset=["lines"])
            .withColumn("hour", F.hour("created_at").cast("double"))
            .withColumn("weekday", F.dayofweek("created_at").cast("double"))
            .withColumn("discount", F.coalesce(F.col("order_discount"), F.lit(0)).cast("double"))
            .withColumn("delivery_fee", F.coalesce(F.col("delivery_cost"), F.lit(0)).cast("double"))
            .withColumn("store", F.col("store_id").cast("string"))
            .withColumn("payment", F.coalesce(F.col("payment_type"), F.lit("unknown")))
            .withColumn("lines", F.col("lines").cast("double"))
            .fillna(0.0, subset=["hour", "weekday"]))


_NUMERIC = ["units", "lines", "basket_value", "replaced_lines", "hour", "weekday", "discount", "delivery_fee"]


def _encoded(categorical: list[str], numeric: list[str]) -> list:
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical],
                                  outputCol="features", handleInvalid="keep"))
    return stages


def split_by_time(labelled: DataFrame, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier orders to learn from and later ones to test on."""
    cut = labelled.agg(F.percentile_approx(F.unix_micros(F.col("created_at").cast("timestamp")), train_share)).first()[0]
    earlier = F.unix_micros(F.col("created_at").cast("timestamp")) <= F.lit(cut)
    return labelled.where(earlier), labelled.where(~earlier)


def _known_after_ten_minutes(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """What is known of an order ten minutes after its creation."""
    unpaid = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("created_at") + F.expr("INTERVAL 10 MINUTES"))
    return _order_features(orders, order_items).withColumn(
        "prepaid_unpaid", flag(F.col("payment_type").eqNullSafe(F.lit(schemas.PAY_UPFRONT)) & unpaid).cast("double"))


def cancellation_risk(history_orders: DataFrame, history_lines: DataFrame, recent_orders: DataFrame,
                      recent_lines: DataFrame) -> DataFrame:
    """Risk that an order is canceled, judged ten minutes after its creation.

    Learned from orders with a known outcome (delivered, or canceled without delivery) and
    tested on the latest fifth of them. Recent orders found in the history are not scored.
    Output: order_id, store_id, created_at, risk, predicted_cancel and holdout_auc."""
    labelled = (_known_after_ten_minutes(history_orders, history_lines)
                .where(F.col("created_at").isNotNull()
                       & (F.col("delivered_at").isNotNull() | F.col("canceled_at").isNotNull()))
                .withColumn("label", flag(F.col("delivered_at").isNull()).cast("double")))
    train, test = split_by_time(labelled)
    # Replacements happen later, while the order is packed.
    numeric = [c for c in _NUMERIC if c != "replaced_lines"] + ["prepaid_unpaid"]
    model = Pipeline(stages=_encoded(["payment"], numeric) + [
        LogisticRegression(maxIter=50, regParam=0.001, labelCol="label")]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    new_orders = recent_orders.join(history_orders.select("order_id"), "order_id", "left_anti")
    scored = model.transform(_known_after_ten_minutes(new_orders, recent_lines))
    return scored.select(
        "order_id", "store_id", "created_at",
        vector_to_array("probability")[1].alias("risk"),
        (F.col("prediction") == 1.0).alias("predicted_cancel"),
        F.lit(float(auc)).alias("holdout_auc"))


def _courier_speed(delivery_history: DataFrame, train: DataFrame) -> DataFrame:
    """Per order: mean minutes of its couriers' other training orders, and how many there were.

    An order's own minutes are taken out, so that no order helps to predict itself."""
    times = (delivery_history.where(F.col("driver_id").isNotNull()).select("order_id", "driver_id").distinct()
             .join(train.select("order_id", F.col("label").alias("own")), "order_id", "left"))
    totals = times.groupBy("driver_id").agg(F.sum("own").alias("total"), F.count("own").alias("n"))
    return (times.join(totals, "driver_id").groupBy("order_id")
            .agg(F.sum(F.coalesce("total", F.lit(0.0)) - F.coalesce("own", F.lit(0.0))).alias("minutes"),
                 F.sum(F.col("n") - flag(F.col("own").isNotNull())).cast("double").alias("courier_orders"),
                 F.count(F.lit(1)).cast("double").alias("couriers"))
            .select("order_id", "courier_orders", "couriers",
                    F.when(F.col("courier_orders") > 0, F.col("minutes") / F.col("courier_orders")).alias("courier_avg")))


def delivery_duration(orders: DataFrame, order_items: DataFrame, delivery_history: DataFrame,
                      seed: int = 7) -> DataFrame:
    """Minutes from creation to delivery, predicted for orders neither delivered nor canceled.

    Learned from store, time of day, basket, the wait until a courier started, and the
    couriers' speed on earlier orders; tested on the latest fifth of the delivered orders.
    Output: order_id, store_id, created_at, predicted_minutes, holdout_rmse and baseline_rmse
    (predicting the training mean)."""
    feats = _order_features(orders, order_items).withColumn("wait", minutes_between("created_at", "delivery_started_at"))
    delivered = (feats.where(F.col("delivered_at") >= F.col("created_at"))
                 .withColumn("label", minutes_between("created_at", "delivered_at")))
    train, test = split_by_time(delivered)
    speed = _courier_speed(delivery_history, train)
    mean, mean_wait = train.agg(F.avg("label"), F.avg("wait")).first()
    typical = {"courier_avg": float(mean or 0), "wait": float(mean_wait or 0), "courier_orders": 0.0, "couriers": 0.0}

    def complete(rows: DataFrame) -> DataFrame:
        return rows.join(speed, "order_id", "left").fillna(typical)

    model = Pipeline(stages=_encoded(["store"], _NUMERIC + list(typical)) + [
        GBTRegressor(maxIter=20, maxDepth=3, stepSize=0.2, labelCol="label", seed=seed)]).fit(complete(train))
    evaluator = RegressionEvaluator(labelCol="label", metricName="rmse")
    rmse = evaluator.evaluate(model.transform(complete(test)))
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(float(mean or 0))))
    pending = feats.where(F.col("delivered_at").isNull() & F.col("canceled_at").isNull())
    return model.transform(complete(pending)).select(
        "order_id", "store_id", "created_at",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_minutes"),
        F.lit(float(rmse)).alias("holdout_rmse"),
        F.lit(float(baseline)).alias("baseline_rmse"))


def _predicted_week(weekly: DataFrame, week: date, lags: int) -> DataFrame:
    """Units per store and item in ``week``, using only the weeks before it.

    A linear model over all stores predicts each store's total from its previous weeks, and
    the total is shared out by what each item sold there so far. Single items sell too rarely
    for a model of their own; the demand for items new to a store falls to its known ones."""
    past = weekly.where(F.col("week_start") < F.lit(week))
    totals = past.groupBy("store_id", "week_start").agg(F.sum("units").alias("units"))
    every_week = F.explode(F.sequence("first", F.lit(week), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    by_week = Window.partitionBy("store_id").orderBy("week_start")
    features = [f"lag{i}" for i in range(1, lags + 1)]
    series = (totals.groupBy("store_id").agg(F.min("week_start").alias("first")).select("store_id", every_week)
              .join(totals, ["store_id", "week_start"], "left").fillna(0.0, subset=["units"])
              .select("*", *[F.lag("units", i, 0.0).over(by_week).alias(f"lag{i}") for i in range(1, lags + 1)]))
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(series)
    model = LinearRegression(labelCol="units", regParam=0.1).fit(rows.where(F.col("week_start") < F.lit(week)))
    store_total = model.transform(rows.where(F.col("week_start") == F.lit(week))).select(
        "store_id", F.greatest("prediction", F.lit(0.0)).alias("store_units"))
    sold = past.groupBy("store_id", "item_id").agg(F.sum("units").alias("sold"))
    store_sold = totals.groupBy("store_id").agg(F.sum("units").alias("store_sold")).where(F.col("store_sold") > 0)
    return (sold.join(store_total.join(store_sold, "store_id"), "store_id")
            .select("store_id", "item_id",
                    (F.col("store_units") * F.col("sold") / F.col("store_sold")).alias("forecast_units")))


def weekly_demand_forecast(product_daily: DataFrame, lags: int = 4) -> DataFrame:
    """Units per store and item in the week after the last complete one.

    Output: store_id, item_id, week_start, forecast_units, and the errors over all items of the
    last complete week: holdout_rmse of this method and naive_rmse of repeating the week before."""
    checkpoint_dir(product_daily.sparkSession)
    weekly = (product_daily.where(F.col("sale_date").isNotNull())
              .groupBy("store_id", "item_id", week_start("sale_date").alias("week_start"))
              .agg(F.sum("total_ordered_quantity").cast("double").alias("units"),
                   F.max("sale_date").alias("last_sale")).checkpoint())
    newest = weekly.agg(F.max("last_sale")).first()[0]
    last = newest - timedelta(days=newest.weekday() + (0 if newest.weekday() == 6 else 7))

    def units_in(week: date, name: str) -> DataFrame:
        return weekly.where(F.col("week_start") == F.lit(week)).select("store_id", "item_id", F.col("units").alias(name))

    pair = ["store_id", "item_id"]
    tested = (_predicted_week(weekly, last, lags).join(units_in(last, "actual"), pair, "full")
              .join(units_in(last - timedelta(days=7), "before"), pair, "full").fillna(0.0))
    rmse, naive = tested.agg(*[F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual"), 2)))
                               for guess in ("forecast_units", "before")]).first()
    coming = last + timedelta(days=7)
    return _predicted_week(weekly, coming, lags).select(
        *pair, F.lit(coming).alias("week_start"), "forecast_units",
        F.lit(float(rmse)).alias("holdout_rmse"), F.lit(float(naive)).alias("naive_rmse"))

"""Taking personal data out of the extract before others may read it."""

from __future__ import annotations

import hmac
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelmart.functions.columns import city_by_keyword


def keyed_token(spark: SparkSession, secret: bytes) -> Callable[[str | Column], Column]:
    """A function that turns a text column into tokens, HMAC-SHA-256 as 64 hex digits: equal texts get
    equal tokens, and nobody can compute a text's token without the secret. NULL stays NULL.

    The secret travels to the tasks as a broadcast. As part of an expression it would be printed with
    every query plan and kept in event logs."""
    key = spark.sparkContext.broadcast(secret)

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            # A phone stands on many rows of a batch.
            known = {t: hmac.digest(key.value, t.encode("utf-8", "surrogatepass"), "sha256").hex() for t in texts.dropna().unique()}
            yield texts.map(known).astype(object).where(texts.notna(), None)

    return F.pandas_udf(tokens, StringType())


def mask_personal_data(raw: DataFrame, secret: bytes) -> DataFrame:
    """The extract with phones replaced by keyed tokens and addresses by their city."""
    token = keyed_token(raw.sparkSession, secret)
    masked = {"user_phone": token("user_phone"), "driver_phone": token("driver_phone"),
              "address_text": city_by_keyword("address_text")}
    return raw.select(*[masked[c].alias(c) if c in masked else F.col(c) for c in raw.columns])

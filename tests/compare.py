"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("deliveries_raw", "delivery_updates", "wh_orders", "wh_order_lines", "wh_delivery_history",
          "wh_users", "wh_stores", "wh_products", "wh_couriers")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _canon_decimal(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1)) if v == v.to_integral_value() else v.normalize())
    return v


def normalized(rows, names) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_norm(_canon_decimal(x)) for x in r)] += 1
    return out


def assert_same(df: DataFrame, folder: str, sql: str, max_show: int = 5) -> None:
    names, ref_rows = duckdb_rows(folder, sql)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = normalized([tuple(r) for r in df.collect()], names)
    want = normalized(ref_rows, names)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in reference, {sum(extra.values())} only in Spark;\n"
        f"reference-only: {list(missing)[:max_show]}\nspark-only: {list(extra)[:max_show]}")

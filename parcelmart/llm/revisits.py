"""Web archive revisits: give "not modified" records the page they stand for.

A crawler that is told a page has not changed stores a revisit record without a body. Each is
joined to the latest earlier full response of the same canonical URL. If their validators agree,
the revisit gets that response's body and headers, updated by those headers that a "not
modified" answer may change.

The join works on records sorted by URL and time. Inside each partition the latest response is
carried forward row by row; between partitions only one response per URL is handed on, so a URL
with a large share of all records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.session import checkpoint_dir

#: Headers that a "not modified" answer may update (HTTP semantics, section on status 304).
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Host in lower case without scheme, ``www.`` and default port, then path and query without
    fragment, tracking parameters and closing slash."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)
    rest = F.regexp_replace(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*", "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"(?<=[?&])utm_[^&]*(&|$)", ""), r"[?&]+$", "")
    return F.concat(F.regexp_replace(F.lower(host), r"^www\.|:(80|443)$", ""), F.regexp_replace(rest, r"/+$", ""))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of a name that appears in several spellings the first stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url`` (canonical), ``captured_at``, ``outcome``,
    ``source_id``, ``headers`` (merged) and ``body``.

    ``records`` holds ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``; others are ignored), ``headers`` (a map) and ``body``. Outcomes: ``resolved``;
    ``changed`` if entity tags, or else modification times, differ; ``unverified`` if the two
    share no validator; ``missing`` if there is no earlier response. Only resolved revisits get a
    body and headers. A response of the same moment is not earlier; of several responses at one
    moment the one with the largest id counts. Records without URL or time never match, and
    repeated rows are returned as often as they appear."""
    checkpoint_dir(records.sparkSession)
    order = ["url", "captured_at", "is_response", "record_id"]
    sorted_records = (records.where(F.col("kind").isin("response", "revisit"))
                      .select(canonical_url(F.col("url")).alias("url"), "captured_at", (F.col("kind") == "response").alias("is_response"),
                              "record_id", _lower_names(F.col("headers")).alias("headers"))
                      .repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint())
    usable = F.col("is_response") & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(usable, F.struct("record_id", "headers"))

    before = Window.partitionBy("part", "url").orderBy("captured_at", "is_response", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = sorted_records.withColumn("near", F.last(response, ignorenulls=True).over(before)).where(~F.col("is_response"))
    # At most one row per URL and partition.
    last = (sorted_records.groupBy("url", "part")
            .agg(F.max_by(response, F.when(usable, F.struct("captured_at", "record_id"))).alias("last")))
    earlier = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("url", "part", F.last("last", ignorenulls=True).over(earlier).alias("far")).where("far is not null")

    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    mine, theirs = F.col("headers"), F.col("source.headers")
    same = F.coalesce(tag(mine) == tag(theirs), mine["last-modified"] == theirs["last-modified"])
    kept = F.map_filter(mine, lambda name, _: name.isin(PERMITTED))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.map_contains_key(kept, name)), kept)
    matched = (inside.join(carried, ["url", "part"], "left")
               .withColumn("source", F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "far")))
               .withColumn("outcome", F.when(F.col("source").isNull(), "missing").when(same, "resolved")
                           .when(~same, "changed").otherwise("unverified"))
               .select("record_id", "url", "captured_at", "outcome", F.col("source.record_id").alias("source_id"),
                       F.when(F.col("outcome") == "resolved", merged).alias("headers"),
                       F.when(F.col("outcome") == "resolved", F.col("source.record_id")).alias("body_of"))
               .checkpoint())
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("body_of"), "body")
    if not bodies.groupBy("body_of").count().where("count > 1").isEmpty():
        bodies = bodies.groupBy("body_of").agg(F.max("body").alias("body"))
    return matched.join(bodies, "body_of", "left").drop("body_of")

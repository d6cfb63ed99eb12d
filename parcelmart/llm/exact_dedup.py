"""Exact deduplication by naming: equal texts end up with one equal integer name.

A text is cut into blocks of a fixed size. All distinct blocks of the corpus are sorted
and numbered, which gives every block an integer name; equal names mean equal blocks.
Then adjacent names are paired and the distinct pairs are numbered in the same way, again
and again, until one name per document is left. No step relies on a hash being free of
collisions: hashes only route blocks to their names, and blocks that share a hash without
being equal are matched by their bytes.

Texts count as equal when they are identical after every run of white space (space, tab,
line feed, vertical tab, form feed, carriage return) is replaced by one space. A null text
counts as empty. Rows that repeat both id and text are one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.names import unused
from parcelmart.session import checkpoint_dir

#: White space that is not already a single space.
LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text with each run of white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LOOSE_SPACE, " ").cast("binary")


def _numbered(distinct: DataFrame, order_by: list[str]) -> DataFrame:
    # Sorting inside the partitions makes the numbers the same when a lost task runs again.
    return distinct.sortWithinPartitions(*order_by).withColumn("name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame) -> DataFrame:
    """Replace each block by its name. Most blocks find it by their route alone; routes that
    lead to several different blocks are resolved by the bytes themselves."""
    names = _numbered(blocks.select("route", "block").distinct(), ["block"]).select("route", "name").checkpoint()
    shared = names.groupBy("route").count().where("count > 1").select("route").checkpoint()
    rows = blocks.drop("block")
    if shared.isEmpty():
        return rows.join(names, "route").drop("route")
    crowded = blocks.join(shared, "route", "left_semi")
    by_bytes = (_numbered(crowded.select("block").distinct(), ["block"])
                .withColumn("name", -1 - F.col("name")).checkpoint())
    return (rows.join(names.join(shared, "route", "left_anti"), "route").drop("route")
            .unionByName(crowded.join(by_bytes, "block").drop("route", "block")))


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096,
                   route: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` (of the normalised text), ``rows``
    (how often the row is repeated) and its identity, the pair ``depth``, ``name``. Two
    documents have the same identity exactly when their normalised texts are equal."""
    checkpoint_dir(docs.sparkSession)
    whole = docs.select(F.col(id_col).alias("doc_id"), normalised_bytes(F.col(text_col)).alias("body"))
    cuts = F.sequence(F.lit(0), F.greatest(F.length("body") - 1, F.lit(0)), F.lit(block_bytes))
    blocks = (whole.select("doc_id", F.sha2("body", 256).alias("text_sha256"), "body", cuts.alias("cuts"))
              .select("doc_id", "text_sha256", F.size("cuts").alias("parts"),
                      F.posexplode(F.transform("cuts", lambda at: F.substring("body", at + 1, F.lit(block_bytes))))
                      .alias("pos", "block"))
              .withColumn("route", route(F.col("block"))))
    level = _block_names(blocks).checkpoint()

    most, depth, named = level.agg(F.max("parts")).first()[0] or 1, 0, None
    while True:
        done = level.where("parts = 1").select("doc_id", "text_sha256", F.lit(depth).alias("depth"), "name")
        named = done if named is None else named.unionByName(done)
        if most == 1:
            return named.groupBy("doc_id", "text_sha256", "depth", "name").agg(F.count(F.lit(1)).alias("rows"))
        pairs = (level.where("parts > 1")
                 .groupBy("doc_id", "text_sha256", F.floor(F.col("pos") / 2).alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                      # A last name without a partner is paired with a value that names nothing.
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-(2 ** 63))).alias("right"),
                      F.ceil(F.first("parts") / 2).alias("parts"))
                 .checkpoint())
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"]).checkpoint()
        level = pairs.join(names, ["left", "right"]).drop("left", "right").checkpoint()
        most, depth = (most + 1) // 2, depth + 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``. A null id ranks behind all others; an
    empty table gives an empty result."""
    named = document_names(docs, id_col, text_col, block_bytes).checkpoint()
    groups = named.groupBy("depth", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    return named.join(groups, ["depth", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "rows")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The given rows, all columns as they are, with one row left of each group of equal texts."""
    found = exact_duplicates(docs, id_col, text_col).checkpoint()
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias("_gone_id"), F.col("text_sha256").alias("_gone_text"))
    key = unused(docs, "text_key")
    keyed = docs.withColumn(key, F.sha2(normalised_bytes(F.col(text_col)), 256))
    left = keyed.join(gone, keyed[id_col].eqNullSafe(gone["_gone_id"]) & (keyed[key] == gone["_gone_text"]),
                      "left_anti")
    if not found.where("rows > 1").isEmpty():
        left = left.dropDuplicates([id_col, key])
    return left.drop(key)

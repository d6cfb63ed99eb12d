"""Connected components of a link table, by repeatedly pulling links towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (columns ``a``, ``b``), where ``root`` is
    the smallest node that can be reached. Links to itself and repeated links do no harm.

    Two steps alternate until nothing changes: each node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Minima are pre-aggregated, so no node's
    neighbours are ever gathered in one place. Every round is checkpointed, and so are the minima:
    a join that reads them ready-made can be split where one node has very many links."""
    checkpoint_dir(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).checkpoint()
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint())
        least = large.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        edges = (large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))

"""Connected groups of couriers who hand orders to one another.

Couriers on the same order are linked through a star (each courier to the
smallest courier id of the order), so an order with many couriers adds one
edge per courier instead of every pair. Components are then found by
min-label propagation with pointer jumping: each round takes the smallest
label among a node and its neighbours, then replaces each label by its
label's label. Every round's labels are checkpointed to the shared checkpoint
folder, which keeps the lineage (and the plan) short however many rounds the
graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) for every node; ``edges`` has ``src``, ``dst``."""
    checkpoint_dir(nodes.sparkSession)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:  # labels only ever fall, so they settle
        from_neighbours = both.join(labels.withColumnRenamed("node", "dst"), "dst") \
            .select(F.col("src").alias("node"), "label")
        step = (labels.unionByName(from_neighbours).groupBy("node")
                .agg(F.min("label").alias("label")).checkpoint())
        parent = step.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        jumped = (step.join(parent, F.col("label") == F.col("p_node"), "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("p_label"), F.col("label")))
                          .alias("label"))
                  .checkpoint())
        previous = labels.select("node", F.col("label").alias("old_label"))
        changed = (jumped.join(previous, "node")
                   .where(F.col("label") != F.col("old_label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def courier_handoff_groups(delivery_history: DataFrame) -> DataFrame:
    """Per courier: the smallest courier id of its handoff group and the group's size."""
    pairs = (delivery_history.where(F.col("order_id").isNotNull() & F.col("driver_id").isNotNull())
             .select("order_id", "driver_id").distinct())
    hub = pairs.groupBy("order_id").agg(F.min("driver_id").alias("hub"))
    edges = pairs.join(hub, "order_id").select(F.col("driver_id").alias("src"), F.col("hub").alias("dst"))
    nodes = pairs.select(F.col("driver_id").alias("node"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("driver_id"), F.col("label").alias("group_id"), "group_size")

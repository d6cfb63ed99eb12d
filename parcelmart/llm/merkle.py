"""Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it is part of it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree.
Leaves in order are cut into blocks of equal size, each of which hashes its own subtree.
Upper levels are found by a butterfly exchange: in every round, aligned sets of ``fanout``
blocks swap the roots of the subtrees they have reached, and each block hashes their common
parent itself. After the last round every block knows the root and all digests its proofs
need, so nothing has to be handed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.session import checkpoint_dir

#: Levels that a block hashes by itself: with a fanout of 8, a block has 512 leaves.
OWN_LEVELS = 3
PROOF = "array<struct<place:int,others:array<string>>>"


def digest(parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of an array of strings written one after the other."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_digest(*columns: str) -> Column:
    """A row's leaf: every value as its length in UTF-8 bytes, a colon and itself; ``-`` for null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.array(*map(part, columns)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to under a proof."""
    def up(node: Column, level: Column) -> Column:
        before = F.slice(level["others"], F.lit(1), level["place"])
        after = F.slice(level["others"], level["place"] + 1, F.size(level["others"]))
        return digest(F.concat(before, F.array(node), after))

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: its sibling digests from the leaf's level to the root's, left to right."""
    return digest(F.flatten(F.transform(proof, lambda level: level["others"])))


def _numbered(leaves: DataFrame, tree: str, order_by: list[str]) -> DataFrame:
    """``_at``, the place of each leaf in its tree from 0, and ``_size``, the leaves of the tree."""
    order = [F.col(c).asc_nulls_first() for c in (tree, *order_by)]
    placed = (leaves.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    # A row for each tree in each partition.
    runs = placed.groupBy(F.col(tree).alias("_tree"), F.col("_part").alias("_of")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    within = Window.partitionBy("_tree")
    runs = runs.select("_tree", "_of", "_first", F.sum("_n").over(within).alias("_size"),
                       F.coalesce(F.sum("_n").over(within.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (placed.join(runs, (F.col("_part") == F.col("_of")) & F.col(tree).eqNullSafe(F.col("_tree")))
            .withColumn("_at", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_tree", "_of", "_part", "_row", "_first", "_before"))


def _forest(leaves: DataFrame, tree: str, order_by: list[str], leaf: str, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of leaves with the nodes of their own levels, and for every block the root of its tree
    and the upper part of its proofs."""
    checkpoint_dir(leaves.sparkSession)
    carried = [c for c in leaves.columns if c not in (tree, leaf)]
    keys = [f"_order{k}" for k in range(len(order_by))]
    rows = leaves.select(F.col(tree).alias("_key"), F.col(leaf).alias("_leaf"), F.struct(*carried).alias("_rest"),
                         *[F.col(c).alias(k) for c, k in zip(order_by, keys)])
    size = fanout ** OWN_LEVELS
    blocks = (_numbered(rows, "_key", [*keys, "_leaf"])
              .groupBy("_key", F.floor(F.col("_at") / size).alias("_block"), "_size")
              .agg(F.sort_array(F.collect_list(F.struct("_at", "_leaf", "_rest"))).alias("_rows"))
              .withColumn("_0", F.col("_rows._leaf")))
    for k in range(OWN_LEVELS):
        nodes = F.col(f"_{k}")
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int")),
                           lambda r: digest(F.slice(nodes, r * fanout + 1, F.lit(fanout))))
        # Hashing ends where the whole tree has a single node left.
        blocks = blocks.withColumn(f"_{k + 1}", F.when(F.col("_size") > fanout ** k, runs).otherwise(nodes))
    blocks = blocks.checkpoint()

    tops = blocks.select(F.col("_key").alias("_tree"), F.col("_block").alias("_at"), F.col("_size").alias("_leaves"),
                         F.col(f"_{OWN_LEVELS}")[0].alias("root"), F.array().cast(PROOF).alias("_upper"))
    most, width = tops.agg(F.max("_leaves")).first()[0] or 0, 1
    while width * size < most:
        tops, width = _exchanged(tops, width, size, fanout), width * fanout
    return blocks, tops.drop("_leaves").checkpoint()


def _exchanged(tops: DataFrame, width: int, block_size: int, fanout: int) -> DataFrame:
    """One round: blocks whose subtrees span ``width`` blocks swap roots and move up one level.

    A block meets those at the same seat of the ``fanout`` subtrees under the next node. The last
    subtree can have fewer blocks than seats; its blocks then sit in for the missing ones."""
    subtree, seat = F.floor(F.col("_at") / width), F.col("_at") % width
    last = F.floor((F.ceil(F.col("_leaves") / block_size) - 1) / width)
    present = F.ceil(F.col("_leaves") / block_size) - last * width
    seats = (F.when((subtree == last) & (subtree % fanout > 0) & (F.col("_leaves") > width * block_size),
                    F.sequence(seat, F.lit(width - 1).cast("long"), present)).otherwise(F.array(seat)))
    met = Window.partitionBy("_tree", "_parent", "_seat")
    run = F.sort_array(F.collect_list(F.struct("_place", "root")).over(met))
    moved = F.col("_leaves") > width * block_size
    entry = F.struct(F.col("_place"), F.filter("_run", lambda x: x["_place"] != F.col("_place"))["root"])
    return (tops.withColumn("_seat", F.explode(seats))
            .withColumn("_parent", F.floor(subtree / fanout)).withColumn("_place", (subtree % fanout).cast("int"))
            .withColumn("_run", run).where(F.col("_seat") == seat)
            .select("_tree", "_at", "_leaves", F.when(moved, digest(F.col("_run.root"))).otherwise(F.col("root")).alias("root"),
                    F.when(moved, F.concat("_upper", F.array(entry).cast(PROOF))).otherwise(F.col("_upper")).alias("_upper")))


def _proven(blocks: DataFrame, tops: DataFrame, tree: str, leaf: str, fanout: int) -> DataFrame:
    """The leaves of all blocks as rows again, with the proofs and what else ``tops`` holds."""
    def level(k: int, at: Column) -> Column:
        run = F.slice(F.col(f"_{k}"), (F.floor(at / fanout ** (k + 1)) * fanout + 1).cast("int"), F.lit(fanout))
        place = (F.floor(at / fanout ** k) % fanout).cast("int")
        others = F.concat(F.slice(run, F.lit(1), place), F.slice(run, place + 2, F.lit(fanout)))
        entry = F.array(F.struct(place.alias("place"), others.alias("others")))
        return F.when(F.col("_size") > fanout ** k, entry).otherwise(F.array().cast(PROOF))

    found = [c for c in tops.columns if c not in ("_tree", "_at", "_upper")]
    row = F.col("_row")
    kept = [f.name for f in blocks.schema["_rows"].dataType.elementType["_rest"].dataType.fields if f.name not in (*found, "proof")]
    whole = blocks.join(tops, F.col("_key").eqNullSafe(F.col("_tree")) & (F.col("_block") == F.col("_at")))
    proofs = F.transform("_rows", lambda r: F.struct(r["_leaf"].alias("_leaf"), r["_rest"].alias("_rest"), F.concat(
        *[level(k, r["_at"] % fanout ** OWN_LEVELS) for k in range(OWN_LEVELS)], F.col("_upper")).alias("_proof")))
    return (whole.select("_key", *found, F.explode(proofs).alias("_row"))
            .select(F.col("_key").alias(tree), row["_leaf"].alias(leaf), *[row["_rest"][c].alias(c) for c in kept],
                    *found, row["_proof"].alias("proof")))


def tree_proofs(leaves: DataFrame, tree: str, order_by: list[str], leaf: str = "leaf", fanout: int = 8) -> DataFrame:
    """The given rows with ``root``, the digest of their tree, and ``proof``, which leads there
    (both replace columns of that name).

    Leaves stand in the order of ``order_by`` (nulls first; rows alike there in the order of their
    digests). Every ``fanout`` neighbours are hashed to one node, the last ones even if fewer, until
    one node is left; a lone leaf is its own root. ``proof`` has an entry for each level: the other
    digests of the run and the node's ``place`` among them. Rows whose ``tree`` is null form a tree
    too. An empty table gives an empty result."""
    return _proven(*_forest(leaves, tree, order_by, leaf, fanout), tree, leaf, fanout)


def manifest(leaves: DataFrame, group: str, order_by: list[str], leaf: str = "leaf", fanout: int = 8) -> DataFrame:
    """Like ``tree_proofs``, with a tree above those of the groups: ``subroot`` is the digest of the
    row's group, ``root`` that of the whole dataset, and ``proof`` leads from the leaf to ``root``.
    Groups stand in the order of their names, null first."""
    blocks, tops = _forest(leaves, group, order_by, leaf, fanout)
    groups = tops.where("_at = 0").select(F.col("_tree").alias("name"), F.col("root").alias("subroot"), F.lit(0).alias("all"))
    above = tree_proofs(groups, "all", ["name"], "subroot", fanout)
    tops = (tops.drop("root").join(above, F.col("_tree").eqNullSafe(F.col("name")))
            .select("_tree", "_at", F.concat("_upper", "proof").alias("_upper"), "subroot", "root"))
    return _proven(blocks, tops, group, leaf, fanout)

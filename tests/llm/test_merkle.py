"""Merkle manifests against a tree built in plain Python. All rows are made up."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelmart.llm import merkle


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[k:k + fanout]).encode()).hexdigest() for k in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,own_levels", [(2, 1), (3, 2), (8, 3)])
def test_every_proof_leads_to_the_root(spark, monkeypatch, fanout, own_levels):
    monkeypatch.setattr(merkle, "OWN_LEVELS", own_levels)
    # Repeated rows, missing ids and groups, and columns named like those of the result.
    rows = [(None if k % 50 == 0 else k // 2, None if k % 9 == 0 else "big" if k % 3 else f"g{k % 40}", k % 7, "clash") for k in range(300)]
    docs = spark.createDataFrame(rows, "id long, lot string, size long, root string").repartition(5)
    found = merkle.manifest(docs.withColumn("leaf", merkle.row_digest("id", "lot", "size")), "lot", ["id"], fanout=fanout)
    assert found.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    groups = defaultdict(list)
    for i, lot, size, _ in rows:
        parts = ["-" if x is None else f"{len(str(x))}:{x}" for x in (i, lot, size)]
        groups[lot].append((i is not None, i or 0, sha256("".join(parts).encode()).hexdigest()))
    subroots = {lot: root_of([x[2] for x in sorted(leaves)], fanout) for lot, leaves in groups.items()}
    root = root_of([subroots[lot] for lot in sorted(subroots, key=lambda x: (x is not None, x or ""))], fanout)
    collected = found.collect()
    assert len(collected) == len(rows) and {r.root for r in collected} == {root}
    assert all(r.subroot == subroots[r.lot] for r in collected)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "a", f"text {k}") for k in range(20)], "id long, lot string, text string")
    leaves = docs.withColumn("leaf", merkle.row_digest("id", "text")).withColumn("text", F.when(F.col("id") == 7, "x").otherwise(F.col("text")))
    found = merkle.tree_proofs(leaves, "lot", ["id"])
    wrong = found.where(merkle.fold(merkle.row_digest("id", "text"), F.col("proof")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [7]
    assert merkle.manifest(leaves.limit(0), "lot", ["id"]).count() == 0

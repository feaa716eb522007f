"""Merkle manifests against trees hashed level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top, and each leaf's siblings from the bottom up."""
    below, paths = [[k] for k in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes, below = [H(*(nodes[k] for k in run)) for run in runs], [[x for k in run for x in below[k]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [6, 1, 2])
def test_proofs_match_trees_by_hand(spark, levels):
    sizes = {None: 1, "": 3, "a": 31, "z": 4, "é": 9}
    rows = [(7 * k % 100 + (k == 5), s, H(f"{s}{k}")) for s, n in sizes.items() for k in range(n)]
    tops, paths = [], {}
    for s in sizes:
        leaves = [d for _, _, d in sorted(r for r in rows if r[1] == s)]
        top, own = _tree(leaves)
        tops.append(top)
        paths |= dict(zip(leaves, ((len(tops) - 1, p) for p in own)))
    root, upper = _tree(tops)

    made = merkle.manifest(spark.createDataFrame(rows, "id bigint, source string, leaf string").repartition(5), "leaf", "source", "id", levels=levels)
    found = made.proofs().select("*", merkle.siblings(F.col("proof")).alias("path"), merkle.folded(F.col("leaf"), F.col("proof")).alias("up")).collect()
    assert made.root == root and len(found) == len(rows)
    for r in found:
        tree, path = paths[r.leaf]
        assert (r.subroot, r.root, r.up, r.path) == (tops[tree], root, root, path + upper[tree])

    few = made.proofs(made.leaves.where("source = 'a' and id = 21")).collect()
    assert [(r.id, r.subroot) for r in few] == [(21, tops[2])]


def test_manifest_of_odd_rows(spark, odd_docs):
    leaf = merkle.content_digest(*(F.col(c) for c in odd_docs.columns))
    rows = odd_docs.select("*", leaf.alias("leaf"))
    made = merkle.manifest(rows, "leaf", "source", "doc_id")
    found = made.proofs().select("leaf", "root", merkle.folded(F.col("leaf"), F.col("proof")).alias("up")).collect()
    assert len(found) == 8 and all(r.up == r.root == made.root for r in found)
    assert H("1:1", "-", "2:en", "1:a", "-", "-") in {r.leaf for r in found}
    assert merkle.manifest(rows.repartition(3), "leaf", "source", "doc_id").root == made.root
    assert merkle.manifest(rows.where("doc_id > 1"), "leaf", "source", "doc_id").root != made.root
    none = merkle.manifest(rows.limit(0), "leaf", "source", "doc_id")
    assert none.root is None and none.proofs().collect() == []
    with pytest.raises(ValueError, match="root"):
        merkle.manifest(rows.withColumn("root", F.lit(1)), "leaf", "source", "doc_id")

"""A Merkle manifest of a dataset: one root digest that vouches for every row, and short proofs.

Each group of rows (such as a source) is a tree: its leaves are the rows' digests in order,
every three nodes in a row are hashed to the next level's node, and the last one left is the
group's subroot. The subroots, in the order of the groups, form one more tree with the root.

The manifest is a content-addressed store: under a node's digest lie the digests of its
children. It is kept in segments of up to six levels, so that one lookup serves all requests
below a node. To prove a row, a request descends from the root: the digits of its rank in base
three say which child to follow, and the children not followed are collected. Reversed, they
are the siblings from the leaf up. ``folded`` recomputes the root from a leaf and its siblings.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import global_rank
from tillroll.plans.storage import materialize

RUN = 3
LEVELS = 6

STEP = "struct<before: string, after: string>"


def content_digest(*columns: Column) -> Column:
    """SHA-256 of values: each its UTF-8 length, a colon and the value as text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def grow(nodes: list[str], size: int, most: int = LEVELS) -> tuple[str, int, list[tuple[str, list[str]]]]:
    """Hash part of a level of ``size`` nodes up to one node: it, the levels, and each node's children."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // RUN), levels + 1
    records = []
    for _ in range(levels):
        runs = [nodes[k : k + RUN] for k in range(0, len(nodes), RUN)]
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records += zip(nodes, runs)
    return nodes[0], levels, records


def _segments(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Written segments from the leaves to the tops; ``nodes`` has tree, place, digest and size (of the tree's level)."""
    span = RUN**most

    def hash_up(batches):
        for batch in batches:
            for row in batch.to_pylist():
                top, levels, records = grow(row["nodes"], row["size"], most)
                yield pa.RecordBatch.from_pylist([{
                    "tree": row["tree"], "place": row["place"], "digest": top, "size": -(-row["size"] // span), "levels": levels,
                    "records": [{"digest": d, "children": c} for d, c in records],
                }], schema)

    schema = pa.schema([
        ("tree", pa.int64()), ("place", pa.int64()), ("digest", pa.string()), ("size", pa.int64()), ("levels", pa.int64()),
        ("records", pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))),
    ])
    kinds = "tree bigint, place bigint, digest string, size bigint, levels bigint, records array<struct<digest: string, children: array<string>>>"
    out = []
    while not out or (out[-1].agg(F.max("size")).first()[0] or 1) > 1:
        parts = nodes.groupBy("tree", F.expr(f"place div {span}").alias("place")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("nodes"), F.max("size").alias("size")
        )
        out.append(materialize(parts.mapInArrow(hash_up, kinds), "merkle-segments"))
        nodes = out[-1].select("tree", "place", "digest", "size")
    return out


def _descend(found: DataFrame, segments: list[DataFrame], requests: DataFrame, span: int) -> DataFrame:
    """Follow ``requests`` (tree, place and more) down from ``found`` (tree, digest, proof, subroot) to their leaves."""
    def follow(batches):
        for batch in batches:
            for k, row in enumerate(batch.select(["digest", "levels", "records", "proof", "subroot"]).to_pylist()):
                children = {r["digest"]: r["children"] for r in row["records"]}
                asked = batch.column("asked").slice(k, 1).flatten()
                digests, proofs = [], []
                for place in asked.field("place").to_pylist():
                    node, path = row["digest"], []
                    for level in reversed(range(row["levels"])):
                        digit, run = place // RUN**level % RUN, children[node]
                        path.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])})
                        node = run[digit]
                    digests.append(node)
                    proofs.append(path[::-1] + row["proof"])
                proof = pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
                yield pa.RecordBatch.from_arrays(
                    [asked, pa.array(digests, pa.string()), proof, pa.array([row["subroot"]] * len(digests), pa.string())],
                    names=["asked", "digest", "proof", "subroot"],
                )

    found = found.withColumn("place", F.lit(0).cast("bigint"))
    for k in reversed(range(len(segments))):
        # Requests below one node go down together until their ways part.
        own = requests if k == 0 else requests.select("tree", F.expr(f"place div {span**k}").alias("place")).distinct()
        together = own.groupBy("tree", F.expr(f"place div {span}").alias("place")).agg(F.collect_list(F.struct(*own.columns)).alias("asked"))
        store = segments[k].select("digest", "levels", "records").dropDuplicates(["digest"])
        ways = together.join(found, ["tree", "place"]).join(store, "digest")
        kind = ways.schema["asked"].dataType.elementType.simpleString()
        found = ways.select("digest", "levels", "records", "proof", "subroot", "asked").mapInArrow(
            follow, f"asked {kind}, digest string, proof array<{STEP}>, subroot string"
        ).select("asked.*", "digest", "proof", "subroot")
    return found


@dataclass
class Manifest:
    """The written trees of a dataset. ``leaves`` has the rows with their tree and place."""

    root: str | None
    leaves: DataFrame
    segments: list[DataFrame]
    trees: DataFrame
    crown: list[DataFrame]
    levels: int

    def proofs(self, requests: DataFrame | None = None) -> DataFrame:
        """Rows of ``leaves`` (all, or those given) with their subroot, root and proof.

        ``proof`` has a step for each level from the leaf up: the digests before the node in its
        run of three, and those after it, each joined to one text.
        """
        requests, span = self.leaves if requests is None else requests, RUN**self.levels
        spark = requests.sparkSession
        top = spark.createDataFrame([(0, self.root, [], None)], f"tree bigint, digest string, proof array<{STEP}>, subroot string")
        subroots = _descend(top, self.crown, self.trees.select(F.lit(0).cast("bigint").alias("tree"), "place", F.col("tree").alias("below")), span)
        found = subroots.select(F.col("below").alias("tree"), "digest", "proof", F.col("digest").alias("subroot"))
        return _descend(found, self.segments, requests, span).drop("tree", "place", "digest").withColumn("root", F.lit(self.root))


def manifest(rows: DataFrame, digest: str, group: str, order: str, *, levels: int = LEVELS) -> Manifest:
    """Build the trees over ``rows``, whose columns are all kept in ``leaves``.

    Groups and rows follow each other by value, null first; text by its UTF-8 bytes. Rows that
    tie in ``order`` follow by digest, so repeated rows give the same root in any order. An
    empty table has no root. A stored segment covers ``levels`` levels. Columns named tree, place, digest, proof, subroot or root are not allowed.
    """
    if taken := {"tree", "place", "digest", "proof", "subroot", "root"} & {c.lower() for c in rows.columns}:
        raise ValueError(f"columns with names of the manifest's own: {sorted(taken)}")
    numbered = materialize(rows.withColumn("_n", F.monotonically_increasing_id()), "merkle-rows")
    by = [F.col(c).asc_nulls_first() for c in (group, order, digest, "_n")]
    ranked = materialize(global_rank(numbered, by, "_rank").drop("_n"), "merkle-ranks")
    # A tree goes by the rank of its first row, which also puts the trees in order.
    first = ranked.groupBy(F.col(group).alias("_group")).agg(F.min("_rank").alias("tree"), F.count("*").alias("_size"))
    placed = ranked.join(first, F.col(group).eqNullSafe(F.col("_group"))).withColumn("place", F.col("_rank") - F.col("tree"))
    leaves = materialize(placed.drop("_rank", "_group"), "merkle-leaves")
    segments = _segments(leaves.select("tree", "place", F.col(digest).alias("digest"), F.col("_size").alias("size")), levels)
    tops = segments[-1].select("tree", "digest")
    trees = materialize(global_rank(tops, [F.col("tree").asc()], "place").withColumn("place", F.col("place") - 1), "merkle-trees")
    crown = _segments(trees.select(F.lit(0).cast("bigint").alias("tree"), "place", "digest", F.lit(trees.count()).cast("bigint").alias("size")), levels)
    root = crown[-1].select("digest").first()
    return Manifest(root and root[0], leaves.drop("_size"), segments, trees, crown, levels)

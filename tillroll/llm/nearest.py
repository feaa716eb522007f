"""Nearest neighbours by inner product: a block matrix join with exact results.

Query and candidate vectors are dealt to blocks, and every pair of blocks is one task. There
the vectors' 8-bit versions are multiplied first. Rounding moves a component by at most half a
step, which bounds the error of each product; candidates whose upper bound stays below the
k-th best lower bound are out, and the others are recomputed with the original components in
double precision. Heaps then merge each query's short lists from all blocks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

NEIGHBOURS = 20

# Components in one block: 65,536 queries and 16,384 candidates of 64 components each. The
# larger the queries' blocks, the fewer copies of every candidate are sent.
QUERY_COMPONENTS = 1 << 22
CANDIDATE_COMPONENTS = 1 << 20


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, the step of each, and the sum of each one's absolute values."""
    step = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(np.float64).tiny)
    return np.rint(vectors / step[:, None]).astype(np.int8), step, np.abs(vectors).sum(axis=1)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, id, score) of each query's ``k`` best rows, its own left out, best first."""
    q8, q_step, q_sum = quantised(queries)
    r8, r_step, r_sum = quantised(rows)
    # Products of 8-bit values are whole numbers that float32 adds up exactly.
    exact = np.float32 if 127 * 127 * rows.shape[1] < 2**24 else np.float64
    right = r8.astype(exact).T
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        near = (q8[part].astype(exact) @ right) * (q_step[part, None] * r_step)
        # |x.y - x'.y'| <= |x|.|y - y'| + |x - x'|.|y'|, and each component is off by half a step at most.
        off = q_sum[part, None] * (r_step / 2) + (q_step[part, None] / 2) * (r_sum + rows.shape[1] * r_step / 2)
        off *= 1 + 1e-6
        near[query_ids[part, None] == ids] = -np.inf
        low = near - off
        least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        for i, alive in enumerate(near + off >= least[:, None]):
            found = np.flatnonzero(alive & (near[i] > -np.inf))
            scores = np.array([np.dot(rows[j], queries[at + i]) for j in found])
            for j in np.lexsort((ids[found], -scores))[:k]:
                yield query_ids[at + i], ids[found[j]], scores[j]


def valid(vector: Column) -> Column:
    """Whether a vector has components, all finite, and is not zero."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(vectors: DataFrame, components: int) -> int:
    return max(1, -(-(vectors.agg(F.sum("_size")).first()[0] or 0) // components))


def nearest(vectors: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", *, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects.

    Returns query_id, rank (from 1), ``id`` and score (double precision, on the original
    vectors), nearest first, ties to the smaller id; all other rows, if fewer than ``k``. A row
    isn't compared with itself, nor with vectors of another length. Rows with a null id, or
    with a vector that is null, empty, zero or holds a null or non-finite component, take no
    part. Repeated ids are one row of unspecified choice among their vectors' results.
    """
    # Single precision is sent as it is; the tasks compute in double precision.
    single = vectors.schema[vector].dataType.elementType == FloatType()
    sent = F.col(vector) if single else F.col(vector).cast("array<double>")
    rows = vectors.where(valid(F.col(vector)) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("_id"), sent.alias("_vector"), queries.alias("_asks")
    ).withColumn("_size", F.size("_vector"))
    asking = rows.where("_asks").drop("_asks")
    asked_blocks, blocks = _blocks(asking, QUERY_COMPONENTS), _blocks(rows, CANDIDATE_COMPONENTS)

    def tiles(side: DataFrame, own: int, other: int, first: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("_id"), F.lit(own))
        theirs = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return side.withColumn("_mine", mine).withColumn("_theirs", theirs).select(
            F.when(F.lit(first), F.col("_mine") * blocks + F.col("_theirs")).otherwise(F.col("_theirs") * blocks + F.col("_mine")).alias("_tile"),
            "_size",
            # Both sides come from one table: columns of their own keep them apart.
            F.col("_id").alias("asking" if first else "asked"), F.col("_vector").alias("left" if first else "right"),
        )

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            (q, q_ids), (r, r_ids) = (
                (t.column(3).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1), t.column(2).to_numpy())
                for t in (left, right)
            )
            found = list(nearest_in_block(q.astype(np.float64), q_ids, r.astype(np.float64), r_ids, k))
        a, b, c = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    def merge(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, set(zip(-lists["score"], lists["id"])))
        return pd.DataFrame({
            "query_id": key[0], "rank": range(1, len(best) + 1), "id": [i for _, i in best], "score": [-s for s, _ in best],
        })

    short = (
        tiles(asking, asked_blocks, blocks, True).groupBy("_tile", "_size")
        .cogroup(tiles(rows, blocks, asked_blocks, False).groupBy("_tile", "_size"))
        .applyInArrow(multiply, "query_id bigint, id bigint, score double")
    )
    return short.groupBy("query_id").applyInPandas(merge, "query_id bigint, rank int, id bigint, score double").withColumnRenamed("id", id)

"""Whiten embedding vectors: uncorrelated components of unit variance, with Spark's BlockMatrix.

The centred vectors are the rows of a distributed matrix of blocks. Its transpose times itself
is the scatter, a small square matrix whose eigenvectors are found on the driver; the matrix
times the whitening matrix gives every vector's components, again block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import global_rank
from tillroll.plans.storage import materialize

COMPONENTS = 32
BLOCK_ROWS = 1024
MOST_BLOCKS = 1 << 16
MIDDLE_SPLITS = 64
LEAST_VARIANCE = 1e-11  # of the largest one; below that, rounding is all there is


def usable(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def dimension_sums(vectors: DataFrame, vector: str) -> list:
    """The sum of each component over all rows, in order: exact for whole numbers."""
    each = vectors.select(F.posexplode(vector).alias("k", "x"))
    return [r[1] for r in each.groupBy("k").agg(F.sum("x")).orderBy("k").toLocalIterator()]


def scatter(rows: BlockMatrix) -> np.ndarray:
    """Transpose times matrix, summed over groups of row blocks that different tasks hold."""
    # The split of the middle dimension is an argument that only the JVM's method has.
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, MIDDLE_SPLITS)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


@dataclass
class Whitened:
    """``rows`` has every vector's components as an array; the rest describes the fit."""

    rows: DataFrame
    n: int
    sums: list
    variances: list[float]  # of the components, falling
    total_variance: float
    identity_error: float


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", *, components: int = COMPONENTS) -> Whitened:
    """The first ``components`` whitened components of every vector, by falling variance.

    ``rows`` has id, vector and whitened. All usable vectors are fitted on and returned; those
    that are null, empty or hold a null or non-finite component are left out, as are those that
    are not of the most common length (the longer one of a tie). A component without variance,
    as in a table of equal rows, is null. ``identity_error`` is the largest entry of the
    result's covariance minus the identity, null components aside. Repeated rows are rows of
    their own, and other columns aren't read.
    """
    fine = vectors.where(usable(F.col(vector))).select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    size, n = fine.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first() or (0, 0)
    # Numbers without gaps, fixed by written tables: they are the rows of the matrix.
    kept = materialize(fine.where(F.size("vector") == size).withColumn("row", F.monotonically_increasing_id()), "vectors")
    places = global_rank(kept, [F.col("row").asc()], "place").select("id", "vector", (F.col("place") - 1).alias("place"))
    numbered = materialize(places, "numbered-vectors")
    sums = dimension_sums(numbered, "vector")

    rows, found, error, most = None, np.zeros(0), 0.0, min(components, size)
    if n:
        mean = F.array(*(F.lit(float(s) / n) for s in sums))
        centred = F.zip_with(F.col("vector").cast("array<double>"), mean, lambda x, m: x - m)
        table = MLUtils.convertVectorColumnsFromML(numbered.select("place", array_to_vector(centred).alias("centred")), "centred")
        block_rows = max(BLOCK_ROWS, -(-n // MOST_BLOCKS))  # the driver plans with one key for each block
        rows = IndexedRowMatrix(table, n, size).toBlockMatrix(block_rows, size)
        rows.persist(StorageLevel.MEMORY_AND_DISK)  # three products read the blocks; lost ones are made again
        found, axes = np.linalg.eigh(scatter(rows) / n)
        found, axes = np.maximum(found[::-1], 0), axes[:, ::-1]
    varied = int((found[:most] > LEAST_VARIANCE * found[:1]).sum())
    if varied:
        matrix = axes[:, :varied] / np.sqrt(found[:varied])
        one = numbered.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(size, varied, matrix.ravel("F").tolist()))], 1)
        white = rows.multiply(BlockMatrix(one, size, varied, size, varied))
        error = float(np.abs(scatter(white) / n - np.eye(varied)).max())

        def lines(block: tuple) -> Iterator[tuple[int, list]]:
            (i, _), part = block
            for k, line in enumerate(part.toArray().tolist()):
                yield i * block_rows + k, line + [None] * (most - varied)

        made = numbered.sparkSession.createDataFrame(white.blocks.flatMap(lines), "place bigint, whitened array<double>", verifySchema=False)
        result = numbered.join(made, "place").drop("place")
    else:
        result = numbered.drop("place").withColumn("whitened", F.array_repeat(F.lit(None).cast("double"), most))
    return Whitened(result, n, sums, found[:most].tolist(), float(found.sum()), error)

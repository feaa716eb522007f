"""Running totals inside groups of any size, without holding a group in one task.

A group's rows are dealt by a hash to a fixed number of slices; each slice is summed, the
slice sums give every slice its start, and only one slice is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def running_total(df: DataFrame, group: list[str], place: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows before this one.

    Rows follow each other by ``place``, a column of long hashes, and then by all other
    columns, so rows that tie are alike and any order of them gives the same table. ``df``
    is read twice and should be a written table.
    """
    sliced = df.withColumn("_slice", F.shiftright(place, 64 - SLICE_BITS).cast("int"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*group, "_slice").agg(F.sum(value).alias("_sum"))
        .select(*group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    keys = [*group, "_slice"]
    starts = starts.select(*(F.col(k).alias(f"_{k}") for k in keys), "_start")
    rest = sorted(c for c in df.columns if c not in group and c != place)
    within = (
        Window.partitionBy(*keys).orderBy(place, *rest).rowsBetween(Window.unboundedPreceding, -1)
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    condition = same[0]
    for s in same[1:]:
        condition &= s
    return (
        sliced.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, condition)
        .withColumn(out, F.col(out) + F.col("_start"))
        .drop(*(f"_{k}" for k in keys), "_start", "_slice")
    )

"""Exact global ranks and running sums without a single-task window.

``Window.orderBy(...)`` with no partition sends every row to one task. Here
the rows are range-partitioned on the full sort key instead (Spark samples
the boundaries), sorted inside each range, and numbered by position. Each
range's row count (and optional sum) then gives the offset of its first row;
the offsets are one row per range, so the broadcast that carries them is
bounded by the number of ranges, not by the data.

The numbered rows are checkpointed once before the offsets are taken, so the
positions and the per-range counts always describe the same partitioning,
even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import ensure_checkpoint_dir


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    *,
    running_sum: tuple[str, str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must be unique).

    ``running_sum=(value_col, out_col)`` also adds the sum of ``value_col``
    over all rows up to and including this one.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ensure_checkpoint_dir(spark)

    pos = F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33)
    numbered = (
        df.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", pos)
    )
    if running_sum is not None:
        value_col, out_col = running_sum
        in_range = Window.partitionBy("_range").orderBy("_pos").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        numbered = numbered.withColumn("_local_sum", F.sum(value_col).over(in_range))
    numbered = numbered.checkpoint(eager=True)

    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum is not None:
        aggs.append(F.sum(running_sum[0]).alias("_s"))
    per_range = numbered.groupBy("_range").agg(*aggs)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_offset"),
        *(
            [F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_offset")]
            if running_sum is not None
            else []
        ),
    )
    out = numbered.join(F.broadcast(offsets), "_range").withColumn(
        rank_col, F.col("_row_offset") + F.col("_pos") + F.lit(1)
    )
    if running_sum is not None:
        out = out.withColumn(running_sum[1], F.col("_sum_offset") + F.col("_local_sum"))
    return out.drop("_range", "_pos", "_row_offset", "_sum_offset", "_local_sum")

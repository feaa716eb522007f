"""Mix sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order and, when the source must repeat, again in
further passes. A document's virtual finish time is the number of its source's words up to
and including it, divided by the source's weight. The queues are merged by finish time,
range-sorted over all sources, and cut where the words taken reach the budget: at any cut,
sources that still have documents have been served in proportion to their weights, and a
source that ran out of passes has left its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.running import running_total
from tillroll.plans.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
PASSES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, source_size and weight; sources take the weights in turn, by name, null last.

    One row per source comes in. Names are numbered within ranges of names, so no task needs
    all of them.
    """
    ranges = materialize(
        sizes.repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33)),
        "sources",
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    turn = F.array(*map(F.lit, weights))
    return ranges.join(starts, "_range").select(
        "source", "source_size",
        F.element_at(turn, (F.col("_start") + F.col("_at")).cast("int") % len(weights) + 1).alias("weight"),
    )


def fair_level(sources: DataFrame, budget: int, passes: int = PASSES) -> float:
    """Words per unit of weight at which the sources' targets, each held to ``passes`` times its
    size, add up to ``budget``."""
    room = F.col("source_size") * passes
    level = 0.0
    while True:
        full = room <= F.col("weight") * F.lit(level)
        held, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, room)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            return level
        raised = (budget - held) / weight
        if raised <= level:
            return level
        level = raised


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", *,
        weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES, seed: int = 11) -> DataFrame:
    """How much of each document a mix of all documents' total size takes.

    One row per document: id, size (words), source_size, target (its source's words in the
    mix) and taken (the document's words in the mix, over all passes). Equal rows are taken
    like different documents of the same size. A null or wordless text has size 0 and is never
    taken; a null source is a source of its own. Only the three named columns are read, and
    the same input gives the same mix.
    """
    sized = materialize(
        docs.select(F.col(id).alias("_id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"))
        .withColumn("place", F.xxhash64("_id", "size", F.lit(seed))),
        "sized-documents",
    )
    sources = materialize(source_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "source-weights")
    budget = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = fair_level(sources, budget, passes)
    own = sources.select(F.col("source").alias("_source"), "source_size", "weight")
    queue = materialize(
        running_total(sized, ["source"], "place", "size", "before")
        .join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        "source-queues",
    )
    last = _last_served(queue, budget, passes)
    served = F.lit(0)
    if last is not None:
        for n in range(passes):
            served += _served(_finish(F.lit(n)), last).cast("int")
    return queue.select(
        F.col("_id").alias(id), "size", "source_size",
        F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(passes))).alias("target"),
        (F.col("size") * served).alias("taken"),
    )


def _finish(n: Column) -> Column:
    """Virtual finish time of a document's n-th repetition."""
    return (n * F.col("source_size") + F.col("before") + F.col("size")) / F.col("weight")


def _served(finish: Column, last) -> Column:
    return (finish < last["finish"]) | ((finish == last["finish"]) & (F.col("place") <= last["place"]))


def _last_served(queue: DataFrame, budget: int, passes: int):
    """Finish time and place of the last document before the words taken pass the budget."""
    merged = materialize(
        queue.where("size > 0")
        .withColumn("pass", F.explode(F.array(*map(F.lit, range(passes)))))
        .select(_finish(F.col("pass")).alias("finish"), "place", "size")
        .repartitionByRange("finish", "place")
        .withColumn("range", F.spark_partition_id()),
        "merged-queue",
    )
    left = budget
    for part in merged.groupBy("range").agg(F.sum("size").alias("words")).orderBy("range").toLocalIterator():
        if part["words"] >= left:
            order = Window.orderBy("finish", "place")
            return (
                merged.where(F.col("range") == part["range"])
                .withColumn("total", F.sum("size").over(order))
                .where(F.col("total") <= left).orderBy(F.desc("finish"), F.desc("place")).first()
            ) or _before(merged, part["range"])
        left -= part["words"]
    return None


def _before(merged: DataFrame, range_id: int):
    return merged.where(F.col("range") < range_id).orderBy(F.desc("finish"), F.desc("place")).first()

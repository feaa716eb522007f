"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, per_label: int) -> list[tuple]:
    """(text, label) of at most ``per_label`` documents of each label, the same ones every time.

    ``labels`` has the id and the label column. Rows with a null id, text or label are left
    out. The sample is what a model is fitted on; it doesn't grow with the corpus.
    """
    named = labels.select(F.col(id).alias("_id"), F.col(label).alias("_label")).dropna()
    sizes = named.groupBy("_label").agg(F.count("*").alias("_size"))
    # About twice as many as wanted pass by their hash, so that no task ranks all rows of a label.
    # The sizes, one row a label, go to the rows: a shuffle by label would gather all of a label first.
    likely = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(1 << 30)) * F.col("_size").cast("double") < F.lit(2.0 * per_label * (1 << 30))
    place = Window.partitionBy("_label").orderBy(F.xxhash64("_id"), "_id")
    chosen = (
        named.join(F.broadcast(sizes), "_label").where(likely)
        .select("_id", "_label", F.row_number().over(place).alias("_n")).where(F.col("_n") <= per_label)
    )
    # At most per_label rows for each label.
    found = (
        docs.select(F.col(id).alias("_id"), F.col(text).cast("string").alias("_text")).dropna()
        .join(F.broadcast(chosen), "_id").select("_text", "_label", "_n")
    )
    return [(r[0], r[1]) for r in sorted(found.toLocalIterator(), key=lambda r: (str(r[1]), r[2], r[0]))]


def fold(id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(id.cast("string").cast("binary")) % folds

"""From raw documents to packed training sequences, one written stage after the other.

``run(spark, tables_dir)`` takes the ``documents`` table through ``STAGES``. Each stage gets
what its predecessor kept, as written to ``spark.checkpoint.dir``, and ``tables_dir`` for
the labels it learns from. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, near_dedup, packing, quality_model, quality_rules
from tillroll.llm.jobs import word_tokenizer
from tillroll.plans.storage import materialize
from tillroll.sources.tables import read_table


def own_names(docs: DataFrame) -> str:
    """A prefix that no column of ``docs`` has, for the columns that a stage adds on its way."""
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    return prefix


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, scores 0.5 or more.

    Null and empty texts get the score of no evidence; repeated rows stay or go together.
    """
    model, quality = quality_model.fit(docs, read_table(spark, tables_dir, "labels")), own_names(docs) + "quality"
    return quality_model.score(docs, model, keys=docs.columns, out=quality).where(F.col(quality) >= 0.5).select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail them.

    Null, empty and very short texts go; repeated rows stay or go together. ``n_chars`` is counted anew.
    """
    own = own_names(docs)
    judged = quality_rules.judge(docs, keys=docs.columns, prefix=own).where(f"{own}kept")
    text = {"text": F.col(f"{own}cleaned"), "n_chars": F.length(f"{own}cleaned").cast("bigint")}
    return judged.select(*(text[c].alias(c) if c in text else c for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of texts that share 80% of their shingles, whatever their ids.

    The rows are numbered in a written table, so that a number stays with its row. Rows without
    words are copies of nothing and all stay.
    """
    row = own_names(docs) + "row"
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    gone = near_dedup.near_duplicates(numbered, row, percent=80).where("not kept").select(row)
    return numbered.join(gone, row, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the source mix, each as often as the mix takes it.

    Rows that share an id are all taken as often as the most taken of them. Texts without words
    are never taken.
    """
    own = own_names(docs)
    taken = mixing.mix(docs).where("taken > 0").groupBy(F.col("doc_id").alias(f"{own}id")).agg(
        F.max(F.expr("taken div size")).cast("int").alias(f"{own}times")
    )
    return (
        docs.join(taken.hint("merge"), F.col("doc_id").eqNullSafe(F.col(f"{own}id")))  # one plan for all sizes
        .withColumn(f"{own}copy", F.explode(F.sequence(F.lit(1), f"{own}times"))).select(*docs.columns)
    )


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens.

    ``tokens`` holds a piece's ids as unsigned 32-bit little-endian values; in the order of
    ``offset`` the pieces of one ``sequence_id`` are a training sequence, which
    ``packing.sequences`` puts together. Null and empty texts are a single end token.
    """
    pieces = packing.token_pieces(docs, word_tokenizer()).withColumns({"ids_crc32": F.crc32("tokens"), "row": F.monotonically_increasing_id()})
    pieces = materialize(pieces, "token-pieces")
    places = packing.pack(pieces.select("row", "length")).select("row", "sequence_id", "offset")  # planned without the tokens
    return pieces.join(places, "row").drop("row")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("quality rules", clean_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""One function per job over a folder of tables, ``job(spark, tables_dir) -> DataFrame``.

Each applies one operation to the whole ``documents`` or ``embeddings`` table with the
settings meant for production. Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, language_id, licenses, merkle, mixing, near_dedup, nearest, packing, quality_model, quality_rules, token_counts,
    toxicity, whitening,
)
from tillroll.llm.samples import fold
from tillroll.plans.storage import materialize, scratch_folder
from tillroll.sources.tables import read_table


def word_tokenizer() -> str:
    """The word-level tokenizer's file; executors must find it under the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles that a quarter of the documents is kept out of."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out of training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality_model.fit(docs, labels.where(~held_out))
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of the notice is there."""
    return licenses.scan(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out of training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source and language after loading the table as a first batch."""
    totals = token_counts.TokenTotals(spark, scratch_folder(spark, "token-totals"), {"word_bpe_49k": word_tokenizer()})
    totals.commit("initial load", added=read_table(spark, tables_dir, "documents"))
    return totals.totals()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), word_tokenizer())
    checked = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(materialize(checked, "token-pieces"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"), with_text=False)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85% shared shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and which items."""
    found = decontamination.benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, on a grid of 64ths.

    The grid's whole numbers make sums and distances from the mean exact. ``deviation`` is null
    where it exceeds a long.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    made = whitening.whiten(vectors.select("vec_id", F.when(whitening.usable(F.col("embedding")), grid).alias("grid")), vector="grid")
    sums = F.array(*(F.lit(s).cast("bigint") for s in made.sums)).cast("array<bigint>")
    away = F.zip_with("vector", sums, lambda x, s: (x * made.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*(F.lit(v / made.total_variance if made.total_variance else 0.0) for v in made.variances)).cast("array<double>")
    return (
        made.rows.withColumn("deviation", deviation.try_cast("bigint"))
        .select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
        .select(
            F.col("id").alias("vec_id"), (F.col("k") + 1).alias("component"), F.lit(made.n).cast("bigint").alias("n"), "deviation",
            "whitened", F.get(shares, F.col("k")).alias("explained"), F.lit(made.identity_error).alias("identity_error"),
        )
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, tried out on changed texts.

    Half of the documents, by the checksum of their id, are checked after their line breaks
    were taken out; those that had any must fail.
    """
    docs = read_table(spark, tables_dir, "documents")

    def leaf(text: Column) -> Column:
        return merkle.content_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.when(fold(F.col("doc_id"), 2) == 0, leaf(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf(F.col("text")))
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proven = merkle.manifest(leaves, "leaf", "source", "doc_id").proofs()
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.folded(F.col("changed"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

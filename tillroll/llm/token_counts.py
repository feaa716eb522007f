"""Token totals by source, language and tokenizer, kept current by small signed deltas.

A batch of changes counts only the document versions it adds and removes: an insert adds one, a
delete removes one, a revision does both. Their tokens are summed to one delta row per source,
language and tokenizer version, and totals are the sums of all committed deltas.

A batch is committed once. Its delta is written first, under an attempt of its own, and counts
only after a commit row names that attempt; a run that stops in between leaves rows nobody
reads, and running a committed batch again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts
from tillroll.llm.tokens import tokenizer

DELTA = "batch string, attempt string, source string, lang string, tokenizer string, documents bigint, tokens bigint"
COMMIT = "batch string, attempt string"
KEYS = ["source", "lang", "tokenizer"]


def deltas(docs: DataFrame, tokenizers: Mapping[str, str], sign: int = 1, text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Documents and tokens of ``docs`` by source, language and tokenizer, times ``sign``.

    ``tokenizers`` maps version names to files. Null sources and languages are groups of their
    own, a null text counts as a document without tokens, and repeated rows count each.
    """
    def work(column: pa.Array) -> dict[str, object]:
        counts = [tokenizer(path).counts(column).tolist() for path in tokenizers.values()]
        return {"counts": pa.array([list(x) for x in zip(*counts)], pa.list_(pa.int64()))}

    named = docs.select(F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    return (
        map_texts(named, ["source", "lang"], "text", "counts array<bigint>", work)
        .select("source", "lang", F.explode(F.map_from_arrays(F.array(*map(F.lit, tokenizers)), F.col("counts"))).alias("tokenizer", "n"))
        .groupBy(*KEYS).agg((F.count("*") * sign).alias("documents"), (F.sum("n") * sign).alias("tokens"))
    )


class TokenTotals:
    """Totals kept in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, tokenizers: Mapping[str, str]) -> None:
        self.spark, self.folder, self.tokenizers = spark, folder.rstrip("/"), dict(tokenizers)
        for name, schema in (("deltas", DELTA), ("commits", COMMIT)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def commit(self, batch: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> bool:
        """Count a batch's added and removed document versions; False if it was counted before."""
        if self._read("commits", COMMIT).where(F.col("batch") == batch).take(1):
            return False
        attempt = uuid.uuid4().hex
        for docs, sign in ((added, 1), (removed, -1)):
            if docs is not None:
                delta = deltas(docs, self.tokenizers, sign).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), "*")
                delta.write.mode("append").parquet(f"{self.folder}/deltas")
        self.spark.createDataFrame([(batch, attempt)], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens of all committed batches; groups that
        hold no document any more are left out."""
        # Two runs may commit one batch at the same time; the first attempt by name counts.
        chosen = self._read("commits", COMMIT).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (
            self._read("deltas", DELTA).join(chosen, ["batch", "attempt"])
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0")
        )

"""Connected components of a link table, by joins and minima only.

Each round points every record at the smallest neighbour it knows, first among its larger
neighbours and then among its smaller ones, until each component is a star around its
smallest id. No list of neighbours is ever gathered, and the links of one record are dealt to
several tasks, however many they are. Every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import ensure_checkpoint_dir

PARTS = 256


def _with_least(edges: DataFrame, wanted: str = "true") -> DataFrame:
    """The ``wanted`` edges (u, v), each with ``m``, the smallest v of all edges of its u.

    A record's edges are dealt to parts by their other end. Every part learns the minimum on
    its own row, so the join never brings all edges of one record together.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)))
    parts = dealt.groupBy("u", "part").agg(F.min("v").alias("m"))
    least = parts.groupBy("u").agg(F.min("m").alias("m"), F.collect_list("part").alias("parts"))
    return dealt.where(wanted).join(least.select("u", "m", F.explode("parts").alias("part")), ["u", "part"]).drop("part")


def components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b; returns (id, root) for every linked id but the roots.

    Null ends and self-links are ignored; repeated links count once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _with_least(both, "v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .where("u <> v").distinct()
        )
        ends = F.array(*(F.struct(F.col(end).alias("u"), F.col("m").alias("v")) for end in ("v", "u")))
        edges = _with_least(large).select(F.inline(ends)).where("u <> v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = now

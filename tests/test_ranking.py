"""The distributed global rank against a brute-force ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.functions.ranking import global_rank


def test_rank_and_running_sum_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"c{i:05d}", rng.choice([1, 1, 1, 2, 2, 3, 7, 40]), rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, value long, amount long")
    for ranges in (1, 3, 16):
        ranked = global_rank(
            df, [F.col("value").asc(), F.col("id").asc()], "r", running_sum=("amount", "running"), ranges=ranges
        )
        got = {r.id: (r.r, r.running) for r in ranked.collect()}
        expected = {}
        total = 0
        for pos, row in enumerate(sorted(rows, key=lambda t: (t[1], t[0])), start=1):
            total += row[2]
            expected[row[0]] = (pos, total)
        assert got == expected, ranges


def test_descending_order_and_single_row(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5)], "id string, value long")
    ranked = global_rank(df, [F.col("value").desc(), F.col("id").asc()], "r")
    assert {r.id: r.r for r in ranked.collect()} == {"b": 1, "a": 2, "c": 3}
    one = global_rank(df.limit(1), [F.col("id").asc()], "r")
    assert [r.r for r in one.collect()] == [1]


def test_rank_based_quantile_edges_match_percentile(spark):
    from tillroll.operators import rfm

    rng = random.Random(11)
    rows = [(f"c{i}", float(rng.choice([rng.randint(1, 9), rng.random() * 1000]))) for i in range(2000)]
    df = spark.createDataFrame(rows, "CustomerID string, Monetary double")
    exact = rfm.quantile_edges(df, "Monetary", 4).first()._edges
    ranked = rfm.quantile_edges(df, "Monetary", 4, method="rank").first()._edges
    assert len(exact) == len(ranked) == 3
    for a, b in zip(exact, ranked):
        assert abs(a - b) <= 1e-9 * max(1.0, abs(a))
    values = sorted(v for _, v in rows)
    pos = 0.5 * (len(values) - 1)
    lo = int(pos)
    assert abs(ranked[1] - (values[lo] + (values[lo + 1] - values[lo]) * (pos - lo))) < 1e-9

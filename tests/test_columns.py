"""Column expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import columns as X
from tillroll.operators import rfm


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_day_first_dates(spark):
    cases = {
        "05/06/2023 14:07": dt.datetime(2023, 6, 5, 14, 7),
        "5/6/2023 9:07": dt.datetime(2023, 6, 5, 9, 7),
        "12/01/2024 00:00": dt.datetime(2024, 1, 12, 0, 0),
        "31/02/2024 9:15": None,
        "2023-07-09 17:54:00.000000": None,
        "05/06/2023 14:07:00.000000": None,
        "13/25/2023 10:00": None,
        "05/06/2023 24:07": None,
        "05/06/20231 14:07": None,
        " 05/06/2023 14:07": None,
        "05/06/2023  14:07": None,
        None: None,
    }
    for text, expected in cases.items():
        assert _one(spark, text, X.parse_day_first) == expected, text


def test_plain_numbers(spark):
    assert _one(spark, "2.50", X.parse_number) == 2.5
    assert _one(spark, "-12", X.parse_number) == -12.0
    assert _one(spark, "1e3", X.parse_number) == 1000.0
    for text in ["1,25", "£2.10", "free", "NaN", "1 doz", ".5", "5.", " 5"]:
        assert _one(spark, text, X.parse_number) is None, text
        assert _one(spark, text, X.non_number_text) == text


def test_blank_customer_ids(spark):
    # Made-up ids: blanks of several kinds, and ids that are not blank.
    for text in [None, " ", "  ", "\t", "\u00a0", "\u2003", " \u3000\t"]:
        assert _one(spark, text, X.is_blank) is True, repr(text)
    for text in ["100000123", "100000123 ", "100000123.0", " x "]:
        assert _one(spark, text, X.is_blank) is False, repr(text)


def test_na_tokens_exact_and_case_sensitive(spark):
    for token in X.NA_TOKENS:
        assert _one(spark, token, X.null_if_na_token) is None, token
    for text in ["na", "Null", "NONE", " NA", "N/A "]:
        assert _one(spark, text, X.null_if_na_token) == text


def test_pence_rounding_half_even_on_doubles(spark):
    df = spark.createDataFrame([(1.0, 0.125), (1.0, 0.001), (1.0, 1.015), (2.0, 1.5), (3.0, 0.335)], "q double, p double")
    got = [r[0] for r in df.select(X.to_pence("q", "p")).collect()]
    # 3 x 0.335 is 1.0050000000000001 in double precision, so it rounds up.
    assert got == [Decimal("0.12"), Decimal("0.00"), Decimal("1.01"), Decimal("3.00"), Decimal("1.01")]


def test_percent_rounding(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (2, 3), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(X.pct_half_even("a", "b")).collect()]
    assert got == [6.2, 12.5, 66.7, None]
    half_up = [r[0] for r in df.select(X.ratio_half_up(F.col("a") * 100, "b", 1)).collect()]
    assert half_up == [6.3, 12.5, 66.7, None]


def test_rank_bins_match_quantile_cut(spark):
    six = spark.range(1, 7).select(rfm.rank_bin(F.col("id"), F.lit(6)).alias("b"))
    assert [r.b for r in six.orderBy("b").collect()] == [1, 1, 2, 3, 4, 4]
    n = 4338
    bins = spark.range(1, n + 1).select(rfm.rank_bin(F.col("id"), F.lit(n)).alias("b")).groupBy("b").count()
    assert sorted((r.b, r["count"]) for r in bins.collect()) == [(1, 1085), (2, 1084), (3, 1084), (4, 1085)]
    lone = spark.range(1, 2).select(rfm.rank_bin(F.col("id"), F.lit(1)).alias("b")).first().b
    assert lone == 1


def test_recency_edges_and_scores(spark):
    for values, edges, scores in [
        ([1, 2, 3, 10, 20, 40], (2.25, 6.5, 17.5), [4, 4, 3, 2, 1, 1]),
        ([1, 2, 3, 4, 5], (2.0, 3.0, 4.0), [4, 4, 3, 2, 1]),
    ]:
        df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "CustomerID string, Recency long")
        e = rfm.recency_edges(df).first()
        assert (e._e1, e._e2, e._e3) == edges
        got = rfm.with_recency_score(df).orderBy("Recency").select("R_Score").collect()
        assert [r.R_Score for r in got] == scores


def test_rank_ties_break_on_customer_id_as_text(spark):
    df = spark.createDataFrame([("9", 5, 1), ("17", 5, 1)], "CustomerID string, Frequency long, _n long")
    df = df.withColumn("_n", F.lit(2).cast("long"))
    scored = {r.CustomerID: r.F_Score for r in rfm.rank_score(df, "Frequency", "F_Score").collect()}
    assert scored == {"17": 1, "9": 4}


def test_segments_of_all_64_score_triples(spark):
    triples = [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)]
    df = spark.createDataFrame(triples, "r int, f int, m int")
    labels = df.select(rfm.segment_label(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count()
    assert {row.s: row["count"] for row in labels.collect()} == {
        "Champions": 8,
        "Loyal Customers": 16,
        "Promising": 8,
        "At Risk": 12,
        "Lost / Inactive": 20,
    }


def test_quantile_score_ascending(spark):
    df = spark.createDataFrame([(str(v), v) for v in [1, 2, 3, 10, 20, 40]], "CustomerID string, v long")
    got = [r.s for r in rfm.quantile_score(df, "v", "s", q=4, reverse=False).orderBy("v").collect()]
    assert got == [1, 1, 2, 3, 4, 4]

"""Recency / frequency / monetary (RFM) metrics, scores and segments per customer.

* ``rfm_metrics`` aggregates clean lines per registered customer. Exact
  distinct invoices shuffle on (customer, invoice), so the wholesale account
  with a tenth of all lines is spread over many reducers.
* ``recency_score`` bins recency by value quartiles. Recency is a whole
  number of days inside the data's time span, so the exact ``percentile``
  aggregate holds at most one counter per distinct day and merges map-side.
* ``rank_score`` bins unique ranks. Ranks over all customers come from
  ``global_rank`` (range partitioning plus per-range offsets), never from a
  window without a partition.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import elapsed_days
from tillroll.functions.ranking import global_rank
from tillroll.operators.cleaning import CLEANING_CTES_SQL

SEGMENT_COLUMNS = [
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "Segment",
]


def customer_totals(clean: DataFrame) -> DataFrame:
    """Last purchase, distinct invoices and spend per customer, all guests being one."""
    return clean.groupBy("CustomerType", "CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.countDistinct("InvoiceNo").alias("Frequency"),
        F.sum("Revenue").alias("Monetary"),
    )


def rfm_metrics(clean: DataFrame, snapshot: datetime.datetime | None = None) -> DataFrame:
    """The metrics of ``rfm_from_totals`` straight from the clean lines."""
    return rfm_from_totals(customer_totals(clean), snapshot)


def rfm_from_totals(totals: DataFrame, snapshot: datetime.datetime | None = None) -> DataFrame:
    """Per registered customer: days since last purchase, distinct invoices, total spend.

    The snapshot is, unless given, the latest clean InvoiceDate (guests
    included) plus one day; Recency is the elapsed time floored to whole
    days, so with the default snapshot it is at least 1.
    """
    if snapshot is None:
        moment = totals.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
    else:
        moment = totals.sparkSession.range(1).select(F.lit(snapshot).cast("timestamp_ntz").alias("_snapshot"))
    return totals.filter(F.col("CustomerType") == "Registered").crossJoin(F.broadcast(moment)).select(
        "CustomerID",
        elapsed_days("_last", "_snapshot").alias("Recency"),
        "Frequency",
        "Monetary",
    )


def quantile_edges(df: DataFrame, value: str, q: int = 4, method: str = "percentile") -> DataFrame:
    """One row holding ``_edges``: the q-quantile edges of ``value``, linearly interpolated.

    For fraction p the edge lies at position p x (n - 1) of the ascending
    values, counted from 0. ``method="percentile"`` uses the exact
    ``percentile`` aggregate, which keeps one counter per distinct value and
    merges map-side: right for values with a bounded domain such as whole
    days. ``method="rank"`` ranks the values with ``global_rank`` and reads
    the two neighbours of each position, which suits columns with many
    distinct values; only 2 (q - 1) rows ever leave the executors.
    """
    fractions = [i / q for i in range(1, q)]
    if method == "percentile":
        return df.agg(F.percentile(F.col(value), fractions).alias("_edges"))
    if method != "rank":
        raise ValueError(f"unknown method {method!r}")
    values = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    keyed = values.withColumn("_tie", F.monotonically_increasing_id())
    ranked = global_rank(keyed, [F.col("_v").asc(), F.col("_tie").asc()], "_r")
    n = values.count()
    if n == 0:
        return df.sparkSession.range(1).select(F.lit(None).cast("array<double>").alias("_edges"))
    wanted = {}
    for p in fractions:
        pos = p * (n - 1)
        wanted[p] = (int(pos), min(int(pos) + 1, n - 1), pos - int(pos))
    positions = sorted({i + 1 for lo, hi, _ in wanted.values() for i in (lo, hi)})
    picked = {r._r: r._v for r in ranked.filter(F.col("_r").isin(positions)).select("_r", "_v").collect()}
    edges = [picked[lo + 1] + (picked[hi + 1] - picked[lo + 1]) * frac for lo, hi, frac in wanted.values()]
    return df.sparkSession.range(1).select(F.array(*[F.lit(float(e)) for e in edges]).alias("_edges"))


def quantile_score(
    df: DataFrame, value: str, out: str, q: int = 4, reverse: bool = True, method: str = "percentile"
) -> DataFrame:
    """Add ``out``, the value-quantile bin of ``value`` (1..q); equal values share a bin.

    Bins are closed on the right and the minimum falls in the first bin:
    the bin is 1 plus the number of edges strictly below the value, or, with
    ``reverse``, q minus that number (so the smallest values score highest).
    """
    below = F.size(F.filter(F.col("_edges"), lambda e: e < F.col(value)))
    score = (F.lit(q) - below) if reverse else (below + F.lit(1))
    return (
        df.crossJoin(F.broadcast(quantile_edges(df, value, q, method)))
        .withColumn(out, score.cast("int"))
        .drop("_edges")
    )


def recency_edges(rfm: DataFrame) -> DataFrame:
    """One row: the 25th, 50th and 75th percentiles of Recency, linearly interpolated."""
    return quantile_edges(rfm, "Recency", 4).select(
        F.col("_edges")[0].alias("_e1"),
        F.col("_edges")[1].alias("_e2"),
        F.col("_edges")[2].alias("_e3"),
    )


def with_recency_score(rfm: DataFrame) -> DataFrame:
    """Add R_Score: 4 minus the number of quartile edges strictly below Recency."""
    return quantile_score(rfm, "Recency", "R_Score", q=4, reverse=True)


def recency_score(rfm: DataFrame) -> DataFrame:
    """CustomerID, Recency and R_Score (4 = most recent)."""
    return with_recency_score(rfm).select("CustomerID", "Recency", "R_Score")


def _int_div(a: Column, b: Column) -> Column:
    return ((a - a % b) / b).cast("long")


def rank_bin(rank: Column, n: Column, q: int = 4) -> Column:
    """Bin of a 1-based unique rank among n into q near-equal bins, 1..q.

    ``max(1, (q (r - 1) + n - 2) div (n - 1))``; a lone row gets 1. Bin sizes
    differ by at most one (n = 6 gives 1, 1, 2, 3, 4, 4).
    """
    raw = _int_div(F.lit(q) * (rank - 1) + n - 2, n - 1)
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def rank_score(
    df: DataFrame, value: str, out: str, tiebreak: str = "CustomerID", q: int = 4, n_col: str = "_n"
) -> DataFrame:
    """Add ``out``: the bin of the unique rank of ``value`` ascending, ties by ``tiebreak``
    as binary text. ``n_col`` holds the number of rows."""
    ranked = global_rank(df, [F.col(value).asc(), F.col(tiebreak).asc()], "_rank")
    return ranked.withColumn(out, rank_bin(F.col("_rank"), F.col(n_col), q)).drop("_rank")


def _with_count(rfm: DataFrame) -> DataFrame:
    n = rfm.agg(F.count(F.lit(1)).alias("_n"))
    return rfm.crossJoin(F.broadcast(n))


def rank_scores(rfm: DataFrame) -> DataFrame:
    """CustomerID, Frequency, F_Score, Monetary, M_Score (4 = highest)."""
    scored = rank_score(rank_score(_with_count(rfm), "Frequency", "F_Score"), "Monetary", "M_Score")
    return scored.select("CustomerID", "Frequency", "F_Score", "Monetary", "M_Score")


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """The first matching segment for scores R, F and M."""
    return (
        F.when((r >= 3) & (f >= 3) & (m >= 3), F.lit("Champions"))
        .when((r >= 3) & (f >= 2), F.lit("Loyal Customers"))
        .when((r >= 3) & (f == 1), F.lit("Promising"))
        .when((r == 2) & (f >= 2), F.lit("At Risk"))
        .otherwise(F.lit("Lost / Inactive"))
    )


def customer_segments(rfm: DataFrame) -> DataFrame:
    """Scores, the three-digit RFM code and the named segment per registered customer."""
    scored = with_recency_score(_with_count(rfm))
    scored = rank_score(scored, "Frequency", "F_Score")
    scored = rank_score(scored, "Monetary", "M_Score")
    r, f, m = F.col("R_Score"), F.col("F_Score"), F.col("M_Score")
    return scored.select(
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        "R_Score",
        "F_Score",
        "M_Score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("RFM_Score"),
        segment_label(r, f, m).alias("Segment"),
    )


# Reference SQL (DuckDB) for the customer tables, on top of the cleaning chain.
RFM_CTES_SQL = CLEANING_CTES_SQL + """
, rfm_metrics AS (
  SELECT CustomerID,
    date_sub('day', max(InvoiceDate), (SELECT max(InvoiceDate) FROM sales_clean) + INTERVAL 1 DAY) AS Recency,
    count(DISTINCT InvoiceNo) AS Frequency, sum(Revenue) AS Monetary
  FROM sales_clean WHERE CustomerType = 'Registered' GROUP BY CustomerID
), edges AS (
  SELECT quantile_cont(Recency, 0.25) AS e1, quantile_cont(Recency, 0.5) AS e2, quantile_cont(Recency, 0.75) AS e3
  FROM rfm_metrics
), scored AS (
  SELECT r.*,
    CAST(4 - (CASE WHEN e1 < Recency THEN 1 ELSE 0 END) - (CASE WHEN e2 < Recency THEN 1 ELSE 0 END)
           - (CASE WHEN e3 < Recency THEN 1 ELSE 0 END) AS INTEGER) AS R_Score,
    row_number() OVER (ORDER BY Frequency, CustomerID) AS fr,
    row_number() OVER (ORDER BY Monetary, CustomerID) AS mr,
    count(*) OVER () AS n
  FROM rfm_metrics r, edges
), scores AS (
  SELECT CustomerID, Recency, Frequency, Monetary, R_Score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (fr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS F_Score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (mr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS M_Score
  FROM scored
), customer_segments AS (
  SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
    CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
    CASE WHEN R_Score >= 3 AND F_Score >= 3 AND M_Score >= 3 THEN 'Champions'
         WHEN R_Score >= 3 AND F_Score >= 2 THEN 'Loyal Customers'
         WHEN R_Score >= 3 AND F_Score = 1 THEN 'Promising'
         WHEN R_Score = 2 AND F_Score >= 2 THEN 'At Risk'
         ELSE 'Lost / Inactive' END AS Segment
  FROM scores
)
"""

RFM_METRICS_SQL = RFM_CTES_SQL + "SELECT * FROM rfm_metrics"

RECENCY_SCORE_SQL = RFM_CTES_SQL + "SELECT CustomerID, Recency, R_Score FROM scores"

RANK_SCORE_SQL = RFM_CTES_SQL + "SELECT CustomerID, Frequency, F_Score, Monetary, M_Score FROM scores"

CUSTOMER_SEGMENTS_SQL = RFM_CTES_SQL + "SELECT * FROM customer_segments"

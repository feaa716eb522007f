"""How registered customers move between segments from month to month.

Every month end is a snapshot of its own: recency, frequency and spend up to then, with scores
among the customers known by then. All snapshots are computed in one plan. Lines are first
summed per customer and month, so a customer costs at most one row per month from there on,
and ranks are taken over all months at once by one distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import elapsed_days
from tillroll.functions.ranking import global_rank
from tillroll.operators.cleaning import CLEANING_CTES_SQL
from tillroll.operators.rfm import rank_bin, segment_label
from tillroll.plans.storage import materialize

NEW = "New"


def customers_by_month_end(clean: DataFrame) -> DataFrame:
    """Recency, Frequency and Monetary of each registered customer as of every month end.

    ``month`` counts months since year 0. Months without clean lines have no snapshot; each of
    the others has all customers who had bought by its end.
    """
    dated = clean.withColumn("month", F.col("Year") * 12 + F.col("Month") - 1)
    latest = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per calendar month.
    months = materialize(
        dated.groupBy("month").agg(F.max("InvoiceDate").alias("last")).select(
            "month", (F.max("last").over(latest) + F.expr("INTERVAL 1 DAY")).alias("snapshot")
        ),
        "month-ends",
    )
    by_invoice = dated.where("CustomerType = 'Registered'").groupBy("CustomerID", "InvoiceNo", "month").agg(
        F.sum("Revenue").alias("spent"), F.max("InvoiceDate").alias("last")
    )
    # An invoice dated in two months counts from the first one.
    first = F.row_number().over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("month")) == 1
    active = by_invoice.withColumn("new", (first & F.col("InvoiceNo").isNotNull()).cast("long")).groupBy("CustomerID", "month").agg(
        F.sum("spent").alias("spent"), F.max("last").alias("last"), F.sum("new").alias("invoices")
    )
    active = materialize(active, "customer-months")
    since = active.groupBy("CustomerID").agg(F.min("month").alias("first"))
    known = since.join(F.broadcast(months), F.col("month") >= F.col("first")).select("CustomerID", "month", "snapshot")
    so_far = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.join(active, ["CustomerID", "month"], "left").select(
        "CustomerID", "month", elapsed_days(F.max("last").over(so_far), F.col("snapshot")).alias("Recency"),
        F.sum("invoices").over(so_far).alias("Frequency"), F.sum("spent").over(so_far).alias("Monetary"),
    )


def segments_by_month_end(customers: DataFrame) -> DataFrame:
    """CustomerID, month and Segment from ``customers_by_month_end`` (a written table)."""
    edges = customers.groupBy("month").agg(F.percentile("Recency", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("edges"), F.count("*").alias("n"))
    # Months come one after the other in the ranks, so the months before say where each begins.
    before = F.sum("n").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    months = materialize(edges.select("*", F.coalesce(before, F.lit(0)).alias("before")), "month-scores")

    scored = customers.join(F.broadcast(months), "month")
    for value, score in (("Frequency", "F"), ("Monetary", "M")):
        ranked = global_rank(scored, [F.col("month").asc(), F.col(value).asc(), F.col("CustomerID").asc()], "rank")
        scored = ranked.withColumn(score, rank_bin(F.col("rank") - F.col("before"), F.col("n"))).drop("rank")
    recency = 4 - F.size(F.filter("edges", lambda edge: edge < F.col("Recency")))
    return scored.select("CustomerID", "month", segment_label(recency, F.col("F"), F.col("M")).alias("Segment"))


def segment_migration(clean: DataFrame) -> DataFrame:
    """Customers per month, segment at the end of the month before and segment at its end.

    Customers who first bought in the month come from 'New'. "Before" is the previous month
    with clean lines.
    """
    segments = segments_by_month_end(materialize(customers_by_month_end(clean), "customers-by-month"))
    earlier = F.lag("Segment").over(Window.partitionBy("CustomerID").orderBy("month"))
    return segments.select(
        F.expr("month div 12").cast("int").alias("Year"), (F.col("month") % 12 + 1).cast("int").alias("Month"),
        F.coalesce(earlier, F.lit(NEW)).alias("from_segment"), F.col("Segment").alias("to_segment"),
    ).groupBy("Year", "Month", "from_segment", "to_segment").agg(F.count("*").alias("customers"))


# Reference SQL (DuckDB), on top of the cleaning chain. It scores the lines up to every month end anew.
SEGMENT_MIGRATION_SQL = CLEANING_CTES_SQL + """
, months AS (
  SELECT date_trunc('month', InvoiceDate) AS m, row_number() OVER (ORDER BY m) AS k FROM sales_clean GROUP BY 1
), seen AS (
  SELECT k, m, s.* FROM months JOIN sales_clean s ON s.InvoiceDate < m + INTERVAL 1 MONTH
), snapshots AS (SELECT k, max(InvoiceDate) + INTERVAL 1 DAY AS snapshot FROM seen GROUP BY k
), customers AS (
  SELECT k, m, CustomerID, date_sub('day', max(InvoiceDate), any_value(snapshot)) AS recency,
    count(DISTINCT InvoiceNo) AS frequency, sum(Revenue) AS monetary
  FROM seen JOIN snapshots USING (k) WHERE CustomerType = 'Registered' GROUP BY k, m, CustomerID
), edges AS (
  SELECT k, quantile_cont(recency, 0.25) AS e1, quantile_cont(recency, 0.5) AS e2, quantile_cont(recency, 0.75) AS e3 FROM customers GROUP BY k
), ranked AS (
  SELECT c.*, 4 - (e1 < recency)::INT - (e2 < recency)::INT - (e3 < recency)::INT AS r, count(*) OVER (PARTITION BY k) AS n,
    row_number() OVER (PARTITION BY k ORDER BY frequency, CustomerID) AS fr, row_number() OVER (PARTITION BY k ORDER BY monetary, CustomerID) AS mr
  FROM customers c JOIN edges USING (k)
), scores AS (
  SELECT *, CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (fr - 1) + n - 2) // (n - 1)) END AS f,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (mr - 1) + n - 2) // (n - 1)) END AS mo
  FROM ranked
), segments AS (
  SELECT k, m, CustomerID, CASE WHEN r >= 3 AND f >= 3 AND mo >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal Customers'
    WHEN r >= 3 AND f = 1 THEN 'Promising' WHEN r = 2 AND f >= 2 THEN 'At Risk' ELSE 'Lost / Inactive' END AS segment
  FROM scores
)
SELECT CAST(year(a.m) AS INTEGER) AS Year, CAST(month(a.m) AS INTEGER) AS Month, coalesce(b.segment, 'New') AS from_segment,
  a.segment AS to_segment, count(*) AS customers
FROM segments a LEFT JOIN segments b ON b.CustomerID = a.CustomerID AND b.k = a.k - 1 GROUP BY 1, 2, 3, 4
"""

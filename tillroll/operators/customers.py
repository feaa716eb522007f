"""Lists of single customers to act on: those falling silent, and those known under several numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEANING_CTES_SQL


def purchase_days(clean: DataFrame) -> DataFrame:
    """Spend per customer and calendar date with a clean line, all guests being one customer."""
    return clean.groupBy("CustomerType", "CustomerID", F.to_date("InvoiceDate").alias("day")).agg(F.sum("Revenue").alias("spent"))


def lapsing_customers(days: DataFrame) -> DataFrame:
    """Registered customers silent for longer than they ever were between two purchases.

    ``days`` is the result of ``purchase_days``, best a written table, as it is read twice. A
    customer has at most one row per date there, so even the largest account is a short list.
    Silence is counted to the last date on which anyone bought. Customers with one purchase
    day have no gap to compare with and are left out.
    """
    before = F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day"))
    customers = (
        days.where("CustomerType = 'Registered'").withColumn("gap", F.date_diff("day", before))
        .groupBy("CustomerID").agg(
            F.count("*").alias("purchase_days"), F.max("day").alias("last_purchase"), F.max("gap").alias("longest_gap"),
            F.sum("spent").cast("decimal(28,2)").alias("Monetary"),
        )
    )
    return (
        customers.crossJoin(F.broadcast(days.agg(F.max("day").alias("today"))))  # one row
        .withColumn("days_silent", F.date_diff("today", "last_purchase")).where("days_silent > longest_gap")
        .select("CustomerID", "purchase_days", "last_purchase", "longest_gap", "days_silent", "Monetary")
    )


def customer_id_variants(clean: DataFrame) -> DataFrame:
    """Registered customers whose number is spelled in several ways, one row per spelling.

    Spellings are the same customer if they differ in surrounding white space or in a '.0'
    after digits, as spreadsheets add it.
    """
    number = F.regexp_replace("CustomerID", r"(?U)^\s+|\s+\z", "")
    spellings = (
        clean.where("CustomerType = 'Registered'").groupBy("CustomerID")
        .agg(F.count("*").alias("lines"), F.countDistinct("InvoiceNo").alias("invoices"), F.sum("Revenue").alias("revenue"))
        .withColumn("customer", F.regexp_replace(number, r"^([0-9]+)\.0\z", "$1"))
    )
    return (
        spellings.withColumn("known_as", F.count("*").over(Window.partitionBy("customer"))).where("known_as > 1")
        .select("customer", "CustomerID", "lines", "invoices", "revenue")
    )


# Reference SQL (DuckDB), on top of the cleaning chain.
LAPSING_CUSTOMERS_SQL = CLEANING_CTES_SQL + """
, bought AS (SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS day FROM sales_clean WHERE CustomerType = 'Registered')
, gaps AS (
  SELECT a.CustomerID, a.day, (SELECT min(b.day) FROM bought b WHERE b.CustomerID = a.CustomerID AND b.day > a.day) - a.day AS gap FROM bought a
), listed AS (
  SELECT CustomerID, count(*) AS purchase_days, max(day) AS last_purchase, CAST(max(gap) AS INTEGER) AS longest_gap,
    CAST((SELECT max(CAST(InvoiceDate AS DATE)) FROM sales_clean) - max(day) AS INTEGER) AS days_silent
  FROM gaps GROUP BY CustomerID
)
SELECT l.*, (SELECT sum(Revenue) FROM sales_clean s WHERE s.CustomerID = l.CustomerID AND s.CustomerType = 'Registered') AS Monetary
FROM listed l WHERE purchase_days > 1 AND days_silent > longest_gap
"""

CUSTOMER_ID_VARIANTS_SQL = CLEANING_CTES_SQL + r"""
, spelled AS (
  SELECT *, regexp_replace(regexp_replace(CustomerID, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]+)[.]0$', '\1') AS customer
  FROM sales_clean WHERE CustomerType = 'Registered'
)
SELECT customer, CustomerID, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices, sum(Revenue) AS revenue
FROM spelled WHERE customer IN (SELECT customer FROM spelled GROUP BY customer HAVING count(DISTINCT CustomerID) > 1)
GROUP BY customer, CustomerID
"""

"""Headline figures: funnel, order value, cancellation rate, best performers, summary.

Each figure is a global aggregate, one row, so combining several of them is a
cross join of one-row frames (broadcast, no shuffle). Global aggregates
return one row even on empty input, which keeps the summary a single row
with nulls instead of no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import pct_half_even
from tillroll.operators.rfm import RFM_CTES_SQL

FUNNEL_STAGES = [
    "1. Total Orders Placed",
    "2. Orders With Revenue",
    "3. Registered Customers",
    "4. Repeat Customers",
]


def funnel_counts(clean: DataFrame, rfm: DataFrame) -> DataFrame:
    """One row with the four funnel counts s1..s4."""
    invoices = clean.agg(
        F.countDistinct("InvoiceNo").alias("s1"),
        F.countDistinct(F.when(F.col("Revenue") > 0, F.col("InvoiceNo"))).alias("s2"),
    )
    customers = rfm.agg(
        F.count(F.lit(1)).alias("s3"),
        F.count_if(F.col("Frequency") > 1).alias("s4"),
    )
    return invoices.crossJoin(customers)


def conversion_funnel(clean: DataFrame, rfm: DataFrame) -> DataFrame:
    """Four stages from orders placed to repeat customers, each as a percent of stage 1."""
    return funnel_from_counts(funnel_counts(clean, rfm))


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """The four funnel rows from the one-row counts s1..s4."""
    stages = F.array(
        *[
            F.struct(F.lit(label).alias("Stage"), F.col(f"s{i + 1}").cast("long").alias("Count"))
            for i, label in enumerate(FUNNEL_STAGES)
        ]
    )
    return counts.select(F.inline(stages), "s1").select(
        "Stage", "Count", pct_half_even(F.col("Count"), F.col("s1")).alias("Pct_of_Top")
    )


def average_order_value(clean: DataFrame) -> DataFrame:
    """Mean revenue per non-null invoice over all clean lines, guests included."""
    per_invoice = (
        clean.filter(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.sum("Revenue").alias("_total"))
    )
    return per_invoice.agg(
        (F.sum("_total").cast("double") / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("avg_order_value")
    )


def cancellation_rate(clean: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancelled invoices over clean plus cancelled invoices, as a percent."""
    cancelled = cancellations.agg(F.countDistinct("InvoiceNo").alias("cancelled_invoices"))
    kept = clean.agg(F.countDistinct("InvoiceNo").alias("clean_invoices"))
    return cancelled.crossJoin(kept).select(
        "cancelled_invoices",
        "clean_invoices",
        pct_half_even(
            F.col("cancelled_invoices"), F.col("clean_invoices") + F.col("cancelled_invoices")
        ).alias("cancel_rate"),
    )


def best_performers(monthly: DataFrame, by_country: DataFrame, products: DataFrame) -> DataFrame:
    """Best month (earliest on a tie), top country and top product with its revenue."""
    month = monthly.agg(
        F.min_by(
            "MonthName",
            F.struct(-F.col("Total_Revenue"), F.col("Year"), F.col("Month")),
        ).alias("best_month")
    )
    country = by_country.agg(
        F.min_by("Country", F.struct(-F.col("Total_Revenue"), F.col("Country"))).alias("top_country")
    )
    product = products.agg(
        F.min_by(
            F.struct(F.col("Description").alias("d"), F.col("Total_Revenue").alias("r")),
            F.struct(-F.col("Total_Revenue"), F.col("StockCode"), F.col("Description")),
        ).alias("_p")
    ).select(F.col("_p.d").alias("top_product"), F.col("_p.r").alias("top_product_revenue"))
    return month.crossJoin(country).crossJoin(product)


SUMMARY_COLUMNS = [
    "raw_rows",
    "clean_rows",
    "cancellation_rows",
    "pct_kept",
    "total_revenue",
    "total_orders",
    "registered_customers",
    "repeat_customers",
    "repeat_pct",
    "avg_order_value",
    "cancel_rate",
    "best_month",
    "top_country",
    "top_product",
    "top_product_revenue",
]


def summary_kpis(
    counts: DataFrame,
    clean: DataFrame,
    funnel: DataFrame,
    aov: DataFrame,
    rate: DataFrame,
    best: DataFrame,
) -> DataFrame:
    """One-row summary of a run.

    ``counts`` is the one-row output of ``cleaning.step_counts``; ``funnel``
    is ``funnel_counts``; ``aov``, ``rate`` and ``best`` are the outputs of
    the functions above.
    """
    revenue = clean.agg(F.sum("Revenue").alias("total_revenue"))
    row = (
        counts.select(
            F.col("raw_rows").cast("long").alias("raw_rows"),
            F.col("clean_rows").cast("long").alias("clean_rows"),
            F.col("cancellation").cast("long").alias("cancellation_rows"),
        )
        .crossJoin(revenue)
        .crossJoin(funnel)
        .crossJoin(aov)
        .crossJoin(rate.select("cancel_rate"))
        .crossJoin(best)
    )
    return row.select(
        "raw_rows",
        "clean_rows",
        "cancellation_rows",
        pct_half_even(F.col("clean_rows"), F.col("raw_rows")).alias("pct_kept"),
        "total_revenue",
        F.col("s1").cast("long").alias("total_orders"),
        F.col("s3").cast("long").alias("registered_customers"),
        F.col("s4").cast("long").alias("repeat_customers"),
        pct_half_even(F.col("s4"), F.col("s3")).alias("repeat_pct"),
        "avg_order_value",
        "cancel_rate",
        "best_month",
        "top_country",
        "top_product",
        "top_product_revenue",
    )


# Reference SQL (DuckDB) for the headline figures, on top of the customer chain.
KPI_CTES_SQL = RFM_CTES_SQL + """
, funnel_counts AS (
  SELECT (SELECT count(DISTINCT InvoiceNo) FROM sales_clean) AS s1,
    (SELECT count(DISTINCT InvoiceNo) FROM sales_clean WHERE Revenue > 0) AS s2,
    (SELECT count(*) FROM rfm_metrics) AS s3,
    (SELECT count(*) FROM rfm_metrics WHERE Frequency > 1) AS s4
), conversion_funnel AS (
  SELECT Stage, Count,
    round_even(100.0::DOUBLE * Count::DOUBLE / nullif(s1, 0)::DOUBLE * 10, 0) / 10 AS Pct_of_Top
  FROM (
    SELECT '1. Total Orders Placed' AS Stage, s1 AS Count, s1 FROM funnel_counts
    UNION ALL SELECT '2. Orders With Revenue', s2, s1 FROM funnel_counts
    UNION ALL SELECT '3. Registered Customers', s3, s1 FROM funnel_counts
    UNION ALL SELECT '4. Repeat Customers', s4, s1 FROM funnel_counts
  )
), average_order_value AS (
  SELECT sum(t)::DOUBLE / nullif(count(*), 0) AS avg_order_value
  FROM (SELECT sum(Revenue) AS t FROM sales_clean WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo)
), cancellation_rate AS (
  SELECT c AS cancelled_invoices, k AS clean_invoices,
    round_even(100.0::DOUBLE * c::DOUBLE / nullif(k + c, 0)::DOUBLE * 10, 0) / 10 AS cancel_rate
  FROM (SELECT (SELECT count(DISTINCT InvoiceNo) FROM cancellations) AS c,
               (SELECT count(DISTINCT InvoiceNo) FROM sales_clean) AS k)
), monthly AS (
  SELECT Year, Month, MonthName, sum(Revenue) AS Total_Revenue FROM sales_clean GROUP BY ALL
), countries AS (
  SELECT Country, sum(Revenue) AS Total_Revenue FROM sales_clean WHERE Country IS NOT NULL GROUP BY Country
), products AS (
  SELECT StockCode, Description, sum(Revenue) AS Total_Revenue FROM sales_clean
  WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY StockCode, Description
), best_performers AS (
  SELECT
    (SELECT MonthName FROM monthly ORDER BY Total_Revenue DESC, Year, Month LIMIT 1) AS best_month,
    (SELECT Country FROM countries ORDER BY Total_Revenue DESC, Country LIMIT 1) AS top_country,
    (SELECT Description FROM products ORDER BY Total_Revenue DESC, StockCode, Description LIMIT 1) AS top_product,
    (SELECT Total_Revenue FROM products ORDER BY Total_Revenue DESC, StockCode, Description LIMIT 1)
      AS top_product_revenue
), summary_kpis AS (
  SELECT sc.raw_rows, sc.clean_rows, sc.cancellation AS cancellation_rows,
    round_even(100.0::DOUBLE * sc.clean_rows::DOUBLE / nullif(sc.raw_rows, 0)::DOUBLE * 10, 0) / 10 AS pct_kept,
    (SELECT sum(Revenue) FROM sales_clean) AS total_revenue,
    f.s1 AS total_orders, f.s3 AS registered_customers, f.s4 AS repeat_customers,
    round_even(100.0::DOUBLE * f.s4::DOUBLE / nullif(f.s3, 0)::DOUBLE * 10, 0) / 10 AS repeat_pct,
    a.avg_order_value, r.cancel_rate, b.best_month, b.top_country, b.top_product, b.top_product_revenue
  FROM step_counts sc, funnel_counts f, average_order_value a, cancellation_rate r, best_performers b
)
"""

CONVERSION_FUNNEL_SQL = KPI_CTES_SQL + "SELECT * FROM conversion_funnel ORDER BY Stage"

AVERAGE_ORDER_VALUE_SQL = KPI_CTES_SQL + "SELECT * FROM average_order_value"

CANCELLATION_RATE_SQL = KPI_CTES_SQL + "SELECT * FROM cancellation_rate"

BEST_PERFORMERS_SQL = KPI_CTES_SQL + "SELECT * FROM best_performers"

SUMMARY_KPIS_SQL = KPI_CTES_SQL + "SELECT * FROM summary_kpis"

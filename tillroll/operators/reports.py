"""The eight fixed reports, as Spark SQL over the published tables.

Each report reads one table. The SQL text names its input in braces
(``{sales_clean}``); ``run_report`` binds it either to a DataFrame (through
``spark.sql``'s DataFrame arguments) or to a catalog table name, so the same
text serves the in-process pipeline and the reporting entry point.

Ratios that round half away from zero are computed on integers,
``(2 n + d) div (2 d)``, so no binary fraction ever reaches the rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.kpis import KPI_CTES_SQL

REPORTS: dict[str, tuple[str, str]] = {
    # Headline numbers for registered customers only.
    "report_headline": (
        "sales_clean",
        """
        SELECT total_revenue, total_orders, total_customers,
               CAST((2 * CAST(total_revenue * 100 AS BIGINT) + total_orders)
                    div (2 * NULLIF(total_orders, 0)) AS DOUBLE) / 100 AS avg_order_value
        FROM (
          SELECT SUM(Revenue) AS total_revenue,
                 COUNT(DISTINCT InvoiceNo) AS total_orders,
                 COUNT(DISTINCT CustomerID) AS total_customers
          FROM {sales_clean}
          WHERE CustomerType = 'Registered'
        )
        """,
    ),
    # Monthly trend in calendar order.
    "report_monthly_trend": (
        "monthly_revenue",
        """
        SELECT MonthName, Year, Month, Total_Revenue, Orders, Items_Sold
        FROM {monthly_revenue}
        ORDER BY Year, Month
        """,
    ),
    # The ten countries with the highest revenue.
    "report_top_countries": (
        "revenue_by_country",
        """
        SELECT Country, Total_Revenue, Orders, Customers
        FROM {revenue_by_country}
        ORDER BY Total_Revenue DESC, Country
        LIMIT {n}
        """,
    ),
    # The published top products, by description.
    "report_top_products": (
        "top_products",
        """
        SELECT Description, Total_Revenue, Units_Sold, Times_Ordered
        FROM {top_products}
        ORDER BY Total_Revenue DESC, StockCode, Description
        """,
    ),
    # Customers, share of customers and average spend per segment. The
    # window runs over the grouped rows, one per segment.
    "report_segment_breakdown": (
        "customer_segments",
        """
        SELECT Segment, customers,
               CAST((2 * 1000 * customers + all_customers) div (2 * all_customers) AS DOUBLE) / 10
                 AS pct_of_customers,
               CAST((2 * spend_pence + customers) div (2 * customers) AS DOUBLE) / 100 AS avg_spend
        FROM (
          SELECT Segment, COUNT(*) AS customers,
                 SUM(COUNT(*)) OVER () AS all_customers,
                 CAST(SUM(Monetary) * 100 AS BIGINT) AS spend_pence
          FROM {customer_segments}
          GROUP BY Segment
        )
        ORDER BY avg_spend DESC, Segment
        """,
    ),
    # The funnel in stage order.
    "report_funnel": (
        "conversion_funnel",
        """
        SELECT Stage, Count, Pct_of_Top
        FROM {conversion_funnel}
        ORDER BY Stage
        """,
    ),
    # The ten countries with the most cancellation lines (a count, not a rate).
    "report_cancellations_by_country": (
        "cancellations",
        """
        SELECT COALESCE(Country, '') AS Country, COUNT(*) AS cancellation_rows
        FROM {cancellations}
        GROUP BY COALESCE(Country, '')
        ORDER BY cancellation_rows DESC, Country
        LIMIT {n}
        """,
    ),
    # What cleaning removed and why, largest removals first.
    "report_cleaning_audit": (
        "cleaning_log",
        """
        SELECT step, rows_removed, reason
        FROM {cleaning_log}
        ORDER BY rows_removed DESC, step
        """,
    ),
}


def run_report(spark: SparkSession, name: str, source: DataFrame | str, n: int = 10) -> DataFrame:
    """Run one report over a DataFrame or a catalog table name; ``n`` is the top-n size."""
    table, text = REPORTS[name]
    text = text.replace("{n}", str(int(n)))
    if isinstance(source, str):
        return spark.sql(text.replace("{" + table + "}", source))
    return spark.sql(text, **{table: source})


def report_headline(sales_clean: DataFrame) -> DataFrame:
    """Revenue, orders, customers and average order value of registered customers."""
    return run_report(sales_clean.sparkSession, "report_headline", sales_clean)


def report_monthly_trend(monthly_revenue: DataFrame) -> DataFrame:
    """The monthly table in calendar order."""
    return run_report(monthly_revenue.sparkSession, "report_monthly_trend", monthly_revenue)


def report_top_countries(revenue_by_country: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue."""
    return run_report(revenue_by_country.sparkSession, "report_top_countries", revenue_by_country, n)


def report_top_products(top_products: DataFrame) -> DataFrame:
    """The top products by revenue, shown by description."""
    return run_report(top_products.sparkSession, "report_top_products", top_products)


def report_segment_breakdown(customer_segments: DataFrame) -> DataFrame:
    """Customers, share and average spend per segment."""
    return run_report(customer_segments.sparkSession, "report_segment_breakdown", customer_segments)


def report_funnel(conversion_funnel: DataFrame) -> DataFrame:
    """The funnel in stage order."""
    return run_report(conversion_funnel.sparkSession, "report_funnel", conversion_funnel)


def report_cancellations_by_country(cancellations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most cancellation lines."""
    return run_report(cancellations.sparkSession, "report_cancellations_by_country", cancellations, n)


def report_cleaning_audit(cleaning_log: DataFrame) -> DataFrame:
    """The cleaning log, largest removals first."""
    return run_report(cleaning_log.sparkSession, "report_cleaning_audit", cleaning_log)


# Reference SQL (DuckDB) for the reports, on top of the chains that build their
# input tables.
_PUBLISHED_CTES_SQL = KPI_CTES_SQL + """
, monthly_revenue AS (
  SELECT Year, Month, MonthName, sum(Revenue) AS Total_Revenue, count(DISTINCT InvoiceNo) AS Orders,
    sum(Quantity) AS Items_Sold
  FROM sales_clean GROUP BY Year, Month, MonthName
), revenue_by_country AS (
  SELECT Country, sum(Revenue) AS Total_Revenue, count(DISTINCT InvoiceNo) AS Orders,
    count(DISTINCT CustomerID) AS Customers
  FROM sales_clean WHERE Country IS NOT NULL GROUP BY Country
), top_products AS (
  SELECT StockCode, Description, sum(Revenue) AS Total_Revenue, sum(Quantity) AS Units_Sold,
    count(DISTINCT InvoiceNo) AS Times_Ordered
  FROM sales_clean WHERE StockCode IS NOT NULL AND Description IS NOT NULL
  GROUP BY StockCode, Description ORDER BY Total_Revenue DESC, StockCode, Description LIMIT 20
)
"""

REPORT_HEADLINE_SQL = _PUBLISHED_CTES_SQL + """
SELECT total_revenue, total_orders, total_customers,
  CAST((2 * CAST(total_revenue * 100 AS BIGINT) + total_orders) // (2 * nullif(total_orders, 0)) AS DOUBLE) / 100
    AS avg_order_value
FROM (
  SELECT sum(Revenue) AS total_revenue, count(DISTINCT InvoiceNo) AS total_orders,
    count(DISTINCT CustomerID) AS total_customers
  FROM sales_clean WHERE CustomerType = 'Registered'
)
"""

REPORT_MONTHLY_TREND_SQL = _PUBLISHED_CTES_SQL + """
SELECT MonthName, Year, Month, Total_Revenue, Orders, Items_Sold FROM monthly_revenue ORDER BY Year, Month
"""

REPORT_TOP_COUNTRIES_SQL = _PUBLISHED_CTES_SQL + """
SELECT Country, Total_Revenue, Orders, Customers FROM revenue_by_country
ORDER BY Total_Revenue DESC, Country LIMIT 10
"""

REPORT_TOP_PRODUCTS_SQL = _PUBLISHED_CTES_SQL + """
SELECT Description, Total_Revenue, Units_Sold, Times_Ordered FROM top_products
ORDER BY Total_Revenue DESC, StockCode, Description
"""

REPORT_SEGMENT_BREAKDOWN_SQL = _PUBLISHED_CTES_SQL + """
SELECT Segment, customers,
  CAST((2 * 1000 * customers + all_customers) // (2 * all_customers) AS DOUBLE) / 10 AS pct_of_customers,
  CAST((2 * spend_pence + customers) // (2 * customers) AS DOUBLE) / 100 AS avg_spend
FROM (
  SELECT Segment, count(*) AS customers, sum(count(*)) OVER () AS all_customers,
    CAST(sum(Monetary) * 100 AS BIGINT) AS spend_pence
  FROM customer_segments GROUP BY Segment
) ORDER BY avg_spend DESC, Segment
"""

REPORT_FUNNEL_SQL = _PUBLISHED_CTES_SQL + "SELECT Stage, Count, Pct_of_Top FROM conversion_funnel ORDER BY Stage"

REPORT_CANCELLATIONS_BY_COUNTRY_SQL = _PUBLISHED_CTES_SQL + """
SELECT coalesce(Country, '') AS Country, count(*) AS cancellation_rows FROM cancellations
GROUP BY 1 ORDER BY cancellation_rows DESC, Country LIMIT 10
"""

REPORT_CLEANING_AUDIT_SQL = _PUBLISHED_CTES_SQL + """
SELECT step, rows_removed, reason FROM cleaning_log ORDER BY rows_removed DESC, step
"""

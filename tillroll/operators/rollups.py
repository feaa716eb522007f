"""Revenue rollups over the clean fact table.

All rollups are ``groupBy`` aggregations: sums and counts are combined
map-side before the shuffle, so a hot key (one country with most orders, a
wholesale customer with a tenth of the lines) costs one partial row per map
task. Exact distinct counts shuffle on (group, value), which spreads a hot
group over many reducers.

Top-n labelling uses ``orderBy().limit(n)``, which Spark runs as a per-task
top-n followed by a merge (``TakeOrderedAndProject``), and joins the n
winners back as a broadcast: its size is bounded by n, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import pct_half_even
from tillroll.operators.cleaning import CLEANING_CTES_SQL
from tillroll.functions.ranking import global_rank


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Per calendar month with clean lines: revenue, distinct invoices, units sold."""
    return (
        clean.groupBy("Year", "Month", "MonthName")
        .agg(
            F.sum("Revenue").alias("Total_Revenue"),
            F.countDistinct("InvoiceNo").alias("Orders"),
            F.sum("Quantity").alias("Items_Sold"),
        )
        .select("Year", "Month", "MonthName", "Total_Revenue", "Orders", "Items_Sold")
        .orderBy("Year", "Month")
    )


def country_totals(clean: DataFrame) -> DataFrame:
    """Per non-null country (exact text): revenue, distinct invoices, distinct customers.

    All guests share the id 'GUEST' and so count as one customer.
    """
    return (
        clean.filter(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(
            F.sum("Revenue").alias("Total_Revenue"),
            F.countDistinct("InvoiceNo").alias("Orders"),
            F.countDistinct("CustomerID").alias("Customers"),
        )
    )


def _label_top(by_country: DataFrame, n: int, other: str) -> DataFrame:
    top = (
        by_country.orderBy(F.desc("Total_Revenue"), F.asc("Country"))
        .limit(n)
        .select("Country", F.lit(True).alias("_top"))
    )
    label = F.when(F.col("_top"), F.col("Country")).otherwise(F.lit(other))
    return (
        by_country.join(F.broadcast(top), "Country", "left")
        .withColumn("Country_Group", label)
        .drop("_top")
    )


def country_groups(by_country: DataFrame, n: int = 10, other: str = "Other") -> DataFrame:
    """Label the top ``n`` countries by revenue with their name and the rest ``other``.

    Ties break by Country ascending in binary order. Rows are labelled, never
    merged.
    """
    return _label_top(by_country, n, other).select("Country", "Country_Group")


def revenue_by_country(totals: DataFrame, n: int = 10, other: str = "Other") -> DataFrame:
    """Add the chart group label to ``country_totals``, which is read twice."""
    return (
        _label_top(totals, n, other)
        .select("Country", "Total_Revenue", "Orders", "Customers", "Country_Group")
        .orderBy(F.desc("Total_Revenue"), F.asc("Country"))
    )


def product_totals(clean: DataFrame) -> DataFrame:
    """Per product (StockCode, Description by exact text): revenue, units, distinct invoices."""
    return (
        clean.filter(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(
            F.sum("Revenue").alias("Total_Revenue"),
            F.sum("Quantity").alias("Units_Sold"),
            F.countDistinct("InvoiceNo").alias("Times_Ordered"),
        )
    )


def product_order() -> list:
    """Revenue descending, then StockCode and Description ascending."""
    return [F.desc("Total_Revenue"), F.asc("StockCode"), F.asc("Description")]


def top_products(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest revenue; ties by StockCode, then Description."""
    return product_totals(clean).orderBy(*product_order()).limit(n)


def top_products_of_written(clean: DataFrame, n: int = 20) -> DataFrame:
    """``top_products`` of a written fact table, which is cheap to read twice.

    Invoices are counted for the ``n`` products only, so the (product, invoice)
    pairs of all others are never shuffled.
    """
    product = ["StockCode", "Description"]
    named = clean.filter(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
    totals = named.groupBy(*product).agg(F.sum("Revenue").alias("Total_Revenue"), F.sum("Quantity").alias("Units_Sold"))
    top = totals.orderBy(*product_order()).limit(n)
    orders = (
        named.join(F.broadcast(top.select(*product)), product, "left_semi")
        .groupBy(*product)
        .agg(F.countDistinct("InvoiceNo").alias("Times_Ordered"))
    )
    return top.join(F.broadcast(orders), product).orderBy(*product_order())


def product_revenue_pareto(totals: DataFrame) -> DataFrame:
    """Every product of ``product_totals`` with its revenue rank and cumulative share of all revenue (percent).

    The rank and running sum come from a distributed global rank, not from
    a window over one partition.
    """
    totals = totals.select("StockCode", "Description", "Total_Revenue")
    ranked = global_rank(
        totals,
        [F.col("Total_Revenue").desc(), F.col("StockCode").asc(), F.col("Description").asc()],
        "rank",
        running_sum=("Total_Revenue", "_running"),
    )
    grand = totals.agg(F.sum("Total_Revenue").alias("_grand"))
    share = F.lit(100.0) * (F.col("_running").cast("double") / F.nullif(F.col("_grand"), F.lit(0)).cast("double"))
    return ranked.crossJoin(F.broadcast(grand)).select(
        "StockCode",
        "Description",
        "Total_Revenue",
        F.col("rank").cast("long").alias("rank"),
        share.alias("cum_share"),
    )


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month revenue growth; the previous calendar month must have a row."""
    index = F.col("Year") * 12 + F.col("Month") - 1
    current = monthly.select("Year", "Month", "Total_Revenue", index.alias("_m"))
    previous = monthly.select((index + 1).alias("_m"), F.col("Total_Revenue").alias("prev_revenue"))
    growth = F.lit(100.0) * (F.col("Total_Revenue") - F.col("prev_revenue")).cast("double") / F.nullif(
        F.col("prev_revenue"), F.lit(0)
    ).cast("double")
    return (
        current.join(previous, "_m", "left")
        .select(
            "Year",
            "Month",
            "Total_Revenue",
            "prev_revenue",
            F.rint(growth * F.lit(10.0)) / F.lit(10.0),
        )
        .toDF("Year", "Month", "Total_Revenue", "prev_revenue", "growth_pct")
        .orderBy("Year", "Month")
    )


def _with_share(grouped: DataFrame) -> DataFrame:
    """Add each group's share of all revenue; there are only a few groups."""
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    share = F.lit(100.0) * F.col("revenue").cast("double") / F.nullif(total, F.lit(0)).cast("double")
    return grouped.withColumn("revenue_share", share)


def line_kind_revenue(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue split by the catalog's line kind (merchandise, shipping, fees, ...).

    Codes missing from the catalog are 'unknown'. The catalog is one row per
    code; Spark broadcasts it when its measured size allows.
    """
    kinds = catalog.select("StockCode", "line_kind")
    grouped = (
        clean.join(kinds, "StockCode", "left")
        .withColumn("line_kind", F.coalesce(F.col("line_kind"), F.lit("unknown")))
        .groupBy("line_kind")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Revenue").alias("revenue"),
            F.countDistinct("InvoiceNo").alias("invoices"),
        )
    )
    return _with_share(grouped).orderBy(F.desc("revenue"), "line_kind")


def line_kind_revenue_by_country(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per non-null country and catalog line kind: lines, revenue, invoices and the
    kind's share of the country's revenue, to see where shipping and fees weigh most.

    The country totals come from a window over the aggregated (country, kind)
    rows, a handful per country.
    """
    kinds = catalog.select("StockCode", "line_kind")
    grouped = (
        clean.filter(F.col("Country").isNotNull())
        .join(kinds, "StockCode", "left")
        .withColumn("line_kind", F.coalesce(F.col("line_kind"), F.lit("unknown")))
        .groupBy("Country", "line_kind")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Revenue").alias("revenue"),
            F.countDistinct("InvoiceNo").alias("invoices"),
        )
    )
    country_total = F.sum("revenue").over(Window.partitionBy("Country"))
    share = F.lit(100.0) * F.col("revenue").cast("double") / F.nullif(country_total, F.lit(0)).cast("double")
    return grouped.withColumn("country_share", share).orderBy("Country", F.desc("revenue"), "line_kind")


def guest_revenue_share(clean: DataFrame) -> DataFrame:
    """Lines, revenue, invoices and revenue share of guests against registered customers."""
    grouped = clean.groupBy("CustomerType").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Revenue").alias("revenue"),
        F.countDistinct("InvoiceNo").alias("invoices"),
    )
    return _with_share(grouped).orderBy("CustomerType")


def revenue_by_country_month(clean: DataFrame) -> DataFrame:
    """Revenue, orders and customers per (country, calendar month)."""
    return (
        clean.filter(F.col("Country").isNotNull())
        .groupBy("Country", "Year", "Month")
        .agg(
            F.sum("Revenue").alias("Total_Revenue"),
            F.countDistinct("InvoiceNo").alias("Orders"),
            F.countDistinct("CustomerID").alias("Customers"),
        )
        .orderBy("Country", "Year", "Month")
    )


def revenue_by_weekday_hour(clean: DataFrame) -> DataFrame:
    """Lines, revenue and orders per (weekday name, hour) of the invoice time."""
    return (
        clean.groupBy("DayOfWeek", "Hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Revenue").alias("Total_Revenue"),
            F.countDistinct("InvoiceNo").alias("Orders"),
        )
        .orderBy("DayOfWeek", "Hour")
    )


def cancelled_products(cancellations: DataFrame) -> DataFrame:
    """Per stock code: cancelled lines, cancelled invoices and units cancelled."""
    return (
        cancellations.filter(F.col("StockCode").isNotNull())
        .groupBy("StockCode")
        .agg(
            F.count(F.lit(1)).alias("cancelled_lines"),
            F.countDistinct("InvoiceNo").alias("cancelled_invoices"),
            (-F.sum("Quantity")).alias("cancelled_units"),
        )
        .orderBy(F.desc("cancelled_lines"), "StockCode")
    )


def product_texts(clean: DataFrame) -> DataFrame:
    """Per (code, description): lines, revenue and the first and last invoice time."""
    return (
        clean.filter(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Revenue").alias("Total_Revenue"),
            F.min("InvoiceDate").alias("first_seen"),
            F.max("InvoiceDate").alias("last_seen"),
        )
    )


def product_description_variants(texts: DataFrame) -> DataFrame:
    """Codes sold under two or more descriptions, one row per (code, description).

    ``texts`` is ``product_texts``, which is read twice. Adjustment codes carry
    free text and so have very many descriptions; a code's smallest and largest
    one show whether they differ without gathering them.
    """
    several = (
        texts.groupBy("StockCode").agg(F.min("Description").alias("_low"), F.max("Description").alias("_high"))
        .filter("_low <> _high").select("StockCode")
    )
    return texts.join(several, "StockCode", "left_semi").orderBy("StockCode", "Description")


def customer_country_spread(clean: DataFrame) -> DataFrame:
    """Registered customers whose lines carry two or more countries, one row per (customer, country)."""
    per_country = (
        clean.filter((F.col("CustomerType") == "Registered") & F.col("Country").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("InvoiceNo").alias("invoices"),
            F.sum("Revenue").alias("revenue"),
        )
    )
    countries = F.count(F.lit(1)).over(Window.partitionBy("CustomerID"))
    return (
        per_country.withColumn("_countries", countries)
        .filter(F.col("_countries") > 1)
        .drop("_countries")
        .orderBy("CustomerID", "Country")
    )


def invoice_rate(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Clean and cancelled invoices and the cancellation rate per ``keys``, in one pass over the line groups."""
    fate = F.col("fate")
    return (
        groups.filter(fate.isin("clean", "cancellation"))
        .groupBy(*keys)
        .agg(
            F.countDistinct(F.when(fate == "clean", F.col("InvoiceNo"))).alias("clean_invoices"),
            F.countDistinct(F.when(fate == "cancellation", F.col("InvoiceNo"))).alias("cancelled_invoices"),
        )
        .withColumn(
            "cancel_rate",
            pct_half_even(F.col("cancelled_invoices"), F.col("clean_invoices") + F.col("cancelled_invoices")),
        )
    )


def cancellation_rate_by_country(groups: DataFrame) -> DataFrame:
    """Per non-null country: clean and cancelled invoices and the cancellation rate."""
    return invoice_rate(groups.filter(F.col("Country").isNotNull()), ["Country"]).orderBy("Country")


def cancellation_rate_by_month(groups: DataFrame) -> DataFrame:
    """Per calendar month of the invoice time: clean and cancelled invoices and the rate."""
    dated = groups.withColumn("Year", F.year("InvoiceDate")).withColumn("Month", F.month("InvoiceDate"))
    return invoice_rate(dated, ["Year", "Month"]).orderBy("Year", "Month")


def active_months(clean: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs of registered customers' clean purchases."""
    return (
        clean.filter(F.col("CustomerType") == "Registered")
        .select("CustomerID", (F.col("Year") * 12 + F.col("Month") - 1).alias("_m"))
        .distinct()
    )


def cohort_retention(active: DataFrame) -> DataFrame:
    """Monthly retention of registered customers by the month of their first clean purchase.

    ``active`` is ``active_months``, which is read twice: a customer with a
    tenth of all lines has at most one row per month there.
    """
    first = active.groupBy("CustomerID").agg(F.min("_m").alias("_c"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "CustomerID")
        .groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return (
        counts.join(sizes, "_c")
        .select(
            (F.floor(F.col("_c") / 12)).cast("int").alias("cohort_year"),
            (F.col("_c") % 12 + 1).cast("int").alias("cohort_month"),
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            (F.lit(100.0) * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_year", "cohort_month", "months_since")
    )


# Reference SQL (DuckDB) for the rollups, each on top of the cleaning chain.

MONTHLY_REVENUE_SQL = CLEANING_CTES_SQL + """
SELECT Year, Month, MonthName, sum(Revenue) AS Total_Revenue, count(DISTINCT InvoiceNo) AS Orders,
  sum(Quantity) AS Items_Sold
FROM sales_clean GROUP BY Year, Month, MonthName ORDER BY Year, Month
"""

_COUNTRY_TOTALS_SQL = """
, country_totals AS (
  SELECT Country, sum(Revenue) AS Total_Revenue, count(DISTINCT InvoiceNo) AS Orders,
    count(DISTINCT CustomerID) AS Customers
  FROM sales_clean WHERE Country IS NOT NULL GROUP BY Country
), ranked_countries AS (
  SELECT *, row_number() OVER (ORDER BY Total_Revenue DESC, Country) AS rn FROM country_totals
)
"""

REVENUE_BY_COUNTRY_SQL = CLEANING_CTES_SQL + _COUNTRY_TOTALS_SQL + """
SELECT Country, Total_Revenue, Orders, Customers,
  CASE WHEN rn <= 10 THEN Country ELSE 'Other' END AS Country_Group
FROM ranked_countries ORDER BY Total_Revenue DESC, Country
"""

COUNTRY_GROUPS_SQL = CLEANING_CTES_SQL + _COUNTRY_TOTALS_SQL + """
SELECT Country, CASE WHEN rn <= 10 THEN Country ELSE 'Other' END AS Country_Group FROM ranked_countries
"""

_PRODUCT_TOTALS_SQL = """
, product_totals AS (
  SELECT StockCode, Description, sum(Revenue) AS Total_Revenue, sum(Quantity) AS Units_Sold,
    count(DISTINCT InvoiceNo) AS Times_Ordered
  FROM sales_clean WHERE StockCode IS NOT NULL AND Description IS NOT NULL
  GROUP BY StockCode, Description
)
"""

TOP_PRODUCTS_SQL = CLEANING_CTES_SQL + _PRODUCT_TOTALS_SQL + """
SELECT * FROM product_totals ORDER BY Total_Revenue DESC, StockCode, Description LIMIT 20
"""

PRODUCT_REVENUE_PARETO_SQL = CLEANING_CTES_SQL + _PRODUCT_TOTALS_SQL + """
SELECT StockCode, Description, Total_Revenue, rank,
  100.0::DOUBLE * (running::DOUBLE / (SELECT sum(Total_Revenue) FROM product_totals)::DOUBLE) AS cum_share
FROM (
  SELECT StockCode, Description, Total_Revenue,
    row_number() OVER w AS rank,
    sum(Total_Revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM product_totals
  WINDOW w AS (ORDER BY Total_Revenue DESC, StockCode, Description)
)
"""

_MONTHLY_CTE_SQL = """
, monthly AS (
  SELECT Year, Month, sum(Revenue) AS Total_Revenue FROM sales_clean GROUP BY Year, Month
)
"""

MONTHLY_REVENUE_GROWTH_SQL = CLEANING_CTES_SQL + _MONTHLY_CTE_SQL + """
SELECT m.Year, m.Month, m.Total_Revenue, p.Total_Revenue AS prev_revenue,
  round_even(100.0::DOUBLE * (m.Total_Revenue - p.Total_Revenue)::DOUBLE / nullif(p.Total_Revenue, 0)::DOUBLE * 10, 0) / 10
    AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.Year * 12 + p.Month = m.Year * 12 + m.Month - 1
ORDER BY m.Year, m.Month
"""

LINE_KIND_REVENUE_SQL = CLEANING_CTES_SQL + """
SELECT coalesce(k.line_kind, 'unknown') AS line_kind, count(*) AS lines, sum(s.Revenue) AS revenue,
  count(DISTINCT s.InvoiceNo) AS invoices,
  100.0::DOUBLE * sum(s.Revenue)::DOUBLE / nullif((SELECT sum(Revenue) FROM sales_clean), 0)::DOUBLE AS revenue_share
FROM sales_clean s LEFT JOIN stock_codes k ON s.StockCode = k.StockCode
GROUP BY 1 ORDER BY revenue DESC, line_kind
"""

GUEST_REVENUE_SHARE_SQL = CLEANING_CTES_SQL + """
SELECT CustomerType, count(*) AS lines, sum(Revenue) AS revenue, count(DISTINCT InvoiceNo) AS invoices,
  100.0::DOUBLE * sum(Revenue)::DOUBLE / nullif((SELECT sum(Revenue) FROM sales_clean), 0)::DOUBLE AS revenue_share
FROM sales_clean GROUP BY CustomerType ORDER BY CustomerType
"""

REVENUE_BY_COUNTRY_MONTH_SQL = CLEANING_CTES_SQL + """
SELECT Country, Year, Month, sum(Revenue) AS Total_Revenue, count(DISTINCT InvoiceNo) AS Orders,
  count(DISTINCT CustomerID) AS Customers
FROM sales_clean WHERE Country IS NOT NULL GROUP BY Country, Year, Month ORDER BY Country, Year, Month
"""

REVENUE_BY_WEEKDAY_HOUR_SQL = CLEANING_CTES_SQL + """
SELECT DayOfWeek, Hour, count(*) AS lines, sum(Revenue) AS Total_Revenue, count(DISTINCT InvoiceNo) AS Orders
FROM sales_clean GROUP BY DayOfWeek, Hour ORDER BY DayOfWeek, Hour
"""

CANCELLED_PRODUCTS_SQL = CLEANING_CTES_SQL + """
SELECT StockCode, count(*) AS cancelled_lines, count(DISTINCT InvoiceNo) AS cancelled_invoices,
  -sum(Quantity) AS cancelled_units
FROM cancellations WHERE StockCode IS NOT NULL GROUP BY StockCode ORDER BY cancelled_lines DESC, StockCode
"""

PRODUCT_DESCRIPTION_VARIANTS_SQL = CLEANING_CTES_SQL + """
SELECT StockCode, Description, lines, Total_Revenue, first_seen, last_seen FROM (
  SELECT StockCode, Description, count(*) AS lines, sum(Revenue) AS Total_Revenue,
    min(InvoiceDate) AS first_seen, max(InvoiceDate) AS last_seen,
    count(*) OVER (PARTITION BY StockCode) AS texts
  FROM sales_clean WHERE StockCode IS NOT NULL AND Description IS NOT NULL
  GROUP BY StockCode, Description
) WHERE texts > 1 ORDER BY StockCode, Description
"""

CUSTOMER_COUNTRY_SPREAD_SQL = CLEANING_CTES_SQL + """
SELECT CustomerID, Country, lines, invoices, revenue FROM (
  SELECT CustomerID, Country, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices, sum(Revenue) AS revenue,
    count(*) OVER (PARTITION BY CustomerID) AS countries
  FROM sales_clean WHERE CustomerType = 'Registered' AND Country IS NOT NULL
  GROUP BY CustomerID, Country
) WHERE countries > 1 ORDER BY CustomerID, Country
"""

CANCELLATION_RATE_BY_COUNTRY_SQL = CLEANING_CTES_SQL + """
, k AS (SELECT Country, count(DISTINCT InvoiceNo) AS n FROM sales_clean WHERE Country IS NOT NULL GROUP BY Country),
c AS (SELECT Country, count(DISTINCT InvoiceNo) AS n FROM cancellations WHERE Country IS NOT NULL GROUP BY Country)
SELECT coalesce(k.Country, c.Country) AS Country, coalesce(k.n, 0) AS clean_invoices,
  coalesce(c.n, 0) AS cancelled_invoices,
  round_even(100.0::DOUBLE * coalesce(c.n, 0)::DOUBLE / nullif(coalesce(k.n, 0) + coalesce(c.n, 0), 0)::DOUBLE * 10, 0) / 10
    AS cancel_rate
FROM k FULL OUTER JOIN c ON k.Country = c.Country ORDER BY 1
"""

CANCELLATION_RATE_BY_MONTH_SQL = CLEANING_CTES_SQL + """
, k AS (SELECT Year, Month, count(DISTINCT InvoiceNo) AS n FROM sales_clean GROUP BY Year, Month),
c AS (SELECT Year, Month, count(DISTINCT InvoiceNo) AS n FROM cancellations GROUP BY Year, Month)
SELECT coalesce(k.Year, c.Year) AS Year, coalesce(k.Month, c.Month) AS Month, coalesce(k.n, 0) AS clean_invoices,
  coalesce(c.n, 0) AS cancelled_invoices,
  round_even(100.0::DOUBLE * coalesce(c.n, 0)::DOUBLE / nullif(coalesce(k.n, 0) + coalesce(c.n, 0), 0)::DOUBLE * 10, 0) / 10
    AS cancel_rate
FROM k FULL OUTER JOIN c ON k.Year = c.Year AND k.Month = c.Month ORDER BY 1, 2
"""

COHORT_RETENTION_SQL = CLEANING_CTES_SQL + """
, active AS (
  SELECT DISTINCT CustomerID, Year * 12 + Month - 1 AS m FROM sales_clean WHERE CustomerType = 'Registered'
), firsts AS (SELECT CustomerID, min(m) AS c FROM active GROUP BY CustomerID),
sizes AS (SELECT c, count(*) AS cohort_size FROM firsts GROUP BY c),
counts AS (
  SELECT f.c, a.m - f.c AS months_since, count(*) AS active_customers
  FROM active a JOIN firsts f USING (CustomerID) GROUP BY ALL
)
SELECT CAST(counts.c // 12 AS INTEGER) AS cohort_year, CAST(counts.c % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(months_since AS INTEGER) AS months_since, cohort_size, active_customers,
  100.0::DOUBLE * active_customers / cohort_size AS retention_pct
FROM counts JOIN sizes USING (c) ORDER BY 1, 2, 3
"""

LINE_KIND_REVENUE_BY_COUNTRY_SQL = CLEANING_CTES_SQL + """
SELECT Country, line_kind, lines, revenue, invoices,
  100.0::DOUBLE * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY Country), 0)::DOUBLE AS country_share
FROM (
  SELECT s.Country, coalesce(k.line_kind, 'unknown') AS line_kind, count(*) AS lines, sum(s.Revenue) AS revenue,
    count(DISTINCT s.InvoiceNo) AS invoices
  FROM sales_clean s LEFT JOIN stock_codes k ON s.StockCode = k.StockCode
  WHERE s.Country IS NOT NULL
  GROUP BY 1, 2
) ORDER BY Country, revenue DESC, line_kind
"""

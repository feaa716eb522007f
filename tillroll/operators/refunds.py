"""Refunds matched with the sales they reverse, and revenue after refunds.

A refunded line names its customer, product, price and units, but not the sale. The sale is
taken to be the customer's latest one of that product at that price that holds enough units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import positive_finite, to_pence
from tillroll.operators.cleaning import CLEANING_CTES_SQL

MONEY = "decimal(28,2)"

_LINE = ["InvoiceNo", "StockCode", "Description", "CustomerID", "Country", "InvoiceDate", "Quantity", "UnitPrice"]
_SAME = ["CustomerID", "StockCode", "UnitPrice"]


def _floors(n: Column, digits: Column) -> Column:
    """``n`` rounded down to multiples of 1, 2, 4, 8, ..., each result once."""
    return F.array_distinct(F.transform(digits, lambda k: F.call_function("shiftleft", F.call_function("shiftright", n, k), k)))


def _ceilings(n: Column, digits: Column) -> Column:
    """``n`` rounded up to multiples of 1, 2, 4, 8, ..., each result once."""
    def up(k: Column) -> Column:
        more = n + F.call_function("shiftleft", F.lit(1), k) - 1
        return F.call_function("shiftleft", F.call_function("shiftright", more, k), k)

    return F.array_distinct(F.transform(digits, up))


def refunds(cancellations: DataFrame) -> DataFrame:
    """Cancellation lines that give money back: some units, at a price above 0."""
    return cancellations.where(positive_finite(-F.col("Quantity")) & positive_finite("UnitPrice")).select(
        *_LINE, to_pence(-F.col("Quantity"), "UnitPrice").alias("refund")
    )


def refund_matches(clean: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Every refunded line with the invoice and time of the sale it reverses, if there is one.

    The sale is a registered customer's clean line with an invoice number, of the same customer,
    product and price, not later than the refund and of at least as many units; of several, the
    latest, then the one with the greatest invoice number. Several refunds may go to one sale.

    Refunds never meet their customer's sales one by one. The units refunded of a product are
    numbered by size, and so is each sale by how many of these it covers. Sales are then filed
    under a few power-of-two ranges of their number, and a refund looks up the few ranges that
    make up "enough units": in each, the latest sale so far is one running value. Sales of one
    minute and range are merged first, so no run is longer than the minutes of the time span.
    """
    returned = refunds(cancellations)
    asked = returned.where("CustomerID is not null").select(*_SAME, (-F.col("Quantity")).alias("units"), "InvoiceDate").distinct()
    sizes = asked.groupBy(*_SAME).agg(F.array_sort(F.collect_set("units")).alias("sizes"))

    digits = F.sequence(F.lit(0), F.length(F.bin(F.size("sizes"))))
    covered = F.size(F.filter("sizes", lambda size: size <= F.col("Quantity")))
    sales = (
        clean.where("CustomerType = 'Registered' and InvoiceNo is not null")
        .select(*_SAME, "Quantity", "InvoiceDate", "InvoiceNo").join(sizes, _SAME)
        .select(*_SAME, "InvoiceDate", "InvoiceNo", "sizes", covered.alias("covered"))
        .select(*_SAME, "InvoiceDate", "InvoiceNo", F.explode(_floors(F.col("covered"), digits)).alias("file")).where("file > 0")
        .groupBy(*_SAME, "file", "InvoiceDate").agg(F.max("InvoiceNo").alias("InvoiceNo"))
        .withColumn("sale", F.struct("InvoiceDate", "InvoiceNo")).withColumn("units", F.lit(None).cast("double"))
    )
    place = F.array_position("sizes", F.col("units")).cast("int")
    lookups = asked.join(sizes, _SAME).select(
        *_SAME, "InvoiceDate", "units", F.explode(_ceilings(place, digits)).alias("file"), F.size("sizes").alias("most")
    ).where("file <= most").drop("most")

    # At one moment, sales (without units) come before the refunds.
    so_far = Window.partitionBy(*_SAME, "file").orderBy("InvoiceDate", F.col("units").asc_nulls_first())
    latest = (
        sales.drop("InvoiceNo").unionByName(lookups, allowMissingColumns=True)
        .withColumn("sale", F.last("sale", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("units is not null").groupBy(*_SAME, "units", "InvoiceDate").agg(F.max("sale").alias("sale"))
    )
    return (
        returned.withColumn("units", -F.col("Quantity")).join(latest, [*_SAME, "units", "InvoiceDate"], "left")
        .select(*_LINE, "refund", F.col("sale.InvoiceNo").alias("sale_invoice"), F.col("sale.InvoiceDate").alias("sale_date"))
    )


def monthly_net_revenue(clean: DataFrame, matches: DataFrame) -> DataFrame:
    """Revenue per month, less the refunds of that month's sales.

    ``matches`` is the result of ``refund_matches``. A refund without a known sale lowers the
    month in which it was given.
    """
    none = F.lit(0).cast(MONEY)
    sold = clean.groupBy("Year", "Month").agg(F.sum("Revenue").alias("gross_revenue")).withColumns(
        {"matched_refunds": none, "unmatched_refunds": none}
    )
    known = F.col("sale_date").isNotNull()
    month = F.coalesce("sale_date", "InvoiceDate")
    refunded = matches.select(
        F.year(month).alias("Year"), F.month(month).alias("Month"), none.alias("gross_revenue"),
        F.when(known, F.col("refund")).alias("matched_refunds"), F.when(~known, F.col("refund")).alias("unmatched_refunds"),
    )
    total = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("gross_revenue", "matched_refunds", "unmatched_refunds")]
    return sold.unionByName(refunded).groupBy("Year", "Month").agg(*total).withColumn(
        "net_revenue", F.expr("gross_revenue - matched_refunds - unmatched_refunds").cast(MONEY)
    )


# Reference SQL (DuckDB), on top of the cleaning chain. It compares each refund with every sale.
REFUND_CTES_SQL = CLEANING_CTES_SQL + """
, refunds AS (
  SELECT *, row_number() OVER () AS n,
    CAST(round_even(-Quantity * UnitPrice * 100, 0) / 100 AS DECIMAL(18,2)) AS refund
  FROM cancellations WHERE isfinite(Quantity) AND Quantity < 0 AND isfinite(UnitPrice) AND UnitPrice > 0
), refund_matches AS (
  SELECT r.InvoiceNo, r.StockCode, r.Description, r.CustomerID, r.Country, r.InvoiceDate, r.Quantity, r.UnitPrice, r.refund,
    s.InvoiceNo AS sale_invoice, s.InvoiceDate AS sale_date
  FROM refunds r LEFT JOIN sales_clean s
    ON s.CustomerType = 'Registered' AND s.InvoiceNo IS NOT NULL AND s.CustomerID = r.CustomerID AND s.StockCode = r.StockCode
    AND s.UnitPrice = r.UnitPrice AND s.InvoiceDate <= r.InvoiceDate AND s.Quantity >= -r.Quantity
  QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY s.InvoiceDate DESC NULLS LAST, s.InvoiceNo DESC NULLS LAST) = 1
)
"""

REFUND_MATCHES_SQL = REFUND_CTES_SQL + "SELECT * FROM refund_matches"

MONTHLY_NET_REVENUE_SQL = REFUND_CTES_SQL + """
, booked AS (
  SELECT Year, Month, Revenue AS gross, 0 AS matched, 0 AS unmatched FROM sales_clean
  UNION ALL SELECT year(sale_date), month(sale_date), 0, refund, 0 FROM refund_matches WHERE sale_date IS NOT NULL
  UNION ALL SELECT year(InvoiceDate), month(InvoiceDate), 0, 0, refund FROM refund_matches WHERE sale_date IS NULL
)
SELECT CAST(Year AS INTEGER) AS Year, CAST(Month AS INTEGER) AS Month, sum(gross) AS gross_revenue, sum(matched) AS matched_refunds,
  sum(unmatched) AS unmatched_refunds, sum(gross) - sum(matched) - sum(unmatched) AS net_revenue
FROM booked GROUP BY 1, 2
"""

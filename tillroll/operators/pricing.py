"""What prices do to revenue: discounts from list price, and price against volume year on year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import positive_finite, to_pence
from tillroll.operators.cleaning import CLEANING_CTES_SQL

MONEY = "decimal(28,2)"


def list_price_discounts(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product with a list price: revenue charged, revenue at list price, and the difference.

    Lines are merged per product and quantity before they meet the catalog: lines of one
    quantity are worth the same at list price, and a bestseller has few different ones.
    """
    listed = catalog.where(positive_finite("list_price")).select("StockCode", "list_price")
    sizes = clean.groupBy("StockCode", "Quantity").agg(F.count("*").alias("lines"), F.sum("Revenue").alias("revenue"))
    worth = (to_pence("Quantity", "list_price") * F.col("lines")).cast(MONEY)
    return (
        sizes.join(listed, "StockCode").groupBy("StockCode")
        .agg(
            F.sum(F.col("Quantity") * F.col("lines")).alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum(worth).cast(MONEY).alias("list_revenue"),
        )
        .withColumn("discount", (F.col("list_revenue") - F.col("revenue")).cast(MONEY))
        .withColumn("discount_pct", 100 * F.col("discount").cast("double") / F.nullif(F.col("list_revenue").cast("double"), F.lit(0.0)))
    )


def revenue_change_drivers(clean: DataFrame) -> DataFrame:
    """Each month's revenue change against a year earlier, split by its causes.

    ``added`` and ``dropped`` come from products sold in only one of the two months. For the
    others, ``volume_effect`` values the change in units at the earlier price and
    ``price_effect`` the change in price at the present units. The four add up to the change.
    """
    months = clean.groupBy("Year", "Month", "StockCode").agg(
        F.sum("Quantity").alias("units"), F.coalesce(F.sum("Revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    # Every month also serves as the earlier one of the next year: both meet in one grouping.
    roles = F.explode(F.array(F.lit(0), F.lit(1)))
    now, then = F.col("later") == 0, F.col("later") == 1
    products = (
        months.select("*", roles.alias("later")).groupBy((F.col("Year") + F.col("later")).alias("Year"), "Month", "StockCode")
        .agg(
            *(F.max(F.when(role, F.col(c))).alias(f"{c}_{name}")
              for role, name in ((now, "now"), (then, "then")) for c in ("units", "revenue"))
        )
    )
    both = F.col("revenue_now").isNotNull() & F.col("revenue_then").isNotNull()
    price_now = F.col("revenue_now").cast("double") / F.col("units_now")
    price_then = F.col("revenue_then").cast("double") / F.col("units_then")

    def money(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)

    return (
        products.groupBy("Year", "Month").agg(
            F.count("revenue_now").alias("sold_now"), F.count("revenue_then").alias("sold_then"),
            money(F.col("revenue_then")).alias("revenue_before"),
            money(F.when(F.col("revenue_then").isNull(), F.col("revenue_now"))).alias("added"),
            money(F.when(F.col("revenue_now").isNull(), -F.col("revenue_then"))).alias("dropped"),
            F.coalesce(F.sum(F.when(both, (F.col("units_now") - F.col("units_then")) * price_then)), F.lit(0.0)).alias("volume_effect"),
            F.coalesce(F.sum(F.when(both, F.col("units_now") * (price_now - price_then))), F.lit(0.0)).alias("price_effect"),
            money(F.col("revenue_now")).alias("revenue"),
        )
        .where("sold_now > 0 and sold_then > 0").drop("sold_now", "sold_then")
    )


# Reference SQL (DuckDB), on top of the cleaning chain.
LIST_PRICE_DISCOUNTS_SQL = CLEANING_CTES_SQL + """
SELECT StockCode, sum(Quantity) AS units, sum(Revenue) AS revenue, sum(listed) AS list_revenue, sum(listed) - sum(Revenue) AS discount,
  100 * CAST(sum(listed) - sum(Revenue) AS DOUBLE) / nullif(CAST(sum(listed) AS DOUBLE), 0) AS discount_pct
FROM (
  SELECT s.*, CAST(round_even(Quantity * list_price * 100, 0) / 100 AS DECIMAL(18,2)) AS listed
  FROM sales_clean s JOIN stock_codes c USING (StockCode) WHERE isfinite(list_price) AND list_price > 0
) GROUP BY StockCode
"""

REVENUE_CHANGE_DRIVERS_SQL = CLEANING_CTES_SQL + """
, sold AS (
  SELECT Year, Month, coalesce('=' || StockCode, '') AS code, sum(Quantity) AS units, sum(Revenue) AS revenue FROM sales_clean GROUP BY ALL
), pairs AS (
  SELECT coalesce(n.Year, b.Year + 1) AS Year, coalesce(n.Month, b.Month) AS Month, n.units AS u, n.revenue AS r, b.units AS bu, b.revenue AS br
  FROM sold n FULL JOIN sold b ON n.Year = b.Year + 1 AND n.Month = b.Month AND n.code = b.code
)
SELECT CAST(Year AS INTEGER) AS Year, CAST(Month AS INTEGER) AS Month, sum(br) AS revenue_before,
  coalesce(sum(r) FILTER (br IS NULL), 0) AS added, -coalesce(sum(br) FILTER (r IS NULL), 0) AS dropped,
  coalesce(sum((u - bu) * CAST(br AS DOUBLE) / bu), 0) AS volume_effect,
  coalesce(sum(u * (CAST(r AS DOUBLE) / u - CAST(br AS DOUBLE) / bu)), 0) AS price_effect, sum(r) AS revenue
FROM pairs GROUP BY 1, 2 HAVING count(r) > 0 AND count(br) > 0
"""

"""Approximate variants of the rollups, for when exact distinct counts or
percentiles cost too much.

Distinct counts use HyperLogLog sketches of 2^16 registers: a bounded sketch
per group, merged map-side, so memory does not grow with the number of
distinct values. The standard error is under half a percent, which leaves a
2% error bound four standard errors away, and small groups are nearly exact.
Quantiles use Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rollups import product_order

REGISTER_BITS = 16
QUANTILE_ACCURACY = 10_000


def approx_customers_by_country(clean: DataFrame, bits: int = REGISTER_BITS) -> DataFrame:
    """Per non-null country: estimated distinct customers (guests as one) and orders."""
    return (
        clean.filter(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", F.lit(bits))).alias("customers_est"),
            F.hll_sketch_estimate(F.hll_sketch_agg("InvoiceNo", F.lit(bits))).alias("orders_est"),
        )
        .orderBy("Country")
    )


def approx_orders_by_month(clean: DataFrame, bits: int = REGISTER_BITS) -> DataFrame:
    """Per month: exact revenue, estimated distinct orders and customers."""
    return (
        clean.groupBy("Year", "Month")
        .agg(
            F.sum("Revenue").alias("Total_Revenue"),
            F.hll_sketch_estimate(F.hll_sketch_agg("InvoiceNo", F.lit(bits))).alias("orders_est"),
            F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", F.lit(bits))).alias("customers_est"),
        )
        .orderBy("Year", "Month")
    )


def approx_recency_quartiles(rfm: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: approximate 25th, 50th and 75th percentiles of Recency (values present in the data)."""
    q = F.percentile_approx("Recency", [0.25, 0.5, 0.75], accuracy)
    return rfm.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
    )


def approx_top_products(clean: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by revenue from one aggregation pass.

    Revenue per product is summed map-side (state bounded by the products a
    task sees, not by its lines) and the top n is kept per task before the
    merge, so no stage holds more than one row per product.
    """
    return (
        clean.filter(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.sum("Revenue").alias("Total_Revenue"))
        .orderBy(*product_order())
        .limit(n)
        .select("StockCode", "Description", F.col("Total_Revenue").cast("double").alias("est_revenue"))
    )

"""Reading the raw tables from a folder of Parquet files.

Every reader takes the folder as an argument; nothing here knows where data
lives. Readers return lazy DataFrames, so a query that selects two columns
only scans those two (the Parquet scan receives the pruned schema and any
pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import apply_na_tokens

INVOICE_LINES = "invoice_lines"
EXPORT_FILES = "export_files"
STOCK_CODES = "stock_codes"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines exactly as exported, every business column as text."""
    return read_table(spark, root, INVOICE_LINES)


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines after the missing-value token rule: what the cleaning reads."""
    return apply_na_tokens(invoice_lines(spark, root))


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of export files the shop announced."""
    return read_table(spark, root, EXPORT_FILES)


def stock_codes(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog, one row per stock code."""
    return read_table(spark, root, STOCK_CODES)

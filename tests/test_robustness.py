"""Inputs that are unusual but legal: each case once broke a job."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import elapsed_days, is_number_text, parse_day_first
from tillroll.operators import approx, reports, rollups
from tillroll.plans import jobs
from tillroll.streaming.ingest import EXPORT_SCHEMA, ExportStream


def _line(invoice, quantity="2", customer="17", date="05/06/2023 14:07", export_id=1, line_no=1):
    """An invoice line made up for these tests."""
    return (invoice, "84912", "CUP", quantity, date, "2.50", customer, "France", export_id, line_no, dt.datetime(2023, 6, 6))


def test_trailing_line_break_is_no_date_and_no_number(spark):
    df = spark.createDataFrame([("05/06/2023 14:07\n", "2.5\n"), ("05/06/2023 14:07", "2.5")], "d string, n string")
    rows = df.select(parse_day_first("d").alias("d"), is_number_text("n").alias("n")).collect()
    assert [r.d is None for r in rows] == [True, False]
    assert [r.n for r in rows] == [False, True]


def test_elapsed_days_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 3, 25, 12), dt.datetime(2023, 3, 27, 12)), (dt.datetime(2023, 3, 27), dt.datetime(2023, 3, 26, 23))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [2, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["summary_kpis", "conversion_funnel", "report_headline", "best_performers", "line_fates"])
def test_empty_tables(spark, data_dir, tmp_path, name):
    for table in ("invoice_lines", "stock_codes"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    getattr(jobs, name)(spark, str(tmp_path)).collect()


def test_stream_keeps_old_files_and_batches_without_sales(spark, tmp_path):
    landing, state = tmp_path / "landing", tmp_path / "state"
    landing.mkdir()

    def arrive(name, lines, days_old=0):
        folder = str(tmp_path / name)
        spark.createDataFrame(lines, EXPORT_SCHEMA).coalesce(1).write.parquet(folder)
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        target = landing / f"{name}.parquet"
        target.write_bytes(open(os.path.join(folder, part), "rb").read())
        then = time.time() - days_old * 86_400
        os.utime(target, (then, then))

    stream = ExportStream(spark, str(landing), str(state), running=("monthly_revenue", "rfm_metrics", "conversion_funnel"))
    arrive("first", [_line("C1")])  # only a cancellation
    stream.run()
    arrive("late", [_line("2", export_id=2)], days_old=10)
    arrive("new", [_line("3", customer=None, export_id=3)])
    stream.run()
    assert sorted(r.InvoiceNo for r in stream.fact().collect()) == ["2", "3"]
    assert stream.current("monthly_revenue").first().Orders == 2


def test_estimates_of_small_groups_stay_close(spark):
    rows = spark.range(200 * 45).select(
        F.concat(F.lit("land "), (F.col("id") / 45).cast("int").cast("string")).alias("Country"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("CustomerID"),
        F.concat(F.lit("i"), F.col("id").cast("string")).alias("InvoiceNo"),
    )
    found = approx.approx_customers_by_country(rows).collect()
    assert len(found) == 200
    assert all(abs(r.customers_est - 45) <= 0.9 and abs(r.orders_est - 45) <= 0.9 for r in found)


def test_variants_and_headline_by_hand(spark):
    sales = spark.createDataFrame(
        [("A", "cup", 2.0, "1", "Registered", "17"), ("A", "mug", 4.0, "1", "Registered", "17"), ("B", "pot", 9.0, "2", "Guest", "GUEST")],
        "StockCode string, Description string, Revenue double, InvoiceNo string, CustomerType string, CustomerID string",
    ).withColumn("Revenue", F.col("Revenue").cast("decimal(18,2)")).withColumn("InvoiceDate", F.lit(dt.datetime(2023, 5, 1)))
    variants = rollups.product_description_variants(rollups.product_texts(sales)).collect()
    assert [(r.StockCode, r.Description, r.lines) for r in variants] == [("A", "cup", 1), ("A", "mug", 1)]
    headline = reports.report_headline(sales).first()
    assert [float(x) for x in headline] == [6.0, 1.0, 1.0, 6.0]

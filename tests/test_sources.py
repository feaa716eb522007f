"""CSV reading and writing, and publishing result folders as catalog tables."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.plans import batch, jobs
from tillroll.sources import  tables

# A made-up export file: BOM, quoted commas and quotes, NA tokens, a line
# break inside a quoted value, trailing spaces and an empty field.
EXPORT_TEXT = (
    "﻿InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,export_id,line_no,exported_at\n"
    '100001,84912,"SET OF 5, ""STRIPED"" FRAME",6,05/06/2023 14:07,2.95,100000123 ,United Kingdom ,7,1,2023-06-10 08:00:00\n'
    '100002,SHIP,"NOTE: first line\nsecond line",NA,nan,,NULL,Café,7,2,2023-06-10 08:00:00\n'
    '100003,DOT,   padded   ,1,06/06/2023 09:00,N/A,"",n/a,7,3,2023-06-10 08:00:00\n'
)


@pytest.fixture(scope="module")
def export_dir():
    folder = tempfile.mkdtemp(prefix="tillroll-export-")
    with open(os.path.join(folder, "lines_20230610.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(EXPORT_TEXT)
    return folder


def _scans(df) -> list[str]:
    """The scans in a plan, as their lines of the formatted plan."""
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain("formatted")
    return [line for line in shown.getvalue().splitlines() if re.match(r"\(\d+\) Scan", line)]


def test_batch_run_publish_and_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tillroll-run-")
    lines = tables.raw_lines(spark, root)
    counts = {r.table_name: r.rows for r in batch.clean_and_analyse(spark, lines, out).collect()}
    assert set(counts) == set(batch.ANALYSIS_OUTPUTS)
    removed = spark.read.parquet(f"{out}/cleaning_log").agg(F.sum("rows_removed")).first()[0]
    assert counts["sales_clean"] + removed == tables.invoice_lines(spark, root).count()
    log = {r.step: r.rows_removed for r in spark.read.parquet(f"{out}/cleaning_log").collect()}
    assert log["3-cancellations"] == counts["cancellations"]
    assert counts["summary_kpis"] == 1 and counts["conversion_funnel"] == 4
    again = {r.table_name: r.rows for r in batch.clean_and_analyse(spark, lines, out).collect()}
    assert again == counts

    batch.write_sales_raw(lines, out)
    published = {r.table_name: r.rows for r in batch.publish_run(spark, out, "tillroll_test").collect()}
    assert published["sales_raw"] == tables.invoice_lines(spark, root).count()
    assert published["sales_clean"] == counts["sales_clean"]
    republished = {r.table_name: r.rows for r in batch.publish_run(spark, out, "tillroll_test").collect()}
    assert republished == published
    reports = batch.sql_reports(spark, "tillroll_test")
    per_report = {r.report: r["count"] for r in reports.groupBy("report").count().collect()}
    assert per_report["report_funnel"] == 4 and per_report["report_top_countries"] <= 10


def test_quarantine_and_manifest_check(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    exported = tables.read_table(spark, root, tables.INVOICE_LINES)
    folder = tempfile.mkdtemp(prefix="tillroll-fates-") + "/fates"
    fates = batch.write_line_fates(exported, folder)
    assert fates.count() == exported.count()
    rejected = batch.quarantine(folder, spark)
    removed = jobs.cleaning_log(spark, root).agg(F.sum("rows_removed")).first()[0]
    assert rejected.count() == removed
    assert set(rejected.columns) >= {"export_id", "line_no", "fate"}
    problems = batch.check_manifest(
        tables.export_files(spark, root), exported, tempfile.mkdtemp(prefix="tillroll-manifest-") + "/p"
    )
    assert problems.filter(F.col("status") == "ok").filter(F.col("repeated_rows") == 0).count() == 0


def test_command_line_runs_a_query_and_the_batch_run(spark, data_dir, capsys):
    from tillroll.plans import cli

    root = os.path.join(data_dir, "sf0.001")
    assert "monthly_revenue" in cli.QUERIES and "sales_clean" in cli.QUERIES
    assert cli.main(["query", "monthly_revenue", "--tables", root, "--show", "3"]) == 0
    assert "MonthName" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="tillroll-cli-")
    assert cli.main(["clean-and-analyse", "--tables", root, "--out", out]) == 0
    assert cli.main(["publish", "--out", out, "--database", "tillroll_cli"]) == 0
    assert cli.main(["reports", "--database", "tillroll_cli"]) == 0
    assert "report_cleaning_audit" in capsys.readouterr().out

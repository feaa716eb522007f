"""The streaming ingest on two small export files written by the test.

The lines are made up: the second file repeats a line of the first (a
duplicate across files) and carries a line older than the lateness limit.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest

from tillroll.streaming.ingest import EXPORT_SCHEMA, ExportStream

FIRST = [
    ("1001", "A1", "MUG", "2", "05/06/2023 10:00", "1.50", "17", "Spain"),
    ("1002", "A2", "CUP", "1", "09/06/2023 10:00", "2.00", "18", "Spain"),
]
SECOND = [
    ("1001", "A1", "MUG", "2", "05/06/2023 10:00", "1.50", "17", "Spain"),
    ("1003", "A3", "BOWL", "1", "01/06/2023 10:00", "3.00", "19", "Spain"),
    ("1004", "A4", "PLATE", "1", "08/06/2023 10:00", "4.00", "20", "Spain"),
]


def _land(spark, landing, name, export_id, exported_at, rows, mtime):
    staging = tempfile.mkdtemp(prefix="tillroll-file-")
    data = [(*r, export_id, i + 1, exported_at) for i, r in enumerate(rows)]
    spark.createDataFrame(data, EXPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging + "/f")
    part = glob.glob(staging + "/f/*.parquet")[0]
    target = os.path.join(landing, name)
    os.replace(part, target)
    os.utime(target, (mtime, mtime))


def test_stream_dedups_across_files_and_applies_the_lateness_limit(spark):
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    state = tempfile.mkdtemp(prefix="tillroll-state-")
    _land(spark, landing, "a.parquet", 1, dt.datetime(2023, 6, 10, 8, 0), FIRST, 1_700_000_000)
    _land(spark, landing, "b.parquet", 2, dt.datetime(2023, 6, 12, 8, 0), SECOND, 1_700_000_100)
    stream = ExportStream(
        spark, landing, state, files_per_trigger=1, running=("daily_revenue", "cleaning_log", "monthly_revenue")
    ).run()

    assert sorted(r.InvoiceNo for r in stream.fact().collect()) == ["1001", "1002", "1003", "1004"]
    log = {r.step: r.rows_removed for r in stream.current("cleaning_log").collect()}
    assert log["2-duplicates"] == 1 and "1-date-parse" not in log
    daily = {r.day: (r.revenue, r.lines, r.late_lines) for r in stream.current("daily_revenue").collect()}
    assert daily == {
        dt.date(2023, 6, 1): (Decimal("0.00"), 0, 1),
        dt.date(2023, 6, 5): (Decimal("3.00"), 1, 0),
        dt.date(2023, 6, 8): (Decimal("4.00"), 1, 0),
        dt.date(2023, 6, 9): (Decimal("2.00"), 1, 0),
    }
    month = stream.current("monthly_revenue").first()
    assert (month.Total_Revenue, month.Orders) == (Decimal("12.00"), 4)


def test_rerun_without_new_files_changes_nothing(spark):
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    state = tempfile.mkdtemp(prefix="tillroll-state-")
    _land(spark, landing, "a.parquet", 1, dt.datetime(2023, 6, 10, 8, 0), FIRST, 1_700_000_000)
    first = ExportStream(spark, landing, state, running=("cleaning_log",)).run()
    before = sorted(tuple(r) for r in first.fact().collect())
    again = ExportStream(spark, landing, state, running=("cleaning_log",)).run()
    assert sorted(tuple(r) for r in again.fact().collect()) == before


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_late_lines_warn_per_file(spark, files_per_trigger):
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    state = tempfile.mkdtemp(prefix="tillroll-state-")
    third = [
        ("C1001", "A1", "MUG", "-2", "31/05/2023 10:00", "1.50", "17", "Spain"),
        ("1005", "A1", "MUG", "2", "14/07/2023 10:00", "1.50", "17", "Spain"),
    ]
    _land(spark, landing, "a.parquet", 1, dt.datetime(2023, 6, 10, 8, 0), FIRST, 1_700_000_000)
    _land(spark, landing, "b.parquet", 2, dt.datetime(2023, 6, 12, 8, 0), SECOND, 1_700_000_100)
    _land(spark, landing, "c.parquet", 3, dt.datetime(2023, 7, 15, 8, 0), third, 1_700_000_200)
    stream = ExportStream(spark, landing, state, files_per_trigger=files_per_trigger, running=("late_line_alerts",)).run()
    assert [tuple(r) for r in stream.current("late_line_alerts").collect()] == [
        # The limit is 7 June: only the line of 1 June is late, and June isn't over.
        (2, dt.datetime(2023, 6, 12, 8, 0), 2023, 6, 1, Decimal("3.00"), 0, False),
        # The limit is 9 June: the cancellation reopens May.
        (3, dt.datetime(2023, 7, 15, 8, 0), 2023, 5, 0, Decimal("0.00"), 1, True),
    ]


def test_a_batch_reads_its_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    rows = [(*r, 1, i + 1, dt.datetime(2023, 6, 10, 8, 0)) for i, r in enumerate(FIRST + SECOND)]
    batch = spark.createDataFrame(rows, EXPORT_SCHEMA).mapInArrow(counted, EXPORT_SCHEMA)
    stream = ExportStream(spark, "", tempfile.mkdtemp(prefix="tillroll-state-"), running=("monthly_revenue", "cleaning_log"))
    stream.process_batch(batch, 0)
    assert read.value == len(rows)
    assert {r.step: r.rows_removed for r in stream.current("cleaning_log").collect()}["2-duplicates"] == 1

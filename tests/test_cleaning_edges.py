"""The cleaning rules on hand-made edge-case lines.

The lines are made up for the test: each one exercises one rule or one
tie-break (day-first dates, duplicates once typed, lower-case 'c', NaN
prices, blank customers, rounding of pence).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import BUSINESS_COLUMNS, apply_na_tokens
from tillroll.operators import cleaning, kpis, rfm

# InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
EDGE_LINES = [
    ("1001", "A1", "MUG", "2", "05/06/2011 10:00", "1.50", "17", "Spain"),
    ("1001", "A1", "MUG", "2", "05/06/2011 10:00", "1.50", "17", "Spain"),
    ("1001", "A1", "MUG", "2", "5/6/2011 10:00", "1.5", "17", "Spain"),
    ("1002", "A1", "MUG ", "1", "06/06/2011 18:00", "0.125", "17", "Spain"),
    ("1003", "A2", None, "3", "07/06/2011 09:00", "2.00", None, "France"),
    ("1004", "A3", '7" FRAME, RED', "1", "08/06/2011 18:00", "0.001", " ", None),
    ("C1005", "A1", "MUG", "-1", "09/06/2011 09:00", "0", None, "Spain"),
    ("c1006", "A1", "MUG", "1", "10/06/2011 12:50", "1.015", "9", "Spain"),
    ("1007", "A1", "MUG", "-4", "10/06/2011 09:00", "0", "9", "Spain"),
    ("1008", "A1", "MUG", "1", "10/06/2011 09:00", "NaN", "9", "Spain"),
    ("1009", "A1", "MUG", "0", "10/06/2011 09:00", "1.50", "9", "Spain"),
    ("1010", "A1", "MUG", "1", "31/02/2011 09:00", "1.50", "9", "Spain"),
    ("1010", "A1", "MUG", "1", "31/02/2011 09:00", "1.50", "9", "Spain"),
]


@pytest.fixture(scope="module")
def lines(spark):
    df = spark.createDataFrame(EDGE_LINES, ", ".join(f"{c} string" for c in BUSINESS_COLUMNS))
    return apply_na_tokens(df)


@pytest.fixture(scope="module")
def exported(spark):
    rows = [(*r, 1, i + 1, dt.datetime(2011, 6, 12)) for i, r in enumerate(EDGE_LINES)]
    schema = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", export_id long, line_no long, exported_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_cleaning_log_counts(lines):
    log = {r.step: r.rows_removed for r in cleaning.cleaning_log(lines).collect()}
    assert log == {
        "1-date-parse": 2,
        "2-duplicates": 2,
        "3-cancellations": 1,
        "4-bad-prices": 2,
        "5-bad-quantity": 1,
        "6-guest-customers": 0,
    }
    reason = [r.reason for r in cleaning.cleaning_log(lines).collect() if r.step == "6-guest-customers"][0]
    assert reason.startswith("2 ")


def test_sales_clean_rows(lines):
    clean = cleaning.sales_clean(lines)
    rows = {r.InvoiceNo: r for r in clean.collect()}
    assert sorted(rows) == ["1001", "1002", "1003", "1004", "c1006"]
    assert rows["1001"].Revenue == Decimal("3.00")
    assert rows["1001"].InvoiceDate == dt.datetime(2011, 6, 5, 10, 0)
    assert rows["1001"].MonthName == "Jun 2011"
    assert rows["1001"].DayOfWeek == "Sunday"
    assert rows["1002"].Revenue == Decimal("0.12")
    assert rows["1002"].Description == "MUG "
    assert rows["1003"].CustomerID == "GUEST" and rows["1003"].CustomerType == "Guest"
    assert rows["1004"].CustomerID == "GUEST" and rows["1004"].Revenue == Decimal("0.00")
    assert rows["c1006"].Revenue == Decimal("1.01")
    total = clean.agg(F.sum("Revenue")).first()[0]
    assert total == Decimal("10.13")


def test_cancellations_keep_raw_values(lines):
    rows = cleaning.cancellations(lines).collect()
    assert len(rows) == 1
    assert rows[0].InvoiceNo == "C1005" and rows[0].UnitPrice == 0.0 and rows[0].CustomerID is None


def test_funnel_rate_and_recency(lines):
    clean = cleaning.sales_clean(lines)
    metrics = rfm.rfm_metrics(clean)
    funnel = [r.Count for r in kpis.conversion_funnel(clean, metrics).orderBy("Stage").collect()]
    assert funnel == [5, 4, 2, 1]
    rate = kpis.cancellation_rate(clean, cleaning.cancellations(lines)).first()
    assert rate.cancel_rate == 16.7
    recency = {r.CustomerID: r.Recency for r in metrics.collect()}
    assert recency == {"17": 4, "9": 1}


def test_line_fates_agree_with_the_log(exported, lines):
    fates = cleaning.line_fates(exported)
    counts = {r.fate: r["count"] for r in fates.groupBy("fate").count().collect()}
    assert counts == {"bad_date": 2, "duplicate": 2, "cancellation": 1, "bad_price": 2, "bad_quantity": 1, "clean": 5}
    assert fates.count() == len(EDGE_LINES)


def test_step_functions_compose_to_sales_clean(lines):
    dated = cleaning.parse_dates(lines)
    assert dated.count() == 11
    groups = cleaning.drop_exact_duplicates(dated)
    assert groups.agg(F.sum("copies")).first()[0] == 11
    split = cleaning.split_cancellations(groups)
    priced = cleaning.filter_bad_prices(cleaning.active_lines(split))
    final = cleaning.line_revenue(cleaning.flag_guests(cleaning.filter_bad_quantities(priced)))
    assert final.count() == 5
    assert set(final.columns) == set(cleaning.SALES_CLEAN_COLUMNS) - set(cleaning.CALENDAR_COLUMNS)

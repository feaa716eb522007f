"""Reports and breakdowns on eight lines whose results were worked out by hand.

The invoices are made up for the test: four sales in June and July, one of them to a guest,
and two cancellations.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import jobs
from tillroll.streaming.ingest import EXPORT_SCHEMA

LINES = [
    ("1001", "A", "MUG", "2", "05/06/2023 10:00", "1.50", "17", "Spain"),
    ("1001", "B", "CUP", "1", "05/06/2023 10:00", "4.00", "17", "Spain"),
    ("1002", "A", "MUG", "10", "07/06/2023 18:00", "1.50", "18", "France"),
    ("1003", "A", "MUG", "4", "03/07/2023 10:00", "1.25", "17", "Spain"),
    ("1004", "B", "CUP", "2", "04/07/2023 11:00", "4.00", None, "France"),
    ("C1005", "A", "MUG", "-1", "05/07/2023 09:00", "1.50", "17", "Spain"),
    ("C1006", "B", "CUP", "-2", "05/07/2023 09:30", "4.00", "18", "France"),
    ("C1006", "A", "MUG", "-1", "05/07/2023 09:30", "1.50", "18", "France"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    rows = [(*r, 1, i + 1, dt.datetime(2023, 7, 6)) for i, r in enumerate(LINES)]
    spark.createDataFrame(rows, EXPORT_SCHEMA).write.parquet(f"{root}/invoice_lines.parquet")
    return str(root)


D = Decimal
EXPECTED = {
    # Customer 17 spent 3 + 4 + 5 in two orders, customer 18 spent 15 in one; the guest's 8 is left out.
    "report_headline": [(D("27.00"), 3, 2, 9.0)],
    "report_monthly_trend": [("Jun 2023", 2023, 6, D("22.00"), 2, 13.0), ("Jul 2023", 2023, 7, D("13.00"), 2, 6.0)],
    "report_top_countries": [("France", D("23.00"), 2, 2), ("Spain", D("12.00"), 2, 1)],
    "report_top_products": [("MUG", D("23.00"), 16.0, 3), ("CUP", D("12.00"), 3.0, 2)],
    # 17 scores 4, 4 and 1 for recency, frequency and spend; 18 scores 1, 1 and 4.
    "report_segment_breakdown": [("Lost / Inactive", 1, 50.0, 15.0), ("Loyal Customers", 1, 50.0, 12.0)],
    "report_funnel": [
        ("1. Total Orders Placed", 4, 100.0), ("2. Orders With Revenue", 4, 100.0),
        ("3. Registered Customers", 2, 50.0), ("4. Repeat Customers", 1, 25.0),
    ],
    "report_cancellations_by_country": [("France", 2), ("Spain", 1)],
    "average_order_value": [(8.75,)],
    "cancellation_rate": [(2, 4, 33.3)],
    "cancellation_rate_by_country": [("France", 2, 1, 33.3), ("Spain", 2, 1, 33.3)],
    "cancellation_rate_by_month": [(2023, 6, 2, 0, 0.0), (2023, 7, 2, 2, 50.0)],
    "best_performers": [("Jun 2023", "France", "MUG", D("23.00"))],
    "summary_kpis": [(8, 5, 3, 62.5, D("35.00"), 4, 2, 1, 50.0, 8.75, 33.3, "Jun 2023", "France", "MUG", D("23.00"))],
    "monthly_revenue_growth": [(2023, 6, D("22.00"), None, None), (2023, 7, D("13.00"), D("22.00"), -40.9)],
    "cohort_retention": [(2023, 6, 0, 2, 2, 100.0), (2023, 6, 1, 2, 1, 50.0)],
    # 5 June and 3 July are both Mondays.
    "revenue_by_weekday_hour": [("Monday", 10, 3, D("12.00"), 2), ("Tuesday", 11, 1, D("8.00"), 1), ("Wednesday", 18, 1, D("15.00"), 1)],
    "cancelled_products": [("A", 2, 2, 2.0), ("B", 1, 1, 2.0)],
    "approx_orders_by_month": [(2023, 6, D("22.00"), 2, 2), (2023, 7, D("13.00"), 2, 2)],
    # The snapshot is one day after the last sale: 5 July, 11:00.
    "rfm_metrics": [("17", 2, 2, D("12.00")), ("18", 27, 1, D("15.00"))],
}
ORDERED = {name for name in EXPECTED if name.startswith("report_")}


@pytest.mark.parametrize("name", EXPECTED)
def test_values_by_hand(spark, folder, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert (rows if name in ORDERED else sorted(rows)) == EXPECTED[name]


def test_audit_by_hand(spark, folder):
    rows = jobs.report_cleaning_audit(spark, folder).collect()
    assert (rows[0].step, rows[0].rows_removed) == ("3-cancellations", 3)
    assert all(r.rows_removed == 0 for r in rows[1:])

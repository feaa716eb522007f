"""Lines are dealt out by invoice once; invoice numbers with very many lines take another way.

The lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.functions.columns import apply_na_tokens
from tillroll.operators import cleaning, rollups
from tillroll.streaming.ingest import EXPORT_SCHEMA

LINES = [
    ("1", "A", "MUG", "2", "05/06/2023 10:00", "1.50", "17", "Spain"),
    ("1", "A", "MUG", "2.0", "5/6/2023 10:00", "1.5", "17", "Spain"),
    ("1", "A", "MUG", "2", "05/06/2023 10:00", "1.50", "17", "Spain"),
    ("1", "B", "CUP", "0", "05/06/2023 10:00", "1.50", "17", "Spain"),
    ("", "C", "JUG", "1", "05/06/2023 10:00", "3", None, "Spain"),
    (None, "C", "JUG", "1", "05/06/2023 10:00", "3", None, "Spain"),
    ("NA", "C", "JUG", "1", "31/02/2023 10:00", "3", None, "Spain"),
    ("C2", "A", "MUG", "-2", "06/06/2023 10:00", "1.50", "17", "Spain"),
]


@pytest.fixture(scope="module")
def exported(spark):
    rows = [(*line, 1, i, dt.datetime(2023, 6, 10)) for i, line in enumerate(LINES)]
    rows.append(rows[0])  # the first line is loaded twice
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


@pytest.mark.parametrize("busy_lines", [1, 2, 3, 1000])
def test_fates_do_not_depend_on_which_invoices_are_busy(exported, busy_lines):
    fates = sorted((r.line_no, r.fate) for r in cleaning.line_fates(exported, busy_lines).collect())
    assert fates == [
        (0, "clean"), (0, "duplicate"), (1, "duplicate"), (2, "duplicate"), (3, "bad_quantity"),
        (4, "clean"), (5, "duplicate"), (6, "bad_date"), (7, "cancellation"),
    ]
    groups = cleaning.classify_groups(apply_na_tokens(exported), busy_lines).collect()
    assert sorted((r.StockCode, r.fate, r.copies) for r in groups) == [
        ("A", "cancellation", 1), ("A", "clean", 4), ("B", "bad_quantity", 1), ("C", "bad_date", 1), ("C", "clean", 2),
    ]


def test_busy_invoices_are_found_null_included(exported):
    assert set(cleaning.invoice_sizes(apply_na_tokens(exported), 2)[1]) == {"1", None}


def test_lines_are_shuffled_once(exported):
    for found in (cleaning.line_fates(exported), cleaning.classify_groups(apply_na_tokens(exported))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_top_products_of_a_written_table(exported):
    clean = cleaning.sales_clean(apply_na_tokens(exported))
    expected = [("C", "JUG", 3, 1, 0), ("A", "MUG", 3, 2, 1)]
    for top in (rollups.top_products(clean), rollups.top_products_of_written(clean)):
        assert top.columns == ["StockCode", "Description", "Total_Revenue", "Units_Sold", "Times_Ordered"]
        assert sorted(tuple(r) for r in top.collect()) == sorted(expected)

"""The cleaning rules against a plain-Python statement of them, on generated lines.

The lines are made up for the test, drawn from small pools of tricky values
(day-first and month-first dates, impossible dates, number spellings, NA
tokens, blank customers, lower-case cancellations) so that duplicates and
every rule occur often.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions.columns import BUSINESS_COLUMNS, NA_TOKENS, apply_na_tokens
from tillroll.operators import cleaning

DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})")
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")

INVOICES = ["1001", "1002", "C1003", "c1004", None, "NA", "1005"]
CODES = ["A1", "A2", "POST", None]
TEXTS = ["MUG", "MUG ", "mug", None, "SET OF 2, RED", "nan"]
QUANTITIES = ["1", "2", "2.0", "-1", "0", "12.5", "abc", "1 doz", None, "NaN", "1e1"]
DATES = ["05/06/2023 14:07", "5/6/2023 14:07", "31/02/2024 9:15", "2023-06-05 14:07:00.000000",
         "05/06/2023 14:07:00.000000", "12/01/2024 00:00", "n/a", None, "06/05/2023 09:00"]
PRICES = ["1.50", "1.5", "0", "0.00", "-1.00", "0.001", "0.125", "free", "1,25", "£2.10", None, "2.95", "1.015"]
CUSTOMERS = ["17", "17 ", "17.0", " ", "\t", None, "NULL", "9"]
COUNTRIES = ["Spain", "Spain ", "spain", None, "Unspecified"]

LINE = st.tuples(*(st.sampled_from(pool) for pool in
                   (INVOICES, CODES, TEXTS, QUANTITIES, DATES, PRICES, CUSTOMERS, COUNTRIES)))


def _na(v):
    return None if v in NA_TOKENS else v


def _date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    d, m, y, h, mi = (int(x) for x in DATE.fullmatch(text).groups())
    try:
        return dt.datetime(y, m, d, h, mi)
    except ValueError:
        return None


def _num(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def _ok(x):
    return x is not None and 0 < x < float("inf")


def expected_clean(rows):
    """sales_clean and the step counts by the rules, computed line by line."""
    groups = {}
    bad_dates = 0
    for raw in rows:
        inv, code, text, qty, date, price, cust, country = (_na(v) for v in raw)
        ts = _date(date)
        if ts is None:
            bad_dates += 1
            continue
        key = (inv, code, text, ts, cust, country, _num(qty), _num(price),
               None if _num(qty) is not None else qty, None if _num(price) is not None else price)
        groups[key] = groups.get(key, 0) + 1
    counts = {"bad_date": bad_dates, "duplicate": sum(c - 1 for c in groups.values()),
              "cancellation": 0, "bad_price": 0, "bad_quantity": 0}
    clean = []
    for key in groups:
        inv, code, text, ts, cust, country, q, p = key[:8]
        if inv is not None and inv.startswith("C"):
            counts["cancellation"] += 1
        elif not _ok(p):
            counts["bad_price"] += 1
        elif not _ok(q):
            counts["bad_quantity"] += 1
        else:
            guest = cust is None or cust.strip() == "" or all(ch.isspace() for ch in cust)
            revenue = Decimal(round(q * p * 100)) / 100
            clean.append((inv, code, text, q, ts, p, "GUEST" if guest else cust, country,
                          "Guest" if guest else "Registered", revenue))
    return sorted(clean, key=repr), counts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=40))
def test_cleaning_matches_the_rules(spark, rows):
    # Repeat some lines so that duplicate groups are common.
    rows = rows + rows[: len(rows) // 3]
    df = apply_na_tokens(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BUSINESS_COLUMNS)))
    clean_rows, counts = expected_clean(rows)
    got = [
        (r.InvoiceNo, r.StockCode, r.Description, r.Quantity, r.InvoiceDate, r.UnitPrice, r.CustomerID,
         r.Country, r.CustomerType, r.Revenue)
        for r in cleaning.sales_clean(df).collect()
    ]
    assert sorted(got, key=repr) == clean_rows
    log = {r.step: r.rows_removed for r in cleaning.cleaning_log(df).collect()}
    assert log.get("1-date-parse", 0) == counts["bad_date"]
    assert log["2-duplicates"] == counts["duplicate"]
    assert log["3-cancellations"] == counts["cancellation"]
    assert log["4-bad-prices"] == counts["bad_price"]
    assert log["5-bad-quantity"] == counts["bad_quantity"]

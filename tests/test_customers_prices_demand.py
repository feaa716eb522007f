"""Customer lists, price effects, restated months, repaired dates and demand, on made-up lines."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import BUSINESS_COLUMNS
from tillroll.operators import corrections, customers, demand, pricing

CLEAN = "CustomerType string, CustomerID string, InvoiceNo string, StockCode string, InvoiceDate timestamp_ntz, Quantity double, Revenue decimal(18,2)"


def clean_lines(spark, rows):
    """Rows of (customer or None, code, date, units, revenue in pounds)."""
    lines = [("Registered" if who else "Guest", who or "GUEST", f"{k}", code, day, float(units), None if money is None else str(money))
             for k, (who, code, day, units, money) in enumerate(rows)]
    text = CLEAN.replace("Revenue decimal(18,2)", "Revenue string")
    return spark.createDataFrame(lines, text).withColumns(
        {"Revenue": F.col("Revenue").cast("decimal(18,2)"), "Year": F.year("InvoiceDate"), "Month": F.month("InvoiceDate")}
    )


def test_lapsing_needs_a_longer_silence_than_ever(spark):
    def day(n, hour=9):
        return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)

    bought = {"longer": [0, 5, 20], "equal": [0, 15, 25], "once": [3], "today": [0, 40], "same day": [2, 2]}
    rows = [(who, "A", day(n, 9 + k), 1, 2) for who, days in bought.items() for k, n in enumerate(days)] + [(None, "A", day(40, 23), 1, 2)]
    found = customers.lapsing_customers(customers.purchase_days(clean_lines(spark, rows))).collect()
    assert [(r.CustomerID, r.purchase_days, r.longest_gap, r.days_silent, float(r.Monetary)) for r in found] == [("longer", 3, 15, 20, 6.0)]
    assert customers.lapsing_customers(customers.purchase_days(clean_lines(spark, rows).where("false"))).count() == 0


def test_spellings_of_one_customer(spark):
    start = dt.datetime(2024, 1, 1)
    texts = ["12", "12.0", " 12 ", "012", "x1", "x1.0", "7.0", "8", "8"]
    found = customers.customer_id_variants(clean_lines(spark, [(t, "A", start, 1, 1) for t in texts])).collect()
    assert {(r.customer, r.CustomerID, r.lines) for r in found} == {("12", "12", 1), ("12", "12.0", 1), ("12", " 12 ", 1)}


def test_change_drivers_add_up(spark):
    pick = random.Random(4)
    rows = []
    for year in (2022, 2023, 2024):
        for code in [*"abcdefgh", None]:
            for month in pick.sample(range(1, 6), 3):
                rows += [("1", code, dt.datetime(year, month, 3), pick.randrange(1, 9), pick.randrange(1, 900) / 100) for _ in range(3)]
    rows.append(("1", "a", dt.datetime(2024, 11, 1), 1, 1))
    found = pricing.revenue_change_drivers(clean_lines(spark, rows)).collect()
    months = {(d.year, d.month) for _, _, d, _, _ in rows}
    assert {(r.Year, r.Month) for r in found} == {(y, m) for y, m in months if (y - 1, m) in months}
    for r in found:
        assert float(r.revenue_before + r.added + r.dropped) + r.volume_effect + r.price_effect == pytest.approx(float(r.revenue))
        assert float(r.revenue) == pytest.approx(sum(x[4] for x in rows if (x[2].year, x[2].month) == (r.Year, r.Month)))


def test_a_product_sold_at_list_price_has_no_discount(spark):
    start = dt.datetime(2024, 1, 1)
    clean = clean_lines(spark, [("1", "A", start, 3, 7.5), ("1", "A", start, 3, 7.5), (None, "A", start, 1, 2.5), ("1", "B", start, 10, 8), ("1", "C", start, 1, 1)])
    catalog = spark.createDataFrame([("A", 2.5), ("B", 1.0), ("C", None), ("D", float("nan"))], "StockCode string, list_price double")
    found = {r.StockCode: (r.units, float(r.discount), r.discount_pct) for r in pricing.list_price_discounts(clean, catalog).collect()}
    assert found == {"A": (7.0, 0.0, 0.0), "B": (10.0, 2.0, 20.0)}


def test_restated_months(spark):
    def line(invoice, date, price, sent):
        return (invoice, "A", "x", "1", date, price, "1", "UK", dt.datetime.fromisoformat(sent))

    rows = [
        line("1", "05/01/2024 10:00", "10", "2024-01-06"), line("1", "5/1/2024 10:00", "10.0", "2024-03-06"),  # sent again
        line("2", "06/01/2024 10:00", "5", "2024-03-31 23:59"), line("3", "01/02/2024 10:00", "1", "2024-03-01"),
        line("C4", "01/02/2024 10:00", "1", "2024-04-01"), line("5", "31/02/2024 10:00", "1", "2024-04-01"),
    ]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", exported_at timestamp_ntz")
    found = {tuple(r)[1:4:2] + (float(r.reported_revenue), None if r.change is None else float(r.change))
             for r in corrections.revenue_restatements(lines).collect()}
    assert found == {(1, 1, 10.0, None), (3, 1, 15.0, 5.0), (3, 2, 1.0, None), (4, 1, 15.0, 0.0), (4, 2, 1.0, 0.0)}


def test_repaired_dates(spark):
    span = (1, dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1))
    texts = [
        "02/03/2024 10:00", "03/12/2024 10:00", "3/25/2024 9:05", "2024-04-30 23:59:59.5", "2024-05-01 00:00", "04/03/2024 9:15:07",
        "03/03/2024 24:00", "30/04/2024 10:00:60", "soon", None, "2024-4-1  9:00",
    ]
    rows = [(1, k, "i", text) for k, text in enumerate(texts)] * 2 + [(2, 0, "i", "3/25/2024 9:05")]
    exported = spark.createDataFrame(rows, "export_id long, line_no long, InvoiceNo string, InvoiceDate string")
    manifest = spark.createDataFrame([span], "export_id long, covers_from timestamp_ntz, covers_to timestamp_ntz")
    found = corrections.date_repairs(exported, manifest).collect()
    # Line 5 could be 4 March or 3 April, both in the file's span, so it stays undecided.
    assert sorted((r.line_no, r.repaired_date) for r in found) == [
        (1, dt.datetime(2024, 3, 12, 10)), (2, dt.datetime(2024, 3, 25, 9, 5)), (3, dt.datetime(2024, 4, 30, 23, 59, 59, 500000)),
    ]


def demand_of(spark, rows):
    months = spark.createDataFrame(rows, "StockCode string, month int, units double")
    catalog = spark.createDataFrame([(c, "merchandise") for c in "abcdefghij"] + [("SHIP", "shipping")], "StockCode string, line_kind string")
    return {(r.StockCode, r.Year * 12 + r.Month - 1): (r.expected_units, r.units_sold) for r in demand.product_demand_forecast(months, catalog).collect()}


def test_demand_follows_season_and_growth(spark):
    pick = random.Random(2)
    start, rows = 2022 * 12, []
    for month in range(24):
        season = 3 if month % 12 >= 9 else 1
        rows += [(c, start + month, float(pick.randrange(20, 180) * season * (k + 1))) for k, c in enumerate("abcdefghi")]
    rows += [("SHIP", start + 23, 1e9), ("j", start + 2, 5.0)]
    sold, found = {(c, m): u for c, m, u in rows}, demand_of(spark, rows)
    assert {m - start for _, m in found} == set(range(21, 27)) and {c for c, _ in found} == set("abcdefghij")
    assert found["j", start + 24] == (0.0, None)
    tested = {key: v for key, v in found.items() if v[1] is not None}
    assert all(real == sold.get(key, 0.0) for key, (_, real) in tested.items())
    assert sum(abs(e - u) for e, u in tested.values()) < sum(abs(sold.get((c, m - 12), 0.0) - u) for (c, m), (_, u) in tested.items())
    # The tested months are forecast as if they had not happened yet.
    earlier = demand_of(spark, [r for r in rows if r[1] < start + 21])
    assert all(earlier[key][0] == pytest.approx(e) for key, (e, _) in tested.items())


def test_demand_of_a_new_shop_is_its_mean(spark):
    found = demand_of(spark, [("a", 100 + k, 10.0 * k) for k in range(1, 5)])
    assert found["a", 105] == (25.0, None) and found["a", 102] == (10.0, 20.0)
    assert demand_of(spark, []) == {}

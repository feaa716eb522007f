"""Laws the outputs must keep, and queries without reference SQL checked by brute force."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over
from tillroll.functions.columns import apply_na_tokens
from tillroll.operators import approx, cleaning
from tillroll.plans import jobs
from tillroll.sources import tables


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rows_are_conserved(spark, small):
    raw = tables.invoice_lines(spark, small).count()
    clean = jobs.sales_clean(spark, small).count()
    removed = jobs.cleaning_log(spark, small).agg(F.sum("rows_removed")).first()[0]
    assert raw == clean + removed


def test_line_fates_laws(spark, small):
    fates = jobs.line_fates(spark, small)
    assert fates.count() == tables.invoice_lines(spark, small).count()
    per_fate = {r.fate: r["count"] for r in fates.groupBy("fate").count().collect()}
    log = {r.step: r.rows_removed for r in jobs.cleaning_log(spark, small).collect()}
    assert per_fate.get("bad_date", 0) == log.get("1-date-parse", 0)
    assert per_fate["duplicate"] == log["2-duplicates"]
    assert per_fate["cancellation"] == log["3-cancellations"]
    assert per_fate["bad_price"] == log["4-bad-prices"]
    assert per_fate["bad_quantity"] == log["5-bad-quantity"]
    assert per_fate["clean"] == jobs.sales_clean(spark, small).count()


def test_one_keeper_per_duplicate_group(spark, small):
    exported = tables.invoice_lines(spark, small)
    fates = cleaning.line_fates(exported)
    typed = cleaning.typed_lines(apply_na_tokens(fates), keep=["fate"])
    keepers = (
        typed.filter("date_ok")
        .groupBy(*cleaning.KEY_COLUMNS)
        .agg(
            F.count_if(F.col("fate") != "duplicate").alias("k"),
            F.countDistinct(F.when(F.col("fate") != "duplicate", F.col("fate"))).alias("f"),
        )
    )
    assert keepers.filter((F.col("k") != 1) | (F.col("f") != 1)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    before = sorted(tuple(r) for r in jobs.customer_segments(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in jobs.customer_segments(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_monthly_revenue_sums_to_the_fact_table(spark, small):
    total = jobs.sales_clean(spark, small).agg(F.sum("Revenue")).first()[0]
    assert jobs.monthly_revenue(spark, small).agg(F.sum("Total_Revenue")).first()[0] == total


def test_approximate_counts_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    clean = jobs.sales_clean(spark, root)
    est = {r.Country: r for r in approx.approx_customers_by_country(clean).collect()}
    exact = {r.Country: r for r in jobs.revenue_by_country(spark, root).collect()}
    assert est.keys() == exact.keys()
    for country, e in exact.items():
        for estimate, value in ((est[country].customers_est, e.Customers), (est[country].orders_est, e.Orders)):
            if value <= 1:
                assert estimate == value
            else:
                assert abs(estimate - value) <= 0.02 * value


def test_approximate_quartiles_within_rank_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    q = jobs.approx_recency_quartiles(spark, root).first()
    values = sorted(r.Recency for r in jobs.rfm_metrics(spark, root).collect())
    n = len(values)

    for p, got in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
        lo = min(max(math.floor((p - 0.01) * n), 1), n)
        hi = min(max(math.ceil((p + 0.01) * n), 1), n)
        assert values[lo - 1] <= got <= values[hi - 1]
    assert q.q25 <= q.q50 <= q.q75


def test_approximate_top_products(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb_over(root)
    got = {(r.StockCode, r.Description): r.est_revenue for r in jobs.approx_top_products(spark, root).collect()}
    exact = {
        (r.StockCode, r.Description): float(r.Total_Revenue)
        for r in jobs.product_revenue_pareto(spark, root).collect()
    }
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    for key, value in exact.items():
        if value > 1.02 * twentieth:
            assert key in got
    for key, value in got.items():
        assert exact[key] >= 0.98 * twentieth
        assert abs(value - exact[key]) <= 0.01 * exact[key]
    con.close()


def test_pareto_share_rises_to_one_hundred(spark, small):
    rows = sorted(jobs.product_revenue_pareto(spark, small).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    shares = [r.cum_share for r in rows]
    assert all(a <= b for a, b in zip(shares, shares[1:]))
    assert shares[-1] == 100.0


def test_country_labels(spark, small):
    groups = jobs.country_groups(spark, small).collect()
    named = [r for r in groups if r.Country_Group == r.Country]
    assert len(named) == min(10, len(groups))
    assert all(r.Country_Group == "Other" for r in groups if r.Country_Group != r.Country)


def test_breakdowns_add_up(spark, small):
    by_country = {r.Country: r.Total_Revenue for r in jobs.revenue_by_country(spark, small).collect()}
    per_month = {}
    for r in jobs.revenue_by_country_month(spark, small).collect():
        per_month[r.Country] = per_month.get(r.Country, 0) + r.Total_Revenue
    assert per_month == by_country
    shares = [r.revenue_share for r in jobs.guest_revenue_share(spark, small).collect()]
    assert abs(sum(shares) - 100.0) < 1e-9
    total = jobs.sales_clean(spark, small).agg(F.sum("Revenue")).first()[0]
    assert sum(r.revenue for r in jobs.line_kind_revenue(spark, small).collect()) == total


def test_refund_laws(spark, small):
    matches = jobs.refund_matches(spark, small).collect()
    assert all(r.sale_date is None or r.sale_date <= r.InvoiceDate for r in matches)
    months = jobs.monthly_net_revenue(spark, small).collect()
    assert sum(r.matched_refunds + r.unmatched_refunds for r in months) == sum(r.refund for r in matches)
    gross = {(r.Year, r.Month): r.gross_revenue for r in months if r.gross_revenue}
    assert gross == {(r.Year, r.Month): r.Total_Revenue for r in jobs.monthly_revenue(spark, small).collect()}


def test_migration_adds_up(spark, small):
    into, out_of = {}, {}
    for r in jobs.segment_migration(spark, small).collect():
        into.setdefault((r.Year, r.Month), Counter())[r.to_segment] += r.customers
        if r.from_segment != "New":
            out_of.setdefault((r.Year, r.Month), Counter())[r.from_segment] += r.customers
    months = sorted(into)
    assert all(out_of[later] == into[month] for month, later in zip(months, months[1:]))
    assert into[months[-1]] == Counter(r.Segment for r in jobs.customer_segments(spark, small).collect())

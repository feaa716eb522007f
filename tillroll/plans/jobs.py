"""One job per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables from ``tables_dir`` (``invoice_lines``,
``export_files``, ``stock_codes`` as Parquet) and returns the lazy result;
nothing is collected. Jobs that need several derived tables build them from
one classified-groups DataFrame, so Spark plans a single scan and shuffle of
the lines and reuses it for every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    approx, baskets, cleaning, corrections, customers, demand, kpis, migration, pricing, quality, refunds, reports, rfm, rollups,
)
from tillroll.plans import batch
from tillroll.plans.storage import materialize, scratch_folder
from tillroll.sources import csv, tables

# Catalog database the reporting entry points publish into.
REPORTS_DATABASE = "retail_reports"


class _Run:
    """Derived tables of one run over a tables folder.

    With ``shared=True`` the classified line groups are written once as a
    Parquet table before the query is planned, because the query reads the clean lines in several branches. Spark reuses an
    exchange only when two branches are identical after column pruning,
    which different rollups of the same lines are not; without the written
    table each branch would redo the scan and the duplicate shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, shared: bool = True):
        self.spark = spark
        self.root = root
        self.lines = tables.raw_lines(spark, root)
        groups = cleaning.classify_groups(self.lines)
        if shared:
            groups = materialize(groups, "line-groups")
        self.groups = groups
        self.clean = cleaning.clean_from_groups(self.groups)
        self.cancellations = cleaning.cancellations_from_groups(self.groups)
        self._rfm = None

    def dated(self) -> DataFrame:
        return cleaning.parse_dates(self.lines)

    def dedup(self) -> DataFrame:
        return cleaning.drop_exact_duplicates(self.dated())

    def split(self) -> DataFrame:
        return cleaning.split_cancellations(self.dedup())

    def priced(self) -> DataFrame:
        return cleaning.filter_bad_prices(cleaning.active_lines(self.split()))

    def rfm(self) -> DataFrame:
        """Customer metrics, written once: scoring reads them in several branches."""
        if self._rfm is None:
            totals = materialize(rfm.customer_totals(self.clean), "customer-totals")
            self._rfm = materialize(rfm.rfm_from_totals(totals), "rfm-metrics")
        return self._rfm

    def monthly(self) -> DataFrame:
        return rollups.monthly_revenue(self.clean)

    def by_country(self) -> DataFrame:
        return rollups.revenue_by_country(self.country_totals())

    def country_totals(self) -> DataFrame:
        """One row per country, written once: labelling reads it twice."""
        return materialize(rollups.country_totals(self.clean), "country-totals")

    def top_products(self) -> DataFrame:
        return rollups.top_products(self.clean)

    def segments(self) -> DataFrame:
        return rfm.customer_segments(self.rfm())

    def funnel(self) -> DataFrame:
        return kpis.conversion_funnel(self.clean, self.rfm())

    def log(self) -> DataFrame:
        return cleaning.cleaning_log_from_counts(cleaning.step_counts(self.groups))


# Cleaning, step by step.


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).dated()


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.calendar_columns(_Run(spark, root, shared=False).dated())


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).dedup()


def split_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).split()


def filter_bad_prices(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).priced()


def filter_bad_quantities(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.filter_bad_quantities(_Run(spark, root, shared=False).priced())


def flag_guests(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.flag_guests(filter_bad_quantities(spark, root))


def line_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.line_revenue(flag_guests(spark, root))


def sales_clean(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).clean


def cancellations(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).cancellations


def cleaning_log(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).log()


def line_fates(spark: SparkSession, root: str) -> DataFrame:
    # line_fates partitions the lines by export position itself, so the scan is not spread.
    exported = tables.read_table(spark, root, tables.INVOICE_LINES)
    return batch.write_line_fates(exported, scratch_folder(spark, "line-fates"))


# Rollups.


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).monthly()


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).by_country()


def country_groups(spark: SparkSession, root: str) -> DataFrame:
    return rollups.country_groups(_Run(spark, root, shared=False).country_totals())


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).top_products()


def product_revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    totals = rollups.product_totals(_Run(spark, root, shared=False).clean)
    return rollups.product_revenue_pareto(materialize(totals, "product-totals"))


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return rollups.monthly_revenue_growth(materialize(_Run(spark, root, shared=False).monthly(), "monthly-revenue"))


def line_kind_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rollups.line_kind_revenue(_Run(spark, root, shared=False).clean, tables.stock_codes(spark, root))


def line_kind_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return rollups.line_kind_revenue_by_country(_Run(spark, root, shared=False).clean, tables.stock_codes(spark, root))


def guest_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return rollups.guest_revenue_share(_Run(spark, root, shared=False).clean)


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    return rollups.revenue_by_country_month(_Run(spark, root, shared=False).clean)


def revenue_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    return rollups.revenue_by_weekday_hour(_Run(spark, root, shared=False).clean)


def cancelled_products(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cancelled_products(_Run(spark, root, shared=False).cancellations)


def product_description_variants(spark: SparkSession, root: str) -> DataFrame:
    texts = rollups.product_texts(_Run(spark, root, shared=False).clean)
    return rollups.product_description_variants(materialize(texts, "product-texts"))


def customer_country_spread(spark: SparkSession, root: str) -> DataFrame:
    return rollups.customer_country_spread(_Run(spark, root, shared=False).clean)


def cancellation_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cancellation_rate_by_country(_Run(spark, root, shared=False).groups)


def cancellation_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cancellation_rate_by_month(_Run(spark, root, shared=False).groups)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cohort_retention(materialize(rollups.active_months(_Run(spark, root, shared=False).clean), "active-months"))


# Customers.


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).rfm()


def recency_score(spark: SparkSession, root: str) -> DataFrame:
    return rfm.recency_score(_Run(spark, root, shared=False).rfm())


def rank_score(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rank_scores(_Run(spark, root, shared=False).rfm())


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root, shared=False).segments()


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return migration.segment_migration(_Run(spark, root).clean)


def lapsing_customers(spark: SparkSession, root: str) -> DataFrame:
    days = customers.purchase_days(_Run(spark, root, shared=False).clean)
    return customers.lapsing_customers(materialize(days, "purchase-days"))


def customer_id_variants(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_id_variants(_Run(spark, root, shared=False).clean)


# Prices and demand.


def list_price_discounts(spark: SparkSession, root: str) -> DataFrame:
    return pricing.list_price_discounts(_Run(spark, root, shared=False).clean, tables.stock_codes(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return pricing.revenue_change_drivers(_Run(spark, root, shared=False).clean)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    months = demand.product_months(_Run(spark, root, shared=False).clean)
    return demand.product_demand_forecast(materialize(months, "product-months"), tables.stock_codes(spark, root))


# Corrections.


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return corrections.revenue_restatements(tables.raw_lines(spark, root))


def date_repairs(spark: SparkSession, root: str) -> DataFrame:
    return corrections.date_repairs(tables.invoice_lines(spark, root), tables.export_files(spark, root))


# Refunds.


def refund_matches(spark: SparkSession, root: str) -> DataFrame:
    run = _Run(spark, root)
    return refunds.refund_matches(run.clean, run.cancellations)


def monthly_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    run = _Run(spark, root)
    matches = materialize(refunds.refund_matches(run.clean, run.cancellations), "refund-matches")
    return refunds.monthly_net_revenue(run.clean, matches)


# Products bought together.


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequently_bought_together(_Run(spark, root, shared=False).clean, tables.stock_codes(spark, root))


def next_product_offers(spark: SparkSession, root: str) -> DataFrame:
    clean = _Run(spark, root).clean
    links = materialize(baskets.frequently_bought_together(clean, tables.stock_codes(spark, root)), "product-links")
    return baskets.next_product_offers(clean, links)


# Headline figures.


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return _Run(spark, root).funnel()


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return kpis.average_order_value(_Run(spark, root, shared=False).clean)


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    rate = rollups.invoice_rate(_Run(spark, root, shared=False).groups, [])
    return rate.select("cancelled_invoices", "clean_invoices", "cancel_rate")


def best_performers(spark: SparkSession, root: str) -> DataFrame:
    run = _Run(spark, root)
    products = rollups.product_totals(run.clean)
    return kpis.best_performers(run.monthly(), rollups.country_totals(run.clean), products)


def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    run = _Run(spark, root)
    rfm_table = run.rfm()
    return kpis.summary_kpis(
        cleaning.step_counts(run.groups),
        run.clean,
        kpis.funnel_counts(run.clean, rfm_table),
        kpis.average_order_value(run.clean),
        kpis.cancellation_rate(run.clean, run.cancellations),
        kpis.best_performers(run.monthly(), rollups.country_totals(run.clean), rollups.product_totals(run.clean)),
    )


# Reports over the derived tables.


def report_headline(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_headline(_Run(spark, root, shared=False).clean)


def report_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_monthly_trend(_Run(spark, root, shared=False).monthly())


def report_top_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_top_countries(_Run(spark, root, shared=False).by_country())


def report_top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_top_products(_Run(spark, root, shared=False).top_products())


def report_segment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_segment_breakdown(_Run(spark, root, shared=False).segments())


def report_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_funnel(_Run(spark, root).funnel())


def report_cancellations_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_cancellations_by_country(_Run(spark, root, shared=False).cancellations)


def report_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_cleaning_audit(_Run(spark, root, shared=False).log())


# Delivery checks.


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.manifest_reconciliation(tables.export_files(spark, root), tables.invoice_lines(spark, root))


def late_line_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_line_profile(tables.invoice_lines(spark, root), tables.export_files(spark, root))


# Approximate rollups.


def approx_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_customers_by_country(_Run(spark, root, shared=False).clean)


def approx_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_orders_by_month(_Run(spark, root, shared=False).clean)


def approx_recency_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_recency_quartiles(_Run(spark, root, shared=False).rfm())


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_Run(spark, root, shared=False).clean)


# Whole runs: they write their tables under a new folder in the session's
# checkpoint folder and return row counts or report rows.


def clean_and_analyse(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "clean-and-analyse")
    batch.check_manifest(tables.export_files(spark, root), tables.invoice_lines(spark, root), f"{out}/_manifest_problems")
    return batch.clean_and_analyse(spark, tables.raw_lines(spark, root), out)


def _published(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "publish")
    lines = tables.raw_lines(spark, root)
    batch.clean_and_analyse(spark, lines, out)
    batch.write_sales_raw(lines, out)
    return batch.publish_run(spark, out, REPORTS_DATABASE, scratch_folder(spark, "reports-database"))


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root)


def sql_reports(spark: SparkSession, root: str) -> DataFrame:
    _published(spark, root).collect()
    return batch.sql_reports(spark, REPORTS_DATABASE)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    return csv.csv_export(_Run(spark, root, shared=False).clean, scratch_folder(spark, "csv-export"), compression="gzip")

"""Every query against its reference SQL in DuckDB, on the smallest tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_over
from tillroll.operators import baskets, cleaning, corrections, customers, kpis, migration, pricing, quality, refunds, reports, rfm, rollups
from tillroll.plans import jobs

CHECKED = {
    "parse_dates": cleaning.PARSE_DATES_SQL,
    "calendar_columns": cleaning.CALENDAR_COLUMNS_SQL,
    "drop_exact_duplicates": cleaning.DROP_EXACT_DUPLICATES_SQL,
    "split_cancellations": cleaning.SPLIT_CANCELLATIONS_SQL,
    "filter_bad_prices": cleaning.FILTER_BAD_PRICES_SQL,
    "filter_bad_quantities": cleaning.FILTER_BAD_QUANTITIES_SQL,
    "flag_guests": cleaning.FLAG_GUESTS_SQL,
    "line_revenue": cleaning.LINE_REVENUE_SQL,
    "sales_clean": cleaning.SALES_CLEAN_SQL,
    "cancellations": cleaning.CANCELLATIONS_SQL,
    "cleaning_log": cleaning.CLEANING_LOG_SQL,
    "line_fates": cleaning.LINE_FATES_SQL,
    "monthly_revenue": rollups.MONTHLY_REVENUE_SQL,
    "revenue_by_country": rollups.REVENUE_BY_COUNTRY_SQL,
    "country_groups": rollups.COUNTRY_GROUPS_SQL,
    "top_products": rollups.TOP_PRODUCTS_SQL,
    "product_revenue_pareto": rollups.PRODUCT_REVENUE_PARETO_SQL,
    "monthly_revenue_growth": rollups.MONTHLY_REVENUE_GROWTH_SQL,
    "line_kind_revenue": rollups.LINE_KIND_REVENUE_SQL,
    "line_kind_revenue_by_country": rollups.LINE_KIND_REVENUE_BY_COUNTRY_SQL,
    "guest_revenue_share": rollups.GUEST_REVENUE_SHARE_SQL,
    "revenue_by_country_month": rollups.REVENUE_BY_COUNTRY_MONTH_SQL,
    "revenue_by_weekday_hour": rollups.REVENUE_BY_WEEKDAY_HOUR_SQL,
    "cancelled_products": rollups.CANCELLED_PRODUCTS_SQL,
    "product_description_variants": rollups.PRODUCT_DESCRIPTION_VARIANTS_SQL,
    "customer_country_spread": rollups.CUSTOMER_COUNTRY_SPREAD_SQL,
    "cancellation_rate_by_country": rollups.CANCELLATION_RATE_BY_COUNTRY_SQL,
    "cancellation_rate_by_month": rollups.CANCELLATION_RATE_BY_MONTH_SQL,
    "cohort_retention": rollups.COHORT_RETENTION_SQL,
    "rfm_metrics": rfm.RFM_METRICS_SQL,
    "recency_score": rfm.RECENCY_SCORE_SQL,
    "rank_score": rfm.RANK_SCORE_SQL,
    "customer_segments": rfm.CUSTOMER_SEGMENTS_SQL,
    "segment_migration": migration.SEGMENT_MIGRATION_SQL,
    "lapsing_customers": customers.LAPSING_CUSTOMERS_SQL,
    "customer_id_variants": customers.CUSTOMER_ID_VARIANTS_SQL,
    "list_price_discounts": pricing.LIST_PRICE_DISCOUNTS_SQL,
    "revenue_change_drivers": pricing.REVENUE_CHANGE_DRIVERS_SQL,
    "revenue_restatements": corrections.REVENUE_RESTATEMENTS_SQL,
    "date_repairs": corrections.DATE_REPAIRS_SQL,
    "refund_matches": refunds.REFUND_MATCHES_SQL,
    "monthly_net_revenue": refunds.MONTHLY_NET_REVENUE_SQL,
    "frequently_bought_together": baskets.FREQUENTLY_BOUGHT_TOGETHER_SQL,
    "next_product_offers": baskets.NEXT_PRODUCT_OFFERS_SQL,
    "conversion_funnel": kpis.CONVERSION_FUNNEL_SQL,
    "average_order_value": kpis.AVERAGE_ORDER_VALUE_SQL,
    "cancellation_rate": kpis.CANCELLATION_RATE_SQL,
    "best_performers": kpis.BEST_PERFORMERS_SQL,
    "summary_kpis": kpis.SUMMARY_KPIS_SQL,
    "report_headline": reports.REPORT_HEADLINE_SQL,
    "report_monthly_trend": reports.REPORT_MONTHLY_TREND_SQL,
    "report_top_countries": reports.REPORT_TOP_COUNTRIES_SQL,
    "report_top_products": reports.REPORT_TOP_PRODUCTS_SQL,
    "report_segment_breakdown": reports.REPORT_SEGMENT_BREAKDOWN_SQL,
    "report_funnel": reports.REPORT_FUNNEL_SQL,
    "report_cancellations_by_country": reports.REPORT_CANCELLATIONS_BY_COUNTRY_SQL,
    "report_cleaning_audit": reports.REPORT_CLEANING_AUDIT_SQL,
    "manifest_reconciliation": quality.MANIFEST_RECONCILIATION_SQL,
    "late_line_profile": quality.LATE_LINE_PROFILE_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {folder: duckdb_over(os.path.join(data_dir, folder)) for folder in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_reference_sql(spark, data_dir, connections, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, folder))
    ok, message = compare(df, connections[folder], CHECKED[name])
    assert ok, message

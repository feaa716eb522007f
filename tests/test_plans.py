"""Plan checks: no Python on the row path, and no window over all lines or customers."""

from __future__ import annotations

import os
import re

import pytest

from tillroll.plans import jobs

PLANNED = [
    "sales_clean",
    "cleaning_log",
    "line_fates",
    "monthly_revenue",
    "revenue_by_country",
    "top_products",
    "customer_segments",
    "conversion_funnel",
    "summary_kpis",
    "product_revenue_pareto",
    "cohort_retention",
    "late_line_profile",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_and_no_global_window_over_rows(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # The only global windows allowed run over one row per range of a distributed rank.
            assert "windowspecdefinition(_range" in line, line


def test_fact_scan_reads_only_business_columns(spark, data_dir):
    df = jobs.monthly_revenue(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("exported_at" not in line for line in scans)

"""The whole batch run and the reporting entry points.

``clean_and_analyse`` reads the raw lines once: the duplicate groups are
built by one shuffle and written as a table, the fact table and the
cancellations are written from it, and every analysis (written by concurrent jobs) then reads the
written fact table (columnar, pruned to the columns it needs) instead of
recomputing the cleaning. Written tables cut the lineage, so a lost
executor only recomputes its share of the current stage. Each output is
replaced on every run, so a rerun after a stop part-way gives the same
tables and counts.

``publish_tables`` and ``sql_reports`` are the next two entry points: they
register the written folders as catalog tables and run the eight reports
over them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, kpis, quality, reports, rfm, rollups
from tillroll.plans.storage import read_written
from tillroll.sources import catalog

ANALYSIS_OUTPUTS = [
    "sales_clean",
    "cancellations",
    "cleaning_log",
    "monthly_revenue",
    "revenue_by_country",
    "top_products",
    "customer_segments",
    "conversion_funnel",
    "summary_kpis",
]


def _write(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return read_written(df, folder)


def clean_and_analyse(spark: SparkSession, lines: DataFrame, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Clean ``lines`` (raw text after the token rule) and write the nine outputs under ``out_dir``.

    After the fact table is written, the outputs that do not depend on each
    other are written by concurrent Spark jobs (``parallel_jobs`` at a time),
    so small rollups do not leave the cluster idle one after another.
    Returns one row per written output: table_name and rows.
    """
    out = out_dir.rstrip("/")
    groups = _write(cleaning.classify_groups(lines), f"{out}/_line_groups")
    clean = _write(cleaning.clean_from_groups(groups), f"{out}/sales_clean")
    cancelled = _write(cleaning.cancellations_from_groups(groups), f"{out}/cancellations")
    counts = _write(cleaning.step_counts(groups), f"{out}/_step_counts")

    def customers() -> DataFrame:
        metrics = _write(rfm.rfm_metrics(clean), f"{out}/_rfm_metrics")
        return _write(rfm.customer_segments(metrics), f"{out}/customer_segments")

    def countries() -> DataFrame:
        totals = _write(rollups.country_totals(clean), f"{out}/_country_totals")
        return _write(rollups.revenue_by_country(totals), f"{out}/revenue_by_country")

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        first = {
            "cleaning_log": pool.submit(_write, cleaning.cleaning_log_from_counts(counts), f"{out}/cleaning_log"),
            "monthly_revenue": pool.submit(_write, rollups.monthly_revenue(clean), f"{out}/monthly_revenue"),
            "revenue_by_country": pool.submit(countries),
            "top_products": pool.submit(_write, rollups.top_products_of_written(clean), f"{out}/top_products"),
            "customer_segments": pool.submit(customers),
        }
        done = {name: future.result() for name, future in first.items()}
        segments = done["customer_segments"]
        best = kpis.best_performers(done["monthly_revenue"], done["revenue_by_country"], done["top_products"])
        summary = kpis.summary_kpis(
            counts,
            clean,
            kpis.funnel_counts(clean, segments),
            kpis.average_order_value(clean),
            kpis.cancellation_rate(clean, cancelled),
            best,
        )
        second = [
            pool.submit(_write, kpis.conversion_funnel(clean, segments), f"{out}/conversion_funnel"),
            pool.submit(_write, summary, f"{out}/summary_kpis"),
        ]
        for future in second:
            future.result()
    return written_counts(spark, out, ANALYSIS_OUTPUTS)


def write_line_fates(exported: DataFrame, folder: str) -> DataFrame:
    """Write every raw row with its fate, partitioned by fate, and return them all.

    The partitions other than ``fate=clean`` are the quarantine: each rejected
    row with its source position (export_id, line_no), its raw texts and the
    first rule it failed.
    """
    fates = cleaning.line_fates(exported)
    fates.write.mode("overwrite").partitionBy("fate").parquet(folder)
    return read_written(fates, folder).select(*fates.columns)


def quarantine(line_fates_folder: str, spark: SparkSession) -> DataFrame:
    """The rejected rows of a written line-fates table."""
    return spark.read.parquet(line_fates_folder).filter(F.col("fate") != "clean")


def check_manifest(manifest: DataFrame, exported: DataFrame, folder: str) -> DataFrame:
    """Reconcile delivered files with the manifest before cleaning; write and return the problems.

    Every file whose status is not 'ok' (missing, unannounced, unknown or
    mismatched count, or loaded twice) is written to ``folder``.
    """
    checked = quality.manifest_reconciliation(manifest, exported)
    problems = checked.filter((F.col("status") != "ok") | (F.col("repeated_rows") > 0))
    problems.write.mode("overwrite").parquet(folder)
    return exported.sparkSession.read.parquet(folder)


def written_counts(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """(table_name, rows) for written output folders."""
    counts = [
        spark.read.parquet(f"{out_dir}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def write_sales_raw(lines: DataFrame, out_dir: str) -> None:
    """Keep the raw lines (after the token rule) beside the outputs, for publishing."""
    lines.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/sales_raw")


def publish_run(spark: SparkSession, out_dir: str, database: str, location: str | None = None) -> DataFrame:
    """Publish the nine report inputs written under ``out_dir`` as ``database`` tables."""
    out = out_dir.rstrip("/")
    sources = {name: f"{out}/{name}" for name in catalog.PUBLISHED_TABLES}
    return catalog.publish_tables(spark, sources, database, location)


def sql_reports(spark: SparkSession, database: str) -> DataFrame:
    """Run the eight reports over the published tables.

    One row per report row: the report name, the row's position in the
    report's order, and the row as JSON.
    """
    results = []
    for name, (table, _) in reports.REPORTS.items():
        df = reports.run_report(spark, name, f"{database}.{table}")
        results.append(
            df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
            .withColumn("position", F.monotonically_increasing_id())
            .select(F.lit(name).alias("report"), "position", "row")
        )
    return reduce(DataFrame.unionByName, results)

"""Data-quality checks on the export delivery: the manifest and line lateness.

Both join invoice lines to the export-file manifest on ``export_id``. The
manifest grows with the data (one row per file), so no broadcast is forced:
Spark broadcasts it when its measured size is small and otherwise runs a
sort-merge join, where adaptive execution splits a hot file's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import elapsed_micros, null_if_na_token, parse_day_first

MICROS_PER_HOUR = 3_600_000_000


def manifest_reconciliation(manifest: DataFrame, exported: DataFrame) -> DataFrame:
    """One row per export file announced or received, with counts and a status.

    status is the first that applies: 'unannounced' (lines but no manifest
    row), 'missing' (announced, no line received), 'unknown_count' (no
    declared count), 'count_mismatch', else 'ok'.
    """
    received = exported.groupBy("export_id").agg(
        F.countDistinct("line_no").alias("_received"),
        F.count(F.lit(1)).alias("_loaded"),
    )
    announced = manifest.select("export_id", "file_name", "declared_lines", F.lit(True).alias("_announced"))
    both = announced.join(received, "export_id", "full_outer")
    received_lines = F.coalesce(F.col("_received"), F.lit(0)).cast("long")
    loaded_rows = F.coalesce(F.col("_loaded"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_announced").isNull(), F.lit("unannounced"))
        .when(received_lines == 0, F.lit("missing"))
        .when(F.col("declared_lines").isNull(), F.lit("unknown_count"))
        .when(F.col("declared_lines") != received_lines, F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "export_id",
        "file_name",
        "declared_lines",
        received_lines.alias("received_lines"),
        loaded_rows.alias("loaded_rows"),
        (loaded_rows - received_lines).alias("repeated_rows"),
        status.alias("status"),
    ).orderBy("export_id")


def late_line_profile(exported: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per invoice month: lines, late (> 48 h) and very late (> 30 days) lines, lines
    outside their file's window, and the largest lag in hours.

    ``exported`` is invoice_lines as delivered; rows with an invalid date are
    left out, repeats are kept.
    """
    dated = exported.select(
        "export_id",
        "exported_at",
        parse_day_first(null_if_na_token("InvoiceDate")).alias("_ts"),
    ).filter(F.col("_ts").isNotNull())
    windows = manifest.select("export_id", "covers_from", "covers_to")
    lag = elapsed_micros("_ts", "exported_at")
    outside = F.col("covers_from").isNotNull() & (
        (F.col("_ts") < F.col("covers_from")) | (F.col("_ts") >= F.col("covers_to"))
    )
    return (
        dated.join(windows, "export_id", "left")
        .withColumn("_lag", lag)
        .groupBy(F.year("_ts").alias("Year"), F.month("_ts").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_lag") > 48 * MICROS_PER_HOUR).alias("late_lines"),
            F.count_if(F.col("_lag") > 30 * 24 * MICROS_PER_HOUR).alias("very_late_lines"),
            F.count_if(outside).alias("out_of_window_lines"),
            (F.max("_lag") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
        )
        .orderBy("Year", "Month")
    )


# Reference SQL (DuckDB) for the delivery checks, over the raw tables.
MANIFEST_RECONCILIATION_SQL = """
WITH received AS (
  SELECT export_id, count(DISTINCT line_no) AS received, count(*) AS loaded FROM invoice_lines GROUP BY export_id
)
SELECT coalesce(m.export_id, r.export_id) AS export_id, m.file_name, m.declared_lines,
  coalesce(r.received, 0) AS received_lines, coalesce(r.loaded, 0) AS loaded_rows,
  coalesce(r.loaded, 0) - coalesce(r.received, 0) AS repeated_rows,
  CASE WHEN m.export_id IS NULL THEN 'unannounced'
       WHEN coalesce(r.received, 0) = 0 THEN 'missing'
       WHEN m.declared_lines IS NULL THEN 'unknown_count'
       WHEN m.declared_lines <> coalesce(r.received, 0) THEN 'count_mismatch'
       ELSE 'ok' END AS status
FROM export_files m FULL OUTER JOIN received r ON m.export_id = r.export_id
ORDER BY 1
"""

LATE_LINE_PROFILE_SQL = """
WITH dated AS (
  SELECT export_id, exported_at,
    CASE WHEN InvoiceDate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%d/%m/%Y %H:%M') END AS ts
  FROM invoice_lines
), lagged AS (
  SELECT d.*, epoch_us(d.exported_at) - epoch_us(d.ts) AS lag, m.covers_from, m.covers_to
  FROM dated d LEFT JOIN export_files m ON d.export_id = m.export_id
  WHERE d.ts IS NOT NULL
)
SELECT CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month, count(*) AS lines,
  count(*) FILTER (WHERE lag > 48 * 3600000000) AS late_lines,
  count(*) FILTER (WHERE lag > 30 * 24 * 3600000000) AS very_late_lines,
  count(*) FILTER (WHERE covers_from IS NOT NULL AND (ts < covers_from OR ts >= covers_to)) AS out_of_window_lines,
  max(lag) / 3600000000.0::DOUBLE AS max_lag_hours
FROM lagged GROUP BY 1, 2 ORDER BY 1, 2
"""

"""Figures and dates put right after the fact: restated months and misread invoice dates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import parse_day_first
from tillroll.operators.cleaning import CLEANING_CTES_SQL, KEY_COLUMNS, fate_label, line_revenue, typed_from_groups, typed_lines

MONEY = "decimal(28,2)"

# Hour and minute after one space, then optional seconds and an optional fraction.
_TIME = r" ([0-9]{1,2}):([0-9]{2})(:[0-5][0-9])?(\.[0-9]{1,6})?\z"

# Ways to read a date: its pattern and the places of year, month and day in it.
READINGS = [
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME, (3, 2, 1)),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME, (3, 1, 2)),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME, (1, 2, 3)),
]


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """What each month-end report said about every month's revenue, and what had changed since the last.

    ``lines`` are raw lines with ``exported_at``. A report covers all lines exported by the end
    of its month; a line sent again counts from its first delivery, so one cleaning finds the
    report that each line first appears in, and every report is a running sum of those.
    """
    groups = typed_lines(lines, ["exported_at"]).groupBy(*KEY_COLUMNS, "date_ok").agg(
        F.min("exported_at").alias("sent"), F.max("_fate_code").alias("code")
    )
    sold = typed_from_groups(groups.where(fate_label(F.col("code")) == "clean"), F.trunc("sent", "month").alias("report"))
    months = (
        line_revenue(sold)
        .groupBy(F.year("InvoiceDate").alias("Year"), F.month("InvoiceDate").alias("Month"), "report")
        .agg(F.coalesce(F.sum("Revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
        .groupBy("Year", "Month").agg(F.collect_list(F.struct("report", "revenue")).alias("parts"), F.min("report").alias("first"))
    )
    reports = lines.agg(F.collect_set(F.trunc("exported_at", "month")).alias("reports"))

    def total(when: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("parts", when), F.lit(0).cast(MONEY), lambda so_far, p: (so_far + p["revenue"]).cast(MONEY))

    return (
        months.crossJoin(F.broadcast(reports))  # one row
        .withColumn("report", F.explode(F.filter("reports", lambda r: r >= F.col("first"))))
        .select(
            F.year("report").alias("report_year"), F.month("report").alias("report_month"), "Year", "Month",
            total(lambda p: p["report"] <= F.col("report")).alias("reported_revenue"),
            F.when(F.col("report") > F.col("first"), total(lambda p: p["report"] == F.col("report"))).alias("change"),
        )
    )


def _read(text: Column, pattern: str, places: tuple[int, int, int]) -> Column:
    def part(k: int) -> Column:
        return F.regexp_extract(text, pattern, k)

    seconds = F.concat(F.lit("0"), F.substring(part(6), 2, 2), part(7)).cast("decimal(16,6)")
    numbers = [part(k).cast("int") for k in (*places, 4, 5)]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*numbers, seconds))


def date_repairs(exported: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines whose date was invalid or misread, with the one reading that fits their export file.

    A file covers a known span of invoice times. Lines read outside it are tried day first,
    month first and year first; if exactly one time among these lies in the span, it is the
    true one. Lines already right, undecided, or from unannounced files are left out, and a
    line loaded twice is listed once.
    """
    def inside(time: Column) -> Column:
        return F.coalesce((time >= F.col("covers_from")) & (time < F.col("covers_to")), F.lit(False))

    times = F.array(*(_read(F.col("InvoiceDate"), *reading) for reading in READINGS))
    return (
        exported.select("export_id", "line_no", "InvoiceNo", "InvoiceDate", parse_day_first("InvoiceDate").alias("read_as"))
        .join(manifest.select("export_id", "covers_from", "covers_to"), "export_id")
        .where(~inside(F.col("read_as")))
        .withColumn("fitting", F.array_distinct(F.filter(times, inside)))
        .where(F.size("fitting") == 1)
        .select("export_id", "line_no", "InvoiceNo", "InvoiceDate", "read_as", F.col("fitting")[0].alias("repaired_date"))
        .distinct()
    )


# Reference SQL (DuckDB). Each report is worked out anew from the lines exported by then.
REVENUE_RESTATEMENTS_SQL = CLEANING_CTES_SQL + """
, reports AS (SELECT DISTINCT date_trunc('month', exported_at) AS report FROM invoice_lines)
, sent AS (
  SELECT l.*, CASE WHEN regexp_full_match(l.InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
    THEN try_strptime(l.InvoiceDate, '%d/%m/%Y %H:%M') END AS sold_at,
    CASE WHEN regexp_full_match(Quantity, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(Quantity AS DOUBLE) END AS q,
    CASE WHEN regexp_full_match(UnitPrice, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(UnitPrice AS DOUBLE) END AS p
  FROM lines l
), reported AS (
  SELECT report, year(sold_at) AS y, month(sold_at) AS m, sum(TRY_CAST(round_even(q * p * 100, 0) / 100 AS DECIMAL(18,2))) AS revenue
  FROM (
    SELECT DISTINCT report, InvoiceNo, StockCode, Description, sold_at, CustomerID, Country, q, p
    FROM reports JOIN sent ON exported_at < report + INTERVAL 1 MONTH
    WHERE sold_at IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND q > 0 AND q < 'inf'::DOUBLE AND p > 0 AND p < 'inf'::DOUBLE
  ) GROUP BY ALL
), numbered AS (SELECT report, row_number() OVER (ORDER BY report) AS n FROM reports)
SELECT CAST(year(r.report) AS INTEGER) AS report_year, CAST(month(r.report) AS INTEGER) AS report_month,
  CAST(r.y AS INTEGER) AS Year, CAST(r.m AS INTEGER) AS Month, r.revenue AS reported_revenue, r.revenue - b.revenue AS change
FROM reported r JOIN numbered n USING (report)
LEFT JOIN numbered o ON o.n = n.n - 1 LEFT JOIN reported b ON b.report = o.report AND b.y = r.y AND b.m = r.m
"""

DATE_REPAIRS_SQL = """
WITH windowed AS (
  SELECT DISTINCT export_id, line_no, InvoiceNo, InvoiceDate, covers_from, covers_to,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
      THEN try_strptime(InvoiceDate, '%d/%m/%Y %H:%M') END AS read_as,
    regexp_extract(InvoiceDate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})(:[0-9]{2})?([.][0-9]{1,6})?$', ['a', 'b', 'y', 't', 's', 'f']) AS slashed,
    regexp_extract(InvoiceDate, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}:[0-9]{2})(:[0-9]{2})?([.][0-9]{1,6})?$', ['y', 'm', 'd', 't', 's', 'f']) AS dashed
  FROM invoice_lines JOIN export_files USING (export_id)
), readings AS (
  SELECT *, unnest([
    concat(slashed.y, '-', slashed.b, '-', slashed.a, ' ', slashed.t, coalesce(nullif(slashed.s, ''), ':00'), slashed.f),
    concat(slashed.y, '-', slashed.a, '-', slashed.b, ' ', slashed.t, coalesce(nullif(slashed.s, ''), ':00'), slashed.f),
    concat(dashed.y, '-', dashed.m, '-', dashed.d, ' ', dashed.t, coalesce(nullif(dashed.s, ''), ':00'), dashed.f)
  ]) AS reading
  FROM windowed WHERE NOT coalesce(read_as >= covers_from AND read_as < covers_to, false)
)
SELECT export_id, line_no, InvoiceNo, InvoiceDate, read_as, min(TRY_CAST(reading AS TIMESTAMP)) AS repaired_date
FROM readings WHERE TRY_CAST(reading AS TIMESTAMP) >= covers_from AND TRY_CAST(reading AS TIMESTAMP) < covers_to
GROUP BY export_id, line_no, InvoiceNo, InvoiceDate, read_as HAVING count(DISTINCT TRY_CAST(reading AS TIMESTAMP)) = 1
"""

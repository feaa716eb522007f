"""Cleaning invoice lines into the fact table, with an audit of every removed row.

The rules apply in a fixed order and each removed row is charged to the first
rule it fails:

1. ``parse_dates``            -- InvoiceDate must be a valid day-first time.
2. ``drop_exact_duplicates``  -- lines equal once typed are kept once.
3. ``split_cancellations``    -- invoices starting with 'C' go to their own table.
4. ``filter_bad_prices``      -- unit price must be a finite number above 0.
5. ``filter_bad_quantities``  -- quantity must be a finite number above 0.
6. ``flag_guests``            -- blank customers become 'GUEST'; nothing removed.
7. ``line_revenue``           -- quantity x price, rounded half to even to pence.

Each step is a DataFrame -> DataFrame function so that it can be run and
tested on its own. The whole chain needs one shuffle: equal lines have the same
invoice number, so the lines are dealt out by invoice and the duplicate check is
a ``groupBy`` over the typed line inside each part. Lines of one invoice are
neighbours in the export and stay neighbours on the way, which compresses well.
Invoice numbers with very many lines (see ``invoice_sizes``) are left out of
that: their repeated lines are collapsed before the shuffle, so even a line
repeated across a third of the input costs one row per map task. Everything
after the duplicate check depends only on the group key, so those filters run
on the aggregated groups, and Catalyst pushes filters on the key below the
aggregate.

``classify_groups`` is the same work for the audit: it keeps the rows with a
bad date as groups of their own, so a single pass yields every step's count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    BUSINESS_COLUMNS,
    NA_TOKENS,
    calendar_exprs,
    is_blank,
    is_cancellation,
    line_fate,
    non_number_text,
    null_if_na_token,
    parse_day_first,
    is_number_text,
    parse_number,
    positive_finite,
    to_pence,
)

# Columns that decide whether two dated lines are the same line.
KEY_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "InvoiceDate",
    "CustomerID",
    "Country",
    "Quantity_num",
    "UnitPrice_num",
    "Quantity_text",
    "UnitPrice_text",
]

TYPED_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

CALENDAR_COLUMNS = ["Year", "Month", "MonthName", "DayOfWeek", "Hour"]

SALES_CLEAN_COLUMNS = TYPED_COLUMNS + CALENDAR_COLUMNS + ["CustomerType", "Revenue"]

CANCELLATION_COLUMNS = TYPED_COLUMNS + CALENDAR_COLUMNS

# Cleaning-log step names, in rule order.
STEP_DATES = "1-date-parse"
STEP_DUPLICATES = "2-duplicates"
STEP_CANCELLATIONS = "3-cancellations"
STEP_PRICES = "4-bad-prices"
STEP_QUANTITIES = "5-bad-quantity"
STEP_GUESTS = "6-guest-customers"

GUEST_ID = "GUEST"

# An invoice number with more lines than this is too much for one task.
BUSY_INVOICE_LINES = 1_000_000

# Lines dealt to one task: few enough to compare them in a task's memory.
LINES_PER_PART = 700_000


def _key_exprs(source: dict[str, Column], invoice_date: Column) -> list[Column]:
    """The typed duplicate key built from text columns and a parsed date, in KEY_COLUMNS order."""
    return [
        source["InvoiceNo"],
        source["StockCode"],
        source["Description"],
        invoice_date,
        source["CustomerID"],
        source["Country"],
        parse_number(source["Quantity"]),
        parse_number(source["UnitPrice"]),
        non_number_text(source["Quantity"]),
        non_number_text(source["UnitPrice"]),
    ]


def _typed_stage(df: DataFrame, source: dict[str, Column], keep: list[str]) -> DataFrame:
    """Evaluate the costly tests once per row, as columns the key is built from.

    ``_ts`` is the parsed date and ``_qn`` / ``_pn`` say whether Quantity /
    UnitPrice are plain numbers. Because each is referenced several times
    above, Catalyst keeps this projection instead of inlining (and repeating)
    the regular expressions.
    """
    return df.select(
        *keep,
        *[source[c].alias(f"_s_{c}") for c in BUSINESS_COLUMNS],
        parse_day_first(source["InvoiceDate"]).alias("_ts"),
        is_number_text(source["Quantity"]).alias("_qn"),
        is_number_text(source["UnitPrice"]).alias("_pn"),
    )


def _staged_key_exprs() -> list[Column]:
    """KEY_COLUMNS expressions over the columns of ``_typed_stage``."""
    def s(c: str) -> Column:
        return F.col(f"_s_{c}")

    return [
        s("InvoiceNo"),
        s("StockCode"),
        s("Description"),
        F.col("_ts"),
        s("CustomerID"),
        s("Country"),
        F.when(F.col("_qn"), s("Quantity").cast("double")),
        F.when(F.col("_pn"), s("UnitPrice").cast("double")),
        F.when(~F.col("_qn"), s("Quantity")),
        F.when(~F.col("_pn"), s("UnitPrice")),
    ]


def parse_dates(lines: DataFrame) -> DataFrame:
    """Type InvoiceDate day-first and drop rows whose date is missing or invalid.

    ``lines`` holds the eight business columns as text after the
    missing-value token rule; repeated rows are kept.
    """
    return lines.select(
        *[parse_day_first(c).alias(c) if c == "InvoiceDate" else F.col(c) for c in BUSINESS_COLUMNS]
    ).filter(F.col("InvoiceDate").isNotNull())


def calendar_columns(dated: DataFrame) -> DataFrame:
    """Add Year, Month, MonthName, DayOfWeek and Hour of InvoiceDate."""
    return dated.select("*", *calendar_exprs("InvoiceDate"))


def drop_exact_duplicates(dated: DataFrame) -> DataFrame:
    """One row per set of dated lines equal once typed, with its number of copies.

    Quantity and UnitPrice compare as numbers when they are plain numbers
    ('2.5' equals '2.50'), else as text; null matches null.
    """
    source = {c: F.col(c) for c in BUSINESS_COLUMNS}
    return (
        dated.select(
            *[e.alias(n) for e, n in zip(_key_exprs(source, F.col("InvoiceDate")), KEY_COLUMNS)]
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def typed_from_groups(groups: DataFrame, *extra: Column) -> DataFrame:
    """Duplicate groups as typed lines (parsed Quantity and UnitPrice), plus ``extra`` columns."""
    return groups.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity_num").alias("Quantity"),
        "InvoiceDate",
        F.col("UnitPrice_num").alias("UnitPrice"),
        "CustomerID",
        "Country",
        *extra,
    )


def split_cancellations(groups: DataFrame, prefix: str = "C") -> DataFrame:
    """Tag each duplicate group 'cancellation' (InvoiceNo starts with ``prefix``,
    case-sensitive) or 'active'."""
    branch = F.when(F.coalesce(F.col("InvoiceNo").startswith(prefix), F.lit(False)), "cancellation")
    return typed_from_groups(groups, branch.otherwise("active").alias("branch"))


def active_lines(split: DataFrame) -> DataFrame:
    """The active branch of ``split_cancellations``, without the branch column."""
    return split.filter(F.col("branch") == "active").drop("branch")


def filter_bad_prices(active: DataFrame) -> DataFrame:
    """Keep lines whose UnitPrice is a finite number above 0."""
    return active.filter(positive_finite("UnitPrice"))


def filter_bad_quantities(priced: DataFrame) -> DataFrame:
    """Keep lines whose Quantity is a finite number above 0 (fractions stay)."""
    return priced.filter(positive_finite("Quantity"))


def flag_guests(lines: DataFrame, placeholder: str = GUEST_ID) -> DataFrame:
    """Mark blank customers as guests with CustomerID ``placeholder``; other ids stay untrimmed."""
    guest = is_blank("CustomerID")
    return lines.select(
        *[
            F.when(guest, F.lit(placeholder)).otherwise(F.col(c)).alias(c) if c == "CustomerID" else F.col(c)
            for c in lines.columns
        ],
        F.when(guest, F.lit("Guest")).otherwise(F.lit("Registered")).alias("CustomerType"),
    )


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add Revenue: quantity x unit price rounded half to even to pence, decimal(18,2)."""
    return lines.withColumn("Revenue", to_pence("Quantity", "UnitPrice"))


# Fates of a raw row, in rule order, and the integer codes carried through
# the duplicate aggregation.
FATES = ["bad_date", "cancellation", "bad_price", "bad_quantity", "clean"]


def _fate_code(ts: Column, invoice: Column, quantity: Column, price: Column) -> Column:
    return (
        F.when(ts.isNull(), F.lit(0))
        .when(is_cancellation(invoice), F.lit(1))
        .when(~positive_finite(price), F.lit(2))
        .when(~positive_finite(quantity), F.lit(3))
        .otherwise(F.lit(4))
    )


def _fate_label(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(f) for f in FATES]), code + F.lit(1))


def typed_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Row-level typing: the duplicate key, ``date_ok`` and the fate code.

    The key columns are plain (not guarded by the date test), so that a
    filter on one of them, which Catalyst pushes below the duplicate
    aggregate, never drags the date parse into the scan's filter.

    ``keep`` names extra input columns to carry along (such as the export
    position of a line).
    """
    staged = _typed_stage(lines, {c: F.col(c) for c in BUSINESS_COLUMNS}, list(keep or []))
    ts = F.col("_ts")
    keys = _staged_key_exprs()
    return staged.select(
        *(keep or []),
        *[e.alias(name) for e, name in zip(keys, KEY_COLUMNS)],
        ts.isNotNull().alias("date_ok"),
        _fate_code(ts, keys[0], keys[6], keys[7]).alias("_fate_code"),
    )


def fate_label(code: Column) -> Column:
    """The fate name of an integer fate code."""
    return _fate_label(code)


def invoice_sizes(lines: DataFrame, limit: int = BUSY_INVOICE_LINES) -> tuple[int, list[str | None]]:
    """The parts to deal ``lines`` out to, and the invoice numbers (null included) with more than ``limit`` lines.

    Only the invoice column is read. There are fewer such numbers than lines / ``limit``.
    """
    counts = lines.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("n"))
    found = counts.agg(
        F.sum("n").alias("lines"),
        F.collect_list(F.when(F.col("n") > limit, F.struct("InvoiceNo"))).alias("busy"),
    ).first()
    parts = -(-(found.lines or 0) // LINES_PER_PART)
    return max(parts, lines.sparkSession.sparkContext.defaultParallelism), [row.InvoiceNo for row in found.busy]


def _is_one_of(c: str, values: list[str | None]) -> Column:
    """Whether a column holds one of ``values``, of which null may be one; never null."""
    known = F.coalesce(F.col(c).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(c).isNull() if None in values else known


def classify_groups(lines: DataFrame, busy_lines: int = BUSY_INVOICE_LINES) -> DataFrame:
    """Every raw row, aggregated into typed duplicate groups tagged with their fate.

    Rows with a bad date have a null InvoiceDate in the key and the fate
    'bad_date'; their ``copies`` add up to the number of such rows. ``fate`` is 'bad_date', 'cancellation',
    'bad_price', 'bad_quantity' or 'clean'; ``copies - 1`` rows of every
    dated group are duplicates.

    The fate depends only on the key, but it is carried as an aggregate
    (``max`` of an integer code) on purpose: a filter on a grouping column
    would be pushed below the aggregate and re-evaluate the whole parse in
    the scan's filter, while a filter on an aggregate stays above it.
    """
    parts, busy = invoice_sizes(lines, busy_lines)

    def grouped(typed: DataFrame) -> DataFrame:
        return typed.groupBy(*KEY_COLUMNS, "date_ok").agg(
            F.count(F.lit(1)).alias("copies"), F.max("_fate_code").alias("_fate_code")
        )

    if busy:
        is_busy = _is_one_of("InvoiceNo", busy)
        others = grouped(typed_lines(lines.filter(~is_busy)).repartition(parts, "InvoiceNo"))
        groups = others.unionByName(grouped(typed_lines(lines.filter(is_busy))))
    else:
        groups = grouped(typed_lines(lines).repartition(parts, "InvoiceNo"))
    return groups.select(*KEY_COLUMNS, "date_ok", "copies", _fate_label(F.col("_fate_code")).alias("fate"))


def clean_from_groups(groups: DataFrame) -> DataFrame:
    """``sales_clean`` from classified groups."""
    kept = typed_from_groups(groups.filter(F.col("fate") == "clean"))
    return (
        kept.transform(flag_guests)
        .transform(line_revenue)
        .transform(calendar_columns)
        .select(*SALES_CLEAN_COLUMNS)
    )


def cancellations_from_groups(groups: DataFrame) -> DataFrame:
    """``cancellations`` from classified groups."""
    kept = typed_from_groups(groups.filter(F.col("fate") == "cancellation"))
    return kept.transform(calendar_columns).select(*CANCELLATION_COLUMNS)


def sales_clean(lines: DataFrame) -> DataFrame:
    """The fact table: typed, deduplicated, validated lines with guest flag, revenue and calendar."""
    return clean_from_groups(classify_groups(lines))


def cancellations(lines: DataFrame) -> DataFrame:
    """Deduplicated lines of cancellation invoices with calendar columns; no value rule applies."""
    return cancellations_from_groups(classify_groups(lines))


def step_counts(groups: DataFrame) -> DataFrame:
    """One row with the number of rows each cleaning rule removed, and the guest rows kept."""
    fate = F.col("fate")
    copies = F.col("copies")
    return groups.agg(
        F.coalesce(F.sum(F.when(fate == "bad_date", copies)), F.lit(0)).alias("bad_date"),
        F.coalesce(F.sum(F.when(fate != "bad_date", copies - 1)), F.lit(0)).alias("duplicate"),
        F.count_if(fate == "cancellation").alias("cancellation"),
        F.count_if(fate == "bad_price").alias("bad_price"),
        F.count_if(fate == "bad_quantity").alias("bad_quantity"),
        F.count_if((fate == "clean") & is_blank("CustomerID")).alias("guest_rows"),
        F.count_if(fate == "clean").alias("clean_rows"),
        F.coalesce(F.sum(copies), F.lit(0)).alias("raw_rows"),
    )


def cleaning_log_from_counts(counts: DataFrame) -> DataFrame:
    """The audit table (step, rows_removed, reason) from ``step_counts``."""
    guest_text = F.concat(
        F.format_number(F.col("guest_rows"), 0),
        F.lit(" sales without a customer number stay in the table under the customer GUEST"),
    )

    def step(name: str, removed: Column, reason: Column) -> Column:
        return F.struct(
            F.lit(name).alias("step"),
            removed.cast("long").alias("rows_removed"),
            reason.alias("reason"),
        )

    rows = F.array(
        step(STEP_DATES, F.col("bad_date"), F.lit("InvoiceDate missing or not a valid day-first date and time")),
        step(STEP_DUPLICATES, F.col("duplicate"), F.lit("repeated lines, equal once typed (resent lines, files loaded twice)")),
        step(STEP_CANCELLATIONS, F.col("cancellation"), F.lit("lines of cancelled invoices, listed in a table of their own")),
        step(STEP_PRICES, F.col("bad_price"), F.lit("unit price missing, not a number, zero or negative")),
        step(STEP_QUANTITIES, F.col("bad_quantity"), F.lit("quantity missing, not a number, zero or negative on an active invoice")),
        step(STEP_GUESTS, F.lit(0), guest_text),
    )
    return (
        counts.select(F.inline(rows))
        .filter((F.col("step") != STEP_DATES) | (F.col("rows_removed") > 0))
    )


def cleaning_log(lines: DataFrame) -> DataFrame:
    """One row per cleaning step with the raw rows it removed."""
    return cleaning_log_from_counts(step_counts(classify_groups(lines)))


def _earliest_lines(typed: DataFrame, key_names: list[str]) -> DataFrame:
    """The earliest physical line (export_id, line_no) of every duplicate group.

    Both numbers are packed into one decimal that keeps their order, so that
    the minimum is a plain hash aggregate; neither is ever negative.
    """
    position = F.expr("CAST(export_id AS DECIMAL(38,0)) * 10000000000000000000BD + line_no").cast("decimal(38,0)")
    first = typed.groupBy(*key_names).agg(F.min(position).alias("_p"))
    return first.select(
        F.expr("_p div 10000000000000000000BD").alias("export_id"),
        F.expr("_p % 10000000000000000000BD").cast("bigint").alias("line_no"),
        F.lit(True).alias("_is_keeper"),
    )


def _lines_with_keys(dealt: DataFrame) -> DataFrame:
    """Exported lines with the typed duplicate key (``_k0`` ...), whether the date is valid, and the group's fate.

    ``_k0`` is there already: the invoice number after the missing-value token rule.
    """
    source = {c: null_if_na_token(c) for c in BUSINESS_COLUMNS} | {"InvoiceNo": F.col("_k0")}
    staged = _typed_stage(dealt, source, dealt.columns)
    keys = [e.alias(f"_k{i}") for i, e in enumerate(_staged_key_exprs()) if i > 0]
    return staged.select(*dealt.columns, *keys, F.col("_ts").isNotNull().alias("_ok")).withColumn(
        "_fate", line_fate(F.col("_k0"), F.col("_k6"), F.col("_k7"))
    )


def _fates_of_busy_invoices(exported: DataFrame, key_names: list[str]) -> DataFrame:
    """Lines with ``_kept``, for groups of any size.

    Rows are collapsed per physical export line first, so a file loaded twice costs one row per
    line. The earliest line of each duplicate group is found by an aggregate (partial aggregation
    absorbs hot groups) and matched back on the unique ``(export_id, line_no)``.
    """
    physical = exported.groupBy(*exported.columns).agg(F.count(F.lit(1)).alias("_loads"))
    typed = _lines_with_keys(physical)
    keepers = _earliest_lines(typed.filter("_ok"), key_names)
    copies = typed.join(keepers, ["export_id", "line_no"], "left").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_loads").cast("int")))
    )
    return copies.withColumn("_kept", F.coalesce(F.col("_is_keeper"), F.lit(False)) & (F.col("_copy") == 1))


def line_fates(exported: DataFrame, busy_lines: int = BUSY_INVOICE_LINES) -> DataFrame:
    """Every raw row with its source position and fate.

    ``exported`` is invoice_lines as delivered (texts before the token rule,
    with ``export_id`` and ``line_no``). The fate is 'bad_date',
    'duplicate' (a surplus member of a duplicate group), 'cancellation',
    'bad_price', 'bad_quantity' or 'clean'. Each duplicate group keeps its
    earliest physical line.

    The raw lines are shuffled once, by invoice, and numbered inside each
    duplicate group. Invoice numbers with more than ``busy_lines`` lines take
    another way, which never puts a whole group into one task.
    """
    key_names = [f"_k{i}" for i in range(len(KEY_COLUMNS))]
    lines = exported.select("export_id", "line_no", *BUSINESS_COLUMNS, null_if_na_token("InvoiceNo").alias("_k0"))
    parts, busy = invoice_sizes(lines.select(F.col("_k0").alias("InvoiceNo")), busy_lines)
    others = lines.filter(~_is_one_of("_k0", busy)) if busy else lines
    place = F.row_number().over(Window.partitionBy(*key_names).orderBy("export_id", "line_no"))
    judged = _lines_with_keys(others.repartition(parts, "_k0")).withColumn("_kept", place == 1)

    def with_fate(rows: DataFrame) -> DataFrame:
        fate = F.when(~F.col("_ok"), "bad_date").when(F.col("_kept"), F.col("_fate")).otherwise("duplicate")
        return rows.select("export_id", "line_no", *BUSINESS_COLUMNS, fate.alias("fate"))

    if not busy:
        return with_fate(judged)
    return with_fate(judged).unionByName(
        with_fate(_fates_of_busy_invoices(lines.filter(_is_one_of("_k0", busy)), key_names))
    )


# Reference SQL (DuckDB) stating what the cleaning returns, used by the tests
# to check the Spark jobs. ``invoice_lines`` is the raw table. Each query below
# is this chain of common table expressions followed by its own SELECT.
CLEANING_CTES_SQL = r"""
WITH lines AS (
  SELECT export_id, line_no, exported_at,
    CASE WHEN InvoiceNo IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE InvoiceNo END AS InvoiceNo,
    CASE WHEN StockCode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE StockCode END AS StockCode,
    CASE WHEN Description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Description END AS Description,
    CASE WHEN Quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Quantity END AS Quantity,
    CASE WHEN InvoiceDate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE InvoiceDate END AS InvoiceDate,
    CASE WHEN UnitPrice IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UnitPrice END AS UnitPrice,
    CASE WHEN CustomerID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CustomerID END AS CustomerID,
    CASE WHEN Country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Country END AS Country
  FROM invoice_lines
),
dated AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%d/%m/%Y %H:%M') END AS InvoiceDate,
    UnitPrice, CustomerID, Country
  FROM lines
),
valid AS (SELECT * FROM dated WHERE InvoiceDate IS NOT NULL),
groups AS (
  SELECT InvoiceNo, StockCode, Description, InvoiceDate, CustomerID, Country,
    CASE WHEN regexp_full_match(Quantity, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(Quantity AS DOUBLE) END AS Quantity_num,
    CASE WHEN regexp_full_match(UnitPrice, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(UnitPrice AS DOUBLE) END AS UnitPrice_num,
    CASE WHEN NOT regexp_full_match(Quantity, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN Quantity END AS Quantity_text,
    CASE WHEN NOT regexp_full_match(UnitPrice, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN UnitPrice END AS UnitPrice_text,
    count(*) AS copies
  FROM valid
  GROUP BY ALL
),
split AS (
  SELECT InvoiceNo, StockCode, Description, Quantity_num AS Quantity, InvoiceDate, UnitPrice_num AS UnitPrice,
    CustomerID, Country,
    CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancellation' ELSE 'active' END AS branch
  FROM groups
),
priced AS (
  SELECT * EXCLUDE (branch) FROM split
  WHERE branch = 'active' AND coalesce(UnitPrice > 0 AND UnitPrice < 'inf'::DOUBLE, false)
),
quantified AS (
  SELECT * FROM priced WHERE coalesce(Quantity > 0 AND Quantity < 'inf'::DOUBLE, false)
),
flagged AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
    CASE WHEN guest THEN 'GUEST' ELSE CustomerID END AS CustomerID, Country,
    CASE WHEN guest THEN 'Guest' ELSE 'Registered' END AS CustomerType
  FROM (
    SELECT *, CustomerID IS NULL OR regexp_full_match(CustomerID, '[\s\x{0B}\x{85}\p{Z}]*') AS guest
    FROM quantified
  )
),
revenue AS (
  SELECT *, TRY_CAST(round_even(Quantity * UnitPrice * 100, 0) / 100 AS DECIMAL(18,2)) AS Revenue FROM flagged
),
sales_clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
    CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
    strftime(InvoiceDate, '%b %Y') AS MonthName, strftime(InvoiceDate, '%A') AS DayOfWeek,
    CAST(hour(InvoiceDate) AS INTEGER) AS Hour, CustomerType, Revenue
  FROM revenue
),
cancellations AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
    CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
    strftime(InvoiceDate, '%b %Y') AS MonthName, strftime(InvoiceDate, '%A') AS DayOfWeek,
    CAST(hour(InvoiceDate) AS INTEGER) AS Hour
  FROM split WHERE branch = 'cancellation'
),
step_counts AS (
  SELECT
    (SELECT count(*) FROM lines) AS raw_rows,
    (SELECT count(*) FROM dated WHERE InvoiceDate IS NULL) AS bad_date,
    (SELECT count(*) FROM valid) - (SELECT count(*) FROM groups) AS duplicate,
    (SELECT count(*) FROM split WHERE branch = 'cancellation') AS cancellation,
    (SELECT count(*) FROM split WHERE branch = 'active') - (SELECT count(*) FROM priced) AS bad_price,
    (SELECT count(*) FROM priced) - (SELECT count(*) FROM quantified) AS bad_quantity,
    (SELECT count(*) FROM sales_clean WHERE CustomerType = 'Guest') AS guest_rows,
    (SELECT count(*) FROM sales_clean) AS clean_rows
),
cleaning_log AS (
  SELECT step, rows_removed, reason FROM (
    SELECT 1 AS o, '1-date-parse' AS step, bad_date AS rows_removed,
           'InvoiceDate missing or not a valid day-first date and time' AS reason FROM step_counts
    UNION ALL SELECT 2, '2-duplicates', duplicate,
           'repeated lines, equal once typed (resent lines, files loaded twice)' FROM step_counts
    UNION ALL SELECT 3, '3-cancellations', cancellation,
           'lines of cancelled invoices, listed in a table of their own' FROM step_counts
    UNION ALL SELECT 4, '4-bad-prices', bad_price,
           'unit price missing, not a number, zero or negative' FROM step_counts
    UNION ALL SELECT 5, '5-bad-quantity', bad_quantity,
           'quantity missing, not a number, zero or negative on an active invoice' FROM step_counts
    UNION ALL SELECT 6, '6-guest-customers', 0,
           format('{:,}', guest_rows) || ' sales without a customer number stay in the table under the customer GUEST'
           FROM step_counts
  ) WHERE step <> '1-date-parse' OR rows_removed > 0
)
"""

PARSE_DATES_SQL = CLEANING_CTES_SQL + "SELECT * FROM valid"

CALENDAR_COLUMNS_SQL = CLEANING_CTES_SQL + """
SELECT *, CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
  strftime(InvoiceDate, '%b %Y') AS MonthName, strftime(InvoiceDate, '%A') AS DayOfWeek,
  CAST(hour(InvoiceDate) AS INTEGER) AS Hour
FROM valid
"""

DROP_EXACT_DUPLICATES_SQL = CLEANING_CTES_SQL + "SELECT * FROM groups"

SPLIT_CANCELLATIONS_SQL = CLEANING_CTES_SQL + "SELECT * FROM split"

FILTER_BAD_PRICES_SQL = CLEANING_CTES_SQL + "SELECT * FROM priced"

FILTER_BAD_QUANTITIES_SQL = CLEANING_CTES_SQL + "SELECT * FROM quantified"

FLAG_GUESTS_SQL = CLEANING_CTES_SQL + "SELECT * FROM flagged"

LINE_REVENUE_SQL = CLEANING_CTES_SQL + "SELECT * FROM revenue"

SALES_CLEAN_SQL = CLEANING_CTES_SQL + "SELECT * FROM sales_clean"

CANCELLATIONS_SQL = CLEANING_CTES_SQL + "SELECT * FROM cancellations"

CLEANING_LOG_SQL = CLEANING_CTES_SQL + "SELECT * FROM cleaning_log"

# Every raw row with its fate; each duplicate group keeps its earliest export
# position (export_id, then line_no), first load.
_NA_LIST_SQL = ", ".join("'" + t + "'" for t in NA_TOKENS)

LINE_FATES_SQL = (
    "WITH physical AS (\n  SELECT export_id, line_no, "
    + ", ".join(f"{c} AS raw_{c}" for c in BUSINESS_COLUMNS)
    + ", "
    + ", ".join(f"CASE WHEN {c} IN ({_NA_LIST_SQL}) THEN NULL ELSE {c} END AS n_{c}" for c in BUSINESS_COLUMNS)
    + ",\n    row_number() OVER (PARTITION BY export_id, line_no) AS load_no\n  FROM invoice_lines\n)"
    + r"""
, typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(n_InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(n_InvoiceDate, '%d/%m/%Y %H:%M') END AS ts,
    CASE WHEN regexp_full_match(n_Quantity, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(n_Quantity AS DOUBLE) END AS q,
    CASE WHEN regexp_full_match(n_UnitPrice, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(n_UnitPrice AS DOUBLE) END AS p,
    CASE WHEN NOT regexp_full_match(n_Quantity, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN n_Quantity END AS qt,
    CASE WHEN NOT regexp_full_match(n_UnitPrice, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN n_UnitPrice END AS pt
  FROM physical
), keyed AS (
  SELECT *,
    min(export_id * 4294967296 + line_no) OVER (
      PARTITION BY n_InvoiceNo, n_StockCode, n_Description, ts, n_CustomerID, n_Country, q, p, qt, pt
    ) AS keeper,
    CASE WHEN coalesce(starts_with(n_InvoiceNo, 'C'), false) THEN 'cancellation'
         WHEN NOT coalesce(p > 0 AND p < 'inf'::DOUBLE, false) THEN 'bad_price'
         WHEN NOT coalesce(q > 0 AND q < 'inf'::DOUBLE, false) THEN 'bad_quantity'
         ELSE 'clean' END AS group_fate
  FROM typed
)
SELECT export_id, line_no, raw_InvoiceNo AS InvoiceNo, raw_StockCode AS StockCode, raw_Description AS Description,
  raw_Quantity AS Quantity, raw_InvoiceDate AS InvoiceDate, raw_UnitPrice AS UnitPrice, raw_CustomerID AS CustomerID,
  raw_Country AS Country,
  CASE WHEN ts IS NULL THEN 'bad_date'
       WHEN export_id * 4294967296 + line_no = keeper AND load_no = 1 THEN group_fate
       ELSE 'duplicate' END AS fate
FROM keyed
"""
)

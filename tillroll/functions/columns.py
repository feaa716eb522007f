"""Column expressions for typing and labelling invoice lines.

Everything here builds a ``Column`` from Spark's own functions, so the work
stays inside whole-stage code generation; nothing calls back into Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight business columns of an invoice-line export, in export order.
BUSINESS_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Placeholder texts that the export uses for a missing value (the default
# missing-value tokens of the pandas CSV reader). Matching is exact and
# case-sensitive.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Day-first invoice time: day, month and hour with one or two digits, a
# four-digit year, two-digit minutes and a single space.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

# A number as the export writes it: optional sign, digits, optional point and
# digits, optional exponent. Anything else ('1,25', '£2.10', 'free') is text.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Only white space, Unicode spaces included.
BLANK_PATTERN = r"(?U)^\s*$"

INFINITY = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds between two zone-free times, whatever the session's time zone."""
    gap = _col(end) - _col(start)
    units = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}
    parts = [F.extract(F.lit(unit), gap) * F.lit(micros).cast("bigint") for unit, micros in units.items()]
    return sum(parts[1:], parts[0]).cast("bigint")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days between two zone-free times, rounded down."""
    day = F.lit(86_400_000_000).cast("bigint")
    gap = elapsed_micros(start, end)
    return ((gap - F.pmod(gap, day)) / day).cast("bigint")


def null_if_na_token(c: str | Column) -> Column:
    """The value, or null when it is one of the export's missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def apply_na_tokens(df, columns=BUSINESS_COLUMNS):
    """Null every NA token in the given text columns; other columns pass through."""
    return df.select(
        *[
            null_if_na_token(name).alias(name) if name in columns else F.col(name)
            for name in df.columns
        ]
    )


def parse_day_first(c: str | Column) -> Column:
    """Strict day-first ``d/M/yyyy H:mm`` text to ``timestamp_ntz``; null when invalid.

    The whole text must match, and the parts must form a real calendar time
    ('31/02/2024 9:15' and hour 24 give null). No time zone is involved.
    One regular-expression test validates the shape; the parts are then cut
    out with plain string functions, which are much cheaper than a regex
    extraction per part.
    """
    c = _col(c)
    date_part = F.substring_index(c, " ", 1)
    time_part = F.substring_index(c, " ", -1)
    day = F.substring_index(date_part, "/", 1)
    month = F.substring_index(F.substring_index(date_part, "/", 2), "/", -1)
    year = F.substring_index(date_part, "/", -1)
    hour = F.substring_index(time_part, ":", 1)
    minute = F.substring_index(time_part, ":", -1)
    return F.when(
        c.rlike(DAY_FIRST_PATTERN),
        F.try_make_timestamp_ntz(
            year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"), F.lit(0)
        ),
    )


def is_number_text(c: str | Column) -> Column:
    """True when the text is a plain number; null for null."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The text as a double when it is a plain number, else null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


def non_number_text(c: str | Column) -> Column:
    """The text itself when it is not a plain number, else null."""
    c = _col(c)
    return F.when(~c.rlike(NUMBER_PATTERN), c)


def positive_finite(c: str | Column) -> Column:
    """True when the value is a finite number above zero; false for null."""
    c = _col(c)
    return F.coalesce((c > 0) & (c < F.lit(INFINITY)), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """True for null and for text made only of white space."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def is_cancellation(invoice: str | Column) -> Column:
    """Invoice numbers starting with an upper-case 'C'; null is not one."""
    return F.coalesce(_col(invoice).startswith("C"), F.lit(False))


def line_fate(invoice: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Fate of a typed, dated line: the first rule it fails, or 'clean'."""
    return (
        F.when(is_cancellation(invoice), F.lit("cancellation"))
        .when(~positive_finite(price), F.lit("bad_price"))
        .when(~positive_finite(quantity), F.lit("bad_quantity"))
        .otherwise(F.lit("clean"))
    )


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, unscale: the rounding NumPy applies to doubles."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def to_pence(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times price in double precision, rounded half to even to pence.

    A product too large for decimal(18,2) gives null instead of failing the
    job under ANSI mode.
    """
    product = _col(quantity) * _col(price) * F.lit(100.0)
    return (F.rint(product) / F.lit(100.0)).try_cast("decimal(18,2)")


def pct_half_even(part: str | Column, whole: str | Column, places: int = 1) -> Column:
    """100 x part / whole in double precision, rounded half to even; null when whole is 0."""
    ratio = F.lit(100.0) * _col(part).cast("double") / F.nullif(_col(whole), F.lit(0)).cast("double")
    return round_half_even(ratio, places)


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """numerator / denominator rounded half away from zero, exact for non-negative values.

    The numerator may be a decimal with at most ``places`` decimals or an
    integer; both are scaled to integers so the rounding never sees a binary
    fraction: ``(2 n + d) div (2 d)``.
    """
    scale = 10**places
    num = (_col(numerator) * F.lit(scale)).cast("long")
    den = F.nullif(_col(denominator), F.lit(0)).cast("long")
    top = num * F.lit(2) + den
    bottom = den * F.lit(2)
    units = (top - top % bottom) / bottom
    return units / F.lit(float(scale))


def calendar_exprs(ts: str | Column) -> list[Column]:
    """Year, Month, MonthName ('Nov 2024'), DayOfWeek ('Monday') and Hour of a timestamp."""
    ts = _col(ts)
    return [
        F.year(ts).alias("Year"),
        F.month(ts).alias("Month"),
        F.date_format(ts, "MMM yyyy").alias("MonthName"),
        F.date_format(ts, "EEEE").alias("DayOfWeek"),
        F.hour(ts).alias("Hour"),
    ]

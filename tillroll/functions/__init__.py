"""Column expressions and helpers shared by the operators."""

from tillroll.functions.columns import (
    BUSINESS_COLUMNS,
    NA_TOKENS,
    apply_na_tokens,
    calendar_exprs,
    is_blank,
    line_fate,
    non_number_text,
    parse_day_first,
    parse_number,
    pct_half_even,
    positive_finite,
    ratio_half_up,
    round_half_even,
    to_pence,
)
from tillroll.functions.ranking import global_rank

__all__ = [
    "BUSINESS_COLUMNS",
    "NA_TOKENS",
    "apply_na_tokens",
    "calendar_exprs",
    "global_rank",
    "is_blank",
    "line_fate",
    "non_number_text",
    "parse_day_first",
    "parse_number",
    "pct_half_even",
    "positive_finite",
    "ratio_half_up",
    "round_half_even",
    "to_pence",
]

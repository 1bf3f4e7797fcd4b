"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from claimlake.functions.columns import (
    AMOUNT_SCALE,
    NULL_TOKENS,
    age_years,
    as_of_literal,
    exact_sum,
    exact_sum_or_zero,
    null_tokens_to_null,
    parse_amount,
    parse_amount_exact,
    parse_timestamp,
    prefix_key,
    recode,
    safe_ratio,
    stay_days,
    title_case,
    upper_code,
    year_month,
)

__all__ = [
    "AMOUNT_SCALE",
    "NULL_TOKENS",
    "age_years",
    "as_of_literal",
    "exact_sum",
    "exact_sum_or_zero",
    "null_tokens_to_null",
    "parse_amount",
    "parse_amount_exact",
    "parse_timestamp",
    "prefix_key",
    "recode",
    "safe_ratio",
    "stay_days",
    "title_case",
    "upper_code",
    "year_month",
]

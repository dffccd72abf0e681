"""Column expressions shared by the operators; all are Spark built-ins."""

from sitecast.functions.numeric import (
    count_from_score,
    finite_or_null,
    finite_or_zero,
    safe_ratio,
    sanitize_numeric,
)
from sitecast.functions.text import (
    is_na_token,
    normalize_column_name,
    null_na_tokens,
    parse_event_date,
)

__all__ = [
    "count_from_score",
    "finite_or_null",
    "finite_or_zero",
    "is_na_token",
    "normalize_column_name",
    "null_na_tokens",
    "parse_event_date",
    "safe_ratio",
    "sanitize_numeric",
]

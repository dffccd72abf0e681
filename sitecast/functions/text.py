"""String expressions: NA tokens, event-date parsing and header normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecast.config import NA_TOKENS

# A date is a four-digit year, a one- or two-digit month and day, separated by '/'.
# \z anchors at the very end, so a trailing line break does not slip through.
EVENT_DATE_PATTERN = r"^\d{4}/\d{1,2}/\d{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """True when the value exactly equals one of the NA tokens (no trimming)."""
    return _col(c).isin(list(tokens))


def null_na_tokens(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """The value, or null when it exactly equals an NA token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_event_date(c: Column | str) -> Column:
    """Parse 'yyyy/m/d' (one- or two-digit month and day) to a date; anything else is null.

    The strict pattern check rejects surrounding spaces, times of day, other
    separators and day-first order; try_to_date rejects days that do not exist.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_DATE_PATTERN), F.try_to_date(c, "yyyy/M/d"))


def strip_bom(c: Column | str) -> Column:
    """Drop a leading UTF-8 byte-order mark."""
    return F.regexp_replace(_col(c), "^\\x{FEFF}", "")


def normalize_column_name(c: Column | str) -> Column:
    """Header name -> canonical column name: drop a leading byte-order mark, trim
    surrounding white space, lower-case, and turn each remaining space into '_'."""
    trimmed = F.regexp_replace(strip_bom(c), r"(?U)^\s+|\s+$", "")
    return F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))

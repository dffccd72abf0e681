"""Numeric expressions: guarded division, sanitising and score-to-count conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_zero(c: Column | str) -> Column:
    """The value when it is a finite number; 0 for null, NaN and +-infinity."""
    c = _col(c)
    return F.when(_is_finite(c), c).otherwise(F.lit(0.0))


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number; null for NaN and +-infinity."""
    c = _col(c)
    return F.when(_is_finite(c), c)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 (never raises, never inf)."""
    return F.try_divide(numerator, denominator)


def sanitize_numeric(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Replace null, NaN and +-infinity with 0 in every numeric column, keeping types.

    One projection over the whole frame, so it fuses into the surrounding stage.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in exclude or not isinstance(f.dataType, NumericType):
            cols.append(c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            # Adding 0.0 turns a negative zero into 0.0.
            cols.append((finite_or_zero(c) + F.lit(0.0)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def count_from_score(score: Column | str, log_target: Column | bool) -> Column:
    """Raw model score -> non-negative whole count.

    With a log target the score is ln(1 + count), so the count is e^score - 1.
    The result is rounded half to even and floored at 0. A score that is not a
    finite number, or whose count is not representable, gives null.
    """
    score = _col(score)
    log_col = log_target if isinstance(log_target, Column) else F.lit(bool(log_target))
    raw = F.when(log_col, F.expm1(score)).otherwise(score)
    counted = F.greatest(F.bround(raw, 0), F.lit(0.0))
    return F.when(_is_finite(score) & _is_finite(raw), counted.try_cast("bigint"))

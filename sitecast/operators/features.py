"""Feature table: lag, trend, history, interaction and seasonal features of the dense panel.

All window features share one specification, partitioned by location and
ordered by year, so Catalyst evaluates them in a single Window operator over
the partitioning the dense panel already has. A location partition holds one
row per grid year, so a location with many events cannot skew it.

Warm-up nulls (too few earlier rows) flow through every derived column and are
replaced by 0 only at the very end, so e.g. lag_diff_12 is 0 (not lag1) on a
location's second row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL, Params
from sitecast.functions.numeric import sanitize_numeric
from sitecast.operators.panel import COUNT_COLUMNS, KEYS, PANEL_COLUMNS, RATE_COLUMNS



def series() -> Window:
    """A location's rows in year order."""
    return Window.partitionBy(LOCATION_COL).orderBy("year")


def whole_series() -> Window:
    """All rows of a location (same partitioning and order, full frame)."""
    return series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

HISTORY_COLUMNS: tuple[str, ...] = (
    "hist_mean_incidents",
    "hist_std_incidents",
    "hist_total_incidents",
    "hist_max_incidents",
    "hist_min_incidents",
    "hist_avg_injury_rate",
    "hist_avg_damage_rate",
    "hist_avg_collision_rate",
)


def lag_columns(max_lag: int) -> list[str]:
    """Lag column names in table order: per lag, the four counts, plus rate lags at lag 1."""
    names: list[str] = []
    for k in range(1, max_lag + 1):
        names += [f"{c}_lag{k}" for c in COUNT_COLUMNS]
        if k == 1:
            names += [f"{r}_lag1" for r in RATE_COLUMNS]
    return names


TRANSFORM_COLUMNS: tuple[str, ...] = (
    "lag1_log", "lag2_log", "lag3_log", "lag1_sqrt", "lag2_sqrt", "lag3_sqrt", "lag1_squared", "lag1_cubed",
)
TREND_COLUMNS: tuple[str, ...] = (
    "incident_rolling_avg_2y", "incident_rolling_avg_3y", "incident_trend", "trend_acceleration",
    "yoy_pct_change", "lag_diff_12", "lag_diff_23",
)
INTERACTION_COLUMNS: tuple[str, ...] = (
    "weighted_trend", "trend_magnitude", "trend_x_lag1", "lag1_x_mean", "lag1_to_mean_ratio", "lag1_to_max_ratio",
)
SEASONAL_COLUMNS: tuple[str, ...] = (
    "peak_quarter_count", "seasonal_variance", "h1_proportion", "h2_proportion", "q4_proportion",
    "high_volume_flag", "low_volume_flag", "trend_positive_flag", "trend_negative_flag",
)


def feature_columns(max_lag: int = 3) -> list[str]:
    """All feature-table columns, keys and target first, in table order."""
    return (
        list(PANEL_COLUMNS)
        + lag_columns(max_lag)
        + list(TRANSFORM_COLUMNS)
        + list(TREND_COLUMNS)
        + list(HISTORY_COLUMNS)
        + ["cv"]
        + list(INTERACTION_COLUMNS)
        + list(SEASONAL_COLUMNS)
    )


# ---- formulas shared by history rows and future rows -------------------------------


def lag_log(lag: Column) -> Column:
    return F.log1p(lag.cast("double"))


def lag_sqrt(lag: Column) -> Column:
    return F.sqrt(F.greatest(lag, F.lit(0)).cast("double"))


def lag_power(lag: Column, p: int) -> Column:
    """lag^p computed as a double, so large counts never overflow."""
    return F.pow(lag.cast("double"), F.lit(float(p)))


def weighted_trend(trend: Column, lag1: Column) -> Column:
    return trend.cast("double") * F.log1p(lag1.cast("double"))


def trend_magnitude(trend: Column, lag1: Column) -> Column:
    return F.abs(trend) * lag1


def trend_x_lag1(trend: Column, lag1: Column) -> Column:
    return trend * lag1


def lag1_x_mean(lag1: Column, mean: Column) -> Column:
    return lag1.cast("double") * mean


def lag1_to_mean_ratio(lag1: Column, mean: Column) -> Column:
    return lag1.cast("double") / (mean + F.lit(1.0))


def lag1_to_max_ratio(lag1: Column, max_: Column) -> Column:
    return lag1.cast("double") / (max_.cast("double") + F.lit(1.0))


def high_volume_flag(lag1: Column, mean: Column) -> Column:
    return F.when(lag1 > mean * F.lit(1.5), 1).otherwise(0)


def low_volume_flag(lag1: Column, mean: Column) -> Column:
    return F.when(lag1 < mean * F.lit(0.5), 1).otherwise(0)


def yoy_pct_change(n: Column, prev: Column) -> Column:
    """n / prev - 1 clipped to [-5, 5]; 0 without a previous row, 0 for 0 -> 0, 5 for 0 -> n > 0."""
    return (
        F.when(prev.isNull(), F.lit(0.0))
        .when(prev == 0, F.when(n == 0, F.lit(0.0)).otherwise(F.lit(5.0)))
        .otherwise(F.least(F.greatest(n.cast("double") / prev - F.lit(1.0), F.lit(-5.0)), F.lit(5.0)))
    )


def seasonal_variance(q: list[Column]) -> Column:
    """Sample variance of the four quarter counts."""
    qd = [c.cast("double") for c in q]
    mean = (qd[0] + qd[1] + qd[2] + qd[3]) / F.lit(4.0)
    return ((qd[0] - mean) ** 2 + (qd[1] - mean) ** 2 + (qd[2] - mean) ** 2 + (qd[3] - mean) ** 2) / F.lit(3.0)


def quarter_total(q: list[Column]) -> Column:
    return F.greatest(q[0] + q[1] + q[2] + q[3], F.lit(1))


# ---- the feature table -----------------------------------------------------------------


def with_window_features(dense: DataFrame, params: Params = Params()) -> DataFrame:
    """Lags, trailing means, trend terms and whole-series history statistics.

    Values here may still be null where a location's series is too short; the
    caller sanitises last.
    """
    n = F.col("incident_count")
    SERIES, WHOLE_SERIES = series(), whole_series()
    cols: dict[str, Column] = {}
    for k in range(1, params.max_lag + 1):
        for c in COUNT_COLUMNS:
            cols[f"{c}_lag{k}"] = F.lag(c, k).over(SERIES)
        if k == 1:
            for r in RATE_COLUMNS:
                cols[f"{r}_lag1"] = F.lag(r, 1).over(SERIES)
    cols["incident_rolling_avg_2y"] = F.avg(n).over(SERIES.rowsBetween(-2, -1))
    cols["incident_rolling_avg_3y"] = F.avg(n).over(SERIES.rowsBetween(-3, -1))
    # History covers the observed years only: gap rows (count 0) are left out.
    observed = n > 0
    cols["hist_mean_incidents"] = F.avg(F.when(observed, n)).over(WHOLE_SERIES)
    cols["hist_std_incidents"] = F.coalesce(F.stddev_samp(F.when(observed, n)).over(WHOLE_SERIES), F.lit(0.0))
    cols["hist_total_incidents"] = F.sum(F.when(observed, n)).over(WHOLE_SERIES)
    cols["hist_max_incidents"] = F.max(F.when(observed, n)).over(WHOLE_SERIES)
    cols["hist_min_incidents"] = F.min(F.when(observed, n)).over(WHOLE_SERIES)
    for r in RATE_COLUMNS:
        cols[f"hist_avg_{r}"] = F.avg(F.when(observed, F.col(r))).over(WHOLE_SERIES)
    return dense.withColumns(cols)


def with_row_features(df: DataFrame, params: Params = Params()) -> DataFrame:
    """Row-level features computed from the window features of the same row."""
    n = F.col("incident_count")
    lag1, lag2 = F.col("incident_count_lag1"), F.col("incident_count_lag2")
    lag3 = F.col("incident_count_lag3") if params.max_lag >= 3 else F.lit(None).cast("bigint")
    # Trend is 0 on a series' first row; acceleration differences the zero-filled trend.
    trend = F.coalesce(n - lag1, F.lit(0).cast("bigint"))
    acceleration = (
        F.when(lag1.isNull(), F.lit(0).cast("bigint"))
        .when(lag2.isNull(), n - lag1)
        .otherwise((n - lag1) - (lag1 - lag2))
    )
    lag3_for_diff = lag3 if params.max_lag >= 3 else F.lit(0).cast("bigint")
    mean, max_ = F.col("hist_mean_incidents"), F.col("hist_max_incidents")
    q = [F.col(f"q{i}_count") for i in range(1, 5)]
    total = quarter_total(q)
    t = F.col("incident_trend")
    return (
        df.withColumns(
            {
                "lag1_log": lag_log(lag1),
                "lag2_log": lag_log(lag2),
                "lag3_log": lag_log(lag3),
                "lag1_sqrt": lag_sqrt(lag1),
                "lag2_sqrt": lag_sqrt(lag2),
                "lag3_sqrt": lag_sqrt(lag3),
                "lag1_squared": lag_power(lag1, 2),
                "lag1_cubed": lag_power(lag1, 3),
                "incident_trend": trend,
                "trend_acceleration": acceleration,
                "yoy_pct_change": yoy_pct_change(n, lag1),
                "lag_diff_12": lag1 - lag2,
                "lag_diff_23": lag2 - lag3_for_diff,
                "cv": F.col("hist_std_incidents") / (mean + F.lit(1.0)),
            }
        )
        .withColumns(
            {
                "weighted_trend": weighted_trend(t, lag1),
                "trend_magnitude": trend_magnitude(t, lag1),
                "trend_x_lag1": trend_x_lag1(t, lag1),
                "lag1_x_mean": lag1_x_mean(lag1, mean),
                "lag1_to_mean_ratio": lag1_to_mean_ratio(lag1, mean),
                "lag1_to_max_ratio": lag1_to_max_ratio(lag1, max_),
                "peak_quarter_count": F.greatest(*q),
                "seasonal_variance": seasonal_variance(q),
                "h1_proportion": (q[0] + q[1]).cast("double") / total,
                "h2_proportion": (q[2] + q[3]).cast("double") / total,
                "q4_proportion": q[3].cast("double") / total,
                "high_volume_flag": high_volume_flag(lag1, mean),
                "low_volume_flag": low_volume_flag(lag1, mean),
                "trend_positive_flag": F.when(t > 0, 1).otherwise(0),
                "trend_negative_flag": F.when(t < 0, 1).otherwise(0),
            }
        )
    )


def build_features(dense: DataFrame, params: Params = Params()) -> DataFrame:
    """Dense panel -> feature table: keys, target and 66 features (with max_lag 3),
    sanitised last so that no value is null, NaN or infinite."""
    table = with_row_features(with_window_features(dense, params), params)
    return sanitize_numeric(table.select(*feature_columns(params.max_lag)))


def candidate_features(features: DataFrame, exclude: tuple[str, ...] = KEYS + ("incident_count",)) -> list[str]:
    """Numeric columns of the feature table other than keys and target, in table order."""
    from pyspark.sql.types import NumericType

    return [f.name for f in features.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def history_stats(sparse: DataFrame) -> DataFrame:
    """Per-location statistics over the observed years of the sparse panel, and cv."""
    n = F.col("incident_count")
    stats = sparse.groupBy(LOCATION_COL).agg(
        F.avg(n).alias("hist_mean_incidents"),
        F.coalesce(F.stddev_samp(n), F.lit(0.0)).alias("hist_std_incidents"),
        F.sum(n).alias("hist_total_incidents"),
        F.max(n).alias("hist_max_incidents"),
        F.min(n).alias("hist_min_incidents"),
        *[F.avg(r).alias(f"hist_avg_{r}") for r in RATE_COLUMNS],
    )
    return stats.withColumn("cv", F.col("hist_std_incidents") / (F.col("hist_mean_incidents") + F.lit(1.0)))


# ---- past-only variant -------------------------------------------------------------------

# Features that describe the row's own year (they see the target year's events).
SAME_YEAR_COLUMNS: tuple[str, ...] = (
    "injury_count", "damage_count", "collision_count", "peak_month", "peak_day",
    "q1_count", "q2_count", "q3_count", "q4_count", "injury_rate", "damage_rate", "collision_rate",
    "incident_trend", "trend_acceleration", "yoy_pct_change", "weighted_trend", "trend_magnitude", "trend_x_lag1",
    "peak_quarter_count", "seasonal_variance", "h1_proportion", "h2_proportion", "q4_proportion",
    "trend_positive_flag", "trend_negative_flag",
)


def past_only_features(table: DataFrame) -> DataFrame:
    """A feature table in which every feature of year y uses only earlier years.

    Same-year features take their value from the previous row of the series, and
    history statistics (and what is derived from them) cover only the observed
    years before the current one. Keys, target and the already backward-looking
    lag features are unchanged. Runs as one more window over the location
    partitioning of the input, then sanitises.
    """
    n = F.col("incident_count")
    w = series()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    observed = n > 0
    cols: dict[str, Column] = {c: F.lag(c, 1).over(w) for c in SAME_YEAR_COLUMNS}
    cols.update(
        {
            "hist_mean_incidents": F.avg(F.when(observed, n)).over(before),
            "hist_std_incidents": F.coalesce(F.stddev_samp(F.when(observed, n)).over(before), F.lit(0.0)),
            "hist_total_incidents": F.sum(F.when(observed, n)).over(before),
            "hist_max_incidents": F.max(F.when(observed, n)).over(before),
            "hist_min_incidents": F.min(F.when(observed, n)).over(before),
        }
    )
    for r in RATE_COLUMNS:
        cols[f"hist_avg_{r}"] = F.avg(F.when(observed, F.col(r))).over(before)
    shifted = table.withColumns(cols)
    lag1 = F.col("incident_count_lag1")
    mean, max_ = F.col("hist_mean_incidents"), F.col("hist_max_incidents")
    derived = shifted.withColumns(
        {
            "cv": F.col("hist_std_incidents") / (mean + F.lit(1.0)),
            "lag1_x_mean": lag1_x_mean(lag1, mean),
            "lag1_to_mean_ratio": lag1_to_mean_ratio(lag1, mean),
            "lag1_to_max_ratio": lag1_to_max_ratio(lag1, max_),
            "high_volume_flag": high_volume_flag(lag1, mean),
            "low_volume_flag": low_volume_flag(lag1, mean),
        }
    )
    return sanitize_numeric(derived.select(*table.columns))

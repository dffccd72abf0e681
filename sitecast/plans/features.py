"""Feature jobs: the feature table and its per-family projections over the dense panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL, Params
from sitecast.operators import features as ft
from sitecast.operators.panel import COUNT_COLUMNS, RATE_COLUMNS
from sitecast.plans.common import feature_table, panels
from sitecast.plans.panel import DENSE_PANEL_SQL, HISTORY_STATS_SQL

# DuckDB statement of the sanitised feature table (max_lag = 3), written with
# explicit window lags so it checks the Spark formulation independently.
FEATURE_TABLE_SQL = f"""
WITH d AS ({DENSE_PANEL_SQL}), h AS ({HISTORY_STATS_SQL}),
w AS (
  SELECT d.*,
    LAG(incident_count, 1) OVER s AS incident_count_lag1, LAG(injury_count, 1) OVER s AS injury_count_lag1,
    LAG(damage_count, 1) OVER s AS damage_count_lag1, LAG(collision_count, 1) OVER s AS collision_count_lag1,
    LAG(injury_rate, 1) OVER s AS injury_rate_lag1, LAG(damage_rate, 1) OVER s AS damage_rate_lag1,
    LAG(collision_rate, 1) OVER s AS collision_rate_lag1,
    LAG(incident_count, 2) OVER s AS incident_count_lag2, LAG(injury_count, 2) OVER s AS injury_count_lag2,
    LAG(damage_count, 2) OVER s AS damage_count_lag2, LAG(collision_count, 2) OVER s AS collision_count_lag2,
    LAG(incident_count, 3) OVER s AS incident_count_lag3, LAG(injury_count, 3) OVER s AS injury_count_lag3,
    LAG(damage_count, 3) OVER s AS damage_count_lag3, LAG(collision_count, 3) OVER s AS collision_count_lag3,
    AVG(incident_count) OVER (s ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS incident_rolling_avg_2y,
    AVG(incident_count) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS incident_rolling_avg_3y,
    COALESCE(incident_count - LAG(incident_count, 1) OVER s, 0) AS incident_trend
  FROM d WINDOW s AS (PARTITION BY location_name ORDER BY year)
),
t AS (
  SELECT w.*, COALESCE(incident_trend - LAG(incident_trend, 1) OVER s, 0) AS trend_acceleration
  FROM w WINDOW s AS (PARTITION BY location_name ORDER BY year)
),
f AS (
  SELECT t.*, h.* EXCLUDE (location_name),
    h.hist_std_incidents / (h.hist_mean_incidents + 1) AS cv,
    q1_count + q2_count + q3_count + q4_count AS qsum,
    (q1_count + q2_count + q3_count + q4_count) / 4.0 AS qmean
  FROM t JOIN h USING (location_name)
)
SELECT location_name, year, incident_count, injury_count, damage_count, collision_count, peak_month, peak_day,
  q1_count, q2_count, q3_count, q4_count, injury_rate, damage_rate, collision_rate,
  COALESCE(incident_count_lag1, 0) AS incident_count_lag1, COALESCE(injury_count_lag1, 0) AS injury_count_lag1,
  COALESCE(damage_count_lag1, 0) AS damage_count_lag1, COALESCE(collision_count_lag1, 0) AS collision_count_lag1,
  COALESCE(injury_rate_lag1, 0) AS injury_rate_lag1, COALESCE(damage_rate_lag1, 0) AS damage_rate_lag1,
  COALESCE(collision_rate_lag1, 0) AS collision_rate_lag1,
  COALESCE(incident_count_lag2, 0) AS incident_count_lag2, COALESCE(injury_count_lag2, 0) AS injury_count_lag2,
  COALESCE(damage_count_lag2, 0) AS damage_count_lag2, COALESCE(collision_count_lag2, 0) AS collision_count_lag2,
  COALESCE(incident_count_lag3, 0) AS incident_count_lag3, COALESCE(injury_count_lag3, 0) AS injury_count_lag3,
  COALESCE(damage_count_lag3, 0) AS damage_count_lag3, COALESCE(collision_count_lag3, 0) AS collision_count_lag3,
  COALESCE(ln(1 + incident_count_lag1), 0) AS lag1_log, COALESCE(ln(1 + incident_count_lag2), 0) AS lag2_log,
  COALESCE(ln(1 + incident_count_lag3), 0) AS lag3_log,
  COALESCE(sqrt(GREATEST(incident_count_lag1, 0)), 0) AS lag1_sqrt,
  COALESCE(sqrt(GREATEST(incident_count_lag2, 0)), 0) AS lag2_sqrt,
  COALESCE(sqrt(GREATEST(incident_count_lag3, 0)), 0) AS lag3_sqrt,
  COALESCE(pow(incident_count_lag1, 2), 0) AS lag1_squared, COALESCE(pow(incident_count_lag1, 3), 0) AS lag1_cubed,
  COALESCE(incident_rolling_avg_2y, 0) AS incident_rolling_avg_2y,
  COALESCE(incident_rolling_avg_3y, 0) AS incident_rolling_avg_3y,
  incident_trend, trend_acceleration,
  CASE WHEN incident_count_lag1 IS NULL THEN 0.0
       WHEN incident_count_lag1 = 0 AND incident_count = 0 THEN 0.0
       WHEN incident_count_lag1 = 0 THEN 5.0
       ELSE LEAST(GREATEST(incident_count / incident_count_lag1 - 1, -5.0), 5.0) END AS yoy_pct_change,
  COALESCE(incident_count_lag1 - incident_count_lag2, 0) AS lag_diff_12,
  COALESCE(incident_count_lag2 - incident_count_lag3, 0) AS lag_diff_23,
  hist_mean_incidents, hist_std_incidents, hist_total_incidents, hist_max_incidents, hist_min_incidents,
  hist_avg_injury_rate, hist_avg_damage_rate, hist_avg_collision_rate, cv,
  COALESCE(incident_trend * ln(1 + incident_count_lag1), 0) + 0.0 AS weighted_trend,
  COALESCE(abs(incident_trend) * incident_count_lag1, 0) AS trend_magnitude,
  COALESCE(incident_trend * incident_count_lag1, 0) AS trend_x_lag1,
  COALESCE(incident_count_lag1 * hist_mean_incidents, 0) AS lag1_x_mean,
  COALESCE(incident_count_lag1 / (hist_mean_incidents + 1), 0) AS lag1_to_mean_ratio,
  COALESCE(incident_count_lag1 / (hist_max_incidents + 1), 0) AS lag1_to_max_ratio,
  GREATEST(q1_count, q2_count, q3_count, q4_count) AS peak_quarter_count,
  ((q1_count - qmean) ^ 2 + (q2_count - qmean) ^ 2 + (q3_count - qmean) ^ 2 + (q4_count - qmean) ^ 2) / 3 AS seasonal_variance,
  (q1_count + q2_count) / GREATEST(qsum, 1) AS h1_proportion,
  (q3_count + q4_count) / GREATEST(qsum, 1) AS h2_proportion,
  q4_count / GREATEST(qsum, 1) AS q4_proportion,
  CAST(COALESCE(incident_count_lag1 > hist_mean_incidents * 1.5, false) AS INT) AS high_volume_flag,
  CAST(COALESCE(incident_count_lag1 < hist_mean_incidents * 0.5, false) AS INT) AS low_volume_flag,
  CAST(incident_trend > 0 AS INT) AS trend_positive_flag,
  CAST(incident_trend < 0 AS INT) AS trend_negative_flag
FROM f
"""


def _features_sql(columns: str) -> str:
    return f"WITH f AS ({FEATURE_TABLE_SQL}) SELECT location_name, year, {columns} FROM f"


COUNT_LAGS_SQL = _features_sql(
    ", ".join(f"{c}_lag{k}" for c in COUNT_COLUMNS for k in (1, 2, 3))
)
RATE_LAGS_SQL = _features_sql("injury_rate_lag1, damage_rate_lag1, collision_rate_lag1")
TRAILING_MEANS_SQL = _features_sql("incident_rolling_avg_2y, incident_rolling_avg_3y")
TREND_SQL = _features_sql("incident_trend")
TREND_ACCELERATION_SQL = _features_sql("trend_acceleration")
PCT_CHANGE_SQL = _features_sql("yoy_pct_change")
LAG_TRANSFORMS_SQL = _features_sql(
    "lag1_log, lag2_log, lag3_log, lag1_sqrt, lag2_sqrt, lag3_sqrt, lag1_squared, lag1_cubed"
)
LAG_MOMENTUM_SQL = _features_sql("lag_diff_12, lag_diff_23")
TREND_INTERACTIONS_SQL = _features_sql("weighted_trend, trend_magnitude, trend_x_lag1")
HISTORY_INTERACTIONS_SQL = _features_sql("lag1_x_mean, lag1_to_mean_ratio, lag1_to_max_ratio")
PEAK_QUARTER_SQL = _features_sql("peak_quarter_count")
SEASONAL_VARIANCE_SQL = _features_sql("seasonal_variance")
SEASONAL_SHARES_SQL = _features_sql("h1_proportion, h2_proportion, q4_proportion")
VOLUME_FLAGS_SQL = _features_sql("high_volume_flag, low_volume_flag")
TREND_FLAGS_SQL = _features_sql("trend_positive_flag, trend_negative_flag")
LATEST_ROW_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT location_name, year, incident_count, incident_count_lag1, incident_count_lag2
FROM f WHERE year = (SELECT MAX(year) FROM f)
"""


def _project(spark: SparkSession, tables_dir: str, columns: list[str], params: Params) -> DataFrame:
    return feature_table(spark, tables_dir, params).select(LOCATION_COL, "year", *columns)


def build_features(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The feature table: keys, target and the 66 features, with no null, NaN or inf."""
    return feature_table(spark, tables_dir, params)


def count_lags(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Counts 1..max_lag rows earlier in each location's series (0 when missing)."""
    cols = [f"{c}_lag{k}" for c in COUNT_COLUMNS for k in range(1, params.max_lag + 1)]
    return _project(spark, tables_dir, cols, params)


def rate_lags(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Previous row's injury, damage and collision rates."""
    return _project(spark, tables_dir, [f"{r}_lag1" for r in RATE_COLUMNS], params)


def trailing_means(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Mean count of the previous 2 and 3 rows, excluding the current one."""
    return _project(spark, tables_dir, ["incident_rolling_avg_2y", "incident_rolling_avg_3y"], params)


def trend(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Year-over-year change of the count; 0 on the first row."""
    return _project(spark, tables_dir, ["incident_trend"], params)


def trend_acceleration(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Change of the zero-filled trend; 0 on the first row."""
    return _project(spark, tables_dir, ["trend_acceleration"], params)


def pct_change(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Clipped relative change of the count."""
    return _project(spark, tables_dir, ["yoy_pct_change"], params)


def lag_transforms(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Log, square-root and power transforms of the lagged counts."""
    return _project(spark, tables_dir, list(ft.TRANSFORM_COLUMNS), params)


def lag_momentum(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Differences of consecutive lagged counts (0 when an operand is missing)."""
    return _project(spark, tables_dir, ["lag_diff_12", "lag_diff_23"], params)


def trend_interactions(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Trend weighted by, and multiplied with, the previous count."""
    return _project(spark, tables_dir, ["weighted_trend", "trend_magnitude", "trend_x_lag1"], params)


def history_interactions(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Previous count relative to the location's historical mean and maximum."""
    return _project(spark, tables_dir, ["lag1_x_mean", "lag1_to_mean_ratio", "lag1_to_max_ratio"], params)


def peak_quarter(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Largest quarterly count of the year."""
    return _project(spark, tables_dir, ["peak_quarter_count"], params)


def seasonal_variance(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Sample variance of the four quarterly counts."""
    return _project(spark, tables_dir, ["seasonal_variance"], params)


def seasonal_shares(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Shares of the year's incidents in the first half, second half and fourth quarter."""
    return _project(spark, tables_dir, ["h1_proportion", "h2_proportion", "q4_proportion"], params)


def volume_flags(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Previous count far above (x1.5) or below (x0.5) the historical mean."""
    return _project(spark, tables_dir, ["high_volume_flag", "low_volume_flag"], params)


def trend_flags(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Rising or falling count."""
    return _project(spark, tables_dir, ["trend_positive_flag", "trend_negative_flag"], params)


def latest_row(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Each location's row of the latest grid year, with its first two count lags.

    Every location has a row for every grid year, so the latest row is a filter on
    the last grid year rather than a per-location ranking.
    """
    _, dense, years = panels(spark, tables_dir, params)
    table = ft.build_features(dense, params)
    return table.filter(F.col("year") == F.lit(years[-1])).select(
        LOCATION_COL, "year", "incident_count", "incident_count_lag1", "incident_count_lag2"
    )


def yearly_trend_panel(raw_events: DataFrame, params: Params = Params()) -> DataFrame:
    """For any raw event table: per location and grid year the count, last year's count,
    the two-year trailing mean and the trend, with the feature table's zero rule."""
    from sitecast.operators import events as ev
    from sitecast.operators import panel as pn
    from sitecast.plans.common import materialize

    sparse = materialize(pn.sparse_panel(ev.prepare_events(raw_events, params)))
    table = ft.build_features(pn.fill_gaps(sparse, pn.observed_years(sparse)), params)
    return table.select(
        LOCATION_COL, "year", "incident_count", "incident_count_lag1", "incident_rolling_avg_2y", "incident_trend"
    )


def past_only(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The feature table with every feature of a year built from earlier years only,
    for leakage-free training and honest accuracy estimates."""
    return ft.past_only_features(feature_table(spark, tables_dir, params))

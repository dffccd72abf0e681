"""Panel jobs: observed location-by-year counts, history statistics and the dense grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL, Params
from sitecast.operators import features as ft
from sitecast.operators import panel as pn
from sitecast.plans.cleaning import CLEAN_EVENTS_SQL
from sitecast.plans.common import clean_events, materialize, panels, sparse_panel as _sparse

# DuckDB statement of the observed panel; peak values tie to the smallest.
SPARSE_PANEL_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
counts AS (
  SELECT location_name, year, COUNT(*) AS incident_count, SUM(has_injury)::BIGINT AS injury_count,
    SUM(has_vehicle_damage)::BIGINT AS damage_count, SUM(is_collision)::BIGINT AS collision_count,
    COUNT(*) FILTER (WHERE quarter = 1) AS q1_count, COUNT(*) FILTER (WHERE quarter = 2) AS q2_count,
    COUNT(*) FILTER (WHERE quarter = 3) AS q3_count, COUNT(*) FILTER (WHERE quarter = 4) AS q4_count
  FROM clean GROUP BY location_name, year
),
months AS (
  SELECT location_name, year, month, ROW_NUMBER() OVER (PARTITION BY location_name, year ORDER BY COUNT(*) DESC, month) AS r
  FROM clean GROUP BY location_name, year, month
),
days AS (
  SELECT location_name, year, day_of_week, ROW_NUMBER() OVER (PARTITION BY location_name, year ORDER BY COUNT(*) DESC, day_of_week) AS r
  FROM clean GROUP BY location_name, year, day_of_week
)
SELECT c.location_name, c.year, incident_count, injury_count, damage_count, collision_count,
  m.month AS peak_month, d.day_of_week AS peak_day, q1_count, q2_count, q3_count, q4_count,
  injury_count / GREATEST(incident_count, 1) AS injury_rate,
  damage_count / GREATEST(incident_count, 1) AS damage_rate,
  collision_count / GREATEST(incident_count, 1) AS collision_rate
FROM counts c
JOIN months m ON m.location_name = c.location_name AND m.year = c.year AND m.r = 1
JOIN days d ON d.location_name = c.location_name AND d.year = c.year AND d.r = 1
"""

LOCATION_YEAR_COUNTS_SQL = f"""
WITH s AS ({SPARSE_PANEL_SQL})
SELECT location_name, year, incident_count, injury_count, damage_count, collision_count FROM s
"""

PEAK_MONTH_DAY_SQL = f"WITH s AS ({SPARSE_PANEL_SQL}) SELECT location_name, year, peak_month, peak_day FROM s"
QUARTER_COUNTS_SQL = f"WITH s AS ({SPARSE_PANEL_SQL}) SELECT location_name, year, q1_count, q2_count, q3_count, q4_count FROM s"
EVENT_RATES_SQL = f"WITH s AS ({SPARSE_PANEL_SQL}) SELECT location_name, year, injury_rate, damage_rate, collision_rate FROM s"

HISTORY_STATS_SQL = f"""
WITH s AS ({SPARSE_PANEL_SQL})
SELECT location_name, AVG(incident_count) AS hist_mean_incidents,
  COALESCE(STDDEV_SAMP(incident_count), 0) AS hist_std_incidents,
  SUM(incident_count)::BIGINT AS hist_total_incidents, MAX(incident_count) AS hist_max_incidents,
  MIN(incident_count) AS hist_min_incidents, AVG(injury_rate) AS hist_avg_injury_rate,
  AVG(damage_rate) AS hist_avg_damage_rate, AVG(collision_rate) AS hist_avg_collision_rate
FROM s GROUP BY location_name
"""

HISTORY_CV_SQL = f"""
WITH h AS ({HISTORY_STATS_SQL})
SELECT location_name, hist_std_incidents / (hist_mean_incidents + 1) AS cv FROM h
"""

DENSE_GRID_SQL = f"""
WITH s AS ({SPARSE_PANEL_SQL})
SELECT l.location_name, y.year FROM (SELECT DISTINCT location_name FROM s) l, (SELECT DISTINCT year FROM s) y
"""

DENSE_PANEL_SQL = f"""
WITH s AS ({SPARSE_PANEL_SQL}), g AS ({DENSE_GRID_SQL})
SELECT g.location_name, g.year,
  COALESCE(incident_count, 0) AS incident_count, COALESCE(injury_count, 0) AS injury_count,
  COALESCE(damage_count, 0) AS damage_count, COALESCE(collision_count, 0) AS collision_count,
  COALESCE(peak_month, 0) AS peak_month, COALESCE(peak_day, 0) AS peak_day,
  COALESCE(q1_count, 0) AS q1_count, COALESCE(q2_count, 0) AS q2_count,
  COALESCE(q3_count, 0) AS q3_count, COALESCE(q4_count, 0) AS q4_count,
  COALESCE(injury_rate, 0) AS injury_rate, COALESCE(damage_rate, 0) AS damage_rate,
  COALESCE(collision_rate, 0) AS collision_rate
FROM g LEFT JOIN s USING (location_name, year)
"""

HISTORY_ON_PANEL_SQL = f"""
WITH d AS ({DENSE_PANEL_SQL}), h AS ({HISTORY_STATS_SQL})
SELECT d.location_name, d.year, d.incident_count, h.hist_mean_incidents, h.hist_std_incidents,
  h.hist_total_incidents, h.hist_max_incidents, h.hist_min_incidents, h.hist_avg_injury_rate,
  h.hist_avg_damage_rate, h.hist_avg_collision_rate, h.hist_std_incidents / (h.hist_mean_incidents + 1) AS cv
FROM d JOIN h USING (location_name)
"""


def location_year_counts(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Incident count and injury, damage and collision counts per observed (location, year)."""
    return pn.location_year_counts(clean_events(spark, tables_dir, params))


def sparse_panel(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The observed panel: counts, peak month and weekday, quarter counts and rates."""
    return _sparse(spark, tables_dir, params)


def peak_month_day(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Most frequent month and weekday per observed (location, year); ties to the smallest."""
    return _sparse(spark, tables_dir, params).select(LOCATION_COL, "year", "peak_month", "peak_day")


def quarter_pivot(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Incidents per calendar quarter per observed (location, year)."""
    return _sparse(spark, tables_dir, params).select(LOCATION_COL, "year", *pn.QUARTER_COLUMNS)


def event_rates(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Injury, damage and collision shares per observed (location, year)."""
    return _sparse(spark, tables_dir, params).select(LOCATION_COL, "year", *pn.RATE_COLUMNS)


def history_stats(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Per-location statistics over the years with incidents."""
    return ft.history_stats(_sparse(spark, tables_dir, params)).drop("cv")


def history_cv(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Per-location coefficient of variation, std / (mean + 1)."""
    return ft.history_stats(_sparse(spark, tables_dir, params)).select(LOCATION_COL, "cv")


def dense_grid(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Every location paired with every year in which any incident occurred."""
    sparse = materialize(_sparse(spark, tables_dir, params))
    return pn.dense_grid(sparse, pn.observed_years(sparse))


def fill_gaps(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The dense panel: observed values over the full grid, zeros in gaps."""
    _, dense, _ = panels(spark, tables_dir, params)
    return dense


def attach_history(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Each dense-panel row with its location's history statistics and cv.

    Computed as whole-series window aggregates over the observed rows, on the
    location partitioning the dense panel already has: no join, no extra shuffle.
    """
    _, dense, _ = panels(spark, tables_dir, params)
    with_hist = ft.with_window_features(dense, params)
    return with_hist.select(
        LOCATION_COL,
        "year",
        "incident_count",
        *ft.HISTORY_COLUMNS,
        (F.col("hist_std_incidents") / (F.col("hist_mean_incidents") + F.lit(1.0))).alias("cv"),
    )

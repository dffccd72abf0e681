"""Evaluation of published forecasts: counts from scores, per-run metrics, chart data,
summaries, tiers, the ranked CSV, and the naive trailing-mean baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL, Params
from sitecast.functions.numeric import finite_or_zero
from sitecast.operators import features as ft
from sitecast.operators import forecasts as fc
from sitecast.operators import metrics as mt
from sitecast.operators import panel as pn
from sitecast.plans.common import clean_events, materialize, panels
from sitecast.plans.features import FEATURE_TABLE_SQL
from sitecast.plans.panel import LOCATION_YEAR_COUNTS_SQL
from sitecast.sources.tables import read_table, work_dir

# DuckDB statement of the latest restatement per key and its whole count.
PUBLISHED_COUNTS_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, location_name, target_year
                               ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM issued_forecasts
)
SELECT r.run_id, r.location_name, r.target_year, r.forecast_id, r.score,
  CASE WHEN r.score IS NULL OR isnan(r.score) OR isinf(r.score) THEN NULL
       ELSE CAST(GREATEST(round_even(CASE WHEN m.log_target THEN exp(r.score) - 1 ELSE r.score END, 0), 0) AS BIGINT)
  END AS predicted
FROM r LEFT JOIN model_runs m USING (run_id) WHERE rn = 1
"""

FORECAST_PAIRS_SQL = f"""
WITH pc AS ({PUBLISHED_COUNTS_SQL}), lyc AS ({LOCATION_YEAR_COUNTS_SQL})
SELECT pc.run_id, pc.location_name, pc.target_year, COALESCE(l.incident_count, 0) AS actual, pc.predicted
FROM pc LEFT JOIN lyc l ON l.location_name = pc.location_name AND l.year = pc.target_year
WHERE pc.predicted IS NOT NULL AND pc.target_year <= (SELECT MAX(year) FROM lyc)
"""


def _metrics_sql(pairs_sql: str, group: str | None) -> str:
    key = f"{group}, " if group else ""
    join = f"JOIN m USING ({group})" if group else ", m"
    group_by = f"GROUP BY {group}" if group else ""
    inner_group = f"GROUP BY {group}" if group else ""
    return f"""
WITH p AS ({pairs_sql}),
m AS (SELECT {key} AVG(actual) AS ma FROM p {inner_group}),
q AS (SELECT p.*, ma, CAST(actual AS DOUBLE) - predicted AS e FROM p {join})
SELECT {key} COUNT(*) AS pairs,
  CASE WHEN COUNT(*) < 2 THEN NULL
       WHEN SUM((actual - ma) ^ 2) = 0 THEN (CASE WHEN SUM(e ^ 2) = 0 THEN 1.0 ELSE 0.0 END)
       ELSE 1 - SUM(e ^ 2) / SUM((actual - ma) ^ 2) END AS R2,
  AVG(abs(e)) AS MAE, MEDIAN(abs(e)) AS Median_AE, sqrt(AVG(e ^ 2)) AS RMSE,
  COALESCE(100 * AVG(CASE WHEN abs(actual) + abs(predicted) > 0
                          THEN abs(e) / ((abs(actual) + abs(predicted)) / 2.0) END), 0) AS sMAPE,
  AVG(abs(actual - ma)) AS Baseline_MAE,
  CASE WHEN AVG(abs(actual - ma)) = 0 THEN NULL
       ELSE 100 * (1 - AVG(abs(e)) / AVG(abs(actual - ma))) END AS Improvement_vs_Baseline
FROM q {group_by}
"""


RUN_METRICS_SQL = _metrics_sql(FORECAST_PAIRS_SQL, "run_id")
RUN_MAE_SQL = f"SELECT run_id, MAE AS mae FROM ({RUN_METRICS_SQL})"
RUN_RMSE_SQL = f"SELECT run_id, RMSE AS rmse FROM ({RUN_METRICS_SQL})"
RUN_MEDIAN_AE_SQL = f"SELECT run_id, Median_AE AS median_ae FROM ({RUN_METRICS_SQL})"
RUN_SMAPE_SQL = f"SELECT run_id, sMAPE AS smape FROM ({RUN_METRICS_SQL})"
RUN_BASELINE_MAE_SQL = f"SELECT run_id, Baseline_MAE AS baseline_mae FROM ({RUN_METRICS_SQL})"
RUN_IMPROVEMENT_SQL = f"SELECT run_id, Improvement_vs_Baseline AS improvement FROM ({RUN_METRICS_SQL})"
RUN_R2_SQL = f"SELECT run_id, R2 AS r2 FROM ({RUN_METRICS_SQL})"

ACTUAL_VS_PREDICTED_SQL = f"""
WITH p AS ({FORECAST_PAIRS_SQL}), r AS ({RUN_R2_SQL})
SELECT p.run_id, location_name, target_year, actual, predicted,
  MAX(GREATEST(actual, predicted)) OVER (PARTITION BY p.run_id) AS axis_max, r.r2
FROM p JOIN r USING (run_id)
"""

RESIDUALS_SQL = f"""
WITH p AS ({FORECAST_PAIRS_SQL})
SELECT run_id, location_name, target_year, predicted, actual - predicted AS residual FROM p
"""

RESIDUAL_BINS_SQL = f"""
WITH r AS ({RESIDUALS_SQL}),
b AS (SELECT run_id,
        CASE WHEN MIN(residual) = MAX(residual) THEN MIN(residual) - 0.5 ELSE MIN(residual) END AS lo,
        CASE WHEN MIN(residual) = MAX(residual) THEN MAX(residual) + 0.5 ELSE MAX(residual) END AS hi
      FROM r GROUP BY run_id),
bins AS (SELECT run_id, lo, hi, UNNEST(range(1, 31)) AS bin FROM b),
c AS (SELECT r.run_id, CAST(LEAST(30, 1 + FLOOR(30.0 * (residual - lo) / (hi - lo))) AS BIGINT) AS bin, COUNT(*) AS n
      FROM r JOIN b USING (run_id) GROUP BY ALL)
SELECT bins.run_id, CAST(bins.bin AS INT) AS bin, lo + (bins.bin - 1) * ((hi - lo) / 30.0) AS lower,
  lo + bins.bin * ((hi - lo) / 30.0) AS upper, COALESCE(n, 0) AS pairs
FROM bins LEFT JOIN c ON c.run_id = bins.run_id AND c.bin = bins.bin
"""

RUN_FORECAST_SUMMARY_SQL = f"""
WITH pc AS ({PUBLISHED_COUNTS_SQL})
SELECT run_id, SUM(predicted)::BIGINT AS total, COUNT(*) AS locations, round_even(AVG(predicted), 1) AS mean,
  round_even(MEDIAN(predicted), 1) AS median, round_even(STDDEV_SAMP(predicted), 1) AS std,
  MIN(predicted) AS min, MAX(predicted) AS max
FROM pc WHERE predicted IS NOT NULL GROUP BY run_id
"""

RUN_FORECAST_TIERS_SQL = f"""
WITH pc AS ({PUBLISHED_COUNTS_SQL}), runs AS (SELECT DISTINCT run_id FROM pc WHERE predicted IS NOT NULL),
tiers AS (SELECT * FROM (VALUES (1, '200+ incidents', 200, 1000000000000), (2, '100-199 incidents', 100, 200),
                               (3, '50-99 incidents', 50, 100), (4, '20-49 incidents', 20, 50),
                               (5, '<20 incidents', -1000000000000, 20)) t(tier_order, tier, lo, hi))
SELECT runs.run_id, CAST(tier_order AS INT) AS tier_order, tier,
  (SELECT COUNT(*) FROM pc WHERE pc.run_id = runs.run_id AND predicted >= lo AND predicted < hi) AS locations
FROM runs, tiers
"""

TOP_RUN_FEATURES_SQL = """
SELECT run_id, CAST(rank AS INT) AS rank, feature, importance FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY importance DESC, feature) AS rank
  FROM (SELECT DISTINCT * FROM feature_importances)
) WHERE rank <= 10
"""

CLEAN_SCORES_SQL = """
SELECT forecast_id, CASE WHEN score IS NULL OR isnan(score) OR isinf(score) THEN 0.0 ELSE score END AS score_clean
FROM issued_forecasts
"""

RUN_112_FORECAST_SQL = f"""
WITH pc AS ({PUBLISHED_COUNTS_SQL})
SELECT location_name AS "Location", predicted AS "Predicted_Incidents_2026"
FROM pc WHERE run_id = 112 AND predicted IS NOT NULL
"""

TRAILING_MEAN_PAIRS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT incident_count AS actual, CAST(round_even(incident_rolling_avg_2y, 0) AS BIGINT) AS predicted
FROM f WHERE year = (SELECT MAX(year) FROM f)
"""
TRAILING_MEAN_BACKTEST_SQL = _metrics_sql(TRAILING_MEAN_PAIRS_SQL, None)


def published_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """predict_counts over the issued forecasts and the runs' log flags."""
    return fc.predict_counts(read_table(spark, tables_dir, "issued_forecasts"), read_table(spark, tables_dir, "model_runs"))


def forecast_pairs(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """(run_id, location_name, target_year, actual, predicted) for every evaluated forecast."""
    actuals = materialize(pn.location_year_counts(clean_events(spark, tables_dir, params)))
    last_year = actuals.agg(F.max("year")).first()[0]
    if last_year is None:
        raise ValueError("the clean event table is empty; nothing to evaluate against")
    return fc.evaluation_pairs(published_counts(spark, tables_dir), actuals, int(last_year))


def predict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest restatement of each published forecast and its non-negative whole count."""
    return published_counts(spark, tables_dir)


def sanitize_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published scores with null, NaN and infinities replaced by 0."""
    issued = read_table(spark, tables_dir, "issued_forecasts")
    return issued.select("forecast_id", (finite_or_zero(F.col("score")) + F.lit(0.0)).alias("score_clean"))


def run_metrics(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """All metrics per run."""
    return mt.all_metrics(forecast_pairs(spark, tables_dir, params), ["run_id"])


def all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: pairs, R2, MAE, Median_AE, RMSE, sMAPE, Baseline_MAE, Improvement_vs_Baseline."""
    return run_metrics(spark, tables_dir)


def _one_metric(spark: SparkSession, tables_dir: str, source: str, name: str) -> DataFrame:
    return run_metrics(spark, tables_dir).select("run_id", F.col(source).alias(name))


def mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error per run."""
    return _one_metric(spark, tables_dir, "MAE", "mae")


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error per run."""
    return _one_metric(spark, tables_dir, "RMSE", "rmse")


def median_ae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median absolute error per run."""
    return _one_metric(spark, tables_dir, "Median_AE", "median_ae")


def smape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric mean absolute percentage error per run."""
    return _one_metric(spark, tables_dir, "sMAPE", "smape")


def baseline_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of predicting each run's mean actual count."""
    return _one_metric(spark, tables_dir, "Baseline_MAE", "baseline_mae")


def improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage MAE reduction against the mean predictor, per run."""
    return _one_metric(spark, tables_dir, "Improvement_vs_Baseline", "improvement")


def r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination per run."""
    return _one_metric(spark, tables_dir, "R2", "r2")


def approx_median_ae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median absolute error per run."""
    return mt.approx_median_ae(forecast_pairs(spark, tables_dir), ["run_id"])


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair with its run's common axis maximum and R^2 (scatter-chart data)."""
    pairs = materialize(forecast_pairs(spark, tables_dir))
    per_run = pairs.groupBy("run_id").agg(F.max(F.greatest("actual", "predicted")).alias("axis_max"))
    r2s = mt.all_metrics(pairs, ["run_id"]).select("run_id", F.col("R2").alias("r2"))
    return pairs.join(per_run, "run_id").join(r2s, "run_id").select(
        "run_id", LOCATION_COL, "target_year", "actual", "predicted", "axis_max", "r2"
    )


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and residual (actual - predicted) of every pair."""
    pairs = forecast_pairs(spark, tables_dir)
    return pairs.select(
        "run_id", LOCATION_COL, "target_year", "predicted", (F.col("actual") - F.col("predicted")).alias("residual")
    )


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual counts in 30 equal-width bins per run, empty bins included."""
    res = materialize(residuals(spark, tables_dir))
    return mt.residual_histogram(res, ["run_id"])


def top_importances(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most important features of each recorded model run."""
    return fc.top_importances(read_table(spark, tables_dir, "feature_importances"), k)


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, count, mean, median, std, min and max of each run's forecast counts."""
    return fc.forecast_summary(published_counts(spark, tables_dir), ["run_id"])


def forecast_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations per forecast-volume tier for each run."""
    return fc.forecast_tiers(published_counts(spark, tables_dir), ["run_id"])


def publish_run_forecast(spark: SparkSession, tables_dir: str, run_id: int, output_path: str) -> DataFrame:
    """Write one run's ranked forecast as CSV (header, no index) to `output_path`,
    replacing it, and return what reading the files back gives, in file order."""
    runs = read_table(spark, tables_dir, "model_runs").filter(F.col("run_id") == F.lit(run_id))
    found = runs.select("target_year").first()
    if found is None:
        raise ValueError(f"unknown run_id {run_id}")
    value_col = f"Predicted_Incidents_{int(found['target_year'])}"
    counts = published_counts(spark, tables_dir).filter(
        (F.col("run_id") == F.lit(run_id)) & F.col("predicted").isNotNull()
    )
    forecast = counts.select(F.col(LOCATION_COL).alias("Location"), F.col("predicted").alias(value_col))
    fc.write_ranked_csv(forecast, value_col, output_path)
    return fc.read_ranked_csv(spark, output_path, f"Location string, {value_col} bigint")


def write_forecast_csv(spark: SparkSession, tables_dir: str, run_id: int = 112) -> DataFrame:
    """Publish run 112's ranked forecast as CSV under the shared folder and read it back."""
    return publish_run_forecast(spark, tables_dir, run_id, work_dir(spark, f"forecast_run_{run_id}"))


def trailing_mean_backtest(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Metrics of the naive forecaster 'rounded mean of the previous two years' on the latest year."""
    _, dense, years = panels(spark, tables_dir, params)
    table = ft.build_features(dense, params)
    pairs = table.filter(F.col("year") == F.lit(years[-1])).select(
        F.col("incident_count").alias("actual"),
        F.bround(F.col("incident_rolling_avg_2y"), 0).cast("bigint").alias("predicted"),
    )
    return mt.all_metrics(pairs)


def forecast_bias_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, across every evaluated published forecast: how many, the mean
    signed error (actual - predicted; positive means under-forecast), the mean
    absolute error and the share of over-forecasts. Finds sites that runs keep
    getting wrong in the same direction."""
    pairs = forecast_pairs(spark, tables_dir)
    e = (F.col("actual") - F.col("predicted")).cast("double")
    return pairs.groupBy(LOCATION_COL).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(e < 0, 1.0).otherwise(0.0)).alias("share_over_forecast"),
    )


LOCATION_BIAS_SQL = f"""
WITH p AS ({FORECAST_PAIRS_SQL})
SELECT location_name, COUNT(*) AS forecasts, AVG(CAST(actual AS DOUBLE) - predicted) AS mean_error,
  AVG(abs(CAST(actual AS DOUBLE) - predicted)) AS mae,
  AVG(CASE WHEN actual < predicted THEN 1.0 ELSE 0.0 END) AS share_over_forecast
FROM p GROUP BY location_name
"""


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A range for every published forecast that should hold the actual count in 8 of 10 cases.

    The range follows from the 10 % and 90 % quantiles of the log errors of all forecasts for
    earlier years; without any, it is null. Equal errors are counted before the exact quantiles are taken.
    """
    published = published_counts(spark, tables_dir).filter(F.col("predicted").isNotNull())
    years = pn.observed_years(published.select(F.col("target_year").alias("year")))
    error = F.log1p(F.col("actual").cast("double")) - F.log1p(F.col("predicted").cast("double"))
    errors = forecast_pairs(spark, tables_dir).groupBy("target_year", error.alias("error")).agg(F.count(F.lit(1)).alias("n"))
    later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y > F.col("target_year"))
    quantiles = (
        errors.select(F.explode(later).alias("target_year"), "error", "n")
        .groupBy("target_year")
        .agg(F.percentile("error", [0.1, 0.9], F.col("n")).alias("q"))
    )
    bound = lambda i: F.greatest(F.lit(0.0), (1 + F.col("predicted")) * F.exp(F.col("q")[i]) - 1)
    return published.join(quantiles, "target_year", "left").select(
        "run_id",
        LOCATION_COL,
        "target_year",
        "predicted",
        F.when(F.col("q").isNotNull(), bound(0)).alias("lower"),
        F.when(F.col("q").isNotNull(), bound(1)).alias("upper"),
    )


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the share of actual counts that lie inside their forecast's range."""
    ranges = forecast_intervals(spark, tables_dir).filter("lower IS NOT NULL").drop("predicted")
    pairs = forecast_pairs(spark, tables_dir).join(ranges, ["run_id", LOCATION_COL, "target_year"])
    inside = F.col("actual").between(F.col("lower"), F.col("upper"))
    return pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("forecasts"), F.avg(inside.cast("int")).alias("share_inside"))


def publish_anonymised(spark: SparkSession, tables_dir: str, output_dir: str, names_dir: str, secret: str) -> DataFrame:
    """Publish forecasts and yearly counts with identifiers in place of location names.

    Writes CSV files under `output_dir`/forecasts and `output_dir`/counts and the list of
    identifiers and names to `names_dir`, which is not for publication; all are replaced.
    The same secret gives a location the same identifier everywhere. Returns the forecasts.
    """
    location_id = F.sha2(F.concat(F.lit(secret), F.col(LOCATION_COL)), 256).alias("location_id")
    forecasts = published_counts(spark, tables_dir).filter(F.col("predicted").isNotNull())
    counts = materialize(pn.location_year_counts(clean_events(spark, tables_dir)))
    measures = [c for c in counts.columns if c != LOCATION_COL]
    forecasts.select("run_id", location_id, "target_year", "predicted").write.mode("overwrite").csv(f"{output_dir}/forecasts", header=True)
    counts.select(location_id, *measures).write.mode("overwrite").csv(f"{output_dir}/counts", header=True)
    names = forecasts.select(LOCATION_COL).union(counts.select(LOCATION_COL)).distinct()
    names.select(location_id, LOCATION_COL).write.mode("overwrite").parquet(names_dir)
    schema = "run_id bigint, location_id string, target_year int, predicted bigint"
    return spark.read.schema(schema).csv(f"{output_dir}/forecasts", header=True)


def anonymised_forecasts(spark: SparkSession, tables_dir: str, secret: str = "release-1") -> DataFrame:
    """All published forecasts without location names, written under the shared folder."""
    return publish_anonymised(spark, tables_dir, work_dir(spark, "anonymised"), work_dir(spark, "location-names"), secret)

"""Model jobs: selection, temporal training, diagnostics, saving, scoring, forecasting,
reports and back-tests.

Fitting is the expensive part (hundreds of distributed tree-growing passes), so
each fitted model is kept per Spark application, state of the input files and
parameter set, and shared by every job that needs it in the same session. When the
files of the log change, the next job builds and fits anew.

Jobs that publish results take an output folder and replace what they wrote there
before; without one they make a new folder under the shared folder. Either is logged.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL, Params
from sitecast.operators import events as ev
from sitecast.operators import features as ft
from sitecast.operators import forecasts as fc
from sitecast.operators import future as fu
from sitecast.operators import metrics as mt
from sitecast.operators import model as md
from sitecast.operators import panel as pn
from sitecast.operators import selection as sel
from sitecast.plans.common import INCIDENTS, materialize, panels
from sitecast.plans.features import FEATURE_TABLE_SQL
from sitecast.sources.tables import input_version, read_table, work_dir

log = logging.getLogger(__name__)

# Feature order of the example model used to show alignment of future rows.
EXAMPLE_MODEL_FEATURES: tuple[str, ...] = (
    "weighted_trend", "trend_magnitude", "peak_quarter_count", "incident_count_lag1", "incident_trend",
    "q4_count", "injury_rate_lag1", "lag3_sqrt", "h2_proportion", "cv",
)

WARMUP_ROWS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT location_name, year, incident_count FROM f WHERE year > (SELECT MIN(year) FROM f)
"""

YEAR_SPLIT_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}), b AS (SELECT MIN(year) AS y0, MAX(year) AS y1 FROM f)
SELECT location_name, year, CASE WHEN year = y1 THEN 'test' ELSE 'train' END AS split
FROM f, b WHERE year > y0 AND year <= y1
"""

LOG_LABEL_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}), b AS (SELECT MIN(year) AS y0, MAX(year) AS y1 FROM f)
SELECT location_name, year, CASE WHEN year = y1 THEN 'test' ELSE 'train' END AS split,
  incident_count, ln(1 + incident_count) AS label
FROM f, b WHERE year > y0 AND year <= y1
"""

TARGET_CORRELATION_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
long AS (UNPIVOT (SELECT * EXCLUDE (location_name, year), incident_count AS y FROM f)
         ON COLUMNS(* EXCLUDE (y, incident_count)) INTO NAME feature VALUE x),
s AS (SELECT feature, corr(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM long GROUP BY feature)
SELECT feature, CASE WHEN sx > 0 AND sy > 0 THEN c END AS correlation,
  COALESCE(abs(CASE WHEN sx > 0 AND sy > 0 THEN c END) >= 0.99, false) AS leaky
FROM s
"""

NEXT_YEAR_FEATURES_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}), l AS (
  SELECT *, incident_count AS l1, incident_count_lag1 AS l2, incident_count_lag2 AS l3
  FROM f WHERE year = (SELECT MAX(year) FROM f)
)
SELECT location_name, year + 1 AS year, l1 AS incident_count_lag1, l2 AS incident_count_lag2,
  l3 AS incident_count_lag3, injury_count AS injury_count_lag1, damage_count AS damage_count_lag1,
  collision_count AS collision_count_lag1, ln(1 + l1) AS lag1_log, ln(1 + l2) AS lag2_log,
  sqrt(GREATEST(l1, 0)) AS lag1_sqrt, pow(l1, 2) AS lag1_squared, pow(l1, 3) AS lag1_cubed,
  (l1 + l2) / 2.0 AS incident_rolling_avg_2y, (l1 + l2 + l3) / 3.0 AS incident_rolling_avg_3y,
  incident_trend, trend_acceleration, yoy_pct_change, hist_mean_incidents, hist_std_incidents,
  hist_total_incidents, hist_max_incidents, hist_min_incidents, hist_avg_injury_rate, hist_avg_damage_rate,
  hist_avg_collision_rate, cv, incident_trend * ln(1 + l1) + 0.0 AS weighted_trend,
  abs(incident_trend) * l1 AS trend_magnitude, incident_trend * l1 AS trend_x_lag1,
  l1 * hist_mean_incidents AS lag1_x_mean, l1 / (hist_mean_incidents + 1) AS lag1_to_mean_ratio,
  l1 / (hist_max_incidents + 1) AS lag1_to_max_ratio, peak_quarter_count, seasonal_variance,
  h1_proportion, q4_proportion, l1 - l2 AS lag_diff_12, l2 - l3 AS lag_diff_23,
  CAST(l1 > hist_mean_incidents * 1.5 AS INT) AS high_volume_flag,
  CAST(l1 < hist_mean_incidents * 0.5 AS INT) AS low_volume_flag
FROM l
"""

ALIGNED_NEXT_YEAR_SQL = f"""
WITH u AS ({NEXT_YEAR_FEATURES_SQL})
SELECT location_name, CAST(weighted_trend AS DOUBLE) AS weighted_trend,
  CAST(trend_magnitude AS DOUBLE) AS trend_magnitude, CAST(peak_quarter_count AS DOUBLE) AS peak_quarter_count,
  CAST(incident_count_lag1 AS DOUBLE) AS incident_count_lag1, CAST(incident_trend AS DOUBLE) AS incident_trend,
  0.0 AS q4_count, 0.0 AS injury_rate_lag1, 0.0 AS lag3_sqrt, 0.0 AS h2_proportion, CAST(cv AS DOUBLE) AS cv
FROM u
"""

_CACHE: dict[tuple, object] = {}


def _key(spark: SparkSession, tables_dir: str, params: Params, kind: str, *extra) -> tuple:
    version = input_version(spark, tables_dir, INCIDENTS)
    return (spark.sparkContext.applicationId, tables_dir, version, params, kind, *extra)


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """The folder given, or a new one under the shared folder."""
    out = output_dir.rstrip("/") if output_dir else work_dir(spark, name)
    log.info("%s: results in %s", name, out)
    return out


def _cached(key: tuple, build):
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def feature_table(spark: SparkSession, tables_dir: str, params: Params = Params()) -> tuple[DataFrame, list[int]]:
    """The feature table, checkpointed (it feeds several fits and scorings), and the grid years."""

    def build():
        _, dense, years = panels(spark, tables_dir, params)
        return materialize(ft.build_features(dense, params)), years

    return _cached(_key(spark, tables_dir, params, "features"), build)


# ---- selection ----------------------------------------------------------------------------


def warmup_filter(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Feature-table keys and target after the earliest year."""
    table, _ = feature_table(spark, tables_dir, params)
    return md.warmup_rows(table).select(LOCATION_COL, "year", "incident_count")


def candidate_features(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Numeric feature-table columns other than keys and target, with their position."""
    table, _ = feature_table(spark, tables_dir, params)
    names = ft.candidate_features(table)
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "feature string, position int")


def _selection(spark: SparkSession, tables_dir: str, params: Params) -> tuple[list[str], list[float], list[float]]:
    def build():
        table, _ = feature_table(spark, tables_dir, params)
        rows = md.warmup_rows(table)
        names = ft.candidate_features(table)
        # The two forests are independent Spark jobs; fitting them side by side keeps
        # the cluster busy while each waits on its per-level driver work.
        with ThreadPoolExecutor(max_workers=2) as pool:
            rf_job = pool.submit(sel.forest_importances, rows, names, params, False)
            et_job = pool.submit(sel.forest_importances, rows, names, params, True)
            rf, et = rf_job.result(), et_job.result()
        return names, rf, et

    return _cached(_key(spark, tables_dir, params, "selection"), build)


def rf_importance(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Impurity importance of every candidate from the bootstrap forest on the raw count."""
    names, rf, _ = _selection(spark, tables_dir, params)
    return spark.createDataFrame(list(zip(names, rf)), "feature string, importance double")


def extra_trees_importance(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Impurity importance of every candidate from the randomised, unresampled forest."""
    names, _, et = _selection(spark, tables_dir, params)
    return spark.createDataFrame(list(zip(names, et)), "feature string, importance double")


def _selection_tables(spark: SparkSession, tables_dir: str, params: Params) -> tuple[DataFrame, DataFrame]:
    names, rf, et = _selection(spark, tables_dir, params)
    return sel.selection_table(spark, names, rf, et, params.n_features)


def selected_features(spark: SparkSession, tables_dir: str, params: Params = Params()) -> list[str]:
    names, rf, et = _selection(spark, tables_dir, params)
    scored = sorted(((n, (a + b) / 2.0) for n, a, b in zip(names, rf, et)), key=lambda p: (-p[1], p[0]))
    return [n for n, _ in scored[: params.n_features]]


def select_top_features(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The n candidates with the highest averaged importance, ranked."""
    _, top = _selection_tables(spark, tables_dir, params)
    return top.select("feature", "avg_importance", "rank")


def build_and_select(
    spark: SparkSession, tables_dir: str, params: Params = Params(), output_dir: str | None = None
) -> DataFrame:
    """Build the feature table, score every candidate with both forests, write
    `feature_table`, `importances` and `selected` to the output folder, and return the
    selected rows."""
    table, _ = feature_table(spark, tables_dir, params)
    out = output_folder(spark, output_dir, "features")
    table.write.mode("overwrite").parquet(f"{out}/feature_table")
    full, top = _selection_tables(spark, tables_dir, params)
    full.write.mode("overwrite").parquet(f"{out}/importances")
    top.write.mode("overwrite").parquet(f"{out}/selected")
    return spark.read.parquet(f"{out}/selected")


def leakage_audit(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Correlation of every candidate with the target; |r| >= 0.99 flags it as leaky."""
    table, _ = feature_table(spark, tables_dir, params)
    return sel.leakage_audit(table, ft.candidate_features(table))


# ---- split, label, training ---------------------------------------------------------------


def _labelled(spark: SparkSession, tables_dir: str, params: Params, test_year: int | None = None) -> DataFrame:
    table, _ = feature_table(spark, tables_dir, params)
    return md.with_label(md.temporal_split(table, test_year), params.log_target)


def temporal_split(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Train (between the first and the test year) and test (latest year) rows by year."""
    return _labelled(spark, tables_dir, params).select(LOCATION_COL, "year", "split")


def log_target(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Split rows with the raw count and the log-scale label."""
    return _labelled(spark, tables_dir, params).select(LOCATION_COL, "year", "split", "incident_count", "label")


def default_model(spark: SparkSession, tables_dir: str, params: Params = Params()) -> PipelineModel:
    """Boosted trees on the default feature list, fitted on the train split."""

    def build():
        data = _labelled(spark, tables_dir, params)
        table_cols = set(data.columns)
        cols = [c for c in params.default_features if c in table_cols]
        return md.fit_gbt(data.filter(F.col("split") == "train"), cols, params)

    return _cached(_key(spark, tables_dir, params, "default_model"), build)


def selected_model(spark: SparkSession, tables_dir: str, params: Params = Params()) -> PipelineModel:
    """Boosted trees on the selected features, fitted on the train split."""

    def build():
        data = _labelled(spark, tables_dir, params)
        cols = selected_features(spark, tables_dir, params)
        return md.fit_gbt(data.filter(F.col("split") == "train"), cols, params)

    return _cached(_key(spark, tables_dir, params, "selected_model"), build)


def train_gbt(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Training rows with label and the default-feature model's prediction (label scale)."""
    data = _labelled(spark, tables_dir, params).filter(F.col("split") == "train")
    scored = md.score(default_model(spark, tables_dir, params), data)
    return scored.select(LOCATION_COL, "year", "label", F.col(md.RAW_COL).alias("prediction"))


def train_model(
    spark: SparkSession, tables_dir: str, params: Params = Params(), output_dir: str | None = None
) -> DataFrame:
    """Fit on the selected features, save the model to the output folder, and return
    train and test rows with label and prediction (label scale)."""
    model = selected_model(spark, tables_dir, params)
    md.save_model(model, output_folder(spark, output_dir, "model"))
    scored = md.score(model, _labelled(spark, tables_dir, params))
    return scored.select(LOCATION_COL, "year", "split", "label", F.col(md.RAW_COL).alias("prediction"))


def fit_diagnostics(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Train and test R^2 on the label scale, and test R^2 of unrounded counts."""
    model = selected_model(spark, tables_dir, params)
    scored = md.score(model, _labelled(spark, tables_dir, params))
    raw = F.col(md.RAW_COL)
    unrounded = F.greatest(F.expm1(raw) if params.log_target else raw, F.lit(0.0))
    scored = scored.withColumns({"_count": F.col("incident_count").cast("double"), "_unrounded": unrounded})
    train = scored.filter(F.col("split") == "train").agg(md.r2_expr("label", md.RAW_COL).alias("train_r2"))
    test = scored.filter(F.col("split") == "test").agg(
        md.r2_expr("label", md.RAW_COL).alias("test_r2"), md.r2_expr("_count", "_unrounded").alias("test_r2_counts")
    )
    row_train, row_test = train.first(), test.first()
    return spark.createDataFrame(
        [(row_train["train_r2"], row_test["test_r2"], row_test["test_r2_counts"])],
        "train_r2 double, test_r2 double, test_r2_counts double",
    )


def predict_raw(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Raw model output (label scale) for the test rows."""
    test = _labelled(spark, tables_dir, params).filter(F.col("split") == "test")
    scored = md.score(selected_model(spark, tables_dir, params), test)
    return scored.select(LOCATION_COL, "year", F.col(md.RAW_COL).alias("raw"))


def model_importance(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Named importances of the trained model, most important first."""
    return md.model_importance(selected_model(spark, tables_dir, params))


def save_and_load_model(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Save the trained model twice to one folder (the second save replaces the first),
    load it in a new session without refitting, and score the test rows with both."""
    model = selected_model(spark, tables_dir, params)
    path = work_dir(spark, "saved_model")
    md.save_model(model, path)
    md.save_model(model, path)
    _labelled(spark, tables_dir, params).filter(F.col("split") == "test").write.parquet(f"{path}/test_rows")
    fresh = spark.newSession()
    loaded, meta = md.load_model(fresh, path)
    count = lambda session, scorer, name: md.score(scorer, session.read.parquet(f"{path}/test_rows")).select(
        LOCATION_COL, "year", F.col(md.COUNT_COL).alias(name)
    )
    before, after = count(spark, model, "count_before"), count(fresh, loaded, "count_after")
    log.info("loaded model: log_target=%s, %d features", meta["log_target"], len(meta["features"]))
    return before.join(after, [LOCATION_COL, "year"])


# ---- forecasting -------------------------------------------------------------------------


def future_features(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Each location's latest feature row rolled one year forward."""
    table, years = feature_table(spark, tables_dir, params)
    return fu.future_features(table, years[-1])


def align_features(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Future rows laid out in the example model's feature order, unbuilt features as 0."""
    return fu.align_features(future_features(spark, tables_dir, params), list(EXAMPLE_MODEL_FEATURES))


def _ranked(spark: SparkSession, tables_dir: str, params: Params, model: PipelineModel) -> tuple[DataFrame, str]:
    table, years = feature_table(spark, tables_dir, params)
    value_col = f"Predicted_Incidents_{years[-1] + 1}"
    aligned = fu.align_features(fu.future_features(table, years[-1]), md.model_features(model))
    scored = md.score(model, aligned)
    forecast = scored.select(F.col(LOCATION_COL).alias("Location"), F.col(md.COUNT_COL).alias(value_col))
    return fc.ranked(forecast, value_col), value_col


def ranked_forecast(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Next year's forecast count per location from the trained model, largest first."""
    ranked, _ = _ranked(spark, tables_dir, params, selected_model(spark, tables_dir, params))
    return ranked


def forecast_events(raw_events: DataFrame, model: PipelineModel, params: Params = Params()) -> DataFrame:
    """Forecast the year after the latest from any raw incident log with a fitted or loaded model.

    Nothing is fitted. One row per location: location_name, forecast_year, last_count (its
    incidents in the latest year) and predicted.
    """
    table, years = features_of(ev.prepare_events(raw_events, params), params)
    aligned = fu.align_features(fu.future_features(table, years[-1]), md.model_features(model))
    scored = md.score(model, aligned).select(LOCATION_COL, F.col(md.COUNT_COL).alias("predicted"))
    latest = table.filter(F.col("year") == years[-1]).select(LOCATION_COL, F.col("incident_count").alias("last_count"))
    return scored.join(latest, LOCATION_COL).select(
        LOCATION_COL, F.lit(years[-1] + 1).alias("forecast_year"), F.col("last_count").cast("bigint"), "predicted"
    )


def train_on_events(
    raw_events: DataFrame, output_dir: str, params: Params = Params(), test_year: int | None = None
) -> PipelineModel:
    """Select features, fit and save a model from any raw incident log, for example one read from CSV.

    The model learns from the years before `test_year`, by default the latest.
    """
    table, _ = features_of(ev.prepare_events(raw_events, params), params)
    model = fit_selected(table, params, test_year)
    md.save_model(model, output_dir)
    return model


def features_of(clean: DataFrame, params: Params = Params()) -> tuple[DataFrame, list[int]]:
    """Feature table and grid years of any clean event table."""
    sparse = materialize(pn.sparse_panel(clean))
    years = pn.observed_years(sparse)
    return materialize(ft.build_features(pn.fill_gaps(sparse, years), params)), years


def best_features(rows: DataFrame, candidates: list[str], params: Params = Params()) -> list[str]:
    """All candidates, best first by the averaged importance of both forests fitted to the rows."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        rf, et = pool.map(lambda randomized: sel.forest_importances(rows, candidates, params, randomized), (False, True))
    return [n for n, _ in sorted(((n, a + b) for n, a, b in zip(candidates, rf, et)), key=lambda p: (-p[1], p[0]))]


def fit_selected(table: DataFrame, params: Params = Params(), test_year: int | None = None) -> PipelineModel:
    """Select features and fit the model to the years of a feature table before `test_year`, by default the latest."""
    chosen = best_features(md.warmup_rows(table), ft.candidate_features(table), params)[: params.n_features]
    data = md.with_label(md.temporal_split(table, test_year), params.log_target)
    return md.fit_gbt(data.filter("split = 'train'"), chosen, params)


def forecast_with_saved_model(
    spark: SparkSession,
    tables_dir: str,
    params: Params = Params(),
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast next year from the whole log with a saved model, and write it to the output folder.

    Without `model_dir` a model is first trained on what had arrived before 2025 and saved. The
    model is loaded in a new session and nothing is fitted there.
    """
    if model_dir is None:
        model_dir = f"{work_dir(spark, 'model')}"
        known = read_table(spark, tables_dir, INCIDENTS).filter("ingested_at < TIMESTAMP_NTZ '2025-01-01 00:00:00'")
        train_on_events(known, model_dir, params)
    fresh = spark.newSession()
    model, _ = md.load_model(fresh, model_dir)
    out = output_folder(spark, output_dir, "saved_model_forecast")
    forecast_events(read_table(fresh, tables_dir, INCIDENTS), model, params).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def forecast_job(
    spark: SparkSession, tables_dir: str, params: Params = Params(), output_dir: str | None = None
) -> DataFrame:
    """Score next year, write the ranked forecast (`ranked_csv`), its `summary` and `tiers` to
    the output folder, and return the ranked forecast read back."""
    ranked, value_col = _ranked(spark, tables_dir, params, selected_model(spark, tables_dir, params))
    out = output_folder(spark, output_dir, "forecast")
    fc.write_ranked_csv(ranked, value_col, f"{out}/ranked_csv")
    published = fc.read_ranked_csv(spark, f"{out}/ranked_csv", f"Location string, {value_col} bigint")
    counts = published.withColumn("_all", F.lit(1))
    fc.forecast_summary(counts, ["_all"], value_col).drop("_all").write.mode("overwrite").parquet(f"{out}/summary")
    fc.forecast_tiers(counts, ["_all"], value_col).drop("_all").write.mode("overwrite").parquet(f"{out}/tiers")
    return published


# ---- evaluation and back-tests ---------------------------------------------------------------


def evaluation_report(
    spark: SparkSession, tables_dir: str, params: Params = Params(), output_dir: str | None = None
) -> DataFrame:
    """Score the test year and write `metrics`, `actual_vs_predicted`, `residuals`,
    `residual_histogram` and `top_importances` to the output folder; return the metrics."""
    model = selected_model(spark, tables_dir, params)
    test = _labelled(spark, tables_dir, params).filter(F.col("split") == "test")
    pairs = materialize(
        md.score(model, test).select(
            LOCATION_COL, "year", F.col("incident_count").alias("actual"), F.col(md.COUNT_COL).alias("predicted")
        )
    )
    out = output_folder(spark, output_dir, "evaluation")
    mt.all_metrics(pairs).write.mode("overwrite").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    r2 = metrics.select("R2").first()["R2"]
    axis_max = pairs.agg(F.max(F.greatest("actual", "predicted"))).first()[0]
    chart = pairs.withColumns({"axis_max": F.lit(axis_max).cast("bigint"), "r2": F.lit(r2).cast("double")})
    chart.write.mode("overwrite").parquet(f"{out}/actual_vs_predicted")
    residuals = pairs.withColumn("residual", F.col("actual") - F.col("predicted"))
    residuals.write.mode("overwrite").parquet(f"{out}/residuals")
    histogram = mt.residual_histogram(residuals)
    histogram.write.mode("overwrite").parquet(f"{out}/residual_histogram")
    md.model_importance(model).filter(F.col("rank") <= 15).write.mode("overwrite").parquet(f"{out}/top_importances")
    return metrics


def _walk_forward(
    spark: SparkSession, tables_dir: str, params: Params, table: DataFrame, years: list[int], share_default: bool
) -> DataFrame:
    """Metrics per test year (third-smallest to latest) of a model refitted on the years
    before it with the default feature list. The fits run concurrently as separate jobs."""
    cols = [c for c in params.default_features if c in table.columns]
    if len(years) < 3:
        raise ValueError(f"a back-test needs at least three distinct years, the log has {len(years)}")

    def one(test_year: int) -> DataFrame:
        data = md.with_label(md.temporal_split(table, test_year), params.log_target)
        if share_default and test_year == years[-1]:
            # Same rows and features as the default model: share that fit.
            model = default_model(spark, tables_dir, params)
        else:
            model = md.fit_gbt(data.filter(F.col("split") == "train"), cols, params)
        scored = md.score(model, data.filter(F.col("split") == "test"))
        pairs = materialize(
            scored.select(F.col("incident_count").alias("actual"), F.col(md.COUNT_COL).alias("predicted"))
        )
        return mt.all_metrics(pairs).select(F.lit(test_year).cast("int").alias("test_year"), "*")

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(one, years[2:]))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def walk_forward_backtest(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Re-fit on the years before each test year (third-smallest to latest) and score that
    year; one row of metrics per test year."""
    table, years = feature_table(spark, tables_dir, params)
    return _walk_forward(spark, tables_dir, params, table, years, share_default=True)


def past_only_backtest(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The walk-forward back-test on the past-only feature table: every feature of a test
    year is built from earlier years only, so the metrics estimate real forecast accuracy."""
    table, years = feature_table(spark, tables_dir, params)
    past = materialize(ft.past_only_features(table))
    return _walk_forward(spark, tables_dir, params, past, years, share_default=False)


def run_end_to_end(
    spark: SparkSession, tables_dir: str, params: Params = Params(), output_dir: str | None = None
) -> DataFrame:
    """Preparation, features, selection, training, model save, evaluation and forecast in
    one call. Everything is written to the output folder: `features/`, `model/`,
    `evaluation/` and `forecast/` as by the single jobs. Returns one row that sums it up."""
    from sitecast.plans import cleaning

    out = output_folder(spark, output_dir, "run")
    clean = cleaning.prepare_events(spark, tables_dir, params)
    profile = clean.agg(
        F.count(F.lit(1)).alias("rows"), F.min("g_date").alias("min_date"), F.max("g_date").alias("max_date"),
        F.count_distinct(LOCATION_COL).alias("locations"),
    ).first()
    selected = build_and_select(spark, tables_dir, params, f"{out}/features").count()
    train_model(spark, tables_dir, params, f"{out}/model")
    top = [r["feature"] for r in model_importance(spark, tables_dir, params).orderBy("rank").limit(10).collect()]
    metrics = evaluation_report(spark, tables_dir, params, f"{out}/evaluation").first()
    value_col = forecast_job(spark, tables_dir, params, f"{out}/forecast").columns[1]
    stats = spark.read.parquet(f"{out}/forecast/summary").first()
    tiers = [tuple(r) for r in spark.read.parquet(f"{out}/forecast/tiers").select("tier", "locations").collect()]
    row = (
        int(profile["rows"]), len(clean.columns), profile["min_date"], profile["max_date"],
        selected, int(profile["locations"]), top,
        metrics["R2"], metrics["MAE"], metrics["Median_AE"], metrics["RMSE"], metrics["sMAPE"],
        metrics["Baseline_MAE"], metrics["Improvement_vs_Baseline"], value_col,
        stats["total"], stats["locations"], stats["mean"], stats["median"], stats["std"], stats["min"], stats["max"],
        tiers, out,
    )
    schema = (
        "clean_rows bigint, clean_columns int, min_date date, max_date date, feature_count int, "
        "total_locations bigint, top_features array<string>, R2 double, MAE double, Median_AE double, "
        "RMSE double, sMAPE double, Baseline_MAE double, Improvement_vs_Baseline double, "
        "forecast_column string, forecast_total bigint, forecast_locations bigint, forecast_mean double, "
        "forecast_median double, forecast_std double, forecast_min bigint, forecast_max bigint, "
        "forecast_tiers array<struct<tier:string,locations:bigint>>, output_dir string"
    )
    return spark.createDataFrame([row], schema)

"""From raw CSV exports to next year's forecast in one run."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitecast.config import DATE_COL, LOCATION_COL, Params
from sitecast.operators import events as ev
from sitecast.operators import forecasts as fc
from sitecast.operators import future as fu
from sitecast.operators import metrics as mt
from sitecast.operators import model as md
from sitecast.plans import modeling
from sitecast.plans.ingest import import_to
from sitecast.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """What one run found. profile: rows, columns, first and last date, locations and selected features of the
    run; metrics: of the test year; top_features: the model's ten most important, best first."""

    forecast: DataFrame
    profile: Row
    metrics: Row
    top_features: list[str]
    summary: Row
    tiers: list[Row]


def forecast_log(
    raw_events: DataFrame,
    output_dir: str,
    params: Params = Params(),
    test_year: int | None = None,
    prediction_year: int | None = None,
) -> RunReport:
    """Clean a raw incident log, build features, select, train, evaluate, save the model and forecast next year.

    The model learns from the years before `test_year` (default: the latest). `prediction_year` only names
    the forecast column; a warning tells when it is not the year after the latest. Writes `clean_events`,
    `model`, `metrics`, `profile`, `top_features`, `forecast_csv`, `summary` and `tiers` under the output
    folder, replacing earlier output.
    """
    spark, out = raw_events.sparkSession, output_dir.rstrip("/")

    def published(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    ev.prepare_events_to(raw_events, f"{out}/clean_events", params)
    clean = ev.read_clean_events(spark, f"{out}/clean_events")
    table, years = modeling.features_of(clean, params)
    model = modeling.fit_selected(table, params, test_year)
    md.save_model(model, f"{out}/model")

    test = table.filter(F.col("year") == (test_year or years[-1]))
    pairs = md.score(model, test).select(F.col("incident_count").alias("actual"), F.col(md.COUNT_COL).alias("predicted"))
    metrics = published(mt.all_metrics(pairs), "metrics").first()
    top = published(md.model_importance(model).filter(F.col("rank") <= 10), "top_features").orderBy("rank").collect()
    profile = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(clean.columns)).alias("columns"),
        F.min(DATE_COL).alias("first_date"),
        F.max(DATE_COL).alias("last_date"),
        F.count_distinct(LOCATION_COL).alias("locations"),
        F.lit(len(md.model_features(model))).alias("selected_features"),
    )

    following = years[-1] + 1
    if prediction_year not in (None, following):
        log.warning("the forecast is for %d, the year after the latest; its column is named for %d", following, prediction_year)
    value = f"Predicted_Incidents_{prediction_year or following}"
    scored = md.score(model, fu.align_features(fu.future_features(table, years[-1]), md.model_features(model)))
    fc.write_ranked_csv(scored.select(F.col(LOCATION_COL).alias("Location"), F.col(md.COUNT_COL).alias(value)), value, f"{out}/forecast_csv")
    forecast = fc.read_ranked_csv(spark, f"{out}/forecast_csv", f"Location string, {value} bigint")
    counts = forecast.withColumn("all", F.lit(1))
    return RunReport(
        forecast,
        published(profile, "profile").first(),
        metrics,
        [r["feature"] for r in top],
        published(fc.forecast_summary(counts, ["all"], value).drop("all"), "summary").first(),
        published(fc.forecast_tiers(counts, ["all"], value).drop("all"), "tiers").orderBy("tier_order").collect(),
    )


def forecast_exports(lines: DataFrame, output_dir: str, **options) -> RunReport:
    """The same from raw export lines (file_name, line_no, line). Rejected files and quarantined lines are kept under `import`."""
    return forecast_log(import_to(lines, f"{output_dir.rstrip('/')}/import"), output_dir, **options)


def forecast_csv_exports(
    spark: SparkSession, tables_dir: str, params: Params = Params(), output_dir: str | None = None
) -> DataFrame:
    """Next year's ranked forecast from the legacy CSV exports alone; all else that the run finds is in the output folder."""
    lines = read_table(spark, tables_dir, "csv_exports").select("file_name", "line_no", "line")
    report = forecast_exports(lines, modeling.output_folder(spark, output_dir, "exports_forecast"), params=params)
    log.info("exports: %s, test year: %s, best features: %s", report.profile, report.metrics, ", ".join(report.top_features))
    return report.forecast

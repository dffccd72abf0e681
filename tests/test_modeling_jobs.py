"""Laws of the model jobs on the smoke tables, with small ensembles to stay quick."""

import math
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from sitecast.config import Params
from sitecast.plans import cleaning, modeling

SMALL = Params(gbt_rounds=12, forest_trees=6, forest_depth=4)


@pytest.fixture(scope="module")
def tables(smoke_dir):
    return smoke_dir


def test_selection_and_training_laws(spark, tables):
    selected = modeling.build_and_select(spark, tables, SMALL).collect()
    assert 0 < len(selected) <= SMALL.n_features
    assert sorted(r.rank for r in selected) == list(range(1, len(selected) + 1))
    avg = [r.avg_importance for r in sorted(selected, key=lambda r: r.rank)]
    assert avg == sorted(avg, reverse=True)
    table, years = modeling.feature_table(spark, tables, SMALL)
    trained = modeling.train_model(spark, tables, SMALL)
    splits = {r.split: r.n for r in trained.groupBy("split").agg(F.count("*").alias("n")).collect()}
    locations = table.select("location_name").distinct().count()
    assert splits == {"train": locations * (len(years) - 2), "test": locations}
    train = trained.filter("split = 'train'").agg(
        F.avg((F.col("label") - F.col("prediction")) ** 2).alias("mse"), F.var_pop("label").alias("var")
    ).first()
    assert train.mse < train.var
    diag = modeling.fit_diagnostics(spark, tables, SMALL).first()
    assert diag.train_r2 > 0 and diag.test_r2 <= 1 and diag.test_r2_counts <= 1
    imp = modeling.model_importance(spark, tables, SMALL).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0) or all(r.importance == 0 for r in imp)


def test_forecast_and_save_laws(spark, tables):
    table, years = modeling.feature_table(spark, tables, SMALL)
    forecast = modeling.forecast_job(spark, tables, SMALL)
    assert forecast.columns == ["Location", f"Predicted_Incidents_{years[-1] + 1}"]
    rows = forecast.collect()
    assert sorted(r[0] for r in rows) == sorted(r.location_name for r in table.select("location_name").distinct().collect())
    keys = [(-r[1], r[0]) for r in rows]
    assert keys == sorted(keys) and all(r[1] >= 0 for r in rows)
    saved = modeling.save_and_load_model(spark, tables, SMALL)
    assert saved.filter("count_before <> count_after").count() == 0


def test_walk_forward_fixed_parts(spark, tables):
    table, years = modeling.feature_table(spark, tables, SMALL)
    result = {r.test_year: r for r in modeling.walk_forward_backtest(spark, tables, SMALL).collect()}
    assert sorted(result) == years[2:]
    locations = table.select("location_name").distinct().count()
    for year, row in result.items():
        assert row.pairs == locations
        actual = [r.incident_count for r in table.filter(F.col("year") == year).select("incident_count").collect()]
        mean = sum(actual) / len(actual)
        assert math.isclose(row.Baseline_MAE, sum(abs(a - mean) for a in actual) / len(actual))


def test_past_only_backtest_fixed_parts(spark, tables):
    table, years = modeling.feature_table(spark, tables, SMALL)
    honest = {r.test_year: r for r in modeling.past_only_backtest(spark, tables, SMALL).collect()}
    leaky = {r.test_year: r for r in modeling.walk_forward_backtest(spark, tables, SMALL).collect()}
    assert sorted(honest) == sorted(leaky) == years[2:]
    for year in honest:
        assert honest[year].pairs == leaky[year].pairs
        assert math.isclose(honest[year].Baseline_MAE, leaky[year].Baseline_MAE)


def test_jobs_replace_their_output_folder_and_return_every_result(spark, tables, scratch):
    for _ in range(2):
        row = modeling.run_end_to_end(spark, tables, SMALL, f"{scratch}/run").first()
    read = lambda name: spark.read.parquet(f"{scratch}/run/{name}")
    selected = read("features/selected")
    assert row.feature_count == selected.count() <= SMALL.n_features
    assert set(row.top_features) <= {r.feature for r in selected.collect()} and len(row.top_features) == min(10, row.feature_count)
    assert read("features/importances").count() > row.feature_count and read("features/feature_table").count() > 0
    pairs = read("evaluation/actual_vs_predicted").count()
    assert read("evaluation/residuals").count() == pairs and read("evaluation/metrics").first().pairs == pairs
    assert read("evaluation/residual_histogram").count() == 30 and read("evaluation/top_importances").count() > 0
    forecast = spark.read.option("header", True).csv(f"{scratch}/run/forecast/ranked_csv")
    assert forecast.count() == row.forecast_locations == sum(t.locations for t in row.forecast_tiers)
    assert row.forecast_min <= row.forecast_median <= row.forecast_max


FORECAST_ELSEWHERE = """
import sys
from pyspark.sql import SparkSession
from sitecast.operators import model
from sitecast.plans import modeling
from sitecast.sources.tables import read_table

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[3] + "/shared").config("spark.sql.session.timeZone", "UTC").getOrCreate())
loaded, _ = model.load_model(spark, sys.argv[2])
modeling.forecast_events(read_table(spark, sys.argv[1], "incident_events"), loaded).write.parquet(sys.argv[3] + "/forecast")
"""


def test_saved_model_forecasts_in_another_process(spark, tables, scratch):
    log = spark.read.parquet(f"{tables}/incident_events.parquet")
    model = modeling.train_on_events(log, f"{scratch}/model", SMALL)
    here = modeling.forecast_events(log, model, SMALL)
    subprocess.run([sys.executable, "-c", FORECAST_ELSEWHERE, tables, f"{scratch}/model", scratch], check=True, timeout=300)
    there = spark.read.parquet(f"{scratch}/forecast")
    assert sorted(map(tuple, here.collect())) == sorted(map(tuple, there.collect()))
    assert there.filter("predicted < 0 OR predicted IS NULL").count() == 0


def test_new_events_reach_the_next_job(spark, tables, scratch):
    log = spark.read.parquet(f"{tables}/incident_events.parquet")
    log.write.parquet(f"{scratch}/incident_events.parquet")
    before, _ = modeling.feature_table(spark, scratch, SMALL)
    assert modeling.feature_table(spark, scratch, SMALL)[0] is before
    log.limit(1).withColumn("location_name", F.lit("a new site")).withColumn("g_date", F.lit("2024/01/05")).write.mode(
        "append"
    ).parquet(f"{scratch}/incident_events.parquet")
    after, _ = modeling.feature_table(spark, scratch, SMALL)
    assert before.filter("location_name = 'a new site'").count() == 0 < after.filter("location_name = 'a new site'").count()


def test_importances_cover_every_candidate(spark, tables):
    names = [r.feature for r in modeling.candidate_features(spark, tables, SMALL).orderBy("position").collect()]
    assert len(names) == len(set(names)) == 66 and "incident_count" not in names
    for job in (modeling.rf_importance, modeling.extra_trees_importance):
        rows = {r.feature: r.importance for r in job(spark, tables, SMALL).collect()}
        assert set(rows) == set(names) and min(rows.values()) >= 0 and math.isclose(sum(rows.values()), 1.0)


def test_training_predictions_and_row_order(spark, tables):
    trained = modeling.train_gbt(spark, tables, SMALL)
    error = trained.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)), F.var_pop("label")).first()
    assert error[0] < error[1]
    raw = modeling.predict_raw(spark, tables, SMALL)
    assert raw.select("year").distinct().count() == 1 and raw.filter("raw IS NULL").count() == 0
    ranks = [(-r.importance, r.feature) for r in modeling.model_importance(spark, tables, SMALL).collect()]
    assert ranks == sorted(ranks)
    for job, key in ((cleaning.counts_by_location, lambda r: (-r[1], r[0])), (cleaning.counts_by_year, lambda r: r[0])):
        rows = job(spark, tables).collect()
        assert [key(r) for r in rows] == sorted(key(r) for r in rows)

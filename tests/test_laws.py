"""Cross-job laws on the dirty tables: counts that must agree between related jobs."""

import os

import pytest
from pyspark.sql import functions as F

from sitecast.plans import cleaning, evaluation, panel


@pytest.fixture(scope="module")
def folder(data_root):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


def test_cleaning_counts_agree(spark, folder):
    drops = cleaning.drop_missing_keys(spark, folder).first()
    assert drops.input_rows == drops.kept_rows + drops.dropped_rows
    assert cleaning.rejected_events(spark, folder).count() == drops.dropped_rows
    copies = cleaning.dedup_rows(spark, folder)
    assert copies.agg(F.sum("copies")).first()[0] == drops.kept_rows
    assert copies.count() == cleaning.prepare_events(spark, folder).count()
    per_column = {r.column_name: r.n for r in cleaning.fill_categoricals(spark, folder).groupBy("column_name").agg(F.sum("rows").alias("n")).collect()}
    assert set(per_column.values()) == {drops.kept_rows}


def test_file_audit_laws(spark, folder):
    for r in cleaning.cleaning_audit(spark, folder).collect():
        assert r.kept_rows <= r.raw_rows
        assert r.duplicate_rows < r.kept_rows or r.kept_rows == 0


def test_panel_laws(spark, folder):
    sparse = panel.sparse_panel(spark, folder)
    bad = sparse.filter(F.col("q1_count") + F.col("q2_count") + F.col("q3_count") + F.col("q4_count") != F.col("incident_count"))
    assert bad.count() == 0
    assert sparse.filter((F.col("injury_count") > F.col("incident_count")) | (F.col("injury_rate") > 1)).count() == 0
    grid = panel.dense_grid(spark, folder)
    locations = sparse.select("location_name").distinct().count()
    years = sparse.select("year").distinct().count()
    assert grid.count() == locations * years
    profile = cleaning.dataset_profile(spark, folder).first()
    approx = cleaning.approx_location_count(spark, folder).first().locations
    assert abs(approx - profile.locations) <= 0.05 * profile.locations


def test_forecast_laws(spark, folder):
    summary = {r.run_id: r.locations for r in evaluation.forecast_summary(spark, folder).collect()}
    tiers = evaluation.forecast_tiers(spark, folder).groupBy("run_id").agg(F.sum("locations").alias("n"), F.count("*").alias("k"))
    for r in tiers.collect():
        assert r.n == summary[r.run_id] and r.k == 5
    metrics = evaluation.all_metrics(spark, folder).collect()
    for m in metrics:
        assert m.RMSE >= m.MAE - 1e-9 and 0 <= m.sMAPE <= 200
    residuals = evaluation.residuals(spark, folder)
    approx = {r.run_id: r.approx_median_ae for r in evaluation.approx_median_ae(spark, folder).collect()}
    for run, value in approx.items():
        errs = [abs(r.residual) for r in residuals.filter(F.col("run_id") == run).select("residual").collect()]
        n = len(errs)
        assert sum(e <= value for e in errs) >= int(0.49 * n) and sum(e >= value for e in errs) >= int(0.49 * n)

"""Forecasts for several years and for open sites, and the comparison of training settings."""

import glob
import math
import unicodedata

from pyspark.sql import functions as F

from sitecast.operators import features as ft
from sitecast.operators import panel as pn
from sitecast.plans import cleaning, modeling
from sitecast.sources.tables import table_path
from tests.test_modeling_jobs import SMALL


def _tables(spark, smoke_dir, folder, change):
    """The smoke log with some rows added, and a made-up list of past runs."""
    raw = spark.read.parquet(table_path(smoke_dir, "incident_events"))
    raw.unionByName(change(raw)).write.parquet(table_path(folder, "incident_events"))
    runs = [(7, True, 10, 3, 0.1, 5), (3, True, 10, 3, 0.1, 5), (4, False, 8, 2, 0.3, 90)]
    names = "run_id bigint, log_target boolean, n_trees int, max_depth int, learning_rate double, n_features int"
    spark.createDataFrame(runs, names).write.parquet(table_path(folder, "model_runs"))
    return folder


def test_site_forecast_inputs_see_no_later_year(spark, smoke_dir):
    """The row of a year without any events yet is built like that of the same year once it is over."""
    table, years = modeling.feature_table(spark, smoke_dir, SMALL)
    sparse = cleaning.prepare_events(spark, smoke_dir).transform(pn.sparse_panel)
    before = pn.fill_gaps(sparse.filter(F.col("year") < years[-1]), years)
    rows = lambda t: {r.location_name: tuple(r) for r in ft.past_only_features(t).filter(F.col("year") == years[-1]).drop("incident_count").collect()}
    over, ahead = rows(table), rows(ft.build_features(before))
    assert len(ahead) > 10 and all(over[name] == row for name, row in ahead.items())

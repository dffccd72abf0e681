"""Audits of the trained model and of what it is fed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import Params
from sitecast.operators import audit as au
from sitecast.operators import explanations as ex
from sitecast.operators import features as ft
from sitecast.operators import future as fu
from sitecast.operators import model as md
from sitecast.plans import modeling
from sitecast.plans.features import FEATURE_TABLE_SQL

_UNPIVOT = "UNPIVOT ({rows}) ON COLUMNS(*) INTO NAME feature VALUE x"

# DuckDB statement: for every feature the largest gap between the distributions of training and next-year rows.
FEATURE_SHIFT_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}), b AS (SELECT MIN(year) AS y0, MAX(year) AS y1 FROM f),
old AS ({_UNPIVOT.format(rows="SELECT CAST(COLUMNS(* EXCLUDE (location_name, year, incident_count)) AS DOUBLE) FROM f WHERE year > (SELECT y0 FROM b) AND year < (SELECT y1 FROM b)")}),
built AS ({_UNPIVOT.format(rows=f"SELECT CAST(COLUMNS(* EXCLUDE (location_name, year)) AS DOUBLE) FROM ({modeling.NEXT_YEAR_FEATURES_SQL})")}),
names AS (SELECT DISTINCT feature, feature NOT IN (SELECT feature FROM built) AS zero_filled FROM old),
new AS (
  SELECT * FROM built UNION ALL
  SELECT feature, 0.0 FROM names, f, b WHERE zero_filled AND year = y1
), v AS (
  SELECT feature, round(x, 9) AS x, SUM(o) AS o, SUM(1 - o) AS n FROM (SELECT *, 1 AS o FROM old UNION ALL SELECT *, 0 FROM new) GROUP BY ALL
), s AS (
  SELECT feature, SUM(o) OVER w / SUM(o) OVER p - SUM(n) OVER w / SUM(n) OVER p AS gap
  FROM v WINDOW p AS (PARTITION BY feature), w AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, MAX(abs(gap)) AS distance, ANY_VALUE(zero_filled) AS zero_filled FROM s JOIN names USING (feature) GROUP BY feature
"""


def permutation_importance(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The trained model's features by how much the test year's error grows when each is made useless."""
    table, years = modeling.feature_table(spark, tables_dir, params)
    return au.permutation_importance(modeling.selected_model(spark, tables_dir, params), table.filter(F.col("year") == years[-1]), params.seed)


def feature_shift(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """How far next year's inputs lie from the training rows, the most shifted feature first."""
    table, years = modeling.feature_table(spark, tables_dir, params)
    training = md.temporal_split(table).filter("split = 'train'")
    distances = au.distribution_distance(training, fu.future_features(table, years[-1]), ft.candidate_features(table))
    return distances.orderBy(F.desc("distance"), "feature")


def joint_leakage_audit(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Groups of up to four features that together give the target away, though no smaller group among them does."""
    table, _ = modeling.feature_table(spark, tables_dir, params)
    groups = au.giveaway_groups(md.warmup_rows(table), ft.candidate_features(table), "incident_count")
    return spark.createDataFrame([(" + ".join(g), len(g)) for g in groups], "features string, size int")


def explain_forecasts(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """How much each feature raises or lowers next year's forecast of every location, on the model's label scale.

    A location's contributions and its raw prediction differ by the same amount everywhere: the model's
    output when nothing is known about a location.
    """
    table, years = modeling.feature_table(spark, tables_dir, params)
    model = modeling.selected_model(spark, tables_dir, params)
    return ex.explain(model, fu.align_features(fu.future_features(table, years[-1]), md.model_features(model)))

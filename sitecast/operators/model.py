"""Temporal split, log label, gradient-boosted model as a Spark ML pipeline, scoring,
importances, and saving / loading with the log flag and feature order.

The fitted model is a PipelineModel: VectorAssembler (the ordered feature
names) -> GBTRegressor (raw score on the label scale) -> SQLTransformer (score
to whole count, which encodes the log flag). Everything the model needs to
score new rows therefore travels with it when it is saved.
"""

from __future__ import annotations

import json
import logging
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL, Params

log = logging.getLogger(__name__)

RAW_COL = "raw"
COUNT_COL = "predicted_count"
KEYS = [LOCATION_COL, "year"]
ROWS_PER_PARTITION = 250_000  # of training rows: a task holds all of its own in memory
BOOSTING_ROWS = 60_000  # the same for boosting, whose many short passes follow one another and send little between tasks


def year_bounds(features: DataFrame) -> tuple[int, int, int]:
    """(smallest year, largest year, number of distinct years): one small aggregate."""
    row = features.agg(F.min("year"), F.max("year"), F.count_distinct("year")).first()
    if row[0] is None:
        raise ValueError("the feature table is empty")
    return int(row[0]), int(row[1]), int(row[2])


def warmup_rows(features: DataFrame) -> DataFrame:
    """Rows after the earliest year (whose lags have no history) with a target."""
    y0, _, _ = year_bounds(features)
    return features.filter((F.col("year") > F.lit(y0)) & F.col("incident_count").isNotNull())


def temporal_split(features: DataFrame, test_year: int | None = None) -> DataFrame:
    """Adds `split`: 'train' for y0 < year < test_year, 'test' for year = test_year
    (default: the latest year). Rows of y0 and after test_year are left out.

    Fails with a clear message when the train split would be empty.
    """
    y0, y1, n_years = year_bounds(features)
    test = y1 if test_year is None else int(test_year)
    years_between = features.filter((F.col("year") > y0) & (F.col("year") < test)).limit(1).count()
    if n_years < 3 or years_between == 0:
        raise ValueError(
            f"temporal split needs at least three distinct years with one strictly between "
            f"{y0} and test year {test}; the training split would be empty"
        )
    split = F.when(F.col("year") == test, F.lit("test")).when(
        (F.col("year") > y0) & (F.col("year") < test), F.lit("train")
    )
    return features.withColumn("split", split).filter(F.col("split").isNotNull())


def with_label(df: DataFrame, log_target: bool = True) -> DataFrame:
    """label = ln(1 + incident_count) with the log on, else the count itself."""
    n = F.col("incident_count").cast("double")
    return df.withColumn("label", F.log1p(n) if log_target else n)


def count_statement(log_target: bool) -> str:
    """SQL of the score -> count stage: inverse transform, round half to even, floor at 0."""
    inverse = f"expm1({RAW_COL})" if log_target else RAW_COL
    return (
        f"SELECT *, CASE WHEN {RAW_COL} IS NULL OR isnan({RAW_COL}) OR abs({RAW_COL}) = double('Infinity') "
        f"THEN CAST(NULL AS BIGINT) ELSE try_cast(greatest(bround({inverse}, 0), 0D) AS BIGINT) END "
        f"AS {COUNT_COL} FROM __THIS__"
    )


def stable_order(df: DataFrame, params: Params = Params(), rows_each: int = ROWS_PER_PARTITION) -> DataFrame:
    """Hash-partition by the keys into `params.training_partitions`, or more where these would
    hold over `rows_each` rows each, and sort within partitions, so sampling inside the
    learners sees the same rows in the same order on every run."""
    partitions = max(params.training_partitions, ceil(df.count() / rows_each))
    return df.repartition(partitions, *KEYS).sortWithinPartitions(*KEYS)


def gbt_pipeline(feature_cols: list[str], params: Params = Params()) -> Pipeline:
    """Assembler -> boosted trees -> count stage.

    Spark fits each later tree to twice the residual under squared loss, so the
    step size is half the learning rate to shrink by the same amount per round.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol=RAW_COL,
        lossType="squared",
        maxIter=params.gbt_rounds,
        maxDepth=params.gbt_depth,
        stepSize=params.gbt_learning_rate / 2.0,
        subsamplingRate=params.gbt_subsample,
        minInstancesPerNode=params.gbt_min_leaf,
        featureSubsetStrategy="all",
        maxBins=params.max_bins,
        seed=params.seed,
    )
    return Pipeline(stages=[assembler, gbt, SQLTransformer(statement=count_statement(params.log_target))])


def fit_gbt(train: DataFrame, feature_cols: list[str], params: Params = Params()) -> PipelineModel:
    """Fit the pipeline on labelled training rows."""
    if not feature_cols:
        raise ValueError("no feature columns to train on")
    cols = KEYS + [c for c in feature_cols if c not in KEYS] + ["label"]
    data = stable_order(train.select(*cols), params, BOOSTING_ROWS)
    return gbt_pipeline(feature_cols, params).fit(data)


def model_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def model_log_target(model: PipelineModel) -> bool:
    return "expm1(" in model.stages[-1].getStatement()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds `raw` (label scale) and `predicted_count` (whole, non-negative count)."""
    return model.transform(df).drop("features")


def importance_table(spark: SparkSession, names: list[str], values: list[float]) -> DataFrame:
    """(feature, importance, rank), importance descending, ties by name. The vector has
    one entry per model feature, so this small table is built on the driver."""
    pairs = sorted(zip(names, [float(v) for v in values]), key=lambda p: (-p[1], p[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def model_importance(model: PipelineModel) -> DataFrame:
    """Importances of the boosted trees, named by the assembler's input columns."""
    spark = SparkSession.getActiveSession()
    values = model.stages[1].featureImportances.toArray().tolist()
    return importance_table(spark, model_features(model), values)


def r2_expr(y: str, p: str) -> Column:
    """Aggregate expression: R^2 of column p against y (1 - SSE / SST); 1 or 0 for constant y."""
    e = F.col(y) - F.col(p)
    sst = F.var_pop(y) * F.count(F.lit(1))
    sse = F.sum(e * e)
    return F.when(F.count(F.lit(1)) < 2, F.lit(None).cast("double")).when(
        sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    ).otherwise(F.lit(1.0) - sse / sst)


def save_model(model: PipelineModel, path: str, label: str = "incident_count") -> None:
    """Write the pipeline and a small metadata table (log flag, ordered features), replacing `path`."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(f"{path}/pipeline")
    meta = {"log_target": model_log_target(model), "features": model_features(model), "target": label}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load a model written by save_model, with its metadata, in the given session. No refitting."""
    model = PipelineModel.read().session(spark).load(f"{path}/pipeline")
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    if meta["features"] != model_features(model):
        raise ValueError("saved feature order does not match the stored pipeline")
    return model, meta

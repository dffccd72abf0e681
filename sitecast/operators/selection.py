"""Feature selection by the averaged impurity importances of two tree ensembles,
and the target-leakage audit."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import Params
from sitecast.operators.model import ROWS_PER_PARTITION, stable_order


def forest_rows_each(rows: int) -> int:
    """Most training rows that one partition holds for a forest.

    Every pass of a forest reads a partition's rows and then merges one set of histograms per
    partition. Both the rows of a partition and the number of partitions therefore grow with
    the square root of the rows, until a partition is as large as it may be.
    """
    return min(ROWS_PER_PARTITION, ceil(sqrt(10_000 * rows)) or 1)


def _assembled(rows: DataFrame, feature_cols: list[str], target: str, params: Params) -> DataFrame:
    columns = rows.select("location_name", "year", *feature_cols, F.col(target).cast("double").alias("label"))
    data = stable_order(columns, params, forest_rows_each(rows.count()))
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(data)


def forest_importances(
    rows: DataFrame, feature_cols: list[str], params: Params = Params(), randomized: bool = False, target: str = "incident_count"
) -> list[float]:
    """Impurity importances (summing to 1, or all 0 when nothing splits) of a 200-tree,
    depth-10 forest on the raw target.

    randomized=False: bootstrap samples, every feature tried at each split.
    randomized=True: every tree sees all rows without resampling, and each split
    draws a random third of the features, the randomised second opinion.
    """
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=params.forest_trees,
        maxDepth=params.forest_depth,
        maxBins=params.max_bins,
        seed=params.seed,
        bootstrap=not randomized,
        featureSubsetStrategy="onethird" if randomized else "all",
        # Cached node ids (checkpointed every 10 levels) keep deep trees from
        # re-walking the forest for every row at every level.
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    model = forest.fit(_assembled(rows, feature_cols, target, params))
    return model.featureImportances.toArray().tolist()


def selection_table(
    spark: SparkSession, feature_cols: list[str], rf: list[float], et: list[float], n: int
) -> tuple[DataFrame, DataFrame]:
    """(all scores, top n): feature, rf_importance, et_importance, avg_importance and
    rank 1..n by avg_importance descending, ties by name."""
    scored = [(f, float(a), float(b), (float(a) + float(b)) / 2.0) for f, a, b in zip(feature_cols, rf, et)]
    scored.sort(key=lambda r: (-r[3], r[0]))
    rows = [(f, a, b, m, i + 1) for i, (f, a, b, m) in enumerate(scored)]
    schema = "feature string, rf_importance double, et_importance double, avg_importance double, rank int"
    full = spark.createDataFrame(rows, schema)
    return full, full.filter(F.col("rank") <= n)


def leakage_audit(features: DataFrame, candidates: list[str], target: str = "incident_count", threshold: float = 0.99) -> DataFrame:
    """Pearson correlation of every candidate with the target; null when either side
    is constant; leaky when |correlation| >= threshold.

    The table is unpivoted to (feature, value, target) rows and aggregated per
    feature, which keeps each aggregate small and code-generated however many
    candidates there are, and spreads the work over the features.
    """
    wide = features.select(
        F.col(target).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in candidates]
    )
    long = wide.unpivot("_y", list(candidates), "feature", "_x")
    stats = long.groupBy("feature").agg(
        F.covar_pop("_x", "_y").alias("_cov"), F.stddev_pop("_x").alias("_sx"), F.stddev_pop("_y").alias("_sy")
    )
    # Guarded: a constant side has no correlation (null), never a division error.
    corr = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return stats.select(
        "feature",
        corr.alias("correlation"),
        F.coalesce(F.abs(corr) >= F.lit(threshold), F.lit(False)).alias("leaky"),
    )

"""Forecast-quality metrics over (actual, predicted) pairs, per group or overall.

All metrics of a group come from one aggregation plus one join of the per-group
actual mean (needed by the mean-predictor baseline). Partial aggregation keeps a
group holding most pairs from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS: tuple[str, ...] = (
    "pairs", "R2", "MAE", "Median_AE", "RMSE", "sMAPE", "Baseline_MAE", "Improvement_vs_Baseline",
)
_ONE = "_all"


def r2_from(sse: Column, sst: Column, n: Column) -> Column:
    """R^2 = 1 - SSE/SST; with constant actuals 1 for a perfect fit, else 0; null under two pairs."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def with_errors(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    return pairs.withColumns({"_a": a, "_p": p, "_e": a - p})


def all_metrics(
    pairs: DataFrame, group_cols: list[str] | tuple[str, ...] = (), actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """One row per group: pairs, R2, MAE, Median_AE, RMSE, sMAPE, Baseline_MAE and
    Improvement_vs_Baseline. Without group columns, one row overall."""
    keys = list(group_cols) or [_ONE]
    df = with_errors(pairs, actual, predicted)
    if not group_cols:
        df = df.withColumn(_ONE, F.lit(0))
    ae = F.abs(F.col("_e"))
    d = (F.abs(F.col("_a")) + F.abs(F.col("_p"))) / F.lit(2.0)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
        (F.var_pop("_a") * F.count(F.lit(1))).alias("_sst"),
        F.avg(ae).alias("MAE"),
        F.median(ae).alias("Median_AE"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("RMSE"),
        F.coalesce(F.lit(100.0) * F.avg(F.when(d > 0, ae / d)), F.lit(0.0)).alias("sMAPE"),
        F.avg("_a").alias("_mean_actual"),
    )
    means = stats.select(*keys, "_mean_actual")
    # Without groups the means table is exactly one row: broadcast it rather than
    # shuffling every pair onto the single join key.
    baseline = (
        df.join(F.broadcast(means) if not group_cols else means, keys)
        .groupBy(*keys)
        .agg(F.avg(F.abs(F.col("_a") - F.col("_mean_actual"))).alias("Baseline_MAE"))
    )
    out = stats.join(baseline, keys).select(
        *keys,
        "pairs",
        r2_from(F.col("_sse"), F.col("_sst"), F.col("pairs")).alias("R2"),
        "MAE",
        "Median_AE",
        "RMSE",
        "sMAPE",
        "Baseline_MAE",
        F.when(F.col("Baseline_MAE") != 0, F.lit(100.0) * (F.lit(1.0) - F.col("MAE") / F.col("Baseline_MAE"))).alias(
            "Improvement_vs_Baseline"
        ),
    )
    return out.drop(_ONE) if not group_cols else out


def approx_median_ae(
    pairs: DataFrame, group_cols: list[str], actual: str = "actual", predicted: str = "predicted", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median of |actual - predicted| per group (Greenwald-Khanna sketch,
    rank error about 1/accuracy), for evaluations too large for an exact median."""
    df = with_errors(pairs, actual, predicted)
    return df.groupBy(*group_cols).agg(
        F.percentile_approx(F.abs(F.col("_e")), 0.5, accuracy).alias("approx_median_ae")
    )


def residual_histogram(
    residuals: DataFrame, group_cols: list[str] | tuple[str, ...] = (), residual: str = "residual", bins: int = 30
) -> DataFrame:
    """Counts of residuals in `bins` equal-width bins per group (or overall), empty bins included.

    The range is the group's min..max residual (widened by 0.5 each way when
    constant); the maximum falls in the last bin.
    """
    if not group_cols:
        overall = residual_histogram(residuals.withColumn(_ONE, F.lit(0)), [_ONE], residual, bins)
        return overall.drop(_ONE)
    group_cols = list(group_cols)
    r = F.col(residual).cast("double")
    bounds = residuals.groupBy(*group_cols).agg(F.min(r).alias("_lo0"), F.max(r).alias("_hi0"))
    bounds = bounds.select(
        *group_cols,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    one_group = group_cols == [_ONE]
    binned = (
        residuals.join(F.broadcast(bounds) if one_group else bounds, group_cols)
        .select(
            *group_cols,
            F.least(
                F.lit(bins),
                (F.lit(1) + F.floor(F.lit(float(bins)) * (r - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))).cast("int"),
            ).alias("bin"),
        )
        .groupBy(*group_cols, "bin")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    all_bins = bounds.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        all_bins.join(binned, group_cols + ["bin"], "left")
        .select(
            *group_cols,
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
            (F.col("_lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("pairs"), F.lit(0).cast("bigint")).alias("pairs"),
        )
    )

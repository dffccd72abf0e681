"""Published forecasts: restatement handling, count conversion, summaries, tiers and CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecast.config import FORECAST_TIERS, LOCATION_COL
from sitecast.functions.numeric import count_from_score

FORECAST_KEYS: tuple[str, ...] = ("run_id", LOCATION_COL, "target_year")


def latest_restatements(issued: DataFrame) -> DataFrame:
    """One row per (run, location, target year): the latest issue, ties to the larger id.

    A max over a struct ordered by (issued_at, forecast_id) is a plain aggregate
    with map-side combining, so many restatements of one key cost one partial row per task.
    """
    latest = F.max(F.struct("issued_at", "forecast_id", "score")).alias("_latest")
    return issued.groupBy(*FORECAST_KEYS).agg(latest).select(
        *FORECAST_KEYS,
        F.col("_latest.forecast_id").alias("forecast_id"),
        F.col("_latest.score").alias("score"),
    )


def predict_counts(issued: DataFrame, runs: DataFrame) -> DataFrame:
    """Latest restatement per key with its score converted to a whole count, using
    the run's log flag (e^score - 1 when the run fitted ln(1 + count))."""
    latest = latest_restatements(issued)
    flags = runs.select("run_id", "log_target")
    return latest.join(flags, "run_id", "left").select(
        *FORECAST_KEYS,
        "forecast_id",
        "score",
        count_from_score(F.col("score"), F.coalesce(F.col("log_target"), F.lit(False))).alias("predicted"),
    )


def evaluation_pairs(counts: DataFrame, actuals: DataFrame, last_year: int) -> DataFrame:
    """Forecast/actual pairs: forecasts with a count and a target year that has
    happened; actual is the clean-event count of that location and year, else 0."""
    observed = actuals.select(
        F.col(LOCATION_COL), F.col("year").alias("target_year"), F.col("incident_count").alias("actual")
    )
    return (
        counts.filter(F.col("predicted").isNotNull() & (F.col("target_year") <= F.lit(last_year)))
        .join(observed, [LOCATION_COL, "target_year"], "left")
        .select(
            *FORECAST_KEYS,
            F.coalesce(F.col("actual"), F.lit(0).cast("bigint")).alias("actual"),
            F.col("predicted"),
        )
    )


def forecast_summary(counts: DataFrame, group_cols: list[str], value: str = "predicted") -> DataFrame:
    """Total, count, extremes, and mean / exact median / sample std rounded half to even to 0.1."""
    v = F.col(value)
    return counts.filter(v.isNotNull()).groupBy(*group_cols).agg(
        F.sum(v).cast("bigint").alias("total"),
        F.count(v).alias("locations"),
        F.bround(F.avg(v), 1).alias("mean"),
        F.bround(F.median(v), 1).alias("median"),
        F.bround(F.stddev_samp(v), 1).alias("std"),
        F.min(v).cast("bigint").alias("min"),
        F.max(v).cast("bigint").alias("max"),
    )


def forecast_tiers(counts: DataFrame, group_cols: list[str], value: str = "predicted") -> DataFrame:
    """Locations per forecast-volume tier, five rows per group, empty tiers included."""
    v = F.col(value)
    aggs = []
    for order, _, lo, hi in FORECAST_TIERS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v < hi)
        aggs.append(F.count_if(cond).alias(f"_t{order}"))
    per_group = counts.filter(v.isNotNull()).groupBy(*group_cols).agg(*aggs)
    tiers = F.array(
        *[
            F.struct(F.lit(order).alias("tier_order"), F.lit(label).alias("tier"), F.col(f"_t{order}").alias("locations"))
            for order, label, _, _ in FORECAST_TIERS
        ]
    )
    return per_group.select(*group_cols, F.inline(tiers))


def ranked(forecast: DataFrame, value_col: str, location_col: str = "Location") -> DataFrame:
    """Rows by forecast count descending, ties by location ascending (a range-partitioned sort)."""
    return forecast.orderBy(F.desc(value_col), F.asc(location_col))


def write_ranked_csv(
    forecast: DataFrame, value_col: str, output_path: str, location_col: str = "Location", single_file: bool = False
) -> None:
    """Write the ranked forecast as CSV part files with a header, replacing `output_path`.

    The global sort range-partitions the rows, so part files in name order hold
    the ranking in order; no single task has to hold the whole forecast.
    single_file=True writes one part (through one task) for consumers that want a
    single file; use it only for forecasts of modest size.
    """
    rows = ranked(forecast, value_col, location_col)
    if single_file:
        rows = rows.coalesce(1)
    (
        rows.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(output_path)
    )


def read_ranked_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a ranked forecast back in file order (part name, then line within the part)."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    ordered = df.withColumns({"_file": F.input_file_name(), "_pos": F.monotonically_increasing_id()})
    return ordered.orderBy("_file", "_pos").select(*names)


def top_importances(importances: DataFrame, k: int = 10, group_col: str = "run_id") -> DataFrame:
    """Per group the k most important features, ties by name; rank 1..k. Repeated
    (group, feature) rows are copies and count once."""
    w = Window.partitionBy(group_col).orderBy(F.desc("importance"), F.asc("feature"))
    return (
        importances.dropDuplicates([group_col, "feature"])
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(group_col, F.col("rank").cast("int"), "feature", "importance")
    )

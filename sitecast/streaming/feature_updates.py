"""The feature table kept current as events arrive, rewriting only the locations they affect.

Layout of the tables this module maintains:

  events/year=Y/batch_id=N/   distinct clean events first seen in batch N
  panel/batch_id=N/           panel rows of the locations and years with new events in batch N
  features/batch_id=N/        all feature rows of the locations that batch N affects

The newest row of a location and year in the panel, and the newest rows of a location in the features,
count. No batch touches what another wrote, and one that is run again replaces only its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL, Params
from sitecast.operators import features as ft
from sitecast.operators import panel as pn
from sitecast.plans.cleaning import KEPT_DELIVERIES_SQL
from sitecast.plans.common import raw_incidents
from sitecast.plans.features import FEATURE_TABLE_SQL
from sitecast.sources.tables import work_dir
from sitecast.streaming import incremental as inc

CUTOFF = "2026-01-01 00:00:00"
SHOWN = ["incident_count", "incident_count_lag1", "incident_trend", "hist_mean_incidents"]

# DuckDB statement: feature rows of the locations with events that first arrived after the cut-off.
UPDATED_FEATURE_ROWS_SQL = f"""
WITH e AS (
  SELECT location_name, year(d) AS year, MIN(ingested_at) >= TIMESTAMP '{CUTOFF}' AS late
  FROM ({KEPT_DELIVERIES_SQL}) GROUP BY d, location_name, i, v, c
), new_years AS (SELECT year FROM e GROUP BY year HAVING bool_and(late))
SELECT location_name, year, {", ".join(SHOWN)} FROM ({FEATURE_TABLE_SQL})
WHERE location_name IN (SELECT location_name FROM e WHERE late) OR EXISTS (SELECT * FROM new_years)
"""


def _newest(table: DataFrame, *keys: str) -> DataFrame:
    """Of the rows of each key those of the latest batch."""
    return table.join(table.groupBy(*keys).agg(F.max("batch_id").alias("batch_id")), [*keys, "batch_id"])


def update_features(spark: SparkSession, raw: DataFrame, batch_id: int, output_dir: str, params: Params = Params()) -> DataFrame:
    """Take in one batch of raw rows; returns the feature rows written anew.

    Those are all rows of the locations with new events, or of all locations if an event falls in a year
    without any before, as each location then gains a row. Repeats and re-deliveries affect nothing.
    """
    events, panel, features = (f"{output_dir}/{name}" for name in ("events", "panel", "features"))
    clean = inc.distinct_clean(raw, params).persist()
    try:
        inc.store_events(inc.unseen_events(spark, clean, events, batch_id), events, batch_id)
    finally:
        clean.unpersist()
    stored = inc.read_or_none(spark, events)
    stored = clean.limit(0).withColumn("batch_id", F.lit(batch_id)) if stored is None else stored.filter(F.col("batch_id") <= batch_id)
    cells = stored.filter(F.col("batch_id") == batch_id).select(LOCATION_COL, "year").distinct()
    changed = [r["year"] for r in cells.select("year").distinct().collect()]  # calendar years
    here = stored.filter(F.col("year").isin(changed)).join(cells, [LOCATION_COL, "year"], "left_semi")
    pn.sparse_panel(here.drop("batch_id")).write.mode("overwrite").parquet(f"{panel}/batch_id={batch_id}")

    cells = spark.read.parquet(panel).filter(F.col("batch_id") <= batch_id)
    years = pn.observed_years(cells)
    known = pn.observed_years(cells.filter(F.col("batch_id") < batch_id))
    current = _newest(cells, LOCATION_COL, "year").drop("batch_id")
    if years == known:
        affected = cells.filter(F.col("batch_id") == batch_id).select(LOCATION_COL)
        current = current.join(affected, LOCATION_COL, "left_semi")
    table = ft.build_features(pn.fill_gaps(current, years), params)
    table.write.mode("overwrite").parquet(f"{features}/batch_id={batch_id}")
    return spark.read.schema(table.schema).parquet(f"{features}/batch_id={batch_id}")


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current feature table."""
    return _newest(spark.read.parquet(f"{output_dir}/features"), LOCATION_COL).drop("batch_id")


def update_feature_table(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Build the feature table from the rows that arrived before 2026, bring in the later ones, and return what changed."""
    raw, out = raw_incidents(spark, tables_dir), work_dir(spark, "feature_updates")
    late = F.col("ingested_at") >= F.lit(CUTOFF).cast("timestamp_ntz")
    update_features(spark, raw.filter(~late), 0, out, params)
    return update_features(spark, raw.filter(late), 1, out, params).select(LOCATION_COL, "year", *SHOWN)

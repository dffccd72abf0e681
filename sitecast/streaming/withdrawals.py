"""Take back export files that were delivered by mistake.

Layout of the tables this module maintains:

  deliveries/year=Y/      every clean event with each file that delivered it; never changed by a withdrawal
  events/year=Y/          clean events; `kept` is false once only withdrawn files delivered them
  counts/batch_id=N/      what step N adds to the counts of a location and year, or takes from them
  withdrawn/batch_id=N/   files taken back in step N, written last

A step works from the deliveries and the steps before it, so one that stopped at any write can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import DATE_COL, EVENT_COLUMNS, LOCATION_COL, Params
from sitecast.operators import events as ev
from sitecast.operators import panel as pn
from sitecast.plans.cleaning import KEPT_DELIVERIES_SQL
from sitecast.plans.common import raw_incidents
from sitecast.sources.tables import work_dir
from sitecast.streaming import incremental as inc

WITHDRAWN_EXPORT = "/incidents_2025-03.csv"

# DuckDB statement: yearly counts with and without the events that only the withdrawn files delivered.
WITHDRAWN_COUNTS_SQL = f"""
WITH e AS (
  SELECT location_name, CAST(year(d) AS INT) AS year,
    bool_and(COALESCE(ends_with(source_file, '{WITHDRAWN_EXPORT}'), false)) AS lost
  FROM ({KEPT_DELIVERIES_SQL}) GROUP BY d, location_name, i, v, c
)
SELECT location_name, year, COUNT(*) AS old_incident_count, COUNT(*) FILTER (NOT lost) AS incident_count
FROM e GROUP BY location_name, year HAVING bool_or(lost)
"""


def _write_events(events: DataFrame, output_dir: str, params: Params) -> None:
    """Replace the years present in `events`, and no others."""
    clean = ev.add_flags(ev.add_calendar_parts(events), params).select(*ev.CLEAN_COLUMNS, "kept")
    clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{output_dir}/events")


def record_deliveries(spark: SparkSession, raw: DataFrame, output_dir: str, params: Params = Params()) -> None:
    """Build the tables from a raw incident log with `source_file` and `ingested_at`."""
    delivered = ev.kept_deliveries(raw, params).select(*EVENT_COLUMNS, "source_file").distinct()
    delivered.withColumn("year", F.year(DATE_COL)).write.partitionBy("year").parquet(f"{output_dir}/deliveries")
    stored = spark.read.parquet(f"{output_dir}/deliveries")
    _write_events(ev.dedup_events(stored).withColumn("kept", F.lit(True)), output_dir, params)
    inc.merge_counts(spark, pn.location_year_counts(read_kept_events(spark, output_dir)), f"{output_dir}/counts", 0)


def withdraw_files(spark: SparkSession, files: DataFrame, step: int, output_dir: str, params: Params = Params()) -> DataFrame:
    """Take back the deliveries of `files` (source_file, compared exactly) as step `step`, counted from 1.

    Returns the counts that change: location_name, year, old_incident_count and incident_count, 0 if no event is
    left. An event that another file delivered too stays, as does one without a file name. Files that are
    unknown or already withdrawn change nothing. Only the years in which the files delivered events are read.
    """
    deliveries = spark.read.parquet(f"{output_dir}/deliveries")
    named = files.select("source_file").filter("source_file IS NOT NULL").distinct()
    years = [r["year"] for r in deliveries.join(named, "source_file", "left_semi").select("year").distinct().collect()]  # calendar years
    past = inc.read_or_none(spark, f"{output_dir}/withdrawn")
    past = named.limit(0) if past is None else past.filter(F.col("batch_id") < step).select("source_file").distinct()
    marks = past.withColumn("past", F.lit(True)).join(named.withColumn("now", F.lit(True)), "source_file", "full")
    events = (
        deliveries.filter(F.col("year").isin(years))
        .join(marks, "source_file", "left")
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.bool_or(F.col("past").isNull()).alias("before"),
            F.bool_or(F.col("past").isNull() & F.col("now").isNull()).alias("kept"),
        )
    )
    _write_events(events, output_dir, params)
    lost = ev.add_flags(ev.add_calendar_parts(events.filter("before AND NOT kept")), params)
    taken = pn.location_year_counts(lost).select(LOCATION_COL, "year", *[(-F.col(c)).alias(c) for c in inc.COUNT_COLUMNS])
    changed = inc.merge_counts(spark, taken, f"{output_dir}/counts", step)
    named.write.mode("overwrite").parquet(f"{output_dir}/withdrawn/batch_id={step}")
    return changed.select(LOCATION_COL, "year", "old_incident_count", "incident_count")


def read_kept_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """The clean event table without what was withdrawn."""
    return spark.read.parquet(f"{output_dir}/events").filter("kept").select(*ev.CLEAN_COLUMNS)


def read_kept_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts of every location and year that still has an event."""
    return inc.read_counts(spark, f"{output_dir}/counts").filter("incident_count > 0")


def withdraw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every feed's export of March 2025 back from the clean events and yearly counts; returns the changed counts."""
    raw, out = raw_incidents(spark, tables_dir), work_dir(spark, "withdrawals")
    record_deliveries(spark, raw, out)
    return withdraw_files(spark, raw.filter(F.col("source_file").endswith(WITHDRAWN_EXPORT)), 1, out)

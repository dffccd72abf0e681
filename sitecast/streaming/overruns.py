"""Alerts on the arriving incident log: a location has more incidents in a year than a run forecast for it.

Layout of the tables this module maintains:

  events/year=Y/batch_id=N/   distinct events first seen in batch N, with when they arrived
  alerts/batch_id=N/          alerts raised by batch N
  counts/batch_id=N/          events that batch N adds to each location and year

A batch reads only what batches before it wrote and replaces only its own output, so one that is
run again after a stop, at whichever write, raises the same alerts once more in the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitecast.config import DATE_COL, EVENT_COLUMNS, LOCATION_COL, Params
from sitecast.operators import events as ev
from sitecast.plans.cleaning import KEPT_DELIVERIES_SQL
from sitecast.plans.evaluation import PUBLISHED_COUNTS_SQL, published_counts
from sitecast.sources.tables import materialize, stream_path, work_dir
from sitecast.streaming import incremental as inc
from sitecast.streaming.jobs import start_batches

KEYS = [LOCATION_COL, "year"]
ALERT = "run_id bigint, location_name string, target_year int, predicted bigint, exceeded_at timestamp_ntz"

# DuckDB statement: the moment at which each exceeded forecast was exceeded, over the whole log at once.
OVERRUNS_SQL = f"""
WITH e AS (
  SELECT location_name, CAST(year(d) AS INT) AS target_year, MIN(ingested_at) AS arrived_at
  FROM ({KEPT_DELIVERIES_SQL}) GROUP BY d, location_name, i, v, c
), n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_name, target_year ORDER BY arrived_at) AS nth FROM e
)
SELECT run_id, location_name, target_year, predicted, arrived_at AS exceeded_at
FROM n JOIN ({PUBLISHED_COUNTS_SQL}) USING (location_name, target_year) WHERE nth = predicted + 1
"""


def first_arrivals(raw: DataFrame, params: Params = Params()) -> DataFrame:
    """Distinct clean events with the year they count in and when they first arrived."""
    arrived = ev.kept_deliveries(raw, params).groupBy(*EVENT_COLUMNS).agg(F.min("ingested_at").alias("arrived_at"))
    return arrived.withColumn("year", F.year(DATE_COL))


def _running(order: str, *keys: str) -> Column:
    """Events up to and including each row's moment."""
    return F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def crossings(arrivals: DataFrame, before: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Forecasts that new events exceed, each with the moment of the event that did it.

    arrivals: new events (location_name, year, arrived_at). before: events known earlier (location_name,
    year, known). forecasts: run_id, location_name, target_year, predicted.

    Events are counted by the hour first. Only the hours in which a count passes a forecast are then
    looked at moment by moment, so a location with a tenth of the log is never ranked event by event.
    """
    hour = F.substring(F.col("arrived_at").cast("string"), 1, 13)  # as text: sorts by time in any time zone
    moments = arrivals.groupBy(*KEYS, hour.alias("hour"), "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    hours = moments.groupBy(*KEYS, "hour").agg(F.sum("n").alias("n")).withColumn("upto", _running("hour", *KEYS))
    wanted = forecasts.filter("predicted IS NOT NULL").withColumnRenamed("target_year", "year")
    reached = F.col("upto") + F.coalesce("known", F.lit(0))
    passed = (
        hours.join(before, KEYS, "left")
        .join(wanted, KEYS)
        .filter((reached > F.col("predicted")) & (reached - F.col("n") <= F.col("predicted")))
        .select("run_id", *KEYS, "predicted", "hour", (F.col("predicted") - reached + F.col("n")).alias("missing"))
    )
    within = passed.join(moments, [*KEYS, "hour"]).withColumn("upto", _running("arrived_at", "run_id", *KEYS))
    return (
        within.filter("upto > missing AND upto - n <= missing")
        .select("run_id", LOCATION_COL, F.col("year").alias("target_year"), "predicted", F.col("arrived_at").cast("timestamp_ntz").alias("exceeded_at"))
    )


def raise_alerts(spark: SparkSession, raw: DataFrame, batch_id: int, forecasts: DataFrame, output_dir: str) -> None:
    """Take in one batch of raw rows and write the alerts that it causes."""
    events_path, counts_path = f"{output_dir}/events", f"{output_dir}/counts"
    arrivals = first_arrivals(raw).persist()
    try:
        inc.store_events(inc.unseen_events(spark, arrivals, events_path, batch_id), events_path, batch_id)
    finally:
        arrivals.unpersist()
    stored = inc.read_or_none(spark, events_path)
    if stored is None:
        return
    fresh = stored.filter(F.col("batch_id") == batch_id)
    added = fresh.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("known"))
    counts = inc.read_or_none(spark, counts_path)
    earlier = added.limit(0) if counts is None else counts.filter(F.col("batch_id") < batch_id)
    before = earlier.groupBy(*KEYS).agg(F.sum("known").alias("known"))
    crossings(fresh, before, forecasts).write.mode("overwrite").parquet(f"{output_dir}/alerts/batch_id={batch_id}")
    added.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")


def start_overrun_alerts(
    spark: SparkSession,
    source_dir: str,
    forecasts: DataFrame,
    output_dir: str,
    checkpoint_location: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch the Parquet files of the incident log that arrive in `source_dir` and append an alert to
    `output_dir/alerts` as soon as a location has more clean events in a year than a forecast says.

    forecasts: run_id, location_name, target_year and predicted, known from the start; they are kept as
    they are then. An event counts from its first arrival, in the year of its date, however late it comes;
    repeats add nothing. Rows must arrive in the order of ingested_at. An alert is never withdrawn.
    """
    known = materialize(forecasts)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        raise_alerts(batch.sparkSession, batch, batch_id, known, output_dir)

    return start_batches(spark, source_dir, each_batch, checkpoint_location, file_glob, available_now, max_files_per_trigger)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT).parquet(f"{output_dir}/alerts").drop("batch_id")


def forecast_overruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the incident log as a stream until everything present has arrived; one alert per exceeded published forecast."""
    out = work_dir(spark, "overruns")
    forecasts = published_counts(spark, tables_dir).select("run_id", LOCATION_COL, "target_year", "predicted")
    log = stream_path(tables_dir, "incident_events")
    start_overrun_alerts(spark, log, forecasts, out, f"{out}/_progress").awaitTermination()
    return read_alerts(spark, out)

"""Idempotent incremental steps shared by the streaming jobs and the batch upsert.

Layout of the tables this module maintains:

  events/year=Y/batch_id=N/   distinct clean events first seen in batch N
  counts/batch_id=N/          what batch N adds to the counts of location_name and year

No write touches what another batch wrote, and a batch that is run again after a
failure finds the same events (it compares them only with batches before it) and
replaces its own partitions. A stop at any moment therefore loses and doubles nothing.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sitecast.config import DATE_COL, EVENT_COLUMNS, LOCATION_COL
from sitecast.operators import events as ev
from sitecast.operators import panel as pn

COUNT_COLUMNS = ["incident_count", "injury_count", "damage_count", "collision_count"]


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def distinct_clean(raw: DataFrame, params=None) -> DataFrame:
    """Distinct clean events (14 columns) of a batch of raw rows."""
    return ev.prepare_events(raw) if params is None else ev.prepare_events(raw, params)


def date_spans(dates: list[date], bridge: int = 31) -> list[tuple[date, date]]:
    """First and last day of the stretches that hold all dates. Gaps of up to `bridge` days are bridged, so there are at most twelve a year."""
    spans: list[tuple[date, date]] = []
    for day in sorted(dates):
        if spans and (day - spans[-1][1]).days <= bridge:
            spans[-1] = (spans[-1][0], day)
        else:
            spans.append((day, day))
    return spans


def unseen_events(spark: SparkSession, clean: DataFrame, events_path: str, batch_id: int) -> DataFrame:
    """Events of `clean` not already stored by an earlier batch.

    Equal events have equal dates, so only the stretches of time that the batch covers are looked up
    (their list is bounded by the calendar). The store's files each hold a narrow range of dates, and
    Parquet's statistics skip all others: a day's arrivals are compared with little more than the
    events of those days. `clean` should be cached, since its dates are read first.
    """
    stored = read_or_none(spark, events_path)
    if stored is None:
        return clean
    days = [r[DATE_COL] for r in clean.select(DATE_COL).distinct().collect()]
    if not days:
        return clean
    in_span = [F.col(DATE_COL).between(F.lit(first), F.lit(last)) for first, last in date_spans(days)]
    covered = F.col("year").isin(sorted({day.year for day in days})) & reduce(Column.__or__, in_span)
    earlier = stored.filter((F.col("batch_id") < F.lit(batch_id)) & covered)
    return clean.join(earlier.select("year", *EVENT_COLUMNS), ["year", *EVENT_COLUMNS], "left_anti")


def store_events(new_events: DataFrame, events_path: str, batch_id: int) -> None:
    """Write (or rewrite) this batch's partitions of the event store, each file with a narrow range of dates.

    No two events are equal in all event columns, so ranges over them also divide a crowded day or location.
    """
    (
        new_events.repartitionByRange(*EVENT_COLUMNS)
        .withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "batch_id")
        .parquet(events_path)
    )


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The clean event table held by the store."""
    return spark.read.parquet(events_path).select(*ev.CLEAN_COLUMNS)


def merge_counts(spark: SparkSession, delta: DataFrame, counts_path: str, batch_id: int) -> DataFrame:
    """Add a batch's per-(location, year) increments to the counts table.

    Returns, for every key the batch touched, the old incident count (null for a new
    key) and the merged counts.
    """
    (
        delta.select(LOCATION_COL, "year", *COUNT_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(counts_path)
    )
    counts = read_or_none(spark, counts_path)
    if counts is None:
        return delta.select(LOCATION_COL, "year", F.lit(None).cast("bigint").alias("old_incident_count"), *COUNT_COLUMNS)
    new = F.col("batch_id") == batch_id
    return (
        counts.filter(F.col("batch_id") <= batch_id)
        .groupBy(LOCATION_COL, "year")
        .agg(
            F.sum(F.when(~new, F.col("incident_count"))).alias("old_incident_count"),
            *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
            F.max(new).alias("_touched"),
        )
        .filter("_touched")
        .drop("_touched")
    )


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts table in location_year_counts form: the sum of all batches' increments."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    return spark.read.parquet(counts_path).groupBy(LOCATION_COL, "year").agg(*sums)


def apply_batch(
    spark: SparkSession, raw: DataFrame, batch_id: int, events_path: str, counts_path: str | None = None
) -> DataFrame | None:
    """Clean a batch of raw rows, store its unseen events, and fold them into the
    counts table when one is kept. Returns the changed count rows (or None)."""
    clean = distinct_clean(raw).persist()
    try:
        store_events(unseen_events(spark, clean, events_path, batch_id), events_path, batch_id)
    finally:
        clean.unpersist()
    if counts_path is None:
        return None
    stored = read_or_none(spark, events_path)
    fresh = clean.limit(0) if stored is None else stored.filter(F.col("batch_id") == batch_id)
    return merge_counts(spark, pn.location_year_counts(fresh), counts_path, batch_id)


def quarantine(raw: DataFrame, path: str, batch_id: int) -> None:
    """Keep this batch's rows dropped for a missing date or location (rewritten on re-run)."""
    keyed = ev.with_key_status(ev.normalize_columns(raw))
    rejected = keyed.filter(F.col("missing_date") | F.col("missing_location")).select(
        *[c for c in keyed.columns if c not in ("parsed_date", "missing_date", "missing_location")], ev.reject_reason().alias("reason"), F.lit(batch_id).alias("batch_id")
    )
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

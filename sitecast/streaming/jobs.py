"""Streaming jobs over an arriving incident log, and the batch upsert of the count panel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitecast.plans.cleaning import CLEAN_EVENTS_SQL
from sitecast.sources.tables import read_table, stream_path, work_dir
from sitecast.streaming import incremental as inc

UPSERT_CUTOFF = "2025-01-01 00:00:00"


def _counts_sql(where: str) -> str:
    source = f"(SELECT * FROM incident_events WHERE {where}) AS incident_events"
    clean = CLEAN_EVENTS_SQL.replace("FROM incident_events", f"FROM {source}")
    return f"""
SELECT location_name, year, COUNT(*) AS incident_count, SUM(has_injury)::BIGINT AS injury_count,
  SUM(has_vehicle_damage)::BIGINT AS damage_count, SUM(is_collision)::BIGINT AS collision_count
FROM ({clean}) GROUP BY location_name, year
"""


# DuckDB statement: cells of the full-log panel that are new or differ from the panel
# of the rows that arrived before the cut-off.
CHANGED_PANEL_CELLS_SQL = f"""
WITH before AS ({_counts_sql(f"ingested_at < TIMESTAMP '{UPSERT_CUTOFF}'")}),
after AS ({_counts_sql("true")})
SELECT a.location_name, a.year, b.incident_count AS old_incident_count, a.incident_count, a.injury_count,
  a.damage_count, a.collision_count
FROM after a LEFT JOIN before b USING (location_name, year)
WHERE b.incident_count IS NULL OR b.incident_count <> a.incident_count
"""


def start_batches(
    spark: SparkSession,
    source_dir: str,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hand the Parquet files arriving in `source_dir` to `each_batch`, oldest first. Progress lives in
    `checkpoint_location`; a batch that was not finished is handed over again after a restart."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_clean_events_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_location: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    keep_counts: bool = False,
) -> StreamingQuery:
    """Start cleaning the Parquet files arriving in `source_dir`.

    Each micro-batch is cleaned as in prepare_events, deduplicated against every
    earlier batch, appended to `output_dir/events` and its dropped rows kept in
    `output_dir/quarantine`; with keep_counts the location-by-year counts in
    `output_dir/counts` are updated too. Progress lives in `checkpoint_location`,
    so a stopped job resumes after its last committed batch, and a batch that is
    re-run replaces its own output instead of adding to it.
    """
    events_path, counts_path = f"{output_dir}/events", f"{output_dir}/counts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            inc.quarantine(batch, f"{output_dir}/quarantine", batch_id)
            inc.apply_batch(batch.sparkSession, batch, batch_id, events_path, counts_path if keep_counts else None)
        finally:
            batch.unpersist()

    return start_batches(spark, source_dir, each_batch, checkpoint_location, file_glob, available_now, max_files_per_trigger)


def _run_stream(spark: SparkSession, tables_dir: str, keep_counts: bool) -> str:
    out = work_dir(spark, "stream")
    query = start_clean_events_stream(
        spark,
        stream_path(tables_dir, "incident_events"),
        out,
        f"{out}/_progress",
        keep_counts=keep_counts,
    )
    query.awaitTermination()
    return out


def stream_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the incident log as a stream until everything present has arrived, and
    return the clean event table the stream maintains."""
    out = _run_stream(spark, tables_dir, keep_counts=False)
    return inc.read_events(spark, f"{out}/events")


def stream_location_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain location-by-year counts from the incident log as a stream and return them."""
    out = _run_stream(spark, tables_dir, keep_counts=True)
    return inc.read_counts(spark, f"{out}/counts")


def upsert_panel(spark: SparkSession, raw: DataFrame, cutoff: str, output_dir: str) -> DataFrame:
    """Build the count panel from the rows that arrived before `cutoff`, then merge the
    later rows into it. Returns the new or changed cells with their old incident count."""
    before = raw.filter(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))
    after = raw.filter(F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    events_path, counts_path = f"{output_dir}/events", f"{output_dir}/counts"
    inc.apply_batch(spark, before, 0, events_path, counts_path)
    return inc.apply_batch(spark, after, 1, events_path, counts_path)


def upsert_location_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial panel from rows ingested before 2025-01-01, then merge of the later rows."""
    raw = read_table(spark, tables_dir, "incident_events")
    return upsert_panel(spark, raw, UPSERT_CUTOFF, work_dir(spark, "upsert"))

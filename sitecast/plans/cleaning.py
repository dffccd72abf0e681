"""Cleaning jobs over the raw incident log: the clean event table, its audits and profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitecast.config import CATEGORY_COLUMNS, DATE_COL, EVENT_COLUMNS, LOCATION_COL, NA_TOKENS, Params
from sitecast.operators import events as ev
from sitecast.plans.common import clean_events, raw_incidents
from sitecast.sources.tables import work_dir

log = logging.getLogger(__name__)

_NA_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

# DuckDB statement of the clean event table, used to cross-check the Spark job.
CLEAN_EVENTS_SQL = f"""
WITH keyed AS (
  SELECT *,
    CASE WHEN regexp_full_match(g_date, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}')
         THEN CAST(try_strptime(g_date, '%Y/%m/%d') AS DATE) END AS parsed_date,
    (location_name IS NULL OR location_name IN ({_NA_SQL})) AS missing_location
  FROM incident_events
), kept AS (
  SELECT DISTINCT parsed_date AS g_date, location_name,
    COALESCE(CASE WHEN injury_type_name IN ({_NA_SQL}) THEN NULL ELSE injury_type_name END, 'Unknown') AS injury_type_name,
    COALESCE(CASE WHEN vehicle_damage_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_damage_name END, 'Unknown') AS vehicle_damage_name,
    COALESCE(CASE WHEN vehicle_collision_type_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_collision_type_name END, 'Unknown')
      AS vehicle_collision_type_name
  FROM keyed WHERE parsed_date IS NOT NULL AND NOT missing_location
)
SELECT g_date, location_name, injury_type_name, vehicle_damage_name, vehicle_collision_type_name,
  CAST(year(g_date) AS INT) AS year, CAST(month(g_date) AS INT) AS month, CAST(day(g_date) AS INT) AS day,
  CAST(isodow(g_date) - 1 AS INT) AS day_of_week, CAST(quarter(g_date) AS INT) AS quarter,
  CAST(weekofyear(g_date) AS INT) AS week_of_year,
  CAST(injury_type_name <> 'Unknown' AS INT) AS has_injury,
  CAST(vehicle_damage_name NOT IN ('Unknown', 'No') AS INT) AS has_vehicle_damage,
  CAST(contains(vehicle_collision_type_name, 'Contact with moving vehicle') AS INT) AS is_collision
FROM kept
"""

# Per-row key status of the raw log, in DuckDB.
KEY_STATUS_SQL = f"""
SELECT *,
  (CASE WHEN regexp_full_match(g_date, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}')
        THEN CAST(try_strptime(g_date, '%Y/%m/%d') AS DATE) END) IS NULL AS missing_date,
  (location_name IS NULL OR location_name IN ({_NA_SQL})) AS missing_location
FROM incident_events
"""

DROP_COUNTS_SQL = f"""
WITH k AS ({KEY_STATUS_SQL})
SELECT COUNT(*) AS input_rows, COUNT(*) FILTER (WHERE missing_date) AS missing_date_rows,
  COUNT(*) FILTER (WHERE missing_location) AS missing_location_rows,
  COUNT(*) FILTER (WHERE missing_date OR missing_location) AS dropped_rows,
  COUNT(*) FILTER (WHERE NOT (missing_date OR missing_location)) AS kept_rows
FROM k
"""

EVENTS_PER_LOCATION_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT location_name, COUNT(*) AS events FROM clean GROUP BY location_name
"""

EVENTS_PER_YEAR_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT year, COUNT(*) AS events FROM clean GROUP BY year
"""

CLEAN_DATE_RANGE_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT MIN(g_date) AS min_date, MAX(g_date) AS max_date FROM clean
"""

CLEAN_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT COUNT(*) AS rows, CAST(14 AS INT) AS columns, COUNT(DISTINCT location_name) AS locations FROM clean
"""

CALENDAR_OF_DATES_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT DISTINCT g_date, year, month, day, day_of_week, quarter, week_of_year FROM clean
"""

INJURY_FLAGS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT injury_type_name, ANY_VALUE(has_injury) AS has_injury, COUNT(*) AS events FROM clean GROUP BY 1
"""

DAMAGE_FLAGS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT vehicle_damage_name, ANY_VALUE(has_vehicle_damage) AS has_vehicle_damage, COUNT(*) AS events FROM clean GROUP BY 1
"""

COLLISION_FLAGS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT vehicle_collision_type_name, ANY_VALUE(is_collision) AS is_collision, COUNT(*) AS events FROM clean GROUP BY 1
"""

PARSED_DATES_SQL = """
SELECT DISTINCT g_date AS g_date_raw,
  CASE WHEN regexp_full_match(g_date, '\\d{4}/\\d{1,2}/\\d{1,2}')
       THEN CAST(try_strptime(g_date, '%Y/%m/%d') AS DATE) END AS parsed_date
FROM incident_events WHERE g_date IS NOT NULL
"""

CATEGORY_FILL_SQL = f"""
WITH k AS ({KEY_STATUS_SQL}), kept AS (
  SELECT * FROM k WHERE NOT (missing_date OR missing_location)
), long AS (
  SELECT 'injury_type_name' AS column_name, injury_type_name AS v FROM kept
  UNION ALL SELECT 'vehicle_damage_name', vehicle_damage_name FROM kept
  UNION ALL SELECT 'vehicle_collision_type_name', vehicle_collision_type_name FROM kept
), nulled AS (
  SELECT column_name, CASE WHEN v IN ({_NA_SQL}) THEN NULL ELSE v END AS raw_value FROM long
)
SELECT column_name, raw_value, COALESCE(raw_value, 'Unknown') AS filled_value, COUNT(*) AS rows
FROM nulled GROUP BY column_name, raw_value
"""

EVENT_COPIES_SQL = f"""
WITH k AS ({KEY_STATUS_SQL}), kept AS (
  SELECT CAST(try_strptime(g_date, '%Y/%m/%d') AS DATE) AS g_date, location_name,
    COALESCE(CASE WHEN injury_type_name IN ({_NA_SQL}) THEN NULL ELSE injury_type_name END, 'Unknown') AS injury_type_name,
    COALESCE(CASE WHEN vehicle_damage_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_damage_name END, 'Unknown') AS vehicle_damage_name,
    COALESCE(CASE WHEN vehicle_collision_type_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_collision_type_name END, 'Unknown')
      AS vehicle_collision_type_name
  FROM k WHERE NOT (missing_date OR missing_location)
)
SELECT g_date, location_name, injury_type_name, vehicle_damage_name, vehicle_collision_type_name, COUNT(*) AS copies
FROM kept GROUP BY ALL
"""

FILE_AUDIT_SQL = f"""
WITH k AS ({KEY_STATUS_SQL}), f AS (
  SELECT source_file, NOT (missing_date OR missing_location) AS kept, missing_date, missing_location,
    CAST(try_strptime(g_date, '%Y/%m/%d') AS DATE) AS d, location_name,
    COALESCE(CASE WHEN injury_type_name IN ({_NA_SQL}) THEN NULL ELSE injury_type_name END, 'Unknown') AS i,
    COALESCE(CASE WHEN vehicle_damage_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_damage_name END, 'Unknown') AS v,
    COALESCE(CASE WHEN vehicle_collision_type_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_collision_type_name END, 'Unknown') AS c
  FROM k
), per_file AS (
  SELECT source_file, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE missing_date) AS missing_date_rows,
    COUNT(*) FILTER (WHERE missing_location) AS missing_location_rows, COUNT(*) FILTER (WHERE kept) AS kept_rows
  FROM f GROUP BY source_file
), distinct_kept AS (
  SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT source_file, d, location_name, i, v, c FROM f WHERE kept)
  GROUP BY source_file
)
SELECT p.source_file, raw_rows, missing_date_rows, missing_location_rows, kept_rows,
  kept_rows - COALESCE(n, 0) AS duplicate_rows
FROM per_file p LEFT JOIN distinct_kept d USING (source_file)
"""

REJECTED_ROWS_SQL = f"""
WITH k AS ({KEY_STATUS_SQL})
SELECT g_date, location_name, source_file, ingested_at,
  CASE WHEN missing_date AND missing_location THEN 'missing_both'
       WHEN missing_date THEN 'missing_date' ELSE 'missing_location' END AS reason
FROM k WHERE missing_date OR missing_location
"""


def _kept(spark: SparkSession, tables_dir: str, params: Params) -> DataFrame:
    return ev.kept_filled_events(ev.normalize_columns(raw_incidents(spark, tables_dir)), params)


def prepare_events(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Clean the raw incident log, write the clean event table and return it.

    Logs the rows dropped for a missing date or location and the duplicates removed.
    """
    out = work_dir(spark, "clean_events")
    report = ev.prepare_events_to(raw_incidents(spark, tables_dir), out, params)
    log.info(
        "clean events: %d input rows, %d dropped for missing date or location, %d duplicates removed, %d kept",
        report.input_rows, report.dropped_rows, report.duplicate_rows, report.clean_rows,
    )
    return ev.read_clean_events(spark, out)


def parse_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw g_date string and the date it parses to (or null)."""
    from sitecast.functions.text import parse_event_date as parse

    raw = raw_incidents(spark, tables_dir).select(F.col(DATE_COL).alias("g_date_raw"))
    return (
        raw.filter(F.col("g_date_raw").isNotNull())
        .distinct()
        .select("g_date_raw", parse(F.col("g_date_raw")).alias("parsed_date"))
    )


def drop_missing_keys(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """One row of counts: input rows, rows lacking a date, a location, either, and kept rows."""
    keyed = ev.with_key_status(ev.normalize_columns(raw_incidents(spark, tables_dir)), params)
    md, ml = F.col("missing_date"), F.col("missing_location")
    return keyed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(md).alias("missing_date_rows"),
        F.count_if(ml).alias("missing_location_rows"),
        F.count_if(md | ml).alias("dropped_rows"),
    ).withColumn("kept_rows", F.col("input_rows") - F.col("dropped_rows"))


def fill_categoricals(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Per category column and raw value (NA tokens as null): the filled value and its row count."""
    keyed = ev.with_key_status(ev.normalize_columns(raw_incidents(spark, tables_dir)), params)
    kept = keyed.filter(~F.col("missing_date") & ~F.col("missing_location"))
    long = kept.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), ev._string_or_null(kept, c, params).alias("raw_value"))
                    for c in CATEGORY_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.raw_value")
    return (
        long.groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "raw_value", F.coalesce("raw_value", F.lit("Unknown")).alias("filled_value"), "rows")
    )


def dedup_rows(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Distinct kept, filled events with the number of copies of each, written once; logs rows removed."""
    copies = _kept(spark, tables_dir, params).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    seen, out = Observation(), work_dir(spark, "event_copies")
    copies.observe(seen, F.sum(F.col("copies") - 1).alias("removed")).write.parquet(out)
    log.info("dedup: %d duplicate rows removed; table in %s", seen.get.get("removed") or 0, out)
    return spark.read.schema(copies.schema).parquet(out)


def calendar_parts(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Calendar parts of every distinct clean event date. Dates of the clean table are
    the dates of the kept rows, so the dedup shuffle is skipped."""
    dates = _kept(spark, tables_dir, params).select(DATE_COL).distinct()
    return ev.add_calendar_parts(dates)


def _flag_counts(spark: SparkSession, tables_dir: str, column: str, flag: str, params: Params) -> DataFrame:
    clean = clean_events(spark, tables_dir, params)
    return clean.groupBy(column).agg(F.first(flag).alias(flag), F.count(F.lit(1)).alias("events"))


def flag_injury(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Each injury category value, its injury flag and the clean events carrying it."""
    return _flag_counts(spark, tables_dir, "injury_type_name", "has_injury", params)


def flag_damage(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Each damage category value, its damage flag and the clean events carrying it."""
    return _flag_counts(spark, tables_dir, "vehicle_damage_name", "has_vehicle_damage", params)


def flag_collision(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Each collision category value, its collision flag and the clean events carrying it."""
    return _flag_counts(spark, tables_dir, "vehicle_collision_type_name", "is_collision", params)


def cleaning_audit(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Per delivered file: rows, rows lacking a date or location, kept rows, and
    duplicates within the file.

    Two aggregations and no join: the first collapses each file's identical kept
    rows (map-side, so a file holding most rows never sits in one task), the
    second sums per file.
    """
    raw = ev.normalize_columns(raw_incidents(spark, tables_dir))
    keyed = ev.with_key_status(raw, params)
    kept = ~F.col("missing_date") & ~F.col("missing_location")
    event_cols = [F.when(kept, F.col("parsed_date")).alias("_d"), F.when(kept, F.col(LOCATION_COL)).alias("_l")]
    for c in CATEGORY_COLUMNS:
        event_cols.append(F.when(kept, F.coalesce(ev._string_or_null(raw, c, params), F.lit("Unknown"))).alias(f"_{c}"))
    per_row = keyed.select("source_file", kept.alias("kept"), "missing_date", "missing_location", *event_cols)
    groups = per_row.groupBy("source_file", "kept", "_d", "_l", *[f"_{c}" for c in CATEGORY_COLUMNS]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("missing_date").alias("md"),
        F.count_if("missing_location").alias("ml"),
    )
    return (
        groups.groupBy("source_file")
        .agg(
            F.sum("n").alias("raw_rows"),
            F.sum("md").alias("missing_date_rows"),
            F.sum("ml").alias("missing_location_rows"),
            F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).alias("kept_rows"),
            F.count_if("kept").alias("_distinct_kept"),
        )
        .select(
            "source_file",
            "raw_rows",
            "missing_date_rows",
            "missing_location_rows",
            "kept_rows",
            (F.col("kept_rows") - F.col("_distinct_kept")).alias("duplicate_rows"),
        )
    )


def rejected_events(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Every raw row that cleaning drops, exactly as stored, with the reason; the rows
    are written to a quarantine table, which is returned."""
    raw = ev.normalize_columns(raw_incidents(spark, tables_dir))
    keyed = ev.with_key_status(raw, params)
    rejected = keyed.filter(F.col("missing_date") | F.col("missing_location")).select(
        DATE_COL, LOCATION_COL, "source_file", "ingested_at", ev.reject_reason().alias("reason")
    )
    out = work_dir(spark, "rejected_events")
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def date_range(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Earliest and latest clean event date (kept rows have the same dates as clean ones)."""
    return _kept(spark, tables_dir, params).agg(F.min(DATE_COL).alias("min_date"), F.max(DATE_COL).alias("max_date"))


def counts_by_location(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Clean events per location, largest first, ties by name."""
    clean = clean_events(spark, tables_dir, params)
    return (
        clean.groupBy(LOCATION_COL)
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc(LOCATION_COL))
    )


def counts_by_year(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Clean events per calendar year, in year order."""
    clean = clean_events(spark, tables_dir, params)
    return clean.groupBy("year").agg(F.count(F.lit(1)).alias("events")).orderBy("year")


def dataset_profile(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Rows and columns of the clean event table and its exact number of locations."""
    clean = clean_events(spark, tables_dir, params)
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(ev.CLEAN_COLUMNS)).cast("int").alias("columns"),
        F.count_distinct(LOCATION_COL).alias("locations"),
    )


def approx_location_count(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """HyperLogLog++ estimate of the distinct clean locations (1% relative standard
    error, so 5% is five standard errors). Locations of the kept rows are those of
    the clean table, so no dedup shuffle is needed."""
    kept = _kept(spark, tables_dir, params)
    return kept.agg(F.approx_count_distinct(LOCATION_COL, rsd=0.01).cast("bigint").alias("locations"))


def kept_deliveries(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Every kept row of the log as its clean event, with when (`ingested_at`) and by which file it was delivered."""
    return ev.kept_deliveries(raw_incidents(spark, tables_dir), params)


def arrival_delay_profile(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """How quickly clean events arrive, per delivering feed and incident year.

    An event's arrival is the first time any copy of it was ingested (repeats and
    re-sent copies do not count again); its feed is the top folder of the file
    that delivered that first copy. Per (feed, year): events, the share that
    arrived within 3 and within 30 days of the incident date, the share later
    than 30 days, and the median and maximum delay in days. Tells how long a
    year must settle before its counts are complete enough to train on.
    """
    kept = kept_deliveries(spark, tables_dir, params)
    first = kept.groupBy(*EVENT_COLUMNS).agg(
        F.min("ingested_at").alias("arrived_at"),
        F.min_by("source_file", F.struct("ingested_at", "source_file")).alias("first_file"),
    )
    delay = F.datediff(F.to_date("arrived_at"), F.col(DATE_COL))
    per_event = first.select(
        F.substring_index("first_file", "/", 1).alias("feed"), F.year(DATE_COL).alias("year"), delay.alias("delay_days")
    )
    d = F.col("delay_days")
    return per_event.groupBy("feed", "year").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.when(d <= 3, 1.0).otherwise(0.0)).alias("share_within_3d"),
        F.avg(F.when(d <= 30, 1.0).otherwise(0.0)).alias("share_within_30d"),
        F.avg(F.when(d > 30, 1.0).otherwise(0.0)).alias("share_after_30d"),
        F.median(d).alias("median_delay_days"),
        F.max(d).alias("max_delay_days"),
    )


# Every kept row as its event (d, location_name, i, v, c) with when and by which file it was delivered.
KEPT_DELIVERIES_SQL = f"""
WITH k AS ({KEY_STATUS_SQL})
SELECT CAST(try_strptime(g_date, '%Y/%m/%d') AS DATE) AS d, location_name,
  COALESCE(CASE WHEN injury_type_name IN ({_NA_SQL}) THEN NULL ELSE injury_type_name END, 'Unknown') AS i,
  COALESCE(CASE WHEN vehicle_damage_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_damage_name END, 'Unknown') AS v,
  COALESCE(CASE WHEN vehicle_collision_type_name IN ({_NA_SQL}) THEN NULL ELSE vehicle_collision_type_name END, 'Unknown') AS c,
  ingested_at, source_file
FROM k WHERE NOT (missing_date OR missing_location)
"""

ARRIVAL_DELAYS_SQL = f"""
WITH kept AS ({KEPT_DELIVERIES_SQL}), first AS (
  SELECT d, MIN(ingested_at) AS arrived_at, arg_min(source_file, (ingested_at, source_file)) AS first_file
  FROM kept GROUP BY d, location_name, i, v, c
), e AS (
  SELECT split_part(first_file, '/', 1) AS feed, CAST(year(d) AS INT) AS year,
    CAST(CAST(arrived_at AS DATE) - d AS INT) AS delay_days
  FROM first
)
SELECT feed, year, COUNT(*) AS events,
  AVG(CASE WHEN delay_days <= 3 THEN 1.0 ELSE 0.0 END) AS share_within_3d,
  AVG(CASE WHEN delay_days <= 30 THEN 1.0 ELSE 0.0 END) AS share_within_30d,
  AVG(CASE WHEN delay_days > 30 THEN 1.0 ELSE 0.0 END) AS share_after_30d,
  MEDIAN(delay_days) AS median_delay_days, MAX(delay_days) AS max_delay_days
FROM e GROUP BY feed, year
"""

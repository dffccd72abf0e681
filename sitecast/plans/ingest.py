"""Import of legacy CSV exports stored as raw lines: field scan, header normalisation, import."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.config import EVENT_COLUMNS, NA_TOKENS, Params
from sitecast.operators import events as ev
from sitecast.sources import csv_exports as cx
from sitecast.sources.tables import read_table, table_path, work_dir

log = logging.getLogger(__name__)

_NA_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

# DuckDB statements. Fields are matched (not split) with an RE2 pattern, an
# independent formulation of the quote-aware split used by the Spark job.
# Each field is matched together with the comma before it, after prefixing one comma.
_FIELDS_RE = """,("(?:[^"]|"")*"|[^,"]*)"""
_UNQUOTE = (
    "CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
    "THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END"
)

CSV_HEADERS_SQL = f"""
SELECT file_name, regexp_extract_all(',' || regexp_replace(line, '^\\x{{FEFF}}', ''), '{_FIELDS_RE}', 1) AS hf
FROM (SELECT DISTINCT * FROM csv_exports) WHERE line_no = 1
"""

HEADER_NAMES_SQL = f"""
WITH h AS ({CSV_HEADERS_SQL}), u AS (
  SELECT file_name, CAST(generate_subscripts(hf, 1) AS INT) AS field_no, UNNEST(hf) AS f FROM h
), n AS (
  SELECT file_name, field_no, {_UNQUOTE.format(f="f")} AS raw_name FROM u
)
SELECT file_name, field_no, raw_name,
  replace(lower(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS column_name,
  replace(lower(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') IN ('g_date', 'location_name') AS is_required
FROM n
"""

CSV_FIELDS_SQL = f"""
WITH h AS ({CSV_HEADERS_SQL}), d AS (
  SELECT file_name, line_no, regexp_extract_all(',' || line, '{_FIELDS_RE}', 1) AS fs
  FROM (SELECT DISTINCT * FROM csv_exports) WHERE line_no > 1 AND line <> ''
), u AS (
  SELECT d.file_name, d.line_no, h.hf, CAST(generate_subscripts(fs, 1) AS INT) AS field_no, UNNEST(fs) AS f
  FROM d LEFT JOIN h USING (file_name)
), v AS (
  SELECT file_name, line_no, field_no, hf, {_UNQUOTE.format(f="f")} AS raw FROM u
)
SELECT file_name, line_no, field_no,
  CASE WHEN field_no <= length(hf) THEN {_UNQUOTE.format(f="hf[field_no]")} END AS header,
  CASE WHEN raw IN ({_NA_SQL}) THEN NULL ELSE raw END AS value
FROM v
"""

IMPORTED_EVENTS_SQL = f"""
WITH names AS ({HEADER_NAMES_SQL}),
pos AS (
  SELECT file_name, COUNT(*) AS n_names,
    COALESCE(MIN(field_no) FILTER (WHERE column_name = 'g_date'), 0) AS p_date,
    COALESCE(MIN(field_no) FILTER (WHERE column_name = 'location_name'), 0) AS p_loc,
    COALESCE(MIN(field_no) FILTER (WHERE column_name = 'injury_type_name'), 0) AS p_inj,
    COALESCE(MIN(field_no) FILTER (WHERE column_name = 'vehicle_damage_name'), 0) AS p_dmg,
    COALESCE(MIN(field_no) FILTER (WHERE column_name = 'vehicle_collision_type_name'), 0) AS p_col
  FROM names GROUP BY file_name
), fields AS ({CSV_FIELDS_SQL}),
per_line AS (
  SELECT file_name, line_no, COUNT(*) AS n_fields,
    ANY_VALUE(value) FILTER (WHERE field_no = p_date) AS g_date,
    ANY_VALUE(value) FILTER (WHERE field_no = p_loc) AS location_name,
    ANY_VALUE(value) FILTER (WHERE field_no = p_inj) AS injury_type_name,
    ANY_VALUE(value) FILTER (WHERE field_no = p_dmg) AS vehicle_damage_name,
    ANY_VALUE(value) FILTER (WHERE field_no = p_col) AS vehicle_collision_type_name,
    ANY_VALUE(n_names) AS n_names
  FROM fields JOIN pos USING (file_name)
  WHERE p_date > 0 AND p_loc > 0
  GROUP BY file_name, line_no
)
SELECT file_name, line_no, g_date, location_name, injury_type_name, vehicle_damage_name, vehicle_collision_type_name
FROM per_line WHERE n_fields <= n_names
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_exports").select("file_name", "line_no", "line")


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field of each data line: position, header name and value (NA tokens null)."""
    return cx.scan_fields(_lines(spark, tables_dir))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's header fields with their canonical names."""
    return cx.header_names(_lines(spark, tables_dir))


def import_to(lines: DataFrame, output_dir: str) -> DataFrame:
    """Import raw export lines under `output_dir` (replacing it) and return the events.

    Writes `rejected_files` (files without a required column, with the reason) and
    one line table, partitioned by line_status, in a single pass over the
    lines: the kept lines are the raw event table, the others the quarantine.
    """
    spark = lines.sparkSession
    parts = cx.import_events(lines)
    parts["rejected_files"].write.mode("overwrite").parquet(f"{output_dir}/rejected_files")
    parts["lines"].write.mode("overwrite").partitionBy("line_status").parquet(f"{output_dir}/lines")
    rejected = spark.read.parquet(f"{output_dir}/rejected_files")
    n_rejected = rejected.count()
    if n_rejected:
        log.warning("%d export files rejected; reasons in %s/rejected_files", n_rejected, output_dir)
    written = spark.read.parquet(f"{output_dir}/lines")
    quarantined = written.filter(F.col("line_status") != "kept").count()
    if quarantined:
        log.warning("%d export lines quarantined for having more fields than their header", quarantined)
    return written.filter(F.col("line_status") == "kept").select("file_name", "line_no", *EVENT_COLUMNS)


def import_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event rows imported from the CSV exports (written under the shared folder)."""
    return import_to(_lines(spark, tables_dir), work_dir(spark, "csv_import"))


def merge_sources_to(log_rows: DataFrame, export_rows: DataFrame, output_dir: str, params: Params = Params()) -> DataFrame:
    """Write one clean event table from two sources of raw event rows, and return it.

    Each event appears once, with the number of kept rows that each source delivered. The table
    is `incident_events` in `output_dir` (replaced), so every job can run on that folder.
    """
    sources = [("log_rows", log_rows), ("export_rows", export_rows)]
    kept = [ev.kept_filled_events(ev.normalize_columns(rows), params).withColumn("source", F.lit(name)) for name, rows in sources]
    counts = [F.count_if(F.col("source") == name).alias(name) for name, _ in sources]
    path = table_path(output_dir, "incident_events")
    kept[0].unionByName(kept[1]).groupBy(*EVENT_COLUMNS).agg(*counts).write.mode("overwrite").parquet(path)
    merged = log_rows.sparkSession.read.parquet(path)
    only = merged.agg(F.count_if(F.col("export_rows") == 0), F.count_if(F.col("log_rows") == 0)).first()
    log.info("merged events in %s: %d only in the log, %d only in the exports", path, *only)
    return merged


def merge_event_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident log and the legacy exports as one clean event table that says where each event was delivered."""
    exports = import_csv_exports(spark, tables_dir)
    return merge_sources_to(read_table(spark, tables_dir, "incident_events"), exports, work_dir(spark, "merged_events"))

"""Cleaning of the raw incident log into the clean event table.

Order matters: NA tokens become null, the date
is parsed, rows without a date or location are dropped, missing categories are
filled with 'Unknown', and only then are exact repeats collapsed, so a null and
an 'Unknown' category merge. Calendar parts and 0/1 flags are added last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from sitecast.config import (
    CATEGORY_COLUMNS,
    COLLISION_COL,
    DAMAGE_COL,
    DATE_COL,
    EVENT_COLUMNS,
    INJURY_COL,
    LOCATION_COL,
    REQUIRED_COLUMNS,
    UNKNOWN,
    Params,
)
from sitecast.functions.text import is_na_token, null_na_tokens, parse_event_date

CLEAN_COLUMNS: tuple[str, ...] = EVENT_COLUMNS + (
    "year",
    "month",
    "day",
    "day_of_week",
    "quarter",
    "week_of_year",
    "has_injury",
    "has_vehicle_damage",
    "is_collision",
)


def normalize_name(name: str) -> str:
    """Canonical column name: strip, lower-case, each space becomes '_'."""
    return name.lstrip("\ufeff").strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical name (a schema-only change)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def validate_event_schema(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> None:
    """Fail before any job runs when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input is missing required column(s): {', '.join(missing)}")


def _date_expr(df: DataFrame) -> Column:
    dtype = df.schema[DATE_COL].dataType
    if isinstance(dtype, DateType):
        return F.col(DATE_COL)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(F.col(DATE_COL))
    return parse_event_date(F.col(DATE_COL).cast("string"))


def _string_or_null(df: DataFrame, name: str, params: Params) -> Column:
    """The column as text with NA tokens nulled; null when the column is absent."""
    if name not in df.columns:
        return F.lit(None).cast("string")
    c = F.col(name)
    if not isinstance(df.schema[name].dataType, StringType):
        return c.cast("string")
    return null_na_tokens(c, params.na_tokens)


def with_key_status(raw: DataFrame, params: Params = Params()) -> DataFrame:
    """Adds `parsed_date`, `missing_date` and `missing_location` to the raw rows.

    A date is missing when g_date does not parse; a location is missing when it
    is null or exactly an NA token. A location of spaces only is kept.
    """
    validate_event_schema(raw)
    loc = F.col(LOCATION_COL)
    return raw.withColumns(
        {
            "parsed_date": _date_expr(raw),
            "missing_location": loc.isNull() | is_na_token(loc.cast("string"), params.na_tokens),
        }
    ).withColumn("missing_date", F.col("parsed_date").isNull())


def reject_reason() -> Column:
    """Reason a row is dropped, or null when it is kept."""
    md, ml = F.col("missing_date"), F.col("missing_location")
    return (
        F.when(md & ml, "missing_both")
        .when(md, "missing_date")
        .when(ml, "missing_location")
    )


def kept_filled_events(raw: DataFrame, params: Params = Params()) -> DataFrame:
    """Rows with a usable date and location, as the five event columns: g_date as a
    date and every missing category filled with 'Unknown'. Repeats are kept."""
    return kept_filled_events_from_keyed(with_key_status(raw, params), raw, params)


def kept_deliveries(raw: DataFrame, params: Params = Params()) -> DataFrame:
    """Every kept row as its event, with when (`ingested_at`) and by which file (`source_file`) it was delivered."""
    raw = normalize_columns(raw)
    return kept_filled_events_from_keyed(with_key_status(raw, params), raw, params, "ingested_at", "source_file")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event. The aggregate combines copies map-side before the
    shuffle, so a large group of repeats never lands whole in one task."""
    return events.select(*EVENT_COLUMNS).distinct()


def add_calendar_parts(df: DataFrame) -> DataFrame:
    """year, month, day, day_of_week (Monday 0), quarter and ISO week of g_date."""
    d = F.col(DATE_COL)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "day_of_week": F.weekday(d),
            "quarter": F.quarter(d),
            "week_of_year": F.weekofyear(d),
        }
    )


def injury_flag(params: Params = Params()) -> Column:
    return F.when(~F.col(INJURY_COL).isin(list(params.no_injury_values)), 1).otherwise(0)


def damage_flag(params: Params = Params()) -> Column:
    return F.when(~F.col(DAMAGE_COL).isin(list(params.no_damage_values)), 1).otherwise(0)


def collision_flag(params: Params = Params()) -> Column:
    return F.when(F.col(COLLISION_COL).contains(params.collision_phrase), 1).otherwise(0)


def add_flags(df: DataFrame, params: Params = Params()) -> DataFrame:
    """0/1 flags from the filled categories. An absent category column was filled
    with 'Unknown' and therefore flags 0."""
    return df.withColumns(
        {
            "has_injury": injury_flag(params),
            "has_vehicle_damage": damage_flag(params),
            "is_collision": collision_flag(params),
        }
    )


def prepare_events(raw: DataFrame, params: Params = Params()) -> DataFrame:
    """Raw incident rows -> clean events (14 columns), lazily."""
    clean = dedup_events(kept_filled_events(normalize_columns(raw), params))
    return add_flags(add_calendar_parts(clean), params).select(*CLEAN_COLUMNS)


@dataclass
class CleaningReport:
    """Counts gathered while the clean table is written (no extra pass over the data)."""

    input_rows: int
    dropped_rows: int
    kept_rows: int
    clean_rows: int

    @property
    def duplicate_rows(self) -> int:
        return self.kept_rows - self.clean_rows


def prepare_events_to(raw: DataFrame, output_path: str, params: Params = Params()) -> CleaningReport:
    """Clean `raw`, write the clean event table as Parquet partitioned by year
    (replacing `output_path`), and report dropped and duplicate row counts.

    The counts come from Observations evaluated inside the write job itself.
    """
    raw = normalize_columns(raw)
    validate_event_schema(raw)
    seen = Observation("raw")
    kept = Observation("kept")
    written = Observation("clean")
    keyed = with_key_status(raw, params).observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("missing_date") | F.col("missing_location")).alias("dropped"),
    )
    events = kept_filled_events_from_keyed(keyed, raw, params).observe(kept, F.count(F.lit(1)).alias("rows"))
    clean = add_flags(add_calendar_parts(dedup_events(events)), params).select(*CLEAN_COLUMNS)
    clean = clean.observe(written, F.count(F.lit(1)).alias("rows"))
    clean.write.mode("overwrite").partitionBy("year").parquet(output_path)
    return CleaningReport(
        input_rows=int(seen.get["rows"]),
        dropped_rows=int(seen.get["dropped"]),
        kept_rows=int(kept.get["rows"]),
        clean_rows=int(written.get["rows"]),
    )


def kept_filled_events_from_keyed(
    keyed: DataFrame, raw: DataFrame, params: Params = Params(), *others: str
) -> DataFrame:
    """Same as kept_filled_events, starting from rows that already carry key status; `others` are kept as they are."""
    cols = [F.col("parsed_date").alias(DATE_COL), F.col(LOCATION_COL).cast("string").alias(LOCATION_COL)]
    for name in CATEGORY_COLUMNS:
        cols.append(F.coalesce(_string_or_null(raw, name, params), F.lit(UNKNOWN)).alias(name))
    return keyed.filter(~F.col("missing_date") & ~F.col("missing_location")).select(*cols, *others)


def read_clean_events(spark, path: str) -> DataFrame:
    """Read a clean event table written by prepare_events_to, in its column order."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)

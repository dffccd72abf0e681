"""Location-by-year panels: the observed (sparse) panel and the gap-filled (dense) one.

Events are reduced to one row per (location, year) first, with partial
aggregation before the shuffle, so a location holding a large share of all
events sends only one partial row per task and year. Everything after that
works on the panel, whose size is locations x years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL

KEYS: tuple[str, ...] = (LOCATION_COL, "year")
COUNT_COLUMNS: tuple[str, ...] = ("incident_count", "injury_count", "damage_count", "collision_count")
QUARTER_COLUMNS: tuple[str, ...] = ("q1_count", "q2_count", "q3_count", "q4_count")
RATE_COLUMNS: tuple[str, ...] = ("injury_rate", "damage_rate", "collision_rate")
PANEL_COLUMNS: tuple[str, ...] = (
    KEYS + COUNT_COLUMNS + ("peak_month", "peak_day") + QUARTER_COLUMNS + RATE_COLUMNS
)

# Years beyond this many distinct values are not calendar years of an event log.
MAX_GRID_YEARS = 10_000


def _count_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("incident_count"),
        F.sum("has_injury").cast("bigint").alias("injury_count"),
        F.sum("has_vehicle_damage").cast("bigint").alias("damage_count"),
        F.sum("is_collision").cast("bigint").alias("collision_count"),
    ]


def location_year_counts(clean: DataFrame) -> DataFrame:
    """Incident count and flag sums per observed (location, year)."""
    return clean.groupBy(*KEYS).agg(*_count_aggregates())


def rate(count: str) -> Column:
    """count / max(incident_count, 1) as a double."""
    return (F.col(count) / F.greatest(F.col("incident_count"), F.lit(1))).cast("double")


def sparse_panel(clean: DataFrame) -> DataFrame:
    """One row per observed (location, year): counts, peak month and weekday,
    quarter counts (named by the quarter value itself) and rates."""
    month_aggs = [F.count_if(F.col("month") == m).alias(f"_m{m}") for m in range(1, 13)]
    day_aggs = [F.count_if(F.col("day_of_week") == d).alias(f"_d{d}") for d in range(7)]
    quarter_aggs = [F.count_if(F.col("quarter") == q).alias(f"q{q}_count") for q in range(1, 5)]
    agg = clean.groupBy(*KEYS).agg(*_count_aggregates(), *quarter_aggs, *month_aggs, *day_aggs)
    months = F.array(*[F.col(f"_m{m}") for m in range(1, 13)])
    days = F.array(*[F.col(f"_d{d}") for d in range(7)])
    return agg.select(
        *KEYS,
        *COUNT_COLUMNS,
        F.array_position(months, F.array_max(months)).cast("int").alias("peak_month"),
        (F.array_position(days, F.array_max(days)) - 1).cast("int").alias("peak_day"),
        *QUARTER_COLUMNS,
        rate("injury_count").alias("injury_rate"),
        rate("damage_count").alias("damage_rate"),
        rate("collision_count").alias("collision_rate"),
    )


def observed_years(panel: DataFrame) -> list[int]:
    """Sorted distinct years of a panel. The result is bounded by the calendar, and
    checked, so it may come to the driver and into the plan as literals."""
    rows = panel.select("year").distinct().orderBy("year").limit(MAX_GRID_YEARS + 1).collect()
    if len(rows) > MAX_GRID_YEARS:
        raise ValueError(f"more than {MAX_GRID_YEARS} distinct years; not an event calendar")
    return [int(r["year"]) for r in rows if r["year"] is not None]


def _years_array(years: list[int]) -> Column:
    return F.array(*[F.lit(int(y)) for y in sorted(set(years))])


def dense_grid(panel: DataFrame, years: list[int]) -> DataFrame:
    """Every location of the panel paired with every year in `years`.

    Each location row is expanded in place with a literal year list, so the grid
    needs no join and no shuffle beyond the distinct-location aggregate.
    """
    return (
        panel.select(LOCATION_COL)
        .distinct()
        .select(LOCATION_COL, F.explode(_years_array(years)).alias("year"))
    )


def fill_gaps(panel: DataFrame, years: list[int]) -> DataFrame:
    """The dense panel: every location x every year, with 0 in every column where
    the location had no event that year.

    The observed years of each location are gathered into a small year -> row map
    (at most len(years) entries), then laid over the full year list. The result
    stays hash-partitioned by location, which is exactly what the per-location
    windows of the feature step need, so they add no further shuffle.
    """
    value_cols = [c for c in PANEL_COLUMNS if c not in KEYS]
    by_loc = panel.groupBy(LOCATION_COL).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("year"), F.struct(*value_cols)))).alias("_rows")
    )
    dtypes = dict(panel.dtypes)

    def fill(y: Column) -> Column:
        row = F.try_element_at(F.col("_rows"), y)
        fields = [y.alias("year")]
        for c in value_cols:
            zero = F.lit(0).cast(dtypes[c])
            fields.append(F.coalesce(row.getField(c), zero).alias(c))
        return F.struct(*fields)

    return by_loc.select(LOCATION_COL, F.inline(F.transform(_years_array(years), fill))).select(*PANEL_COLUMNS)


def dense_panel(panel: DataFrame, years: list[int] | None = None) -> DataFrame:
    """fill_gaps over the observed years of the panel itself (by default)."""
    return fill_gaps(panel, observed_years(panel) if years is None else years)

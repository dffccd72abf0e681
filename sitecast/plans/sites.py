"""Jobs on the site register and on what was known when: open years, and counts as past runs saw them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sitecast.config import DATE_COL, EVENT_COLUMNS, LOCATION_COL, Params
from sitecast.operators import panel as pn
from sitecast.plans.cleaning import KEPT_DELIVERIES_SQL, kept_deliveries
from sitecast.plans.common import clean_events
from sitecast.sources.tables import materialize, read_table


@F.pandas_udf(StringType())
def site_key(names: pd.Series) -> pd.Series:
    """What all spellings of a site's name share: composed Unicode, lower case, no spaces."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower().replace(" ", ""), na_action="ignore")


def _counts_by_site(spark: SparkSession, tables_dir: str, params: Params) -> DataFrame:
    """Clean events per spelling and year, with the site's key. Spellings are few, so the key is cheap here."""
    counts = clean_events(spark, tables_dir, params).groupBy(LOCATION_COL, "year").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.withColumn("site", site_key(LOCATION_COL)))


# DuckDB statement: counts known at the start of 2026, raised by the growth that older years still had at the same age.
LATE_REPORT_ESTIMATE_SQL = f"""
WITH e AS (
  SELECT location_name, CAST(year(d) AS INT) AS year, year(MIN(ingested_at)) AS arrived
  FROM ({KEPT_DELIVERIES_SQL}) GROUP BY d, location_name, i, v, c
), k AS (SELECT UNNEST(range(0, 60)) AS k), g AS (
  SELECT k, COALESCE(COUNT(*) FILTER (WHERE arrived <= year + k + 1) / NULLIF(COUNT(*) FILTER (WHERE arrived <= year + k), 0), 1) AS g
  FROM k LEFT JOIN e ON year <= 2024 - k GROUP BY k
), n AS (
  SELECT location_name, year, COUNT(*) AS known_count FROM e WHERE arrived < 2026 AND year <= 2025 GROUP BY ALL
)
SELECT location_name, year, known_count, known_count * (SELECT exp(SUM(ln(CASE WHEN g > 0 THEN g ELSE 1 END))) FROM g WHERE k >= 2025 - year) AS expected_count
FROM n
"""


def open_site_panel(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Yearly incident counts per registered site that tell a closed year from a quiet one.

    One row per site of the register and year of the log. `open_days` counts days inside any of
    the site's periods once. Without events `incident_count` is 0 if the site was open, else null.
    """
    counts = _counts_by_site(spark, tables_dir, params)
    years = F.array(*[F.lit(y) for y in pn.observed_years(counts)]).cast("array<int>")
    periods = read_table(spark, tables_dir, "site_periods").filter(F.col(LOCATION_COL).isNotNull())
    periods = materialize(periods.select(LOCATION_COL, "opened_on", "closed_on", site_key(LOCATION_COL).alias("site")))
    grid = periods.groupBy("site").agg(F.min(LOCATION_COL).alias(LOCATION_COL)).withColumn("year", F.explode(years))

    # Within a site and year a period adds the days after the latest end of those that began before it.
    cut = periods.withColumn("year", F.explode(years)).select(
        "site",
        "year",
        F.greatest("opened_on", F.make_date("year", F.lit(1), F.lit(1))).alias("start"),
        F.least("closed_on", F.make_date("year", F.lit(12), F.lit(31))).alias("end"),
        (F.col("opened_on") > F.col("closed_on")).alias("reversed"),
    )
    earlier = Window.partitionBy("site", "year").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    opened = (
        cut.filter("start <= end AND NOT coalesce(reversed, false)")
        .withColumn("from", F.greatest("start", F.date_add(F.max("end").over(earlier), 1)))
        .groupBy("site", "year")
        .agg(F.sum(F.greatest(F.datediff("end", "from") + 1, F.lit(0))).cast("int").alias("open_days"))
    )
    events = counts.groupBy("site", "year").agg(F.sum("n").alias("n"))
    open_days = F.coalesce("open_days", F.lit(0))
    return grid.join(opened, ["site", "year"], "left").join(events, ["site", "year"], "left").select(
        LOCATION_COL,
        "year",
        open_days.alias("open_days"),
        F.coalesce("n", F.when(open_days > 0, F.lit(0))).cast("bigint").alias("incident_count"),
    )


def unregistered_locations(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Locations of the log that match no site of the register, with their number of clean events."""
    known = read_table(spark, tables_dir, "site_periods").select(site_key(LOCATION_COL).alias("site"))
    unknown = _counts_by_site(spark, tables_dir, params).join(known, "site", "left_anti")
    return unknown.groupBy(LOCATION_COL).agg(F.sum("n").alias("incident_count"))


def site_names(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Every spelling in the clean events with its site's key and `site_name`, the site's most frequent spelling.

    Of equally frequent ones the smallest by code point is taken.
    """
    spellings = _counts_by_site(spark, tables_dir, params).groupBy("site", LOCATION_COL).agg(F.sum("n").alias("n"))
    most_frequent = F.min_by(LOCATION_COL, F.struct(-F.col("n"), F.col(LOCATION_COL))).alias("site_name")
    return spellings.join(spellings.groupBy("site").agg(most_frequent), "site").select(LOCATION_COL, "site", "site_name")


def closed_sites(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Keys of the registered sites that are open on no day of a year. A period that ends before it begins covers nothing."""
    covers = (
        f"coalesce(opened_on <= make_date({year}, 12, 31), true) AND coalesce(closed_on >= make_date({year}, 1, 1), true) "
        "AND coalesce(opened_on <= closed_on, true)"
    )
    periods = read_table(spark, tables_dir, "site_periods").select(site_key(LOCATION_COL).alias("site"), F.expr(covers).alias("covers"))
    return periods.groupBy("site").agg(F.bool_or("covers").alias("open")).filter("NOT open").select("site")


def panel_as_known(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """Yearly counts per location as each past run could see them when it finished.

    An event is known from its first delivery on. One row per run, location and year up to the
    run's last training year, with the count known then and the final one, so that back-tests
    can leave out what was reported later. The list of runs (one row each) is part of the plan.
    """
    runs = read_table(spark, tables_dir, "model_runs").filter("created_at IS NOT NULL AND trained_through IS NOT NULL")
    runs = runs.select("run_id", "trained_through", F.col("created_at").cast("string").alias("made")).collect()
    moments = sorted({r["made"] for r in runs})  # as text, which sorts by time and needs no time zone
    arrived = F.min("ingested_at").cast("string").alias("arrived")
    first = kept_deliveries(spark, tables_dir, params).groupBy(*EVENT_COLUMNS).agg(arrived)
    missed = F.size(F.filter(F.array(*map(F.lit, moments)).cast("array<string>"), lambda m: m < F.col("arrived")))
    counts = (
        first.select(LOCATION_COL, F.year(DATE_COL).alias("year"), F.when(F.col("arrived").isNull(), len(moments)).otherwise(missed).alias("missed"))
        .groupBy(LOCATION_COL, "year", "missed")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(LOCATION_COL, "year")
        .agg(F.sum("n").alias("final_count"), F.collect_list(F.struct("missed", "n")).alias("parts"))
    )
    all_runs = F.array(
        *[F.struct(F.lit(r["run_id"]), F.lit(r["trained_through"]), F.lit(moments.index(r["made"]))) for r in runs]
    ).cast("array<struct<run_id:bigint,through:int,moment:int>>")
    known = F.aggregate(
        F.filter("parts", lambda p: p["missed"] <= F.col("run.moment")), F.lit(0).cast("bigint"), lambda total, p: total + p["n"]
    )
    return (
        counts.withColumn("run", F.explode(all_runs))
        .filter("year <= run.through")
        .select("run.run_id", LOCATION_COL, "year", known.alias("known_count"), "final_count")
    )


def late_report_estimate(spark: SparkSession, tables_dir: str, params: Params = Params(), year: int = 2026) -> DataFrame:
    """How many incidents each location will have per year once late reports are in, seen from the start of `year`.

    Past years show by how much the events known at a year's end, one year later and so on still grew over
    the following year. What is known now (`known_count`) is raised by the growth that is still ahead of it.
    """
    late = F.greatest(F.year("arrived_at") - F.col("year"), F.lit(0)).alias("late")  # turns of the year before it arrived
    first = kept_deliveries(spark, tables_dir, params).groupBy(*EVENT_COLUMNS).agg(F.min("ingested_at").alias("arrived_at"))
    known = materialize(
        first.filter(F.year("arrived_at") < year)
        .withColumn("year", F.year(DATE_COL))
        .filter(F.col("year") < year)
        .groupBy(LOCATION_COL, "year", late)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    arrived = {(r["year"], r["late"]): r["n"] for r in known.groupBy("year", "late").agg(F.sum("n").alias("n")).collect()}  # calendar years
    oldest = min((y for y, _ in arrived), default=year - 1)
    ahead = {year - 1 - y: 1.0 for y in range(oldest, year)}
    for k in range(year - 1 - oldest - 1, -1, -1):
        upto = lambda turns: sum(n for (y, d), n in arrived.items() if y <= year - 2 - k and d <= turns)
        ahead[k] = ahead[k + 1] * (upto(k + 1) / upto(k) if upto(k) else 1.0)
    growth = F.create_map(*[F.lit(v) for age, factor in ahead.items() for v in (age, factor)])
    return (
        known.groupBy(LOCATION_COL, "year")
        .agg(F.sum("n").alias("known_count"))
        .withColumn("expected_count", F.col("known_count") * growth[F.lit(year - 1) - F.col("year")])
    )

"""The streaming clean-event job and the panel upsert against their batch definitions."""

import datetime as dt

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitecast.operators import events as ev
from sitecast.operators import panel as pn
from sitecast.sources.tables import table_path
from sitecast.streaming import incremental as inc
from sitecast.streaming import jobs

SCHEMA = (
    "g_date string, location_name string, injury_type_name string, vehicle_damage_name string, "
    "vehicle_collision_type_name string, source_file string, ingested_at timestamp"
)


def _log(spark):
    """Made-up arrivals: repeats, a late resend months later, a bad date, an NA location."""
    t = dt.datetime(2024, 12, 20)
    rows = []
    for k in range(40):
        day = dt.date(2023 + k % 2, 1 + k % 12, 1 + k % 27).strftime("%Y/%m/%d")
        rows.append((day, f"L{k % 5}", "Minor injury" if k % 3 else None, "Yes" if k % 2 else "No",
                     "Contact with moving vehicle" if k % 4 == 0 else "Unknown", "feed/a.csv", t + dt.timedelta(days=k)))
    rows.append(rows[3])
    resend = rows[5][:5] + ("feed/a_resend.csv", t + dt.timedelta(days=120))
    rows.append(resend)
    rows.append(("2024/02/30", "L1", None, None, None, "feed/b.csv", t + dt.timedelta(days=2)))
    rows.append(("2024/03/01", "NA", None, None, None, "feed/b.csv", t + dt.timedelta(days=50)))
    return spark.createDataFrame(rows, SCHEMA)


def _land(df, folder, pieces):
    """Write the log in arrival order as `pieces` Parquet files of a landing folder."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("ingested_at")))
    for p in range(1, pieces + 1):
        part = ordered.filter(F.col("_piece") == p).drop("_piece").toPandas()
        table = pa.Table.from_pandas(part, preserve_index=False)
        pq.write_table(table, f"{folder}/part{p:03d}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_stream_matches_batch_and_resumes(spark, scratch):
    raw = _log(spark)
    landing = f"{scratch}/landing"
    _land(raw, landing, 6)
    out, progress = f"{scratch}/out", f"{scratch}/progress"
    first = jobs.start_clean_events_stream(
        spark, landing, out, progress, file_glob="*.parquet", max_files_per_trigger=1, keep_counts=True,
    )
    first.awaitTermination()
    # A second start with the same progress folder finds nothing new and changes nothing.
    again = jobs.start_clean_events_stream(
        spark, landing, out, progress, file_glob="*.parquet", max_files_per_trigger=2, keep_counts=True,
    )
    again.awaitTermination()
    _same(inc.read_events(spark, f"{out}/events"), ev.prepare_events(raw))
    _same(inc.read_counts(spark, f"{out}/counts"), pn.location_year_counts(ev.prepare_events(raw)))
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_clean_events_of_a_log_in_several_files(spark, scratch):
    raw = _log(spark)
    raw.repartition(3).write.parquet(table_path(scratch, "incident_events"))
    _same(jobs.stream_clean_events(spark, scratch), ev.prepare_events(raw))


def test_counts_of_a_log_in_several_files(spark, scratch):
    raw = _log(spark)
    raw.repartition(3).write.parquet(table_path(scratch, "incident_events"))
    _same(jobs.stream_location_year_counts(spark, scratch), pn.location_year_counts(ev.prepare_events(raw)))


def test_rerun_of_a_batch_does_not_double_count(spark, scratch):
    raw = _log(spark)
    events, counts = f"{scratch}/events", f"{scratch}/counts"
    inc.apply_batch(spark, raw.filter("ingested_at < '2025-01-10'"), 0, events, counts)
    later = raw.filter("ingested_at >= '2025-01-10'")
    inc.apply_batch(spark, later, 1, events, counts)
    inc.apply_batch(spark, later, 1, events, counts)
    _same(inc.read_counts(spark, counts), pn.location_year_counts(ev.prepare_events(raw)))


def test_upsert_returns_changed_cells(spark, scratch):
    raw = _log(spark)
    changed = jobs.upsert_panel(spark, raw, "2025-01-10 00:00:00", f"{scratch}/upsert")
    before = pn.location_year_counts(ev.prepare_events(raw.filter("ingested_at < '2025-01-10'")))
    after = pn.location_year_counts(ev.prepare_events(raw))
    expected = (
        after.join(before.select("location_name", "year", F.col("incident_count").alias("old_incident_count")),
                   ["location_name", "year"], "left")
        .filter("old_incident_count is null or old_incident_count <> incident_count")
        .select("location_name", "year", "old_incident_count", "incident_count", "injury_count", "damage_count",
                "collision_count")
    )
    _same(changed, expected)


def test_stop_at_any_write_loses_no_count(spark, scratch, monkeypatch):
    raw = _log(spark)
    events, counts = f"{scratch}/events", f"{scratch}/counts"
    inc.apply_batch(spark, raw.filter("ingested_at < '2025-01-10'"), 0, events, counts)
    later = raw.filter("ingested_at >= '2025-01-10'")
    expected = pn.location_year_counts(ev.prepare_events(raw))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("store_events", "merge_counts"):
        with monkeypatch.context() as patch:
            patch.setattr(inc, step, stop)
            with pytest.raises(KeyboardInterrupt):
                inc.apply_batch(spark, later, 1, events, counts)
        _same(inc.read_counts(spark, counts), pn.location_year_counts(ev.prepare_events(raw.filter("ingested_at < '2025-01-10'"))))
    inc.apply_batch(spark, later, 1, events, counts)
    _same(inc.read_counts(spark, counts), expected)


def test_quarantine_accepts_headers_as_written(spark, scratch):
    raw = _log(spark).withColumnRenamed("g_date", " G Date ")
    inc.quarantine(raw, f"{scratch}/q", 0)
    assert spark.read.parquet(f"{scratch}/q").count() == 2


def test_few_stored_events_share_the_dates_of_a_small_batch(spark, smoke_dir, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a small store has several files
    try:
        raw = spark.read.parquet(table_path(smoke_dir, "incident_events"))
        inc.apply_batch(spark, raw, 0, scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    day = "2024-03-05"
    stored = spark.read.parquet(scratch).withColumn("file", F.input_file_name())
    files = stored.groupBy("file").agg(F.min("g_date").alias("first"), F.max("g_date").alias("last"), F.count("*").alias("n"))
    total = stored.count()
    assert files.filter(f"DATE '{day}' BETWEEN first AND last").agg(F.sum("n")).first()[0] < total / 6
    again = inc.distinct_clean(raw.filter("g_date = '2024/03/05'"))
    new = again.limit(1).withColumn("injury_type_name", F.lit("made up for this test"))
    left = inc.unseen_events(spark, again.unionByName(new), scratch, 1)
    assert again.count() > 0 and [r.injury_type_name for r in left.collect()] == ["made up for this test"]


def test_spans_hold_all_dates():
    days = [dt.date(2024, 1, 1), dt.date(2020, 5, 5), dt.date(2024, 1, 20), dt.date(2024, 3, 1)]
    assert inc.date_spans(days) == [(days[1], days[1]), (days[0], days[2]), (days[3], days[3])]
    assert inc.date_spans([]) == []

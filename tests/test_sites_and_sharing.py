"""Site register, counts as known to past runs, merged sources, forecast ranges and anonymised output, on made-up rows."""

import datetime as dt
import glob
import hashlib
import math
import os

import pytest

from sitecast.plans import cleaning, evaluation, ingest, sites
from tests.oracle import assert_same_rows

EVENT = "g_date string, location_name string, injury_type_name string, vehicle_damage_name string, vehicle_collision_type_name string, ingested_at timestamp_ntz, source_file string"
RUN = "run_id bigint, trained_through int, target_year int, log_target boolean, created_at timestamp_ntz"
ISSUED = "forecast_id bigint, run_id bigint, location_name string, target_year int, score double, issued_at timestamp_ntz"


def _event(date, location, arrived, injury="No injury", file="feed/a.csv"):
    return date, location, injury, "No", "None", dt.datetime.fromisoformat(arrived), file


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    events = [
        _event("2020/01/05", "A", "2020-01-06"),
        _event("2020/01/05", "A", "2022-01-06", file="other/b.csv"),  # the same event, delivered again
        _event("2020/02/05", "A", "2021-06-01"),  # reported after the first run
        _event("2020/02/06", "é x", "2020-02-06"),
        _event("2021/03/01", "éX", "2021-03-02"),
        _event("2021/03/01", "Nowhere", "2021-03-02"),
        _event("2021/03/01", None, "2021-03-02"),
        _event("never", "A", "2021-03-02"),
    ]
    day = dt.datetime(2021, 1, 1)
    runs = [(1, 2020, 2021, False, day), (2, 2021, 2022, False, day.replace(year=2022))]
    issued = [(1, 1, "A", 2020, 1.0, day), (2, 1, "é x", 2020, 3.0, day), (3, 2, "A", 2021, 4.0, day), (4, 2, "B", 2022, None, day)]
    d = dt.date
    periods = [
        (1, "a ", None, d(2020, 1, 10)),
        (2, "A", d(2020, 1, 5), d(2020, 1, 12)),
        (3, "A", d(2020, 1, 8), d(2020, 1, 9)),
        (4, "A", d(2021, 5, 1), d(2021, 4, 1)),  # ends before it begins
        (5, "É X", d(2021, 12, 31), None),
        (6, "Quiet", d(2020, 12, 31), d(2021, 1, 1)),
    ]
    for name, rows, schema in [
        ("incident_events", events, EVENT),
        ("model_runs", runs, RUN),
        ("issued_forecasts", issued, ISSUED),
        ("site_periods", periods, "period_id bigint, location_name string, opened_on date, closed_on date"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_open_days_and_closed_years(spark, tables):
    assert _rows(sites.open_site_panel(spark, tables)) == [
        ("A", 2020, 12, 2),
        ("A", 2021, 0, None),
        ("Quiet", 2020, 1, 0),
        ("Quiet", 2021, 1, 0),
        ("É X", 2020, 0, 1),
        ("É X", 2021, 1, 1),
    ]
    assert _rows(sites.unregistered_locations(spark, tables)) == [("Nowhere", 1)]


def test_counts_as_known_to_each_run(spark, tables):
    assert _rows(sites.panel_as_known(spark, tables)) == [
        (1, "A", 2020, 1, 2),
        (1, "é x", 2020, 1, 1),
        (2, "A", 2020, 2, 2),
        (2, "Nowhere", 2021, 1, 1),
        (2, "éX", 2021, 1, 1),
        (2, "é x", 2020, 1, 1),
    ]


def test_arrival_delays_count_first_deliveries(spark, tables):
    found = {(r.feed, r.year): r for r in cleaning.arrival_delay_profile(spark, tables).collect()}
    assert set(found) == {("feed", 2020), ("feed", 2021)}
    first = found["feed", 2020]
    assert (first.events, first.max_delay_days, first.median_delay_days) == (3, 482, 1)
    assert first.share_within_3d == pytest.approx(2 / 3)


def test_merged_sources_hold_each_event_once(spark, tables, scratch):
    log_rows = spark.read.parquet(f"{tables}/incident_events.parquet")
    exports = log_rows.filter("location_name = 'A'").unionByName(
        spark.createDataFrame([_event("2021/7/1", "C", "2021-07-02", injury="NA")], EVENT)
    )
    merged = ingest.merge_sources_to(log_rows, exports, scratch)
    counts = {(str(r.g_date), r.location_name): (r.log_rows, r.export_rows) for r in merged.collect()}
    assert counts["2020-01-05", "A"] == (2, 2) and counts["2021-07-01", "C"] == (0, 1) and counts["2021-03-01", "Nowhere"] == (1, 0)
    assert len(counts) == merged.count() == 6
    assert merged.filter("location_name = 'C'").first().injury_type_name == "Unknown"
    assert cleaning.prepare_events(spark, scratch).count() == 6


def test_ranges_follow_from_errors_of_earlier_years(spark, tables):
    found = {(r.run_id, r.location_name): r for r in evaluation.forecast_intervals(spark, tables).collect()}
    assert set(found) == {(1, "A"), (1, "é x"), (2, "A")}
    assert found[1, "A"].lower is None and found[1, "é x"].upper is None
    low, high = math.log(2 / 4), math.log(3 / 2)  # 1 where 3 was forecast, 2 where 1 was
    q = [low + share * (high - low) for share in (0.1, 0.9)]
    assert [found[2, "A"].lower, found[2, "A"].upper] == pytest.approx([5 * math.exp(x) - 1 for x in q])


def test_bias_per_location(spark, tables):
    found = {r.location_name: (r.forecasts, r.mean_error, r.share_over_forecast) for r in evaluation.forecast_bias_by_location(spark, tables).collect()}
    assert found["é x"] == (1, -2.0, 1.0)


def test_published_files_name_no_location(spark, tables, scratch):
    out, names = os.path.join(scratch, "public"), os.path.join(scratch, "names")
    got = evaluation.publish_anonymised(spark, tables, out, names, "made-up secret")
    expected = hashlib.sha256("made-up secretA".encode()).hexdigest()
    assert {r.location_id for r in got.filter("predicted = 4").collect()} == {expected}
    assert got.count() == 3
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{out}/*/*.csv"))
    assert "Nowhere" not in text and "secret" not in text and expected in text
    assert spark.read.parquet(names).filter(f"location_id = '{expected}'").first().location_name == "A"


def test_late_report_estimate_equals_the_statement(spark, smoke_dir):
    estimate = sites.late_report_estimate(spark, smoke_dir)
    assert_same_rows(estimate, sites.LATE_REPORT_ESTIMATE_SQL, smoke_dir)
    assert estimate.filter("expected_count < known_count").count() == 0 < estimate.filter("expected_count > known_count").count()

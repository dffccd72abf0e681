"""Cleaning rules on small hand-built logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitecast.operators import events as ev
from sitecast.sources import csv_exports as cx

RAW_SCHEMA = (
    "`g_date` string, `location_name` string, `injury_type_name` string, "
    "`vehicle_damage_name` string, `vehicle_collision_type_name` string"
)

# Made-up dirty rows: a typed null, NA tokens, an impossible date, a dash date,
# a blank location and a location spelled 'NA'.
DIRTY = [
    ("2024/01/01", "A", None, "No", None),
    ("2024/01/01", "A", "Unknown", "No", "Unknown"),
    ("2024/1/5", "A", "No injury", "Yes", "Rear: Contact with moving vehicle"),
    ("2024/12/30", "B", "None", "no", "contact with moving vehicle"),
    ("2024/02/30", "A", "Cut", "No", "Unknown"),
    ("2024-03-01", "A", "Cut", "No", "Unknown"),
    ("2024/03/01", "", "Cut", "No", "Unknown"),
    ("2024/03/01", "NA", "Cut", "No", "Unknown"),
]


def test_dirty_input_keeps_three_events(spark):
    raw = spark.createDataFrame(DIRTY, RAW_SCHEMA)
    rows = ev.prepare_events(raw).orderBy("g_date", "location_name").collect()
    assert [(r.g_date, r.location_name) for r in rows] == [
        (dt.date(2024, 1, 1), "A"),
        (dt.date(2024, 1, 5), "A"),
        (dt.date(2024, 12, 30), "B"),
    ]
    assert [(r.day_of_week, r.week_of_year) for r in rows] == [(0, 1), (4, 1), (0, 1)]
    assert [(r.has_injury, r.has_vehicle_damage, r.is_collision) for r in rows] == [(0, 0, 0), (1, 1, 1), (0, 1, 0)]


def test_header_names_are_normalised(spark):
    raw = spark.createDataFrame(DIRTY, RAW_SCHEMA).toDF(
        " G Date ", "Location Name", "Injury Type Name", "Vehicle Damage Name", "Vehicle Collision Type Name"
    )
    assert ev.prepare_events(raw).count() == 3


def test_missing_required_column_fails_before_any_job(spark):
    raw = spark.createDataFrame([("A",)], "location_name string")
    with pytest.raises(ValueError, match="g_date"):
        ev.prepare_events(raw)


def test_absent_or_empty_optional_columns_flag_zero(spark):
    only_keys = spark.createDataFrame([("2024/01/01", "A"), ("2024/06/01", "A")], "g_date string, location_name string")
    rows = ev.prepare_events(only_keys).collect()
    assert {(r.has_injury, r.has_vehicle_damage, r.is_collision) for r in rows} == {(0, 0, 0)}
    assert {r.injury_type_name for r in rows} == {"Unknown"}
    empty = spark.createDataFrame([("2024/01/01", "A", None, None, None)], RAW_SCHEMA)
    row = ev.prepare_events(empty).first()
    assert (row.has_injury, row.has_vehicle_damage, row.is_collision) == (0, 0, 0)


def test_dates_parse_only_in_year_month_day_form(spark):
    from sitecast.functions.text import parse_event_date

    cases = {
        "2024/1/5": dt.date(2024, 1, 5),
        "2024/01/05": dt.date(2024, 1, 5),
        "2024/2/29": dt.date(2024, 2, 29),
        "2023/2/29": None,
        "2024/02/30": None,
        "2023/13/01": None,
        " 2024/01/05": None,
        "2024/01/05 10:00": None,
        "05/01/2024": None,
        "2024-01-05": None,
        "TBD": None,
        "2024/01/05\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_event_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_keyed_status_counts_both_reasons(spark):
    raw = spark.createDataFrame(
        [("bad", "NA", None, None, None), ("2024/01/01", None, None, None, None), ("x", "A", None, None, None)],
        RAW_SCHEMA,
    )
    reasons = sorted(r.reason for r in ev.with_key_status(raw).select(ev.reject_reason().alias("reason")).collect())
    assert reasons == ["missing_both", "missing_date", "missing_location"]


def test_repeats_and_filled_nulls_merge(spark):
    raw = spark.createDataFrame(
        [
            ("2024/01/01", "A", None, "No", None),
            ("2024/1/1", "A", "Unknown", "No", "NA"),
            ("2024/01/01", "A ", None, "No", None),
        ],
        RAW_SCHEMA,
    )
    assert ev.prepare_events(raw).count() == 2


def test_csv_fields_honour_quotes(spark):
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "\ufeff G Date ,Location Name,Note"),
            ("f.csv", 2, '2024/01/01,"A, east","say ""hi"""'),
            ("f.csv", 3, ""),
            ("f.csv", 4, ",NA,x,extra"),
            ("f.csv", 5, "2024/01/02"),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows = cx.scan_fields(lines).orderBy("line_no", "field_no").collect()
    got = [(r.line_no, r.field_no, r.header, r.value) for r in rows]
    assert got == [
        (2, 1, " G Date ", "2024/01/01"),
        (2, 2, "Location Name", "A, east"),
        (2, 3, "Note", 'say "hi"'),
        (4, 1, " G Date ", None),
        (4, 2, "Location Name", None),
        (4, 3, "Note", "x"),
        (4, 4, None, "extra"),
        (5, 1, " G Date ", "2024/01/02"),
    ]
    names = [r.column_name for r in cx.header_names(lines).orderBy("field_no").collect()]
    assert names == ["g_date", "location_name", "note"]


def test_csv_import_rejects_and_quarantines(spark):
    lines = spark.createDataFrame(
        [
            ("good.csv", 1, "Location_Name,G Date,Injury Type Name"),
            ("good.csv", 2, "A,2024/01/01,No injury"),
            ("good.csv", 3, "B,2024/01/02"),
            ("good.csv", 4, "C,2024/01/03,x,too many"),
            ("site.csv", 1, "g_date,site"),
            ("site.csv", 2, "2024/01/01,A"),
            ("headless.csv", 2, "2024/01/01,A"),
        ],
        "file_name string, line_no bigint, line string",
    )
    parts = cx.import_events(lines)
    events = sorted((r.line_no, r.g_date, r.location_name, r.injury_type_name, r.vehicle_damage_name)
                    for r in parts["events"].collect())
    assert events == [(2, "2024/01/01", "A", "No injury", None), (3, "2024/01/02", "B", None, None)]
    rejected = {r.file_name: r.reason for r in parts["rejected_files"].collect()}
    assert rejected == {"site.csv": "missing required column(s): location_name", "headless.csv": "no header line"}
    assert [(r.file_name, r.line_no) for r in parts["quarantined_lines"].collect()] == [("good.csv", 4)]


def test_csv_file_reader_feeds_cleaning(spark, scratch):
    from sitecast.sources.csv_files import read_incident_csv

    # Made-up export with the dirty rows above, written as a real CSV file.
    text = "\ufeff G Date ,Location Name,Injury Type Name,Vehicle Damage Name,Vehicle Collision Type Name\n"
    for row in DIRTY:
        text += ",".join("" if v is None else (f'"{v}"' if "," in v else v) for v in row) + "\n"
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    raw = read_incident_csv(spark, path)
    assert raw.columns == list(ev.EVENT_COLUMNS)
    assert raw.filter("location_name is null").count() == 2
    assert ev.prepare_events(raw).count() == 3


def test_long_csv_line_splits_in_linear_time(spark):
    import time

    from sitecast.sources.csv_exports import split_fields

    lines = spark.createDataFrame([(",".join(["a"] * 30001),), ('a,"b,""c""",,"d",',)], "line string")
    began = time.time()
    got = [r[0] for r in lines.select(split_fields(lines["line"])).collect()]
    assert time.time() - began < 10
    assert len(got[0]) == 30001 and got[1] == ["a", '"b,""c"""', "", '"d"', ""]


def test_overflowing_score_has_no_count(spark):
    from sitecast.functions.numeric import count_from_score

    scores = spark.createDataFrame([(800.0,), (1.0,), (-5.0,), (None,)], "s double")
    assert [r[0] for r in scores.select(count_from_score("s", True)).collect()] == [None, 2, 0, None]

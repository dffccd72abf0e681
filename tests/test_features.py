"""Panel and feature rules on small hand-built event logs."""

import datetime as dt

import pytest

from sitecast.config import Params
from sitecast.operators import events as ev
from sitecast.operators import features as ft
from sitecast.operators import panel as pn

RAW_SCHEMA = (
    "g_date string, location_name string, injury_type_name string, "
    "vehicle_damage_name string, vehicle_collision_type_name string"
)


def _events(spark, counts):
    """Distinct events for (location, year, n): n different days in January..."""
    rows = []
    for loc, year, n in counts:
        for i in range(n):
            day = dt.date(year, 1, 1) + dt.timedelta(days=i)
            rows.append((day.strftime("%Y/%m/%d"), loc, "No injury", "No", "Unknown"))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _features(spark, counts, params=Params()):
    sparse = pn.sparse_panel(ev.prepare_events(_events(spark, counts)))
    years = pn.observed_years(sparse)
    return ft.build_features(pn.fill_gaps(sparse, years), params)


def test_gap_panel_features(spark):
    table = _features(spark, [("A", 2020, 4), ("A", 2022, 2), ("A", 2023, 14), ("B", 2021, 1)])
    got = {
        (r.location_name, r.year): (
            r.incident_count, r.incident_trend, r.trend_acceleration, round(r.yoy_pct_change, 6),
            round(r.incident_rolling_avg_2y, 6), round(r.incident_rolling_avg_3y, 6), r.lag_diff_12, r.low_volume_flag,
        )
        for r in table.collect()
    }
    assert got == {
        ("A", 2020): (4, 0, 0, 0.0, 0.0, 0.0, 0, 0),
        ("A", 2021): (0, -4, -4, -1.0, 4.0, 4.0, 0, 0),
        ("A", 2022): (2, 2, 6, 5.0, 2.0, 2.0, -4, 1),
        ("A", 2023): (14, 12, 10, 5.0, 1.0, 2.0, 2, 1),
        ("B", 2020): (0, 0, 0, 0.0, 0.0, 0.0, 0, 0),
        ("B", 2021): (1, 1, 1, 5.0, 0.0, 0.0, 0, 1),
        ("B", 2022): (0, -1, -2, -1.0, 0.5, 0.5, 1, 0),
        ("B", 2023): (0, 0, 1, 0.0, 0.5, 0.333333, -1, 1),
    }
    hist = {r.location_name: (round(r.hist_mean_incidents, 6), r.hist_min_incidents, r.hist_std_incidents)
            for r in table.filter("year = 2020").collect()}
    assert hist["A"][:2] == (6.666667, 2)
    assert hist["B"] == (1.0, 1, 0.0)


def test_grid_skips_years_without_any_event(spark):
    table = _features(spark, [("A", 2020, 4), ("A", 2022, 2), ("A", 2023, 14)])
    got = {r.year: r.incident_count_lag1 for r in table.collect()}
    assert got == {2020: 0, 2022: 4, 2023: 2}


def test_no_nulls_and_66_features(spark):
    table = _features(spark, [("A", 2020, 4), ("A", 2022, 2), ("B", 2021, 1)])
    assert len(ft.candidate_features(table)) == 66
    assert len(table.columns) == 69
    for row in table.collect():
        assert all(v is not None for v in row)


def test_max_lag_below_two_is_rejected():
    with pytest.raises(ValueError):
        Params(max_lag=1)


def test_quarters_are_named_by_value(spark):
    rows = [("2024/07/01", "A", None, None, None), ("2024/11/01", "A", None, None, None)]
    sparse = pn.sparse_panel(ev.prepare_events(spark.createDataFrame(rows, RAW_SCHEMA))).first()
    assert (sparse.q1_count, sparse.q2_count, sparse.q3_count, sparse.q4_count) == (0, 0, 1, 1)


def test_peak_month_ties_go_to_smallest(spark):
    rows = [("2024/03/01", "A", None, None, None), ("2024/01/02", "A", None, None, None),
            ("2024/03/05", "A", None, None, None), ("2024/01/09", "A", None, None, None)]
    sparse = pn.sparse_panel(ev.prepare_events(spark.createDataFrame(rows, RAW_SCHEMA))).first()
    assert sparse.peak_month == 1
    assert sparse.peak_day == 1  # three of the four dates are Tuesdays
    tie = [("2024/01/01", "A", None, None, None), ("2024/01/07", "A", None, None, None)]
    sparse = pn.sparse_panel(ev.prepare_events(spark.createDataFrame(tie, RAW_SCHEMA))).first()
    assert sparse.peak_day == 0  # a Monday and a Sunday: the tie goes to Monday


def test_history_stats_match_feature_table(spark):
    counts = [("A", 2020, 4), ("A", 2022, 2), ("A", 2023, 14), ("B", 2021, 1)]
    sparse = pn.sparse_panel(ev.prepare_events(_events(spark, counts)))
    stats = {r.location_name: r for r in ft.history_stats(sparse).collect()}
    assert stats["A"].hist_total_incidents == 20 and stats["A"].hist_max_incidents == 14
    assert stats["B"].cv == 0.0


def test_past_only_features_ignore_the_current_year(spark):
    from sitecast.operators.features import past_only_features

    base = [("A", 2020, 4), ("A", 2021, 6), ("A", 2022, 2), ("B", 2020, 1), ("B", 2022, 3)]
    changed = [("A", 2020, 4), ("A", 2021, 6), ("A", 2022, 9), ("B", 2020, 1), ("B", 2022, 1)]
    a = {(r.location_name, r.year): r.asDict() for r in past_only_features(_features(spark, base)).collect()}
    b = {(r.location_name, r.year): r.asDict() for r in past_only_features(_features(spark, changed)).collect()}
    assert a.keys() == b.keys()
    for key in a:
        if key[1] == 2022:
            diff = {k for k in a[key] if a[key][k] != b[key][k]}
            assert diff == {"incident_count"}, (key, diff)
    row = a[("A", 2022)]
    assert row["incident_trend"] == 2 and row["hist_mean_incidents"] == 5.0 and row["q1_count"] == 6

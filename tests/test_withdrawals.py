"""Withdrawn export files against a log that never held them."""

import os

import pytest
from pyspark.sql import functions as F

from sitecast.operators import events as ev
from sitecast.operators import panel as pn
from sitecast.streaming import incremental as inc
from sitecast.streaming import withdrawals as wd
from tests.oracle import assert_same_rows

SCHEMA = (
    "g_date string, location_name string, injury_type_name string, vehicle_damage_name string, "
    "vehicle_collision_type_name string, source_file string, ingested_at timestamp_ntz"
)


def _log(spark):
    """Made-up deliveries: one event of two files, one year that only x.csv reports, one row without a file."""
    rows = [("2024/01/0%d" % d, "L%d" % (d % 2), "Minor injury", "Yes", None, f, None)
            for d, f in [(1, "x.csv"), (1, "y.csv"), (2, "x.csv"), (3, "y.csv"), (3, None), (4, "x.csv"), (4, None), (5, "z.csv")]]
    return spark.createDataFrame([*rows, rows[0], ("2020/05/05", "L1", None, None, None, "x.csv", None)], SCHEMA)


def _files(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "source_file string")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _holds(spark, out, rest):
    clean = ev.prepare_events(rest)
    return (_rows(wd.read_kept_events(spark, out)) == _rows(clean)
            and _rows(wd.read_kept_counts(spark, out)) == _rows(pn.location_year_counts(clean)))


def test_withdrawal_leaves_what_other_files_delivered(spark, scratch):
    raw, out = _log(spark), f"{scratch}/out"
    wd.record_deliveries(spark, raw, out)
    assert _holds(spark, out, raw)
    changed = wd.withdraw_files(spark, _files(spark, "x.csv", "unknown.csv"), 1, out)
    assert _rows(changed) == [("L0", 2024, 2, 1), ("L1", 2020, 1, 0)]
    assert _holds(spark, out, raw.filter("source_file IS DISTINCT FROM 'x.csv'"))
    assert wd.withdraw_files(spark, _files(spark, "x.csv"), 2, out).isEmpty()
    # The event that x.csv shared with y.csv goes once both are withdrawn.
    assert _rows(wd.withdraw_files(spark, _files(spark, "y.csv"), 3, out)) == [("L1", 2024, 3, 2)]
    assert _holds(spark, out, raw.filter("source_file IS NULL OR source_file = 'z.csv'"))


@pytest.mark.parametrize("step", ["_write_events", "merge_counts"])
def test_stopped_withdrawal_can_be_run_again(spark, scratch, monkeypatch, step):
    raw, out = _log(spark), f"{scratch}/out"
    wd.record_deliveries(spark, raw, out)
    owner = wd if step == "_write_events" else inc
    finish = getattr(owner, step)

    def stop_after(*args):
        finish(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(owner, step, stop_after)
        with pytest.raises(KeyboardInterrupt):
            wd.withdraw_files(spark, _files(spark, "x.csv"), 1, out)
    assert _rows(wd.withdraw_files(spark, _files(spark, "x.csv"), 1, out)) == [("L0", 2024, 2, 1), ("L1", 2020, 1, 0)]
    assert _holds(spark, out, raw.filter("source_file IS DISTINCT FROM 'x.csv'"))


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_withdrawn_exports_match_statement(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same_rows(wd.withdraw_exports(spark, folder), wd.WITHDRAWN_COUNTS_SQL, folder)

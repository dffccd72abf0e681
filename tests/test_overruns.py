"""Overrun alerts against the whole log at once, and after a stop at every write."""

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sitecast.sources.tables import read_table, table_path
from sitecast.streaming import overruns
from tests.oracle import assert_same_rows
from tests.test_streaming import SCHEMA, _land, _same


def test_equals_the_statement(spark, smoke_dir):
    alerts = overruns.forecast_overruns(spark, smoke_dir)
    assert alerts.columns == ["run_id", "location_name", "target_year", "predicted", "exceeded_at"]
    assert_same_rows(alerts, overruns.OVERRUNS_SQL, smoke_dir)
    assert alerts.count() > 20


def test_a_log_in_several_files_raises_the_same_alerts(spark, smoke_dir, scratch):
    for name in ("incident_events", "issued_forecasts", "model_runs"):
        read_table(spark, smoke_dir, name).repartition(3).write.parquet(table_path(scratch, name))
    _same(overruns.forecast_overruns(spark, scratch), overruns.forecast_overruns(spark, smoke_dir))


def _arrivals(spark):
    """Made-up log: one busy site with many arrivals in the same hour and minute, late rows and repeats."""
    rng, start = random.Random(1), dt.datetime(2024, 5, 1)
    rows = []
    for k in range(400):
        day = dt.date(2023 + (k % 7 == 0), 1 + k % 12, 1 + k % 28).strftime("%Y/%m/%d")
        site = "HUB" if k % 3 else f"L{k % 5}"
        rows.append((day, site, f"kind {k}", "Yes", None, "a.csv", start + dt.timedelta(minutes=5 * (k // 4) + 300 * (k // 200))))
    rows += [r[:6] + (r[6] + dt.timedelta(days=3),) for r in rng.sample(rows, 50)]
    forecasts = [(run, site, year, n) for run in (1, 2) for site in ("HUB", "L0", "L1", "none") for year in (2023, 2024) for n in [rng.randrange(15 * run)]]
    forecasts += [(3, "HUB", 2023, None), (3, "HUB", 2024, 0), (4, "HUB", 2023, 10_000)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(forecasts, "run_id long, location_name string, target_year int, predicted long")


def _expected(raw, forecasts):
    first = {}
    for r in raw.collect():
        key = tuple(r)[:5]
        first[key] = min(first.get(key, r.ingested_at), r.ingested_at)
    for f in forecasts.collect():
        times = sorted(t for k, t in first.items() if k[1] == f.location_name and k[0][:4] == str(f.target_year))
        if f.predicted is not None and len(times) > f.predicted:
            yield f.run_id, f.location_name, f.target_year, f.predicted, times[f.predicted]


def test_batches_of_any_size_raise_the_same_alerts(spark, scratch):
    raw, forecasts = _arrivals(spark)
    expected = sorted(_expected(raw, forecasts))
    assert len(expected) > 8
    for pieces in (1, 7):
        _land(raw, f"{scratch}/{pieces}", pieces)
        out = f"{scratch}/out{pieces}"
        for _ in range(2):  # the second start finds nothing new
            overruns.start_overrun_alerts(spark, f"{scratch}/{pieces}", forecasts, out, f"{out}/_progress", max_files_per_trigger=1).awaitTermination()
        assert sorted(map(tuple, overruns.read_alerts(spark, out).collect())) == expected


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_stop_at_any_write_loses_and_repeats_nothing(spark, scratch, monkeypatch, stop_at):
    raw, forecasts = _arrivals(spark)
    cut = F.col("ingested_at") < "2024-05-01 05:00:00"
    overruns.raise_alerts(spark, raw.filter(cut), 0, forecasts, scratch)
    write, writes = DataFrameWriter.parquet, []

    def stopped(self, path, *args, **kwargs):
        writes.append(path)
        write(self, path, *args, **kwargs)
        if len(writes) == stop_at:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(KeyboardInterrupt):
            overruns.raise_alerts(spark, raw.filter(~cut), 1, forecasts, scratch)
    overruns.raise_alerts(spark, raw.filter(~cut), 1, forecasts, scratch)
    assert sorted(map(tuple, overruns.read_alerts(spark, scratch).collect())) == sorted(_expected(raw, forecasts))

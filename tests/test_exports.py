"""One run from raw CSV exports to a forecast."""

import datetime as dt
import random

from sitecast.config import Params
from sitecast.plans import exports

TINY = Params(gbt_rounds=5, forest_trees=3, forest_depth=3, n_features=6)


def _lines():
    """Made-up exports: two good files with different headers, one without a location column, one line with a field too many."""
    rng = random.Random(1)
    files = {
        "a.csv": ["﻿G Date,Location_Name,injury_type_name"],
        "b.csv": [' location name ,"G_DATE"'],
        "c.csv": ["g_date,site", "2024/01/01,lost"],
    }
    for k in range(600):
        day = dt.date(2019 + k % 5, 1 + rng.randrange(12), 1 + rng.randrange(28)).strftime("%Y/%m/%d")
        site = rng.choice(['"Nord, Halle"', "Süd", "WEST-1", "West-1 "])
        files["a.csv"].append(f"{day},{site},Minor {k}") if k % 2 else files["b.csv"].append(f"{site},{day}")
    files["a.csv"].append("2023/01/01,too,many,fields")
    return [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]


def test_every_result_of_the_run(spark, scratch, caplog):
    lines = spark.createDataFrame(_lines(), "file_name string, line_no bigint, line string")
    first = exports.forecast_exports(lines, scratch, params=TINY)
    assert first.forecast.columns == ["Location", "Predicted_Incidents_2024"] and "named for" not in caplog.text
    report = exports.forecast_exports(lines, scratch, params=TINY, test_year=2022, prediction_year=2030)
    assert report.forecast.columns[1] == "Predicted_Incidents_2030" and "column is named for 2030" in caplog.text
    rows = [tuple(r) for r in report.forecast.collect()]
    assert sorted(r[0] for r in rows) == sorted(["Nord, Halle", "Süd", "WEST-1", "West-1 "])
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0])) and all(r[1] >= 0 for r in rows)
    profile = report.profile
    assert (profile["columns"], profile.locations, profile.selected_features) == (14, 4, 6)
    assert profile.rows == spark.read.parquet(f"{scratch}/clean_events").count() and profile.first_date.year == 2019
    assert report.metrics.pairs == 4 and 0 < len(report.top_features) <= 10
    assert report.summary.locations == 4 and report.summary.total == sum(r[1] for r in rows)
    assert len(report.tiers) == 5 and sum(t.locations for t in report.tiers) == 4
    assert [r.file_name for r in spark.read.parquet(f"{scratch}/import/rejected_files").collect()] == ["c.csv"]
    assert spark.read.parquet(f"{scratch}/import/lines").filter("line_status <> 'kept'").count() == 1

"""The feature table kept by batches against a full rebuild."""

from pyspark.sql import functions as F

from sitecast.operators import events as ev
from sitecast.plans import modeling
from sitecast.streaming import feature_updates as fu
from tests.oracle import assert_same_rows
from tests.test_streaming import _log


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_equals_the_statement(spark, smoke_dir):
    assert_same_rows(fu.update_feature_table(spark, smoke_dir), fu.UPDATED_FEATURE_ROWS_SQL, smoke_dir)


def test_only_affected_locations_are_rewritten(spark, scratch):
    raw = _log(spark)
    extra = lambda day, site: raw.limit(1).withColumns({"g_date": F.lit(day), "location_name": F.lit(site)})
    batches = [
        (raw, {f"L{k}" for k in range(5)}),
        (raw.limit(7), set()),  # known events once more
        (extra("2024/01/09", "L3"), {"L3"}),
        (extra("2024/01/10", "new"), {"new"}),
        (extra("2025/01/10", "L1"), {f"L{k}" for k in range(5)} | {"new"}),  # a year without any event before
    ]
    seen = None
    for n, (batch, touched) in enumerate(batches):
        for _ in range(2):  # a batch that is run again changes nothing
            written = fu.update_features(spark, batch, n, scratch)
            assert {r.location_name for r in written.select("location_name").collect()} == touched
        seen = batch if seen is None else seen.unionByName(batch)
        rebuilt, _ = modeling.features_of(ev.prepare_events(seen))
        assert len(rebuilt.columns) == 69 and _rows(fu.read_features(spark, scratch)) == _rows(rebuilt)

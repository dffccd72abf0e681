"""Physical-plan properties: built-in expressions only, partitioned windows, pruned scans."""

import re

from sitecast.plans import cleaning, evaluation, features, panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_builtin_only(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_feature_table_plan(spark, smoke_dir):
    plan = _plan(features.build_features(spark, smoke_dir))
    _assert_builtin_only(plan)
    assert "SinglePartition" not in plan
    assert plan.count("Window [") == 1  # every window feature in one operator


def test_cleaning_scan_reads_only_event_columns(spark, smoke_dir):
    plan = _plan(panel.sparse_panel(spark, smoke_dir))
    _assert_builtin_only(plan)
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "source_file" not in columns and "ingested_at" not in columns
    assert "PushedFilters: [IsNotNull(location_name)" in plan


def test_dedup_and_panel_aggregate_combine_map_side(spark, smoke_dir):
    plan = _plan(panel.location_year_counts(spark, smoke_dir))
    assert plan.count("partial_count") >= 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_metric_plan_is_builtin(spark, smoke_dir):
    _assert_builtin_only(_plan(evaluation.all_metrics(spark, smoke_dir)))
    _assert_builtin_only(_plan(cleaning.cleaning_audit(spark, smoke_dir)))

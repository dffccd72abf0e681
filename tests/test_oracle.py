"""Every query that has a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from sitecast.plans import cleaning, evaluation, features, ingest, modeling, panel
from sitecast.streaming import jobs
from tests.oracle import assert_same_rows

CASES = [
    (cleaning.prepare_events, cleaning.CLEAN_EVENTS_SQL),
    (cleaning.parse_event_date, cleaning.PARSED_DATES_SQL),
    (cleaning.drop_missing_keys, cleaning.DROP_COUNTS_SQL),
    (cleaning.fill_categoricals, cleaning.CATEGORY_FILL_SQL),
    (cleaning.dedup_rows, cleaning.EVENT_COPIES_SQL),
    (cleaning.calendar_parts, cleaning.CALENDAR_OF_DATES_SQL),
    (cleaning.flag_injury, cleaning.INJURY_FLAGS_SQL),
    (cleaning.flag_damage, cleaning.DAMAGE_FLAGS_SQL),
    (cleaning.flag_collision, cleaning.COLLISION_FLAGS_SQL),
    (cleaning.cleaning_audit, cleaning.FILE_AUDIT_SQL),
    (cleaning.rejected_events, cleaning.REJECTED_ROWS_SQL),
    (cleaning.date_range, cleaning.CLEAN_DATE_RANGE_SQL),
    (cleaning.counts_by_location, cleaning.EVENTS_PER_LOCATION_SQL),
    (cleaning.counts_by_year, cleaning.EVENTS_PER_YEAR_SQL),
    (cleaning.dataset_profile, cleaning.CLEAN_PROFILE_SQL),
    (cleaning.arrival_delay_profile, cleaning.ARRIVAL_DELAYS_SQL),
    (ingest.scan_csv, ingest.CSV_FIELDS_SQL),
    (ingest.normalize_columns, ingest.HEADER_NAMES_SQL),
    (ingest.import_csv_exports, ingest.IMPORTED_EVENTS_SQL),
    (panel.sparse_panel, panel.SPARSE_PANEL_SQL),
    (panel.location_year_counts, panel.LOCATION_YEAR_COUNTS_SQL),
    (panel.history_stats, panel.HISTORY_STATS_SQL),
    (panel.history_cv, panel.HISTORY_CV_SQL),
    (panel.dense_grid, panel.DENSE_GRID_SQL),
    (panel.fill_gaps, panel.DENSE_PANEL_SQL),
    (panel.attach_history, panel.HISTORY_ON_PANEL_SQL),
    (features.build_features, features.FEATURE_TABLE_SQL),
    (features.latest_row, features.LATEST_ROW_SQL),
    (evaluation.predict_counts, evaluation.PUBLISHED_COUNTS_SQL),
    (evaluation.sanitize_numeric, evaluation.CLEAN_SCORES_SQL),
    (evaluation.all_metrics, evaluation.RUN_METRICS_SQL),
    (evaluation.actual_vs_predicted, evaluation.ACTUAL_VS_PREDICTED_SQL),
    (evaluation.residual_histogram, evaluation.RESIDUAL_BINS_SQL),
    (evaluation.top_importances, evaluation.TOP_RUN_FEATURES_SQL),
    (evaluation.forecast_summary, evaluation.RUN_FORECAST_SUMMARY_SQL),
    (evaluation.forecast_tiers, evaluation.RUN_FORECAST_TIERS_SQL),
    (evaluation.write_forecast_csv, evaluation.RUN_112_FORECAST_SQL),
    (evaluation.trailing_mean_backtest, evaluation.TRAILING_MEAN_BACKTEST_SQL),
    (evaluation.forecast_bias_by_location, evaluation.LOCATION_BIAS_SQL),
    (modeling.warmup_filter, modeling.WARMUP_ROWS_SQL),
    (modeling.log_target, modeling.LOG_LABEL_SQL),
    (modeling.leakage_audit, modeling.TARGET_CORRELATION_SQL),
    (modeling.future_features, modeling.NEXT_YEAR_FEATURES_SQL),
    (modeling.align_features, modeling.ALIGNED_NEXT_YEAR_SQL),
    (jobs.upsert_location_year_panel, jobs.CHANGED_PANEL_CELLS_SQL),
    (jobs.stream_location_year_counts, panel.LOCATION_YEAR_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_duckdb_on_dirty_tables(spark, data_root, fn, sql):
    odd = os.path.join(data_root, "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")
    assert_same_rows(fn(spark, folder), sql, folder)


@pytest.mark.parametrize(
    "fn,sql",
    [(cleaning.prepare_events, cleaning.CLEAN_EVENTS_SQL), (features.build_features, features.FEATURE_TABLE_SQL)],
    ids=["prepare_events", "build_features"],
)
def test_query_matches_duckdb_on_smoke_tables(spark, smoke_dir, fn, sql):
    assert_same_rows(fn(spark, smoke_dir), sql, smoke_dir)

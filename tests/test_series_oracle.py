"""Feed and grid jobs agree with plain SQL over the same tables, including the odd copy."""

from __future__ import annotations

import pytest

from gridcast.plans import series_jobs as sj
from gridcast.plans import series_sql as sq
from tests.oracle import assert_same

CASES = [
    ("current_readings", sj.current_readings_job, sq.CURRENT_READINGS_SQL, ["series_id", "ts"]),
    ("merge_series_deliveries", sj.merge_series_deliveries_job, sq.MERGED_DELIVERIES_SQL, ["series_id", "ts"]),
    ("regularize_grid", sj.regularize_grid_job, sq.REGULARIZE_GRID_SQL, ["series_id", "ts"]),
    ("grid_completeness_report", sj.grid_completeness_report_job, sq.GRID_COMPLETENESS_SQL, ["series_id"]),
    ("missing_slot_runs", sj.missing_slot_runs_job, sq.MISSING_SLOT_RUNS_SQL, ["series_id", "first_ts"]),
    ("seasonal_fill", sj.seasonal_fill_job, sq.SEASONAL_FILL_SQL, ["series_id", "ts"]),
    ("seasonal_fill_until_stable", sj.seasonal_fill_until_stable_job, sq.SEASONAL_FILL_UNTIL_STABLE_SQL, ["series_id", "ts"]),
    ("lag_features", sj.lag_features_job, sq.LAG_FEATURES_SQL, ["series_id", "ts"]),
    ("rolling_means", sj.rolling_means_job, sq.ROLLING_MEANS_SQL, ["series_id", "ts"]),
    ("seasonal_naive", sj.seasonal_naive_job, sq.SEASONAL_NAIVE_SQL, ["series_id", "origin_ts", "h"]),
    ("naive_horizon_error", sj.naive_horizon_error_job, sq.NAIVE_HORIZON_ERROR_SQL, ["series_id", "h"]),
    ("calendar_features", sj.calendar_features_job, sq.CALENDAR_FEATURES_SQL, ["series_id", "ts"]),
    ("cyclic_encoding", sj.cyclic_encoding_job, sq.CYCLIC_ENCODING_SQL, ["series_id", "ts"]),
    ("temporal_features", sj.temporal_features_job, sq.TEMPORAL_FEATURES_SQL, ["series_id", "ts"]),
    ("period_means", sj.period_means_job, sq.PERIOD_MEANS_SQL, ["series_id", "ts"]),
    ("split_by_time", sj.split_by_time_job, sq.SPLIT_BY_TIME_SQL, ["series_id", "ts"]),
    ("calendar_slice", sj.calendar_slice_job, sq.CALENDAR_SLICE_SQL, ["series_id", "ts"]),
    ("reading_anomalies", sj.reading_anomalies_job, sq.READING_ANOMALIES_SQL, ["series_id", "ts"]),
    ("missing_report", sj.missing_report_job, sq.MISSING_REPORT_SQL, ["series_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, job, sql, keys):
    assert_same(job(spark, small_dir), sql, small_dir, keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, job, sql, keys):
    assert_same(job(spark, odd_dir), sql, odd_dir, keys)


def test_horizon_targets_small(spark, small_dir):
    assert_same(sj.horizon_targets_job(spark, small_dir), sq.HORIZON_TARGETS_SQL, small_dir, ["series_id", "origin_ts", "h"])

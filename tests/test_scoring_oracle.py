"""Forecast-scoring jobs agree with plain SQL over the same tables, including the odd copy."""

from __future__ import annotations

import pytest

from gridcast.plans import scoring_jobs as sj
from gridcast.plans import scoring_sql as sq
from tests.oracle import assert_same

FK = ["series_id", "model", "origin_ts", "h"]
CASES = [
    ("latest_forecast_run", sj.latest_forecast_run_job, sq.LATEST_FORECAST_RUN_SQL, FK),
    ("trim_tail", sj.trim_tail_job, sq.TRIM_TAIL_SQL, FK),
    ("align_forecasts", sj.align_forecasts_job, sq.ALIGN_FORECASTS_SQL, FK),
    ("mae_overall", sj.mae_overall_job, sq.MAE_OVERALL_SQL, ["series_id", "model"]),
    ("mae_by_horizon", sj.mae_by_horizon_job, sq.MAE_BY_HORIZON_SQL, ["series_id", "model", "h"]),
    ("relative_mae", sj.relative_mae_job, sq.RELATIVE_MAE_SQL, ["series_id", "model"]),
    ("error_reduction", sj.error_reduction_job, sq.ERROR_REDUCTION_SQL, ["series_id", "model"]),
    ("horizon_error_curves", sj.horizon_error_curves_job, sq.HORIZON_ERROR_CURVES_SQL, ["model", "h"]),
    ("zone_mae_by_horizon", sj.zone_mae_by_horizon_job, sq.ZONE_MAE_BY_HORIZON_SQL, ["zone_id", "model", "h"]),
    ("stitch_forecasts", sj.stitch_forecasts_job, sq.STITCH_FORECASTS_SQL, ["series_id", "model", "pos"]),
    ("backtest_table", sj.backtest_table_job, sq.BACKTEST_TABLE_SQL, ["series_id", "model", "align", "ts"]),
    ("backtest_mae", sj.backtest_mae_job, sq.BACKTEST_MAE_SQL, ["series_id", "model", "align"]),
    ("time_slice", sj.time_slice_job, sq.TIME_SLICE_SQL, ["series_id", "model", "align", "ts"]),
    ("compare_by_period", sj.compare_by_period_job, sq.COMPARE_BY_PERIOD_SQL,
     ["series_id", "model", "grain", "year", "week", "day", "hour"]),
    ("validate_backtest", sj.validate_backtest_job, sq.VALIDATE_BACKTEST_SQL, ["series_id", "model", "align"]),
    ("zone_backtest", sj.zone_backtest_job, sq.ZONE_BACKTEST_SQL, ["zone_id", "model", "align"]),
    ("save_forecast_bundle", sj.save_forecast_bundle_job, sq.SAVE_FORECAST_BUNDLE_SQL, FK),
    ("publisher_forecast_error", sj.publisher_forecast_error_job, sq.PUBLISHER_FORECAST_ERROR_SQL, ["series_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, job, sql, keys):
    assert_same(job(spark, small_dir), sql, small_dir, keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, job, sql, keys):
    assert_same(job(spark, odd_dir), sql, odd_dir, keys)

"""Plan checks: no Python UDF in the data path, windows spread over time blocks, filters reach the scan."""

from __future__ import annotations

import pytest

from gridcast.plans import profile_jobs, scoring_jobs, series_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        series_jobs.temporal_features_job,
        series_jobs.naive_horizon_error_job,
        scoring_jobs.mae_by_horizon_job,
        scoring_jobs.compare_by_period_job,
        profile_jobs.profile_weekly_job,
    ],
)
def test_no_python_udf(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_windows_are_partitioned_by_time_block(spark, small_dir):
    text = plan_text(series_jobs.temporal_features_job(spark, small_dir))
    assert "_block" in text and "hashpartitioning(series_id" in text


def test_period_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(profile_jobs.profile_hourly_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in text


def test_current_readings_combine_before_the_shuffle(spark, small_dir):
    from gridcast.plans import series_jobs as sj

    text = plan_text(sj.current_readings_job(spark, small_dir))
    assert "partial_max_by" in text


def test_hot_slot_keeps_the_latest_delivery(spark):
    import datetime as dt

    from gridcast.sources.feed import current_readings
    from gridcast.sources.tables import FEED_SCHEMA

    # Made-up feed: one slot delivered thousands of times, as a hot key would be.
    ts = dt.datetime(2023, 1, 1)
    rows = [("hot", "Z", ts, float(i), None, None, ts + dt.timedelta(minutes=i % 500), i) for i in range(5000)]
    rows += [("cold", "Z", ts, 1.0, None, None, ts, 1)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(8)
    got = {r.series_id: (r.value, r.batch_id) for r in current_readings(feed).collect()}
    assert got == {"hot": (4999.0, 4999), "cold": (1.0, 1)}


def operators(df) -> list[str]:
    """Names of all operators in a plan."""
    return [line.lstrip(" :+-*(0123456789)").split(" ")[0] for line in plan_text(df).split("\n")]


def test_period_means_sort_once_for_weeks_and_once_in_time(spark):
    from gridcast.operators.features import period_means

    grid = spark.createDataFrame([], "series_id string, ts timestamp_ntz, value double")
    assert operators(period_means(grid)).count("Sort") == 2


def test_naive_forecasts_read_no_earlier_than_a_week_before_the_split(spark, small_dir):
    text = plan_text(series_jobs.seasonal_naive_job(spark, small_dir))
    assert "GreaterThanOrEqual(ts" in text


def test_completeness_report_moves_no_undelivered_slots(spark):
    """Slots are counted, not joined; the grid begins with the first reading and, from the next day on, at midnight."""
    import datetime as dt
    import re

    from gridcast.operators.grid import grid_completeness_report
    from gridcast.sources.tables import FEED_SCHEMA

    times = [(1, 10, 5), (1, 10, 20), (1, 23, 50), (2, 10, 5), (9, 0, 0)]
    feed = spark.createDataFrame([("a", "Z", t := dt.datetime(2023, 1, *at), None, None, None, t, 1) for at in times], FEED_SCHEMA)
    report = grid_completeness_report(feed)
    (got,) = report.collect()
    assert (got.n_slots, got.n_delivered, got.n_null) == (55 + 96 * 7 + 1, 3, 3)
    assert not re.search(r"Join \[series_id#\d+, ts#", plan_text(report))

"""Profile, zone and register jobs agree with plain SQL; approximate jobs stay within their error."""

from __future__ import annotations

import math

import pytest

from gridcast.plans import profile_jobs as pj
from gridcast.plans import profile_sql as sq
from tests.oracle import assert_same, duck_frame

CASES = [
    ("profile_monthly", pj.profile_monthly_job, sq.PROFILE_MONTHLY_SQL, ["series_id", "year", "month"]),
    ("profile_weekly", pj.profile_weekly_job, sq.PROFILE_WEEKLY_SQL, ["series_id", "year", "month", "week"]),
    ("profile_weekday", pj.profile_weekday_job, sq.PROFILE_WEEKDAY_SQL,
     ["series_id", "year", "week_in_month", "day_of_week"]),
    ("profile_hourly", pj.profile_hourly_job, sq.PROFILE_HOURLY_SQL,
     ["series_id", "week_in_month", "day_of_week", "hour"]),
    ("profile_intraday", pj.profile_intraday_job, sq.PROFILE_INTRADAY_SQL, ["series_id", "ts"]),
    ("zone_load_rollup", pj.zone_load_rollup_job, sq.ZONE_LOAD_ROLLUP_SQL, ["zone_id", "ts"]),
    ("zone_profile_monthly", pj.zone_profile_monthly_job, sq.ZONE_PROFILE_MONTHLY_SQL, ["zone_id", "year", "month"]),
    ("catalog_reconciliation", pj.catalog_reconciliation_job, sq.CATALOG_RECONCILIATION_SQL, ["series_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, job, sql, keys):
    assert_same(job(spark, small_dir), sql, small_dir, keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, job, sql, keys):
    assert_same(job(spark, odd_dir), sql, odd_dir, keys)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_series_per_zone_within_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.zone_id, r.month): r for r in pj.approx_series_per_zone_job(spark, data_dir).collect()}
    want = duck_frame(sq.EXACT_SERIES_PER_ZONE_SQL, data_dir)
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        key = (rec.zone_id, rec.month.date() if hasattr(rec.month, "date") else rec.month)
        row = got[key]
        assert row.n_rows == rec.n_rows
        assert abs(row.n_series - rec.n_series) <= 0.05 * rec.n_series


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_hourly_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = pj.approx_hourly_quantiles_job(spark, data_dir).toPandas()
    values = duck_frame(sq.HOURLY_VALUES_SQL, data_dir)
    groups = {k: sorted(g["value"].tolist()) for k, g in values.groupby(["series_id", "hour"])}
    assert len(got) == len(groups)
    for rec in got.itertuples(index=False):
        vals = groups[(rec.series_id, rec.hour)]
        n = len(vals)
        assert rec.n == n
        for q, v in ((0.1, rec.p10), (0.5, rec.p50), (0.9, rec.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9

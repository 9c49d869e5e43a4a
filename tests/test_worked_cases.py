"""Small hand-built series: worked cases of the window, fill, target, calendar and naive operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.calendar import calendar_columns
from gridcast.operators import windows as win
from gridcast.operators.evaluation import backtest_table, stitch_forecasts
from gridcast.operators.features import period_means

SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)
START = dt.datetime(2023, 4, 20)
Q = dt.timedelta(minutes=15)


def series(spark, values, sid="a", start=START):
    rows = [(sid, start + i * Q, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


@pytest.mark.parametrize("block_slots", [None, 4])
def test_seasonal_fill_single_pass(spark, block_slots):
    out = win.seasonal_fill(series(spark, [10, 20, None, 40, None, None]), period=2, block_slots=block_slots)
    assert column(out, "value") == [10, 20, 10, 40, None, 40]
    assert column(out, "was_filled") == [False, False, True, False, False, True]


@pytest.mark.parametrize("block_slots", [None, 3])
def test_rolling_mean_needs_every_value(spark, block_slots):
    out = win.with_rolling_means(series(spark, [10, 20, 30, None, 50, 60, 70]), windows=[2], block_slots=block_slots)
    assert column(out, "value_rollmean_2") == [None, None, 15, 25, None, None, 55]


@pytest.mark.parametrize("block_slots", [None, 2])
def test_targets_missing_in_last_rows(spark, block_slots):
    out = win.with_targets(series(spark, [10, 20, 30, 40, 50]), horizon=2, block_slots=block_slots)
    assert column(out, "targets") == [[20, 30], [30, 40], [40, 50], [None, None], [None, None]]


def test_fill_until_stable_takes_nearest_week(spark):
    week = 672
    values = [None] * (3 * week)
    values[5] = 7.0
    values[week + 5 + 1] = 3.0
    out = win.seasonal_fill_until_stable(series(spark, values))
    rows = {r.ts: r for r in out.collect()}
    assert rows[START + (2 * week + 5) * Q].value == 7.0
    assert rows[START + (2 * week + 5) * Q].weeks_back == 2
    assert rows[START + (week + 5 + 1) * Q].weeks_back == 0
    assert rows[START + 4 * Q].value is None and rows[START + 4 * Q].weeks_back is None


def test_block_windows_match_whole_series_windows(spark):
    rng = random.Random(7)
    rows = []
    for sid, n in (("a", 3000), ("b", 1500), ("c", 50)):
        start = START + dt.timedelta(days=rng.randint(0, 3))
        for i in range(n):
            v = None if rng.random() < 0.1 else float(rng.randint(0, 1000))
            rows.append((sid, start + i * Q, v))
    grid = spark.createDataFrame(rows, SCHEMA)
    whole = win.with_lags(grid, [1, 4, 96, 672], block_slots=None)
    whole = whole.join(win.with_rolling_means(grid, block_slots=None).drop("value"), ["series_id", "ts"])
    blocked = win.with_lags(grid, [1, 4, 96, 672], block_slots=700)
    blocked = blocked.join(win.with_rolling_means(grid, block_slots=700).drop("value"), ["series_id", "ts"])
    assert whole.exceptAll(blocked).count() == 0 and blocked.exceptAll(whole).count() == 0
    t_whole = win.with_targets(grid, horizon=96, block_slots=None).select("series_id", "ts", "targets")
    t_block = win.with_targets(grid, horizon=96, block_slots=700).select("series_id", "ts", "targets")
    assert t_whole.exceptAll(t_block).count() == 0 and t_block.exceptAll(t_whole).count() == 0


def _brute_naive(grid, split, horizon, period):
    """Explode every test origin to its steps and score (the long form the operator avoids)."""
    from pyspark.sql import Window

    w = Window.partitionBy("series_id").orderBy("ts")
    numbered = grid.withColumn("rn", F.row_number().over(w)).withColumn(
        "nrows", F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    )
    origins = numbered.where((F.col("ts") >= F.lit(split).cast("timestamp_ntz")) & (F.col("rn") + horizon <= F.col("nrows")))
    pairs = origins.select("series_id", "rn", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    pairs = pairs.withColumn("trn", F.col("rn") + F.col("h")).withColumn("nrn", F.col("rn") + F.col("h") - period)
    target = numbered.select("series_id", F.col("rn").alias("trn"), F.col("value").alias("target"))
    naive = numbered.select("series_id", F.col("rn").alias("nrn"), F.col("value").alias("naive"))
    scored = pairs.join(target, ["series_id", "trn"]).join(naive, ["series_id", "nrn"], "left")
    return (
        scored.where(F.col("naive").isNotNull() & F.col("target").isNotNull())
        .groupBy("series_id", "h")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("naive") - F.col("target"))).alias("mae"))
    )


def test_stitch_and_both_alignments(spark):
    fc_schema = "series_id string, model string, origin_ts timestamp_ntz, h int, y_pred double"
    rows = []
    for i in range(4):
        for h in (1, 2):
            rows.append(("a", "m", START + i * Q, h, float(10 * (i + h + 1))))
    current = spark.createDataFrame(rows, fc_schema)
    stitched = stitch_forecasts(current, w=2, horizon=2)
    assert column(stitched, "y_pred", "pos") == [20.0, 30.0, 40.0, 50.0]
    grid = series(spark, [10, 20, 30, 40]).withColumn("zone_id", F.lit("Z")).withColumn(
        "value_lag_672", F.lit(None).cast("double")
    )
    bt = backtest_table(stitched, grid)
    scored = bt.where(F.col("y_true").isNotNull()).groupBy("align").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("y_pred") - F.col("y_true"))).alias("mae")
    )
    got = {r.align: (r.n, r.mae) for r in scored.collect()}
    assert got == {"origin": (4, 10.0), "target": (3, 0.0)}


def test_week_group_spans_year_ends(spark):
    rows = [("a", dt.datetime(2022, 1, 1), 10.0), ("a", dt.datetime(2022, 12, 26), 30.0)]
    out = period_means(spark.createDataFrame(rows, SCHEMA))
    assert column(out, "value_week_avg") == [20.0, 20.0]
    iso = period_means(spark.createDataFrame(rows, SCHEMA), week_year="iso")
    assert column(iso, "value_week_avg") == [10.0, 30.0]


CALENDAR_EDGES = [
    # ts, week, day_of_week, weekend, winter, summer, aug15, season, night, week_in_month
    (dt.datetime(2021, 1, 1, 3, 45), 53, 4, 0, True, False, False, 1, 1, 1),
    (dt.datetime(2021, 1, 5, 4, 0), 1, 1, 0, True, False, False, 1, 0, 1),
    (dt.datetime(2021, 1, 6, 17, 45), 1, 2, 0, False, False, False, 1, 0, 1),
    (dt.datetime(2021, 3, 28, 2, 15), 12, 6, 1, False, False, False, 2, 1, 4),
    (dt.datetime(2021, 8, 15, 18, 0), 32, 6, 1, False, True, True, 3, 1, 3),
    (dt.datetime(2021, 11, 30, 12, 0), 48, 1, 0, False, False, False, 4, 0, 5),
    (dt.datetime(2021, 12, 19, 23, 45), 50, 6, 1, False, False, False, 1, 1, 3),
    (dt.datetime(2021, 12, 20, 0, 0), 51, 0, 0, True, False, False, 1, 1, 3),
]


def test_calendar_edges(spark):
    df = spark.createDataFrame([("a", r[0], 1.0) for r in CALENDAR_EDGES], SCHEMA)
    cols = calendar_columns("ts")
    names = ["week", "day_of_week", "is_weekend", "is_winter_holiday", "is_summer_holiday", "is_august_15",
             "season", "night_shift", "week_in_month"]
    got = df.select("ts", *[cols[n].alias(n) for n in names]).orderBy("ts").collect()
    for row, want in zip(got, CALENDAR_EDGES):
        assert tuple(row[n] for n in names) == want[1:], row


def test_timestamp_from_parts_round_trip(spark):
    from gridcast.functions.calendar import timestamp_from_parts

    df = spark.createDataFrame([("a", r[0], 1.0) for r in CALENDAR_EDGES], SCHEMA)
    cols = calendar_columns("ts")
    parts = df.select("ts", *[cols[n].alias(n) for n in ("year", "month", "day", "hour", "minute")])
    back = parts.select("ts", timestamp_from_parts().alias("rebuilt"))
    assert all(r.ts == r.rebuilt for r in back.collect())

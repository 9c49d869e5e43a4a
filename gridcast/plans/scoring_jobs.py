"""Jobs that score saved forecasts: alignment, error metrics and the stitched backtest.

Saved forecasts are resolved to their current version first (latest saved run
per series, model, origin and step).  Actuals come from the complete grid of
the feed, so a target slot that is off a series' grid is dropped and an
undelivered one is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import HORIZON
from gridcast.operators import evaluation as ev
from gridcast.operators.grid import regularize_grid
from gridcast.sources.feed import current_readings
from gridcast.sources.forecast_store import read_bundle, write_bundle
from gridcast.sources.tables import FORECAST_SCHEMA, fresh_dir, read_feed, read_forecasts, table_path

BACKTEST_WEEK = ("2023-12-24 00:00:00", "2023-12-31 00:00:00")


def forecast_range(current: DataFrame) -> tuple[str, str] | None:
    """The feed range scoring needs: a week before the first origin to past the last target slot.

    One tiny aggregate (two timestamps and a step count) is read back, so the
    grid can be limited to that range with a filter that reaches the Parquet
    scan: scoring a few weeks of forecasts never reads years of readings.
    """
    bounds = current.agg(F.min("origin_ts"), F.max("origin_ts"), F.max("h")).first()
    if bounds is None or bounds[0] is None:
        return None
    first, last, steps = bounds[0], bounds[1], int(bounds[2] or 0)
    start = first - dt.timedelta(days=7, minutes=15)
    end = last + dt.timedelta(minutes=15 * (steps + 2))
    return start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S")


def _inputs(spark: SparkSession, data_dir: str, naive: bool = True, saved: str = "forecasts") -> tuple[DataFrame, DataFrame]:
    """Current forecasts and the grid over the forecasts' range; with ``naive`` also last week's value."""
    current = ev.current_forecasts(read_forecasts(spark, data_dir, saved))
    feed = read_feed(spark, data_dir)
    bounds = forecast_range(current)
    grid = regularize_grid(feed) if bounds is None else regularize_grid(feed, start=bounds[0], end=bounds[1])
    grid = grid.select("series_id", "zone_id", "ts", "value")
    return current, (ev.grid_with_naive(grid) if naive else grid)


def _pairs(spark: SparkSession, data_dir: str, trim: int = HORIZON, naive: bool = True) -> DataFrame:
    current, grid = _inputs(spark, data_dir, naive)
    return ev.scored_pairs(current, grid, trim)


def latest_forecast_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved forecasts resolved to the latest run per series, model, origin and step."""
    return ev.current_forecasts(read_forecasts(spark, data_dir))


def trim_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts without each series-model's 96 latest origins."""
    current = ev.current_forecasts(read_forecasts(spark, data_dir))
    return ev.trim_tail(current).select(*ev.FORECAST_KEYS, "y_pred")


def align_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current forecast paired with the actual value of its target slot."""
    current, grid = _inputs(spark, data_dir, naive=False)
    return ev.align_forecasts(current, grid).select(*ev.FORECAST_KEYS, "y_pred", "y_true")


def mae_overall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast MAE per series and model over all origins and steps."""
    return ev.mae_overall(_pairs(spark, data_dir, naive=False))


def mae_by_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast MAE per series, model and step."""
    return ev.mae_by_horizon(_pairs(spark, data_dir, naive=False))


def relative_mae_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast MAE as a percentage of the mean actual load."""
    return ev.relative_mae(_pairs(spark, data_dir, naive=False))


def error_reduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error against last week's value on identical pairs."""
    return ev.error_reduction(_pairs(spark, data_dir))


def horizon_error_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and naive MAE per step, pooled over all series."""
    return ev.horizon_error_curves(_pairs(spark, data_dir))


def zone_mae_by_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per supply zone, model and step."""
    return ev.zone_mae_by_horizon(_pairs(spark, data_dir, naive=False))


def stitch_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hour of every fourth origin chained into one production-style forecast."""
    return ev.stitch_forecasts(ev.current_forecasts(read_forecasts(spark, data_dir)))


def _backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    current, grid = _inputs(spark, data_dir)
    return ev.backtest_table(ev.stitch_forecasts(current), grid)


def backtest_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitched forecast, actual and last week's value per backtest slot and alignment."""
    return _backtest(spark, data_dir)


def backtest_mae_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the stitched forecast over the whole backtest, and as a percentage of load."""
    return ev.backtest_mae(_backtest(spark, data_dir))


def backtest_slice(saved: DataFrame, feed: DataFrame, start: str, end: str, w: int = 4) -> DataFrame:
    """The rows of the backtest table with ``start <= ts < end``.

    Reads the forecasts made from an hour before the range on, the readings of the range and of the week before it, and of
    all other forecasts only their origins, which number the refreshes.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    near = (F.col("origin_ts") >= first - F.make_dt_interval(mins=F.lit(15 * w))) & (F.col("origin_ts") < last) & (F.col("h") <= w)
    stitched = ev.stitch_forecasts(ev.current_forecasts(saved.where(near)), w, origins=saved)
    week_before = (dt.datetime.fromisoformat(start) - dt.timedelta(days=7)).isoformat(" ")
    grid = regularize_grid(feed, start=week_before, end=end).select("series_id", "zone_id", "ts", "value")
    return ev.time_slice(ev.backtest_table(stitched, ev.grid_with_naive(grid)), start, end)


def time_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display week of the backtest, 24 December (included) to 31 December 2023 (excluded)."""
    return backtest_slice(read_forecasts(spark, data_dir), read_feed(spark, data_dir), *BACKTEST_WEEK)


def compare_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual, model and naive values by week, day and hour of the backtest."""
    return ev.compare_by_period(_backtest(spark, data_dir))


def validate_backtest(
    spark: SparkSession, forecasts_path: str, feed: DataFrame, out_dir: str, w: int = 4
) -> DataFrame:
    """Load saved forecasts, write the stitched backtest table, and score it.

    The backtest table (stitched, naive and actual value per slot and
    alignment) is written to ``out_dir/backtest`` and the scores are computed
    from the written table, so the evaluation reads what was kept.
    """
    saved = spark.read.schema(FORECAST_SCHEMA).parquet(forecasts_path)
    current = ev.current_forecasts(saved)
    bounds = forecast_range(current)
    grid = regularize_grid(feed) if bounds is None else regularize_grid(feed, start=bounds[0], end=bounds[1])
    grid = ev.grid_with_naive(grid.select("series_id", "zone_id", "ts", "value"))
    backtest = ev.backtest_table(ev.stitch_forecasts(current, w), grid)
    path = f"{out_dir}/backtest"
    backtest.write.mode("overwrite").partitionBy("model").parquet(path)
    written = spark.read.schema(backtest.schema).parquet(path)  # else a model named 001 would read as 1
    return ev.backtest_scores(written)


def validate_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "validate_backtest")
    return validate_backtest(spark, table_path(data_dir, "forecasts"), read_feed(spark, data_dir), out)


def zone_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly-refreshed backtest of all series' short-range forecasts, pooled per supply zone."""
    current, grid = _inputs(spark, data_dir, saved="refresh_forecasts")
    return ev.zone_backtest_scores(ev.backtest_table(ev.stitch_forecasts(current), grid, ("zone_id",)))


def save_forecast_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current forecasts with aligned actuals partitioned by model, and read the table back."""
    current = ev.current_forecasts(read_forecasts(spark, data_dir))
    feed = read_feed(spark, data_dir)
    bounds = forecast_range(current)
    if bounds is not None:
        ts = F.col("ts")
        feed = feed.where((ts >= F.lit(bounds[0]).cast("timestamp_ntz")) & (ts < F.lit(bounds[1]).cast("timestamp_ntz")))
    actuals = current_readings(feed)
    out = fresh_dir(spark, "forecast_bundle")
    write_bundle(current, actuals, out)
    return read_bundle(spark, out).select(
        "series_id", "model", "origin_ts", "h", "target_ts", "y_pred", "y_true"
    )



def publisher_forecast_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the feed's own day-ahead and same-day forecasts against the current readings."""
    return ev.publisher_forecast_error(current_readings(read_feed(spark, data_dir)))

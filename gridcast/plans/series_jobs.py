"""Jobs over the metering feed: current state, the grid, gap handling and features.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import HORIZON, SPLIT_TS, WEEK_SLOTS
from gridcast.operators import features as feat
from gridcast.operators import windows as win
from gridcast.operators.anomalies import reading_anomalies
from gridcast.operators.blocks import spread_over_blocks
from gridcast.operators.grid import blocked_grid, grid_completeness_report, missing_slot_runs, regularize_grid
from gridcast.operators.naive import naive_error_by_horizon
from gridcast.operators.profiles import calendar_slice
from gridcast.sources import feed as feed_ops
from gridcast.sources.tables import fresh_dir, read_feed
from gridcast.streaming.feed_stream import clean_table


def current_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed reduced to one current row per series and quarter hour."""
    return feed_ops.current_readings(read_feed(spark, data_dir))


def merge_deliveries(
    spark: SparkSession, feed: DataFrame, table_root: str, cutover: str = "2023-01-01 00:00:00"
) -> DataFrame:
    """Keep a clean table current by merging deliveries into it, in delivery order.

    The table starts as the current state of everything loaded before ``cutover``. The later deliveries are merged as a
    monthly job would, in ``loaded_at`` order: a row replaces the stored one when it is later in delivery order and is
    inserted when the slot is absent. Only the months of the delivered slots are read and rewritten. The last month of
    deliveries is merged a second time, which leaves the table unchanged.
    """
    table = clean_table(spark, table_root)
    cut = F.lit(cutover).cast("timestamp_ntz")
    table.merge(feed_ops.delivered_readings(feed.where(F.col("loaded_at") < cut)), "start")
    # One row per delivery month: bounded by the calendar, not by the feed.
    loaded = feed.where(F.col("loaded_at") >= cut).select(F.trunc("loaded_at", "month").alias("month")).distinct()
    months = sorted(r.month for r in loaded.collect())
    for number, month in enumerate([*months, *months[-1:]]):
        start = F.lit(month).cast("timestamp_ntz")
        delivered = feed.where((F.col("loaded_at") >= F.greatest(start, cut)) & (F.col("loaded_at") < start + F.expr("interval 1 month")))
        table.merge(feed_ops.delivered_readings(delivered), f"{number}-{month}")
    return table.read()


def merge_series_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table built from the initial load and every later delivery merged into it."""
    return merge_deliveries(spark, read_feed(spark, data_dir), fresh_dir(spark, "merged_series") + "/clean")


def regularize_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series on its complete quarter-hour grid with the current value of each slot."""
    return regularize_grid(read_feed(spark, data_dir))


def grid_completeness_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: span, undelivered slots, empty values, exact repeats and revised slots."""
    return grid_completeness_report(read_feed(spark, data_dir))


def missing_slot_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive slots without a usable value, per series."""
    return missing_slot_runs(read_feed(spark, data_dir))


def seasonal_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps filled once from the same slot one week earlier."""
    return win.seasonal_fill(blocked_grid(read_feed(spark, data_dir), ahead=0)).select("series_id", "ts", "value", "was_filled")


def seasonal_fill_until_stable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps filled from the nearest earlier week that has a value."""
    grid = regularize_grid(read_feed(spark, data_dir)).select("series_id", "ts", "value")
    return win.seasonal_fill_until_stable(grid)


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values 1, 4, 96 and 672 quarter hours earlier on every grid row."""
    lagged = win.with_lags(blocked_grid(read_feed(spark, data_dir), ahead=0))
    return lagged.select("series_id", "ts", "value", *[f"value_lag_{k}" for k in win.DEFAULT_LAGS])


def rolling_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the previous hour and of the previous day, the current slot excluded."""
    rolled = win.with_rolling_means(blocked_grid(read_feed(spark, data_dir), behind=96, ahead=0))
    return rolled.select("series_id", "ts", *[f"value_rollmean_{n}" for n in win.DEFAULT_ROLLING])


def horizon_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 96 future values of every origin with a full horizon, in long form."""
    return win.horizon_targets_long(blocked_grid(read_feed(spark, data_dir), behind=0, ahead=96))


def seasonal_naive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-slot-last-week forecasts for every test origin and step."""
    return win.seasonal_naive(blocked_grid(read_feed(spark, data_dir)))


def naive_horizon_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wrong last week's value is at each of the next 96 quarter hours, per series."""
    return naive_error_by_horizon(blocked_grid(read_feed(spark, data_dir)))


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and flags of every grid slot."""
    return feat.calendar_features(regularize_grid(read_feed(spark, data_dir)))


def cyclic_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine encodings of hour, day, minute and weekday."""
    return feat.cyclic_encoding(regularize_grid(read_feed(spark, data_dir)))


def temporal_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 model features of every grid slot."""
    return feat.temporal_features(blocked_grid(read_feed(spark, data_dir), ahead=0))


def period_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six period means of the series added to every grid row."""
    return feat.period_means(regularize_grid(read_feed(spark, data_dir)))


def split_by_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test label of every grid slot."""
    return feat.split_by_time(regularize_grid(read_feed(spark, data_dir)))


def calendar_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third week of July 2022 (days 15 to 21) of every series, unfilled."""
    grid = regularize_grid(read_feed(spark, data_dir), start="2022-07-15 00:00:00", end="2022-07-22 00:00:00")
    return calendar_slice(grid, year=2022, month=7, week_of_month=3).select("series_id", "ts", "value")


def missing_report(grid: DataFrame, split_ts: str = SPLIT_TS, horizon: int = HORIZON) -> DataFrame:
    """Per series: slots still null after the weekly fill, and training rows without a first target.

    A training row has no first target when the next slot is null after the fill or
    when it is among the series' last ``horizon`` slots (no targets at all).
    Both facts come from one window pass; the fill and the lead share it.
    """
    b = spread_over_blocks(grid, ["series_id"], behind=WEEK_SLOTS, ahead=horizon)
    w = b.window
    filled = F.coalesce(F.col("value"), F.lag("value", WEEK_SLOTS).over(w))
    next_filled = F.coalesce(F.lead("value", 1).over(w), F.lag("value", WEEK_SLOTS - 1).over(w))
    no_first = next_filled.isNull() | F.lead("ts", horizon).over(w).isNull()
    rows = b.home(
        b.df.select(
            "series_id",
            "ts",
            "_block",
            "_home",
            filled.isNull().alias("_missing"),
            no_first.alias("_no_first"),
        )
    )
    train = F.col("ts") < F.lit(split_ts).cast("timestamp_ntz")
    return rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_missing").alias("n_missing"),
        F.count_if(F.col("_missing") & train).alias("n_missing_train"),
        F.count_if(F.col("_no_first") & train).alias("n_no_first_target"),
    )


def missing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: slots still missing after the weekly fill, and training rows without a first target."""
    return missing_report(blocked_grid(read_feed(spark, data_dir)))


def reading_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage zeros and spikes far above the usual level of their slot of the week."""
    return reading_anomalies(feed_ops.current_readings(read_feed(spark, data_dir)))

"""Exploration jobs: load profiles, zone totals, register reconciliation and approximate summaries.

Profiles read the grid after the one-week gap fill.  Jobs that look at one
period restrict the grid to that period plus the week before it (the fill's
reach), so the time filter reaches the Parquet scan instead of filling three
years to keep one month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import profiles as pr
from gridcast.operators import zones as zn
from gridcast.operators.features import period_means
from gridcast.operators.grid import blocked_grid, missing_slot_runs, regularize_grid
from gridcast.operators.windows import seasonal_fill
from gridcast.sources.feed import current_readings
from gridcast.sources.tables import fresh_dir, read_catalog, read_feed, read_zones


def filled_grid(feed: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Grid values after the one-week fill, for ``start <= ts < end`` when given.

    The grid is built from seven days before ``start`` so every slot in the
    range still sees its fill source; the extra week is cut afterwards.
    """
    if start is None and end is None:
        # Whole history: build the grid already spread over time blocks, so the
        # fill runs without another exchange.
        return seasonal_fill(blocked_grid(feed, ahead=0)).select("series_id", "ts", "value", "was_filled")
    if start is None:
        return seasonal_fill(regularize_grid(feed, end=end).select("series_id", "ts", "value"))
    lead_in = (dt.datetime.fromisoformat(start) - dt.timedelta(days=7)).strftime("%Y-%m-%d %H:%M:%S")
    grid = regularize_grid(feed, start=lead_in, end=end)
    filled = seasonal_fill(grid.select("series_id", "ts", "value"))
    return filled.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))


def profile_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load per series, year and month."""
    return pr.profile_monthly(filled_grid(read_feed(spark, data_dir)))


def profile_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every whole week touching each month."""
    return pr.profile_weekly(filled_grid(read_feed(spark, data_dir)))


def profile_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean load of April by year, week of month and weekday."""
    return pr.profile_weekday(filled_grid(read_feed(spark, data_dir)), month=4)


def profile_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks 1-4 of July 2022 (days 1 to 28); the single-week view is week_in_month 3."""
    grid = filled_grid(read_feed(spark, data_dir), "2022-07-01 00:00:00", "2022-07-29 00:00:00")
    return pr.profile_hourly(grid, year=2022, month=7, weeks=(1, 2, 3, 4))


def profile_intraday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings of the 17th of each month of 2022 against fractional hour."""
    grid = filled_grid(read_feed(spark, data_dir), "2022-01-01 00:00:00", "2023-01-01 00:00:00")
    return pr.profile_intraday(grid, year=2022, day=17)


def zone_load_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quarter-hour load series per supply zone."""
    return zn.zone_load_rollup(current_readings(read_feed(spark, data_dir)), read_zones(spark, data_dir))


def zone_profile_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak zone load per year and month."""
    rollup = zn.zone_load_rollup(current_readings(read_feed(spark, data_dir)), read_zones(spark, data_dir))
    return zn.zone_profile_monthly(rollup)


def catalog_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series missing from the register or the feed, and zones that disagree."""
    return zn.catalog_reconciliation(read_feed(spark, data_dir), read_catalog(spark, data_dir))


def approx_series_per_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct delivering series per zone and month, with exact row counts."""
    return zn.approx_series_per_zone(read_feed(spark, data_dir))


def approx_hourly_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th load percentiles per series and hour of day."""
    return pr.approx_hourly_quantiles(current_readings(read_feed(spark, data_dir)))


def exploration_profiles(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """The exploration job: gap list, period means and the six profile tables, written to ``out_dir``.

    The filled grid is written once and every profile reads that table, so the
    fill runs once and each profile's plan starts from storage.  Returns one
    row per written table with its path and row count.
    """
    gaps = missing_slot_runs(feed)
    grid = regularize_grid(feed)
    filled = seasonal_fill(grid.select("series_id", "ts", "value"))
    base = f"{out_dir}/filled_grid"
    filled.write.mode("overwrite").parquet(base)
    stored = spark.read.parquet(base)
    tables = {
        "gaps": gaps,
        "period_means": period_means(grid),
        "profile_monthly": pr.profile_monthly(stored),
        "profile_weekly": pr.profile_weekly(stored),
        "profile_weekday": pr.profile_weekday(stored, month=4),
        "profile_hourly_weeks": pr.profile_hourly(stored, year=2022, month=7, weeks=(1, 2, 3, 4)),
        "profile_hourly_week3": pr.profile_hourly(stored, year=2022, month=7, weeks=(3,)),
        "profile_intraday": pr.profile_intraday(stored, year=2022, day=17),
    }
    summaries = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        summaries.append(
            spark.read.parquet(path)
            .groupBy()
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table"), F.lit(path).alias("path"), "n_rows")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def exploration_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap list, period means and the six profile tables, written as one exploration run."""
    return exploration_profiles(spark, read_feed(spark, data_dir), fresh_dir(spark, "exploration"))

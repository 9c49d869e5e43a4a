"""Load profiles: the tables behind the exploration charts.

Each profile returns one row per plotted point (a mean per group), not the
mean repeated on every quarter-hour row.  Slices by calendar part filter the
grid *after* the weekly fill, so fills near a slice edge still see the week
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import day_of_week, fractional_hour, week_in_month


def calendar_slice(
    grid: DataFrame,
    year: int | None = None,
    month: int | None = None,
    day: int | None = None,
    week_of_month: int | None = None,
    weekday: int | None = None,
) -> DataFrame:
    """Rows whose timestamp matches every given calendar part (weekday: Monday 0)."""
    t = F.col("ts")
    cond = F.lit(True)
    for part, want in (
        (F.year(t), year),
        (F.month(t), month),
        (F.dayofmonth(t), day),
        (week_in_month(t), week_of_month),
        (day_of_week(t), weekday),
    ):
        if want is not None:
            cond = cond & (part == want)
    return grid.where(cond)


def profile_monthly(grid: DataFrame, value: str = "value") -> DataFrame:
    return grid.groupBy("series_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.avg(value).alias("mean_value"), F.count(value).alias("n_values")
    )


def profile_weekly(grid: DataFrame, value: str = "value") -> DataFrame:
    """Mean of every (calendar year, ISO week) group, listed under each month it touches.

    Sums and counts are first reduced to one row per series, year, month and
    week (at most 6 per month); the whole-week totals are then window sums
    over that small table, so the week mean covers days outside the month.
    """
    parts = grid.groupBy(
        "series_id", F.year("ts").alias("year"), F.month("ts").alias("month"), F.weekofyear("ts").alias("week")
    ).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    week = Window.partitionBy("series_id", "year", "week")
    total, count = F.sum("_sum").over(week), F.sum("_n").over(week)
    return parts.select(
        "series_id", "year", "month", "week", F.when(count > 0, total / count).alias("mean_value")
    )


def profile_weekday(grid: DataFrame, month: int = 4, value: str = "value") -> DataFrame:
    """Daily means of one month by year, week of month 1-4 and weekday (days 29-31 left out)."""
    t = F.col("ts")
    rows = grid.where((F.month(t) == month) & (week_in_month(t) <= 4))
    return rows.groupBy(
        "series_id",
        F.year(t).alias("year"),
        week_in_month(t).alias("week_in_month"),
        day_of_week(t).alias("day_of_week"),
        F.date_format(t, "EEEE").alias("day_name"),
    ).agg(F.avg(value).alias("mean_value"))


def profile_hourly(
    grid: DataFrame, year: int = 2022, month: int = 7, weeks: tuple[int, ...] = (1, 2, 3, 4), value: str = "value"
) -> DataFrame:
    """Hourly means by weekday for chosen weeks of one month, side by side per week of month."""
    t = F.col("ts")
    rows = grid.where((F.year(t) == year) & (F.month(t) == month) & week_in_month(t).isin(*weeks))
    return rows.groupBy(
        "series_id",
        week_in_month(t).alias("week_in_month"),
        day_of_week(t).alias("day_of_week"),
        F.hour(t).alias("hour"),
    ).agg(F.avg(value).alias("mean_value"))


def profile_intraday(grid: DataFrame, year: int = 2022, day: int = 17, value: str = "value") -> DataFrame:
    """Raw readings of one day of the month in every month of a year, against fractional hour."""
    t = F.col("ts")
    rows = grid.where((F.year(t) == year) & (F.dayofmonth(t) == day))
    return rows.select("series_id", "ts", F.month(t).alias("month"), fractional_hour(t).alias("fractional_hour"), value)


def approx_hourly_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each series' load per hour of day.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a group's rows are never gathered in one place; with the
    default accuracy the rank error stays well under 1% of the group size.
    """
    vals = current.where(F.col("value").isNotNull())
    agg = vals.groupBy("series_id", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "series_id",
        "hour",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )

"""Feature tables: calendar parts, cyclic encodings, lags, rolling means, period means.

:func:`temporal_features` produces the 28 model features in one projection
over one window pass; :func:`training_table` adds the horizon targets and the
train/test label in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import HORIZON, SPLIT_TS
from gridcast.functions.calendar import calendar_columns, cyclic_columns
from gridcast.operators.blocks import DEFAULT_BLOCK_SLOTS, spread_by, spread_over_blocks
from gridcast.operators.windows import (
    DEFAULT_LAGS,
    DEFAULT_ROLLING,
    KEYS,
    lag_columns,
    rolling_mean_columns,
    targets_column,
)

CALENDAR_FEATURES = [
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "week",
    "day_of_week",
    "is_weekend",
    "is_winter_holiday",
    "is_summer_holiday",
    "is_august_15",
    "season",
    "night_shift",
]

CYCLIC_FEATURES = [
    "hour_sin",
    "hour_cos",
    "day_of_year_sin",
    "day_of_year_cos",
    "minute_sin",
    "minute_cos",
    "dow_sin",
    "dow_cos",
]

#: Features in the unit of the series.
LEVEL_FEATURES = ["value"] + [f"value_lag_{k}" for k in DEFAULT_LAGS] + [f"value_rollmean_{n}" for n in DEFAULT_ROLLING]

#: The 28 model features, in model order.  The current value is a feature;
#: period means are not (they would read the future).
FEATURES = (
    ["value"]
    + CALENDAR_FEATURES
    + [f"value_lag_{k}" for k in DEFAULT_LAGS]
    + [f"value_rollmean_{n}" for n in DEFAULT_ROLLING]
    + CYCLIC_FEATURES
)

CALENDAR_REPORT = CALENDAR_FEATURES[:7] + ["day_name"] + CALENDAR_FEATURES[7:] + ["week_in_month", "fractional_hour"]


def split_label(ts: str = "ts", split_ts: str = SPLIT_TS) -> F.Column:
    """'test' from the split instant on (the instant itself included), else 'train'."""
    return F.when(F.col(ts) >= F.lit(split_ts).cast("timestamp_ntz"), "test").otherwise("train")


def split_by_time(grid: DataFrame, split_ts: str = SPLIT_TS) -> DataFrame:
    return grid.select("series_id", "ts", split_label("ts", split_ts).alias("set"))


def calendar_features(grid: DataFrame) -> DataFrame:
    cols = calendar_columns("ts")
    return grid.select("series_id", "ts", *[cols[n].alias(n) for n in CALENDAR_REPORT])


def cyclic_encoding(grid: DataFrame, day_basis: str = "month") -> DataFrame:
    cols = cyclic_columns("ts", day_basis)
    return grid.select("series_id", "ts", *[cols[n].alias(n) for n in CYCLIC_FEATURES])


def _feature_exprs(window, day_basis: str = "month") -> list[F.Column]:
    cal = calendar_columns("ts")
    cyc = cyclic_columns("ts", day_basis)
    lags = lag_columns(window, "value", DEFAULT_LAGS)
    rolls = rolling_mean_columns(window, "value", DEFAULT_ROLLING)
    exprs = {**{n: cal[n] for n in CALENDAR_FEATURES}, **lags, **rolls, **cyc}
    return [F.col("value")] + [exprs[n].alias(n) for n in FEATURES[1:]]


def temporal_features(
    grid: DataFrame,
    keys: list[str] = KEYS,
    day_basis: str = "month",
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """The 28 features for every grid row; no column reads a later slot."""
    b = spread_over_blocks(grid, keys, behind=max(DEFAULT_LAGS), block_slots=block_slots)
    out = b.df.select(*keys, "ts", "_block", "_home", *_feature_exprs(b.window, day_basis))
    return b.home(out)


def training_table(
    grid: DataFrame,
    split_ts: str = SPLIT_TS,
    horizon: int = HORIZON,
    keys: list[str] = KEYS,
    day_basis: str = "month",
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """Features, the ``horizon`` future targets and the train/test label, in one window pass.

    Targets are built before the split, so the last ``horizon`` training rows
    carry labels from the test period; :func:`reaches_test_period` finds them.
    """
    b = spread_over_blocks(grid, keys, behind=max(DEFAULT_LAGS), ahead=horizon, block_slots=block_slots)
    out = b.df.select(
        *keys,
        "ts",
        "_block",
        "_home",
        split_label("ts", split_ts).alias("set"),
        *_feature_exprs(b.window, day_basis),
        targets_column(b.window, "value", horizon=horizon).alias("targets"),
    )
    return b.home(out)


def reaches_test_period(split_ts: str = SPLIT_TS, horizon: int = HORIZON) -> F.Column:
    """Whether a training row's last target slot lies in the test period."""
    split = F.lit(split_ts).cast("timestamp_ntz")
    return (F.col("ts") < split) & (F.col("ts") >= split - F.make_dt_interval(mins=F.lit(15 * horizon)))


def period_means(grid: DataFrame, value: str = "value", week_year: str = "calendar") -> DataFrame:
    """Six group means of the series' values added to every row.

    Groups: year; year+month; +day; +hour; +minute; and (year, ISO week).  By
    default the week group uses the calendar year, so 1 January 2022 and
    31 December 2022 share (2022, 52); ``week_year="iso"`` uses the ISO
    week-year instead.  Every group is nested in (series, year) -- or (series,
    week-year) -- so each window partition holds at most a year of one series.

    Rows are sorted once for the weeks and once in time order, in which the
    rows of every other group lie together; a sort for each group would hold
    the rows of a task as often.
    """
    t = F.col("ts")
    year = F.year(t)
    grains = {"year": "_y", "month": "_m", "day": "_d", "hour": "_h", "minute": "_mi"}
    df = grid.select(
        "series_id",
        "ts",
        value,
        year.alias("_y"),
        F.month(t).alias("_m"),
        F.dayofmonth(t).alias("_d"),
        F.hour(t).alias("_h"),
        F.minute(t).alias("_mi"),
        F.expr("extract(YEAROFWEEK FROM ts)").alias("_wy"),
        F.weekofyear(t).alias("_w"),
    )
    v, nested = F.col(value), list(grains.values())
    week = Window.partitionBy("series_id", "_y" if week_year == "calendar" else "_wy", "_w")
    by_week = spread_by(df, "series_id", "_y").withColumn(f"{value}_week_avg", F.avg(v).over(week))
    in_time = spread_by(by_week, "series_id", "_y") if week_year != "calendar" else by_week
    means = [
        F.avg(v).over(Window.partitionBy("series_id", *nested[: k + 1])).alias(f"{value}_{name}_avg")
        for k, name in enumerate(grains)
    ]
    return in_time.sortWithinPartitions("series_id", *nested).select("series_id", "ts", *means, f"{value}_week_avg")

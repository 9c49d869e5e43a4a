"""Row-offset window operators over the complete grid.

All offsets count rows, which equal quarter hours because the input is the
complete grid of :func:`gridcast.operators.grid.regularize_grid` (unique on
``(keys, ts)``, no gaps).  Windows run over time blocks with overlap (see
:mod:`gridcast.operators.blocks`) so that every expression sharing a reach
is computed in one exchange, one sort and one window pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast import HORIZON, SLOT_MINUTES, SPLIT_TS, WEEK_SLOTS
from gridcast.functions.calendar import slot_number
from gridcast.operators.blocks import DEFAULT_BLOCK_SLOTS, spread_over_blocks

DEFAULT_LAGS = (1, 4, 96, 672)
DEFAULT_ROLLING = (4, 96)
KEYS = ["series_id"]


def _cover(block_slots: int | None, reach: int) -> int | None:
    """A block size at least as long as a window's reach (``None`` keeps whole series)."""
    return None if block_slots is None else max(block_slots, reach)


def lag_columns(w: WindowSpec, value: str = "value", lags: Sequence[int] | None = None) -> dict[str, Column]:
    """``{value}_lag_{k}`` = the value ``k`` rows earlier; ``None`` means the defaults."""
    lags = DEFAULT_LAGS if lags is None else lags
    return {f"{value}_lag_{k}": F.lag(value, k).over(w) for k in lags}


def rolling_mean_columns(
    w: WindowSpec, value: str = "value", windows: Sequence[int] | None = None
) -> dict[str, Column]:
    """``{value}_rollmean_{n}``: mean of the ``n`` rows just before, the current row excluded.

    Null unless all ``n`` rows exist and hold a value, so a window never
    reaches before the series start or averages over a gap.
    """
    windows = DEFAULT_ROLLING if windows is None else windows
    out = {}
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        out[f"{value}_rollmean_{n}"] = F.when(
            F.count(value).over(frame) == n, F.avg(value).over(frame)
        )
    return out


def targets_column(w: WindowSpec, value: str = "value", ts: str = "ts", horizon: int = HORIZON) -> Column:
    """Array of the values 1..horizon rows later.

    When fewer than ``horizon`` rows follow, every element is null, even the
    ones whose value is known: an origin either has its full target vector or
    none.  The guard looks at the timestamp ``horizon`` rows ahead, never at a
    value, which may itself be null.
    """
    leads = F.array(*[F.lead(value, h).over(w) for h in range(1, horizon + 1)])
    empty = F.array_repeat(F.lit(None).cast("double"), horizon)
    return F.when(F.lead(ts, horizon).over(w).isNotNull(), leads).otherwise(empty)


def has_full_horizon(w: WindowSpec, ts: str = "ts", horizon: int = HORIZON) -> Column:
    return F.lead(ts, horizon).over(w).isNotNull()


def with_lags(
    grid: DataFrame,
    lags: Sequence[int] | None = None,
    value: str = "value",
    keys: list[str] = KEYS,
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    lags = DEFAULT_LAGS if lags is None else lags
    b = spread_over_blocks(grid, keys, behind=max(lags, default=0), block_slots=block_slots)
    cols = lag_columns(b.window, value, lags)
    return b.home(b.df.select("*", *[c.alias(n) for n, c in cols.items()]))


def with_rolling_means(
    grid: DataFrame,
    windows: Sequence[int] | None = None,
    value: str = "value",
    keys: list[str] = KEYS,
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    windows = DEFAULT_ROLLING if windows is None else windows
    b = spread_over_blocks(grid, keys, behind=max(windows, default=0), block_slots=block_slots)
    cols = rolling_mean_columns(b.window, value, windows)
    return b.home(b.df.select("*", *[c.alias(n) for n, c in cols.items()]))


def seasonal_fill(
    grid: DataFrame,
    period: int = WEEK_SLOTS,
    value: str = "value",
    keys: list[str] = KEYS,
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """Fill a null value with the original value ``period`` rows earlier, once.

    Filled values never feed further fills, so a gap whose source is also a
    gap stays null.  Adds ``was_filled``.
    """
    b = spread_over_blocks(grid, keys, behind=period, block_slots=_cover(block_slots, period))
    source = F.lag(value, period).over(b.window)
    out = b.df.select(
        *[c for c in b.df.columns if c != value],
        F.coalesce(F.col(value), source).alias(value),
        (F.col(value).isNull() & source.isNotNull()).alias("was_filled"),
    )
    return b.home(out).select(*[c for c in grid.columns if c not in ("_block", "_home")], "was_filled")


def seasonal_fill_until_stable(
    grid: DataFrame, value: str = "value", ts: str = "ts", keys: list[str] = KEYS
) -> DataFrame:
    """Fill each null with the nearest earlier week that has a value; adds ``weeks_back``.

    Repeating the one-week fill until nothing changes is the same as taking,
    among the slots at the same time of week, the latest non-null value at or
    before the row.  Those slots form their own partition
    ``(keys, slot of week)``, so the window holds one row per week of the
    series: small, and spread over 672 partitions per series.
    """
    week_slot = F.pmod(slot_number(ts), F.lit(WEEK_SLOTS))
    w = (
        Window.partitionBy(*keys, "_week_slot")
        .orderBy(ts)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("_src_ts"), F.col(value).alias("_src_value")))
    src = F.last(known, ignorenulls=True).over(w)
    out = grid.withColumn("_week_slot", week_slot).withColumn("_src", src)
    weeks = (F.datediff(F.to_date(ts), F.to_date(F.col("_src._src_ts"))) / 7).cast("int")
    return out.select(
        *[c for c in grid.columns if c != value],
        F.col("_src._src_value").alias(value),
        F.when(F.col("_src").isNotNull(), weeks).alias("weeks_back"),
    ).select(*grid.columns, "weeks_back")


def with_targets(
    grid: DataFrame,
    horizon: int = HORIZON,
    value: str = "value",
    keys: list[str] = KEYS,
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """Adds ``targets`` (array of ``horizon`` future values) and ``has_targets``."""
    b = spread_over_blocks(grid, keys, ahead=horizon, block_slots=block_slots)
    out = b.df.select(
        "*",
        targets_column(b.window, value, horizon=horizon).alias("targets"),
        has_full_horizon(b.window, horizon=horizon).alias("has_targets"),
    )
    return b.home(out)


def horizon_targets_long(
    grid: DataFrame,
    horizon: int = HORIZON,
    value: str = "value",
    keys: list[str] = KEYS,
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """Long form ``(keys, origin_ts, h, y_true)`` for every origin with a full horizon."""
    wide = with_targets(grid, horizon, value, keys, block_slots).where("has_targets")
    return wide.select(
        *keys,
        F.col("ts").alias("origin_ts"),
        F.posexplode("targets").alias("_pos", "y_true"),
    ).select(*keys, "origin_ts", (F.col("_pos") + 1).alias("h"), "y_true")


def seasonal_naive(
    grid: DataFrame,
    split_ts: str = SPLIT_TS,
    period: int = WEEK_SLOTS,
    horizon: int = HORIZON,
    value: str = "value",
    keys: list[str] = KEYS,
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """Same-slot-last-period forecast for every test origin with a full horizon.

    ``y_naive`` for origin ``t`` and step ``h`` is the value ``h - period``
    rows after ``t``.  A horizon longer than the period would read the future
    and is refused.  No origin looks further back than one period, so earlier
    rows are left out before the windows.  The wide vector is built on the
    rest, filtered to test origins and only then exploded.
    """
    if horizon > period:
        raise ValueError("a horizon longer than the seasonal period would read the future")
    split = F.lit(split_ts).cast("timestamp_ntz")
    grid = grid.where(F.col("ts") >= split - F.make_dt_interval(mins=F.lit(SLOT_MINUTES * period)))
    b = spread_over_blocks(grid, keys, behind=period - 1, ahead=horizon, block_slots=_cover(block_slots, period))
    naive = F.array(*[F.lag(value, period - h).over(b.window) for h in range(1, horizon + 1)])
    out = b.df.select(
        *keys,
        "ts",
        "_block",
        "_home",
        naive.alias("_naive"),
        has_full_horizon(b.window, horizon=horizon).alias("_full"),
    )
    origins = b.home(out).where(F.col("_full") & (F.col("ts") >= split))
    return origins.select(
        *keys,
        F.col("ts").alias("origin_ts"),
        F.posexplode("_naive").alias("_pos", "y_naive"),
    ).select(*keys, "origin_ts", (F.col("_pos") + 1).alias("h"), "y_naive")

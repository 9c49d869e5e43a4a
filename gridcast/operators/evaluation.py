"""Scoring saved forecasts against the actual series.

Forecasts are long tables ``(series_id, model, origin_ts, h, y_pred)``: the
forecast for the slot ``origin_ts + h`` quarter hours.  They are tied to the
actuals by explicit keys -- never by row position -- through one equi-join
with the grid on ``(series_id, target slot)``.  That join also brings the
value one week before the target, the seasonal-naive forecast of the same
slot, so model and naive are always scored on identical pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import HORIZON, WEEK_SLOTS
from gridcast.functions.calendar import shift_slots
from gridcast.operators.blocks import DEFAULT_BLOCK_SLOTS
from gridcast.operators.windows import with_lags
from gridcast.sources.feed import latest_per_key

FORECAST_KEYS = ["series_id", "model", "origin_ts", "h"]
NAIVE_LAG = f"value_lag_{WEEK_SLOTS}"


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """One current forecast per series, model, origin and step: the latest saved run wins.

    Ties on ``created_at`` go to the larger ``run_id``; rows stored twice
    collapse.  ``y_pred`` is kept as stored, null included.
    """
    return latest_per_key(
        forecasts, FORECAST_KEYS, ["created_at", "run_id"], ["y_pred", "run_id", "created_at"]
    ).select(*FORECAST_KEYS, "y_pred", "run_id", "created_at")


def origin_numbers(current: DataFrame) -> DataFrame:
    """Distinct origins per series and model, numbered from 0 in time order and ranked from the latest.

    The window runs over distinct origins only (at most one row per quarter
    hour of forecast history), never over the 96-fold forecast rows.
    """
    origins = current.select("series_id", "model", "origin_ts").distinct()
    asc = Window.partitionBy("series_id", "model").orderBy("origin_ts")
    return origins.select(
        "series_id",
        "model",
        "origin_ts",
        (F.row_number().over(asc) - 1).alias("origin_no"),
        (F.count(F.lit(1)).over(Window.partitionBy("series_id", "model")) - F.row_number().over(asc) + 1).alias(
            "rank_from_latest"
        ),
    )


def trim_tail(current: DataFrame, n: int = HORIZON) -> DataFrame:
    """Drop the rows of each series' and model's ``n`` latest origins, whatever their values."""
    keep = origin_numbers(current).where(F.col("rank_from_latest") > n).select("series_id", "model", "origin_ts")
    return current.join(keep, ["series_id", "model", "origin_ts"], "left_semi")


def grid_with_naive(grid: DataFrame, block_slots: int | None = DEFAULT_BLOCK_SLOTS) -> DataFrame:
    """The grid with the value one week earlier (``value_lag_672``) on every row."""
    cols = ["series_id", "zone_id", "ts", "value"] + [c for c in ("_block", "_home") if c in grid.columns]
    return with_lags(grid.select(*cols), [WEEK_SLOTS], block_slots=block_slots)


def align_forecasts(current: DataFrame, grid_naive: DataFrame) -> DataFrame:
    """Pair each forecast with the actual of its target slot (and last week's value there).

    Forecasts whose target slot is not on the series' grid are dropped.  A
    grid without ``value_lag_672`` gives a null ``y_naive`` and spares the
    window pass when the naive forecast is not needed.
    Output: ``series_id, model, origin_ts, h, y_pred, y_true, y_naive, zone_id``.
    """
    targets = current.select(
        *FORECAST_KEYS, "y_pred", shift_slots("origin_ts", F.col("h")).alias("ts")
    )
    naive = F.col(NAIVE_LAG) if NAIVE_LAG in grid_naive.columns else F.lit(None).cast("double")
    actuals = grid_naive.select(
        "series_id", "ts", "zone_id", F.col("value").alias("y_true"), naive.alias("y_naive")
    )
    return targets.join(actuals, ["series_id", "ts"], "inner").select(
        *FORECAST_KEYS, "y_pred", "y_true", "y_naive", "zone_id"
    )


def scored_pairs(current: DataFrame, grid_naive: DataFrame, trim: int = HORIZON) -> DataFrame:
    """Aligned forecasts of the origins that survive the tail trim."""
    return align_forecasts(trim_tail(current, trim), grid_naive)


def _abs_err(pred: str, true: str = "y_true") -> F.Column:
    return F.abs(F.col(pred) - F.col(true))


def both(*cols: str) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def mae_overall(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(both("y_pred", "y_true"))
        .groupBy("series_id", "model")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(_abs_err("y_pred")).alias("mae"))
    )


def mae_by_horizon(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(both("y_pred", "y_true"))
        .groupBy("series_id", "model", "h")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(_abs_err("y_pred")).alias("mae"))
    )


def relative_mae(pairs: DataFrame) -> DataFrame:
    """``100 * MAE / mean actual`` over the same pairs (not a mean of percentages)."""
    agg = (
        pairs.where(both("y_pred", "y_true"))
        .groupBy("series_id", "model")
        .agg(F.avg(_abs_err("y_pred")).alias("mae"), F.avg("y_true").alias("mean_true"))
    )
    return agg.select("series_id", "model", "mae", "mean_true", percent_of("mae", "mean_true").alias("rel_mae"))


def percent_of(num: str, den: str) -> F.Column:
    """``100 * num / den``, null when ``den`` is 0 or null."""
    return F.when(F.col(den) != 0, 100.0 * F.col(num) / F.col(den))


def reduction(model_err: str, naive_err: str) -> F.Column:
    """``100 * (1 - model / naive)``, null when the naive error is 0."""
    return F.when(F.col(naive_err) != 0, 100.0 * (1.0 - F.col(model_err) / F.col(naive_err)))


def error_reduction(pairs: DataFrame) -> DataFrame:
    """Model against last week's value on identical triples, per series and model."""
    agg = (
        pairs.where(both("y_pred", "y_true", "y_naive"))
        .groupBy("series_id", "model")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_abs_err("y_pred")).alias("mae_model"),
            F.avg(_abs_err("y_naive")).alias("mae_naive"),
        )
    )
    return agg.select("*", reduction("mae_model", "mae_naive").alias("reduction"))


def horizon_error_curves(pairs: DataFrame) -> DataFrame:
    """Model and naive MAE per model and step, pooled over all series."""
    return (
        pairs.where(both("y_pred", "y_true", "y_naive"))
        .groupBy("model", "h")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_abs_err("y_pred")).alias("mae_model"),
            F.avg(_abs_err("y_naive")).alias("mae_naive"),
        )
    )


def zone_mae_by_horizon(pairs: DataFrame) -> DataFrame:
    """Error per supply zone, model and step, pooling the zone's series.

    The aggregation is partial per task before the shuffle, so a hot zone
    sends one row per (zone, model, step) and task, not its raw pairs.
    """
    agg = (
        pairs.where(both("y_pred", "y_true"))
        .groupBy("zone_id", "model", "h")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_abs_err("y_pred")).alias("mae"),
            F.avg("y_true").alias("_mean_true"),
        )
    )
    return agg.select("zone_id", "model", "h", "n", "mae", percent_of("mae", "_mean_true").alias("rel_mae"))


# ---------------------------------------------------------------------------
# Stitched (production-style) backtest
# ---------------------------------------------------------------------------


def stitch_forecasts(current: DataFrame, w: int = 4, horizon: int = HORIZON, origins: DataFrame | None = None) -> DataFrame:
    """Chain the first ``w`` steps of every ``w``-th origin into one forecast series.

    Origins are numbered from 0 per series and model; origins 0, w, 2w, ...
    keep steps 1..w, so position ``origin_no + h - 1`` runs without gaps.  A
    last group may be partial.  ``ts_origin`` is origin + (h-1) quarter hours
    (the slot the hourly backtest has always been scored at), ``ts_target`` origin
    + h quarter hours (the slot actually forecast).  Where ``current`` holds only
    some origins, ``origins`` has all of them, for their numbers.
    """
    if w > horizon:
        raise ValueError("the refresh interval cannot exceed the forecast horizon")
    kept = origin_numbers(current if origins is None else origins).where(F.col("origin_no") % w == 0).select("series_id", "model", "origin_ts", "origin_no")
    rows = current.where(F.col("h") <= w).join(kept, ["series_id", "model", "origin_ts"], "inner")
    return rows.select(
        "series_id",
        "model",
        (F.col("origin_no") + F.col("h") - 1).cast("bigint").alias("pos"),
        "origin_ts",
        "h",
        shift_slots("origin_ts", F.col("h") - 1).alias("ts_origin"),
        shift_slots("origin_ts", F.col("h")).alias("ts_target"),
        "y_pred",
    )


def backtest_table(stitched: DataFrame, grid_naive: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stitched forecast, actual and last week's value side by side, for both alignments.

    ``align='origin'`` scores each stitched row at ``ts_origin``,
    ``align='target'`` at ``ts_target``.  Both rows come from one explode and
    one join with the grid; values off the grid are null.  ``carry`` names more
    grid columns to keep.
    """
    rows = stitched.select(
        "series_id",
        "model",
        "y_pred",
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("align"), F.col("ts_origin").alias("ts")),
                F.struct(F.lit("target").alias("align"), F.col("ts_target").alias("ts")),
            )
        ).alias("_a"),
    ).select("series_id", "model", "y_pred", "_a.align", "_a.ts")
    actuals = grid_naive.select(
        "series_id", "ts", F.col("value").alias("y_true"), F.col(NAIVE_LAG).alias("y_naive"), *carry
    )
    return rows.join(actuals, ["series_id", "ts"], "left").select(
        "series_id", "model", "align", "ts", "y_pred", "y_true", "y_naive", *carry
    )


def backtest_mae(backtest: DataFrame) -> DataFrame:
    agg = (
        backtest.where(both("y_pred", "y_true"))
        .groupBy("series_id", "model", "align")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_abs_err("y_pred")).alias("mae"),
            F.avg("y_true").alias("mean_true"),
        )
    )
    return agg.select("*", percent_of("mae", "mean_true").alias("pct"))


def backtest_scores(backtest: DataFrame) -> DataFrame:
    """Model, naive and relative errors of the stitched backtest on complete triples."""
    agg = (
        backtest.where(both("y_pred", "y_true", "y_naive"))
        .groupBy("series_id", "model", "align")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_abs_err("y_pred")).alias("mae_model"),
            F.avg(_abs_err("y_naive")).alias("mae_naive"),
            F.avg("y_true").alias("mean_actual"),
        )
    )
    return agg.select(
        "*",
        percent_of("mae_model", "mean_actual").alias("rel_mae"),
        reduction("mae_model", "mae_naive").alias("reduction"),
    )


def zone_backtest_scores(backtest: DataFrame) -> DataFrame:
    """The figures of :func:`backtest_scores` over all triples of a supply zone together, and its number of series.

    Sums are taken per series first, so a zone brings one row per series to the final means.
    """
    keys = ["zone_id", "model", "align"]
    per_series = (
        backtest.where(both("y_pred", "y_true", "y_naive"))
        .groupBy(*keys, "series_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(_abs_err("y_pred")).alias("model_error"),
            F.sum(_abs_err("y_naive")).alias("naive_error"),
            F.sum("y_true").alias("actual"),
        )
    )
    means = per_series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("n").alias("n"),
        (F.sum("model_error") / F.sum("n")).alias("mae_model"),
        (F.sum("naive_error") / F.sum("n")).alias("mae_naive"),
        (F.sum("actual") / F.sum("n")).alias("mean_actual"),
    )
    return means.select(
        "*",
        percent_of("mae_model", "mean_actual").alias("rel_mae"),
        reduction("mae_model", "mae_naive").alias("reduction"),
    )


def time_slice(df: DataFrame, start: str, end: str, ts: str = "ts") -> DataFrame:
    """Half-open range ``start <= ts < end``."""
    t = F.col(ts)
    return df.where((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")))


def compare_by_period(backtest: DataFrame, align: str = "origin") -> DataFrame:
    """Mean actual, model and naive values by week, by day and by hour, in one grouping-sets pass.

    Means cover the whole group before any time slice; each mean skips nulls.
    """
    rows = backtest.where(F.col("align") == align).select(
        "series_id",
        "model",
        F.year("ts").alias("year"),
        F.weekofyear("ts").alias("week"),
        F.to_date("ts").alias("day"),
        F.hour("ts").alias("hour"),
        "y_true",
        "y_pred",
        "y_naive",
    )
    sets = [
        ["series_id", "model", "year", "week"],
        ["series_id", "model", "day"],
        ["series_id", "model", "day", "hour"],
    ]
    cols = [F.col(c) for c in ["series_id", "model", "year", "week", "day", "hour"]]
    agg = rows.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.avg("y_true").alias("mean_true"),
        F.avg("y_pred").alias("mean_model"),
        F.avg("y_naive").alias("mean_naive"),
        F.grouping("year").alias("_gy"),
        F.grouping("hour").alias("_gh"),
    )
    grain = F.when(F.col("_gy") == 0, "week").when(F.col("_gh") == 0, "hour").otherwise("day")
    return agg.select(
        "series_id",
        "model",
        grain.alias("grain"),
        "year",
        "week",
        "day",
        "hour",
        "mean_true",
        "mean_model",
        "mean_naive",
    )


def publisher_forecast_error(current: DataFrame) -> DataFrame:
    """How good the feed's own day-ahead and same-day forecasts are, per series.

    Each forecast is scored against the current reading of its slot; a slot
    counts for a forecast when both are present (NaN counts as missing).
    Relative errors divide by the mean reading over those same slots.
    """
    value = F.col("value")
    rows = current.select(
        "series_id",
        value,
        F.nanvl("forecast_day_ahead", F.lit(None).cast("double")).alias("_da"),
        F.nanvl("forecast_same_day", F.lit(None).cast("double")).alias("_sd"),
    )
    da_err = F.when(value.isNotNull(), F.abs(F.col("_da") - value))
    sd_err = F.when(value.isNotNull(), F.abs(F.col("_sd") - value))
    agg = rows.groupBy("series_id").agg(
        F.count(da_err).alias("n_day_ahead"),
        F.avg(da_err).alias("mae_day_ahead"),
        F.count(sd_err).alias("n_same_day"),
        F.avg(sd_err).alias("mae_same_day"),
        F.avg(F.when(da_err.isNotNull(), value)).alias("mean_day_ahead"),
        F.avg(F.when(sd_err.isNotNull(), value)).alias("mean_same_day"),
    )
    return agg.select(
        "*",
        percent_of("mae_day_ahead", "mean_day_ahead").alias("rel_mae_day_ahead"),
        percent_of("mae_same_day", "mean_same_day").alias("rel_mae_same_day"),
    )

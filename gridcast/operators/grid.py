"""The complete quarter-hour grid of every series, and reports on it.

Every row-offset feature (lags, rolling means, horizon targets, the weekly
fill) counts rows, so it is only a time offset on a complete grid with one
row per slot.  :func:`regularize_grid` builds that grid: one row per quarter
hour from each series' first to its last delivered slot, carrying the current
value of the slot, null when it was never delivered, delivered empty or NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import SLOT_MINUTES
from gridcast.functions.calendar import slot_number
from gridcast.operators.blocks import DEFAULT_BLOCK_SLOTS, spread_by, with_block_copies
from gridcast.sources.feed import DELIVERY_ORDER, current_readings, nan_to_null

def quarter_hour() -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(15))


def one_day() -> F.Column:
    return F.make_dt_interval(F.lit(1))


def series_spans(feed: DataFrame) -> DataFrame:
    """First and last delivered slot and the zone of each series.

    Reads only ``series_id``, ``zone_id`` and ``ts`` and aggregates map-side,
    so it stays cheap even over the whole feed.
    """
    return feed.groupBy("series_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("zone_id").alias("zone_id"),
    )


def _grid_slots(spans: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Explode each span into its quarter hours, a day at a time.

    Exploding days first keeps each generated array small (at most 96 slots)
    whatever the length of the span.
    """
    first, last = F.col("first_ts"), F.col("last_ts")
    lo = first if start is None else F.greatest(first, F.lit(start).cast("timestamp_ntz"))
    hi = last if end is None else F.least(last, F.lit(end).cast("timestamp_ntz") - quarter_hour())
    bounded = spans.select("series_id", "zone_id", "first_ts", "last_ts", lo.alias("_lo"), hi.alias("_hi"))
    days = bounded.where(F.col("_lo") <= F.col("_hi")).select(
        "*", F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("_day")
    )
    # The few span rows would otherwise stay in one task, which then makes every slot.
    days = spread_by(days, "series_id", F.trunc("_day", "month"))
    slots = days.select(
        "series_id",
        "zone_id",
        "first_ts",
        "last_ts",
        "_lo",
        "_hi",
        F.explode(
            F.sequence(
                F.greatest(F.col("_day").cast("timestamp_ntz"), F.col("_lo")),
                F.least(F.col("_day").cast("timestamp_ntz") + one_day() - quarter_hour(), F.col("_hi")),
                quarter_hour(),
            )
        ).alias("ts"),
    )
    return slots.drop("_lo", "_hi")


def _on_grid(ts: str, first_ts: str) -> F.Column:
    """Whether a time is a slot of the grid that begins at ``first_ts``: the first day counts from there, others from midnight."""
    day = F.to_date(ts).cast("timestamp_ntz")
    after = F.timestamp_diff("MICROSECOND", F.greatest(day, F.col(first_ts)), F.col(ts))
    return (after % F.lit(SLOT_MINUTES * 60_000_000) == 0) & (F.col(ts) <= day + one_day() - quarter_hour())


def grid_from_current(
    current: DataFrame,
    spans: DataFrame,
    start: str | None = None,
    end: str | None = None,
    keep_span: bool = False,
) -> DataFrame:
    """Lay current readings onto the complete grid of each series' span."""
    readings = current.select("series_id", "ts", "value", F.lit(True).alias("delivered"))
    grid = _grid_slots(spans, start, end).join(readings, ["series_id", "ts"], "left")
    cols = [
        "series_id",
        "zone_id",
        "ts",
        "value",
        F.coalesce(F.col("delivered"), F.lit(False)).alias("delivered"),
    ]
    if keep_span:
        cols += ["first_ts", "last_ts"]
    return grid.select(*cols)


def regularize_grid(
    feed: DataFrame,
    start: str | None = None,
    end: str | None = None,
    keep_span: bool = False,
) -> DataFrame:
    """Put every series on a complete quarter-hour grid.

    Output: ``series_id, zone_id, ts, value, delivered`` (plus ``first_ts`` and
    ``last_ts`` with ``keep_span``).

    Without a range, the spans are taken from the current readings themselves,
    so the feed is scanned and shuffled once and the plan reuses that exchange.
    ``start``/``end`` restrict the emitted slots to ``start <= ts < end``: the
    readings are then filtered before the shuffle (the filter reaches the
    Parquet scan) while the spans still come from the whole feed, reading only
    ``series_id``, ``zone_id`` and ``ts``.
    """
    if start is None and end is None:
        current = current_readings(feed)
        return grid_from_current(current, series_spans(current), keep_span=keep_span)
    readings = feed
    if start is not None:
        readings = readings.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        readings = readings.where(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    return grid_from_current(current_readings(readings), series_spans(feed), start, end, keep_span)


#: The widest reach any window operator needs: a week behind, a day ahead.
FULL_REACH = {"behind": 672, "ahead": 96}


def blocked_grid(
    feed: DataFrame, behind: int = 672, ahead: int = 96, block_slots: int = DEFAULT_BLOCK_SLOTS
) -> DataFrame:
    """The complete grid already spread over time blocks, built with one large shuffle.

    Generated grid slots and raw feed rows are unioned, copied into the
    neighbouring blocks that need them (``behind``/``ahead`` slots of
    overlap), shuffled once by ``(series_id, block)``, and reduced to one row
    per slot in place: the slot's current value (latest ``loaded_at``, then
    larger ``batch_id``; NaN is null) and whether it was delivered.  The
    result keeps that partitioning, so the window operators of
    :mod:`gridcast.operators.windows` and :mod:`gridcast.operators.features`
    run on it without another exchange.  Columns: ``series_id, zone_id, ts,
    value, delivered, first_ts, last_ts, _block, _home``.
    """
    reach = max(block_slots, behind, ahead)
    spans = series_spans(feed)
    slots = _grid_slots(spans, None, None).select(
        "series_id",
        "zone_id",
        "ts",
        "first_ts",
        "last_ts",
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(0).alias("_delivery"),
    )
    rows = feed.select(
        "series_id",
        F.lit(None).cast("string").alias("zone_id"),
        "ts",
        F.lit(None).cast("timestamp_ntz").alias("first_ts"),
        F.lit(None).cast("timestamp_ntz").alias("last_ts"),
        nan_to_null("value").alias("value"),
        "loaded_at",
        "batch_id",
        F.lit(1).alias("_delivery"),
    )
    spread = with_block_copies(slots.unionByName(rows), "ts", behind, ahead, reach)
    spread = spread_by(spread, "series_id", "_block")
    order = F.struct("_delivery", "loaded_at", "batch_id")
    return spread.groupBy("series_id", "_block", "ts").agg(
        F.max("zone_id").alias("zone_id"),
        F.max_by("value", order).alias("value"),
        (F.max("_delivery") == 1).alias("delivered"),
        F.max("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("_home").alias("_home"),
    ).select("series_id", "zone_id", "ts", "value", "delivered", "first_ts", "last_ts", "_block", "_home")


def grid_completeness_report(feed: DataFrame) -> DataFrame:
    """Per series: span, slots, delivered, missing, null values, exact repeats, revisions.

    ``n_repeat`` counts rows that exactly copy another feed row (all copies
    after the first); ``n_revised`` counts slots delivered by two or more
    distinct batches.  The feed is collapsed to its distinct rows once, and
    these to one row per slot that has its current value and both counts.
    Slots of the grid are counted where they are made; only delivered ones move.
    """
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    slots = distinct_rows.groupBy("series_id", "ts").agg(
        F.max_by(nan_to_null("value"), F.struct(*DELIVERY_ORDER)).alias("value"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        (F.min("batch_id") < F.max("batch_id")).alias("_revised"),
    )
    spans = slots.groupBy("series_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("_repeats").alias("n_repeat"),
        F.count_if("_revised").alias("n_revised"),
    )
    n_slots = _grid_slots(spans.withColumn("zone_id", F.lit(None)), None, None).groupBy("series_id").agg(F.count("*").alias("n_slots"))
    delivered = slots.join(spans.select("series_id", "first_ts"), "series_id").where(_on_grid("ts", "first_ts"))
    counts = delivered.groupBy("series_id").agg(F.count("*").alias("n_delivered"), F.count_if(F.col("value").isNull()).alias("n_null"))
    out = spans.join(n_slots, "series_id").join(counts, "series_id")
    return out.select(
        "series_id",
        "first_ts",
        "last_ts",
        "n_slots",
        "n_delivered",
        (F.col("n_slots") - F.col("n_delivered")).alias("n_missing"),
        "n_null",
        F.coalesce(F.col("n_repeat"), F.lit(0)).cast("bigint").alias("n_repeat"),
        F.coalesce(F.col("n_revised"), F.lit(0)).cast("bigint").alias("n_revised"),
    )


def missing_slot_runs(feed: DataFrame) -> DataFrame:
    """Every maximal run of consecutive grid slots whose value is null, per series.

    Runs are found with the gaps-and-islands rule: along a series, null slots
    that belong to one run share ``slot_number - rank among null slots``.  The
    ranking window sees only the null rows of a series, which are bounded by
    the series' span (at most 35,040 per year), never by how often it was
    delivered.
    """
    grid = regularize_grid(feed).where(F.col("value").isNull())
    slot = slot_number("ts")
    ranked = grid.withColumn(
        "_island",
        slot - F.row_number().over(Window.partitionBy("series_id").orderBy("ts")),
    )
    return ranked.groupBy("series_id", "_island").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_slots"),
        F.count_if(~F.col("delivered")).alias("n_undelivered"),
    ).drop("_island")


__all__ = [
    "series_spans",
    "grid_from_current",
    "regularize_grid",
    "grid_completeness_report",
    "missing_slot_runs",
    "nan_to_null",
]

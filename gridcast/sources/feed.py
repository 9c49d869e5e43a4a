"""The metering feed and its current state.

The feed delivers quarter-hour readings in batches.  A day can arrive late,
twice (exact copies) or be re-stated by a later batch.  The current value of a
slot is the row with the latest ``loaded_at``; a tie goes to the larger
``batch_id``.  Exact copies share both, so they collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = [
    "series_id",
    "zone_id",
    "ts",
    "value",
    "forecast_day_ahead",
    "forecast_same_day",
    "loaded_at",
    "batch_id",
]

#: Order in which deliveries supersede each other.
DELIVERY_ORDER = ["loaded_at", "batch_id"]


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so averages and sums skip it instead of turning NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Keep, for every key, the values of the row that is greatest in ``order``.

    ``max_by`` is a regular aggregate, so Spark combines map-side before the
    shuffle: a key that is delivered many times still moves one row per map
    task, and a hot key never gathers its raw rows into one task.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(payload, rank).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carry])


def delivered_readings(feed: DataFrame) -> DataFrame:
    """All delivered rows with NaN values as null, to be merged into a table that keeps the latest row of each slot."""
    return feed.withColumn("value", nan_to_null("value"))


def current_readings(feed: DataFrame) -> DataFrame:
    """One current row per ``(series_id, ts)``; NaN values become null.

    Undelivered slots are absent; see :func:`gridcast.operators.grid.regularize_grid`
    for the complete grid.
    """
    carry = [c for c in FEED_COLUMNS if c not in ("series_id", "ts")]
    current = latest_per_key(feed, ["series_id", "ts"], DELIVERY_ORDER, carry)
    return current.select(
        "series_id",
        "zone_id",
        "ts",
        nan_to_null("value").alias("value"),
        "forecast_day_ahead",
        "forecast_same_day",
        "loaded_at",
        "batch_id",
    )

"""Time-block partitioning for row-offset windows over long series.

Lags, leads and rolling means need the rows just before and after each row of
a series.  A window partitioned by the series key alone puts a whole series in
one task, so one long or dense series would bound the job.  Instead each row
is assigned to a block of ``block_slots`` consecutive quarter hours and also
copied into the neighbouring block when it lies within ``behind`` slots of
that block's start (as history) or ``ahead`` slots of its end (as future).
A window partitioned by ``(keys, block)`` then sees every row a block's own
rows need, and each task holds at most ``block_slots + behind + ahead`` rows
per series.  Only rows in their home block are kept afterwards.

The blocks are aligned on absolute slot numbers, so the plan needs no per-series
bounds and the copies are made by a narrow ``explode`` before the single
shuffle.  Row offsets equal time offsets because the input is a complete grid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.functions.calendar import slot_number

#: Eight weeks of quarter hours: with a week of history and a day of future
#: copied in, each block carries about 14% extra rows.
DEFAULT_BLOCK_SLOTS = 8 * 672


def with_block_copies(df: DataFrame, ts: str, behind: int, ahead: int, block_slots: int) -> DataFrame:
    """Add ``_home`` (the row's own block) and one row per ``_block`` that needs it (narrow, no shuffle)."""
    if behind > block_slots or ahead > block_slots:
        raise ValueError("block_slots must cover the window's reach behind and ahead")
    slot = slot_number(ts)
    home: Column = F.floor(slot / block_slots)
    offset = slot - home * block_slots
    targets = [home]
    if behind > 0:
        targets.append(F.when(offset >= block_slots - behind, home + 1))
    if ahead > 0:
        targets.append(F.when(offset < ahead, home - 1))
    out = df.withColumn("_home", home)
    if len(targets) == 1:
        return out.withColumn("_block", F.col("_home"))
    return out.withColumn("_block", F.explode(F.array_compact(F.array(*targets))))


def spread_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Deal rows out by ``keys`` into all shuffle partitions of the session.

    Spark joins partitions that are small when they are moved. The steps on
    blocks widen or multiply their rows afterwards, so the number is fixed here.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


@dataclass
class Blocked:
    """A DataFrame spread over time blocks, with the window to use on it."""

    df: DataFrame
    window: WindowSpec

    def home(self, df: DataFrame) -> DataFrame:
        """Keep each row once, in its own block, and drop the helper columns."""
        return df.where(F.col("_block") == F.col("_home")).drop("_block", "_home")


def spread_over_blocks(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    behind: int = 0,
    ahead: int = 0,
    block_slots: int | None = DEFAULT_BLOCK_SLOTS,
) -> Blocked:
    """Assign rows to time blocks with ``behind``/``ahead`` slots of overlap.

    With ``block_slots=None`` the window is partitioned by ``keys`` only (one
    partition per series), which is simpler and fine for short series.
    """
    if "_block" in df.columns and "_home" in df.columns:
        # Already spread (for example by ``blocked_grid``) with enough reach.
        return Blocked(df, Window.partitionBy(*keys, "_block").orderBy(ts))
    if block_slots is None:
        out = df.withColumn("_home", F.lit(0)).withColumn("_block", F.lit(0))
        return Blocked(out, Window.partitionBy(*keys).orderBy(ts))
    out = with_block_copies(df, ts, behind, ahead, block_slots)
    # An input already partitioned by the series key would satisfy the window
    # as it is and keep each series in one task; the explicit exchange on
    # (keys, block) is what spreads one long series over many tasks.
    out = spread_by(out, *keys, "_block")
    return Blocked(out, Window.partitionBy(*keys, "_block").orderBy(ts))

"""Positions and running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


#: The key of a null group.
NO_GROUP = "-"


def group_key(value: Column) -> Column:
    """``value`` as a text that is never null and sorts by code point, null first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(NO_GROUP))


def with_running_total(rows: DataFrame, group: str, order: list[str], size: str | None = None) -> DataFrame:
    """Add ``start``, the sizes of all rows before a row in its group, and ``total``, those of the whole group.

    Without ``size`` every row counts 1, so ``start`` is its position from 0. ``group`` must not be null; rows that are
    equal in ``order`` (nulls first) keep some fixed order. The rows are cut into ranges of about equal length, whatever
    the groups, and only one sum per range and group is ordered beyond a range, so a group may hold any share of the rows.
    """
    source = stored(rows, "unordered").withColumn("_tie", F.monotonically_increasing_id())
    keys = [group, *order, "_tie"]
    ranged = source.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged.withColumn("_size", F.lit(1).cast("long") if size is None else F.col(size).cast("long")), "ordered")
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", group).agg(F.sum("_size").alias("_sum")).select(
        "_range", group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"), F.sum("_sum").over(whole).alias("total")
    )
    inside = Window.partitionBy("_range", group).orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    found = placed.join(sums, ["_range", group]).withColumn("start", F.col("_before") + F.col("_inside"))
    return found.select(*rows.columns, "start", "total")

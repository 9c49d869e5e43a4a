"""Readings that look wrong against the series' usual level, for review before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reading_anomalies(current: DataFrame, spike: float = 5.0) -> DataFrame:
    """Outage zeros, and readings above ``spike`` times the usual level of their slot of the week.

    The usual level is the median of the series' readings at the same weekday and time of day; where it is not
    above 0, nothing is reported.  A window partition holds one row per week of one series.
    """
    readings = current.where(F.col("value").isNotNull()).select("series_id", "ts", "value")
    slot = Window.partitionBy("series_id", F.weekday("ts"), F.hour("ts"), F.minute("ts"))
    rated = readings.withColumn("usual", F.median("value").over(slot)).where("usual > 0")
    kind = F.when(F.col("value") == 0, "zero").when(F.col("value") > spike * F.col("usual"), "spike")
    return rated.select(
        "series_id", "ts", kind.alias("kind"), "value", "usual", (F.col("value") / F.col("usual")).alias("ratio")
    ).where("kind is not null")

"""Properties: one series never affects another, and results do not depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.features import temporal_features, training_table
from gridcast.operators.grid import regularize_grid
from gridcast.sources.tables import FEED_SCHEMA

START = dt.datetime(2023, 4, 1)


def made_up_feed(spark, seed: int, series: dict[str, int]):
    """Made-up deliveries: gaps, NaN, exact copies and later revisions of some slots."""
    rng = random.Random(seed)
    rows = []
    for sid, days in series.items():
        for i in range(days * 96):
            if rng.random() < 0.02:
                continue
            ts = START + dt.timedelta(minutes=15 * i)
            v = rng.choice([None, float("nan")]) if rng.random() < 0.03 else float(rng.randint(50, 150))
            loaded = ts + dt.timedelta(hours=30)
            row = (sid, "Z01", ts, v, None, None, loaded, 1000 + i // 96)
            rows.append(row)
            if rng.random() < 0.02:
                rows.append(row)
            if rng.random() < 0.02:
                rows.append((sid, "Z01", ts, float(rng.randint(50, 150)), None, None,
                             loaded + dt.timedelta(days=2), 5000 + i // 96))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, FEED_SCHEMA)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_series_do_not_affect_each_other(spark):
    both = made_up_feed(spark, 11, {"a": 12, "b": 9})
    alone = both.where(F.col("series_id") == "a")
    together = temporal_features(regularize_grid(both).select("series_id", "ts", "value"))
    single = temporal_features(regularize_grid(alone).select("series_id", "ts", "value"))
    assert same(together.where(F.col("series_id") == "a"), single)


def test_order_and_partitioning_do_not_matter(spark):
    feed = made_up_feed(spark, 5, {"a": 10, "b": 10, "c": 3})
    first = training_table(regularize_grid(feed).select("series_id", "ts", "value"), split_ts="2023-04-08 00:00:00")
    shuffled = feed.repartition(7).orderBy(F.rand(3))
    second = training_table(regularize_grid(shuffled).select("series_id", "ts", "value"), split_ts="2023-04-08 00:00:00")
    assert same(first, second)


def test_future_values_never_change_features(spark):
    feed = made_up_feed(spark, 9, {"a": 10})
    cut = START + dt.timedelta(days=8)
    grid = regularize_grid(feed).select("series_id", "ts", "value")
    changed = grid.withColumn("value", F.when(F.col("ts") > F.lit(cut), F.lit(-1.0)).otherwise(F.col("value")))
    keep = F.col("ts") <= F.lit(cut)
    assert same(temporal_features(grid).where(keep), temporal_features(changed).where(keep))

"""The forecast bundle: current forecasts with their aligned actuals, stored as a table.

The bundle is written partitioned by ``model``, so an evaluation of one
model reads only its own files, and is read back with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.calendar import shift_slots

BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("origin_ts", T.TimestampNTZType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("target_ts", T.TimestampNTZType()),
        T.StructField("y_pred", T.DoubleType()),
        T.StructField("y_true", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)


def bundle(current: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each forecast with its target slot and the current actual there (null if none)."""
    rows = current.select(
        "series_id", "model", "origin_ts", "h", "y_pred", shift_slots("origin_ts", F.col("h")).alias("target_ts")
    )
    truth = actuals.select("series_id", F.col("ts").alias("target_ts"), F.col("value").alias("y_true"))
    return rows.join(truth, ["series_id", "target_ts"], "left")


def write_bundle(current: DataFrame, actuals: DataFrame, path: str) -> None:
    out = bundle(current, actuals).select(*[f.name for f in BUNDLE_SCHEMA.fields])
    out.write.mode("overwrite").partitionBy("model").parquet(path)


def read_bundle(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BUNDLE_SCHEMA).parquet(path)

"""Schemas and readers for the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Schemas are declared here rather than inferred, so a file stream can
read the same tables and a schema drift fails loudly at the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("forecast_day_ahead", T.DoubleType()),
        T.StructField("forecast_same_day", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("origin_ts", T.TimestampNTZType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("y_pred", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

BLOCK_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("active_from", T.DateType()),
        T.StructField("active_to", T.DateType()),
        T.StructField("capacity_mw", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "load_series": FEED_SCHEMA,
    "forecasts": FORECAST_SCHEMA,
    "refresh_forecasts": FORECAST_SCHEMA,
    "load_blocks": BLOCK_LINES_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "zones": ZONES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_series")


def read_forecasts(spark: SparkSession, data_dir: str, name: str = "forecasts") -> DataFrame:
    return read_table(spark, data_dir, name)


def read_block_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_blocks")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables without an explicit path
    put them here, so every executor and a restarted driver can read them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output path or "
            "configure a shared checkpoint folder for the session"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder path for one run of a job (not created here)."""
    root = base.rstrip("/") if base else f"{shared_dir(spark)}/gridcast"
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


class ScratchTables:
    """Intermediate tables of one job, in a new folder of their own; it removes only what it wrote there itself."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._folder, self._written = spark, fresh_dir(spark, name), set()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` and read them back, which cuts their lineage."""
        path = f"{self._folder}/{name}"
        rows.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self, name: str) -> None:
        self._written.remove(name)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

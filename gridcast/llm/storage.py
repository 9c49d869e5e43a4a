"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; where that is unset, the SQL warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


@contextmanager
def _without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a query's shuffle files when the query ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str, last_use: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the rows it held, not the steps before, and rows
    numbered or sampled in ``df`` keep their values however often they are read. With ``last_use``, for a ``df`` that isn't
    used again, the shuffle files it took are removed at once, where they would stay until Spark's driver collects garbage.
    """
    path = f"{shared_folder(df.sparkSession)}/gridcast-llm/{name}-{uuid.uuid4().hex}"
    with _without_leftovers(df.sparkSession) if last_use else nullcontext():
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Tables for functions that run in Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.session import share_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, read so that workers can import this package."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")

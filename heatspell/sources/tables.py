"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

"""Publishing a table folder so that readers switch to the new content at once.

Each publication is written to its own version folder; a one-line pointer
file, replaced by a rename, names the current version.  A reader therefore
sees either the old or the new table, never a half-written one, and a
failed write leaves the old version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from heatspell.sources import fs

POINTER_NAME = "_CURRENT"


def publish(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and make it current; returns its folder."""
    spark = df.sparkSession
    root = table_root.rstrip("/")
    version = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{version}")
    fs.write_text(spark, f"{root}/{POINTER_NAME}", version)
    return f"{root}/{version}"


def current_version(spark: SparkSession, table_root: str) -> str | None:
    name = fs.read_text(spark, f"{table_root.rstrip('/')}/{POINTER_NAME}")
    return None if name is None else f"{table_root.rstrip('/')}/{name.strip()}"


def read_current(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)

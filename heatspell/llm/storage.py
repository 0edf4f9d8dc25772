"""Intermediate tables in the folder that the cluster shares between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatspell.sources import fs


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a new Parquet folder under ``spark.checkpoint.dir`` and reads it back.

    The result no longer depends on the work that made it: a lost executor
    costs a re-read, and values such as generated row ids stay as written.
    """
    spark = df.sparkSession
    path = fs.fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

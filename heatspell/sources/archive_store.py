"""The record archive: a Parquet dataset of episode records plus a manifest.

The manifest is a small JSON file written *after* the data, naming the
parameters the archive was built with.  A folder without a manifest, or
with a manifest of other parameters, is an incomplete or foreign build and
is rebuilt.  Records are few (one row per episode), so the archive is not
partitioned; date-range reads still prune row groups through pushed filters.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from heatspell.functions import iso_text
from heatspell.sources import fs

RECORD_SCHEMA = StructType(
    [
        StructField("station", StringType()),
        StructField("from_inclusive", DateType()),
        StructField("to_inclusive", DateType()),
        StructField("duration", LongType()),
        StructField("number_tropical_days", LongType()),
        StructField("max_temperature", DoubleType()),
    ]
)

MANIFEST_NAME = "_heatspell_manifest.json"


def write_records(records: DataFrame, path: str) -> None:
    """Store records at ``path``, replacing what was there.

    An empty result still leaves a readable dataset.
    """
    typed = records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA])
    typed.write.mode("overwrite").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored archive with the record schema, also when it holds no records."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    text = fs.read_text(spark, f"{path.rstrip('/')}/{MANIFEST_NAME}")
    return None if text is None else json.loads(text)


def write_manifest(spark: SparkSession, path: str, params: dict) -> None:
    fs.write_text(spark, f"{path.rstrip('/')}/{MANIFEST_NAME}", json.dumps(params, sort_keys=True))


def invalidate_manifest(spark: SparkSession, path: str) -> None:
    """Mark a build as in progress, so an interrupted rebuild is never taken as complete."""
    if fs.exists(spark, path):
        fs.write_text(spark, f"{path.rstrip('/')}/{MANIFEST_NAME}", json.dumps({"state": "building"}))


def store_with_manifest(spark: SparkSession, records: DataFrame, path: str, params: dict) -> DataFrame:
    """Write records, then the manifest, and return the stored rows read back."""
    invalidate_manifest(spark, path)
    write_records(records, path)
    write_manifest(spark, path, params)
    return read_records(spark, path)


def materialize_once(
    spark: SparkSession,
    path: str,
    params: dict,
    build: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """The archive at ``path``, built with ``build()`` only when needed.

    A completed build whose manifest equals ``params`` is read back without
    calling ``build``.  The archive is rebuilt when the folder is absent or
    empty, has no manifest, has other parameters, or ``refresh`` is set.
    The old manifest is removed before rebuilding, so a failed rebuild is
    never mistaken for a completed one.
    """
    wanted = json.loads(json.dumps(params, sort_keys=True))
    if not refresh and read_manifest(spark, path) == wanted:
        return read_records(spark, path)
    return store_with_manifest(spark, build(), path, wanted)


def records_as_json(records: DataFrame) -> DataFrame:
    """One JSON object per record: ISO dates, integer counts, the temperature as a number."""
    obj = F.struct(
        F.col("station"),
        iso_text(F.col("from_inclusive")).alias("from_inclusive"),
        iso_text(F.col("to_inclusive")).alias("to_inclusive"),
        F.col("duration").cast("bigint").alias("duration"),
        F.col("number_tropical_days").cast("bigint").alias("number_tropical_days"),
        F.col("max_temperature").cast("double").alias("max_temperature"),
    )
    return records.select(F.to_json(obj).alias("json"))


def export_records_json(records: DataFrame, path: str) -> None:
    """Write records as JSON lines (text files) into the new folder ``path``."""
    records_as_json(records).write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("json"))

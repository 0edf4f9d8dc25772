"""Current tables from the changes that the streaming jobs append.

A table root holds one folder of changes for each checkpoint that has fed
it, and a small file that lists them.  A stream with a new checkpoint also
reads its predecessor's changed days, as a second source, so the newest
folder always holds everything.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatspell.sources import fs
from heatspell.streaming.station_state import CHANGES, NEVER

_LIST = "_STREAMS"


def _streams(spark: SparkSession, table_root: str) -> list[dict]:
    return json.loads(fs.read_text(spark, f"{table_root.rstrip('/')}/{_LIST}") or "[]")


def changes_folder(spark: SparkSession, table_root: str, checkpoint_dir: str) -> tuple[str, str | None]:
    """Where the stream of a checkpoint writes, and its predecessor's folder, if any.

    A checkpoint that has not started yet gets a new folder, also when an
    earlier one had the same path.
    """
    root, checkpoint = table_root.rstrip("/"), checkpoint_dir.rstrip("/")
    streams = _streams(spark, root)
    if fs.exists(spark, f"{checkpoint}/metadata"):
        for stream in reversed(streams):
            if stream["checkpoint"] == checkpoint:
                return stream["folder"], stream["previous"]
    written = [s["folder"] for s in streams if fs.exists(spark, s["folder"])]
    stream = {
        "checkpoint": checkpoint,
        "folder": f"{root}/changes-{len(streams):05d}",
        "previous": written[-1] if written else None,
    }
    fs.write_text(spark, f"{root}/{_LIST}", json.dumps([*streams, stream]))
    return stream["folder"], stream["previous"]


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(folder)


def _newest(spark: SparkSession, table_root: str) -> DataFrame:
    folders = [s["folder"] for s in _streams(spark, table_root) if fs.exists(spark, s["folder"])]
    return _changes(spark, folders[-1]) if folders else spark.createDataFrame([], CHANGES)


def read_daily_max(spark: SparkSession, table_root: str) -> DataFrame:
    """The highest maximum seen for each station and day."""
    return (
        _newest(spark, table_root).where("station IS NOT NULL")
        .select("station", F.explode("days").alias("d"))
        .groupBy("station", F.date_from_unix_date("d.day").alias("obs_date"))
        .agg(F.max("d.max_temperature").alias("max_temperature"))
    )


def _current_runs(spark: SparkSession, table_root: str) -> DataFrame:
    """The hot runs that each station's last change left."""
    return (
        _newest(spark, table_root).where("runs IS NOT NULL").groupBy("station")
        .agg(F.max_by("runs", "version").alias("runs"))
        .select("station", F.explode("runs").alias("r"))
    )


def read_records(spark: SparkSession, table_root: str) -> DataFrame:
    """The heatwave records over everything the streams have read."""
    return _current_runs(spark, table_root).where("r.closed").select(
        "station",
        F.date_from_unix_date("r.first").alias("from_inclusive"),
        F.date_from_unix_date("r.last").alias("to_inclusive"),
        "r.duration", "r.number_tropical_days", "r.max_temperature",
    )


def read_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """One alert per run that meets the rule, ended or not.

    ``rule_met_on`` is the day on which the run met it; ``alerted_at`` is
    when enough readings had arrived to know, null for sources without
    arrival times.
    """
    return _current_runs(spark, table_root).select(
        "station",
        F.date_from_unix_date("r.first").alias("from_inclusive"),
        F.date_from_unix_date("r.rule_met_on").alias("rule_met_on"),
        F.when(F.col("r.alerted_at") < NEVER, F.timestamp_micros("r.alerted_at")).alias("alerted_at"),
    )


def read_processed_files(spark: SparkSession, table_root: str) -> DataFrame:
    """The raw files whose lines the archive holds; Spark commits both together."""
    folders = [s["folder"] for s in _streams(spark, table_root) if fs.exists(spark, s["folder"])]
    listed = _changes(spark, folders[0]) if folders else spark.createDataFrame([], CHANGES)
    for folder in folders[1:]:
        listed = listed.unionByName(_changes(spark, folder))
    return listed.select(F.explode("files").alias("file_path")).distinct()

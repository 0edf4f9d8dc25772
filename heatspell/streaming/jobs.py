"""Streaming jobs: daily maxima and episode records kept current from arriving data.

Every job takes a checkpoint folder; a restarted job resumes from it
without losing or repeating input.  ``available_now=True`` processes all
input present and stops (for scheduled runs); otherwise the query keeps
running with the given processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from heatspell.functions import is_usable_temperature, utc_date
from heatspell.operators import ingest
from heatspell.params import DEFAULT_LAYOUT, DEFAULT_RULE, EpisodeRule, FixedWidthLayout
from heatspell.sources.gzip_text import NEVER_TOO_OLD, OBSERVATION_GLOB, batch_limit, stream_gzip_text
from heatspell.streaming.station_state import CHANGES, observed, station_changes
from heatspell.streaming.tables import changes_folder


def stream_readings(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed rows arriving as Parquet files in ``source_dir``, in arrival order of the files."""
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", NEVER_TOO_OLD)
    return reader.options(**batch_limit(max_files_per_trigger)).load(source_dir)


def _append(changes: DataFrame, folder: str, checkpoint_dir: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        changes.writeStream.queryName(name).format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).option("path", folder)
        .trigger(**trigger).start()
    )


def _trigger(available_now: bool, processing_time: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": processing_time}


def _follow_stations(
    spark: SparkSession, observations: DataFrame, table_root: str, checkpoint_dir: str,
    rule: EpisodeRule, trigger: dict, name: str,
) -> StreamingQuery:
    folder, previous = changes_folder(spark, table_root, checkpoint_dir)
    if previous is not None:
        earlier = spark.readStream.schema(CHANGES).option("maxFileAge", NEVER_TOO_OLD).parquet(previous)
        observations = observations.unionByName(
            earlier.where("station IS NOT NULL")
            .select("station", F.explode("days").alias("d"))
            .select("station", "d.*", F.lit(None).cast("string").alias("file"))
        )
    return _append(station_changes(observations, rule), folder, checkpoint_dir, trigger, name)


def run_feed_stream(
    readings: DataFrame,
    table_root: str,
    checkpoint_dir: str,
    rule: EpisodeRule = DEFAULT_RULE,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep daily maxima, heatwave records and alerts current from a stream of feed rows.

    ``heatspell.streaming.tables`` reads the three tables.  Late rows are
    never dropped; runs that they extend, split, join or cancel are replaced.
    """
    temperature = F.col("temperature")
    day = utc_date(F.col("obs_ts"), readings.schema["obs_ts"].dataType)
    seen_at = F.unix_micros(F.col("received_at").cast("timestamp"))
    observations = readings.where(F.col("station").isNotNull() & is_usable_temperature(temperature)).select(
        "station", *observed(day, temperature, seen_at, F.lit(None), rule)
    )
    trigger = _trigger(available_now, processing_time)
    return _follow_stations(
        readings.sparkSession, observations, table_root, checkpoint_dir, rule, trigger, "feed"
    )


def run_archive_build_stream(
    spark: SparkSession,
    root: str,
    table_root: str,
    checkpoint_dir: str,
    rule: EpisodeRule = DEFAULT_RULE,
    layout: FixedWidthLayout = DEFAULT_LAYOUT,
    pattern: str = OBSERVATION_GLOB,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "10 minutes",
) -> StreamingQuery:
    """Keep the archive current as raw gzip files arrive under ``root``.

    A restarted build skips the files it has finished.  Their list is written
    with the changes that they cause, so both are committed together.
    """
    lines = ingest.with_observation(stream_gzip_text(spark, root, pattern, max_files_per_trigger), layout)
    kept = F.col("observation")
    # Lines without an observation stay, without a station, so that their file is listed too.
    observations = lines.select(
        kept["station"].alias("station"),
        *observed(kept["obs_date"], kept["temperature"], F.lit(None).cast("bigint"), F.col("file_path"), rule),
    )
    trigger = _trigger(available_now, processing_time)
    return _follow_stations(spark, observations, table_root, checkpoint_dir, rule, trigger, "archive-build")


def watermarked_daily_max(readings: DataFrame, delay: str = "2 days") -> DataFrame:
    """Daily maxima per station with an event-time watermark on ``obs_ts``.

    State for a day is kept until the watermark (latest reading time seen
    minus ``delay``) passes the day's end; the day is then emitted once and
    its state dropped.  A reading that arrives after its day was emitted is
    dropped; one older than the watermark whose day is still held in state
    may still be counted, as Spark guarantees only the first.  The state is
    bounded by the days still open.
    """
    ts_type = readings.schema["obs_ts"].dataType
    usable = readings.where(is_usable_temperature(F.col("temperature")))
    return (
        usable.withWatermark("obs_ts", delay)
        .groupBy(F.window("obs_ts", "1 day"), F.col("station"))
        .agg(F.max("temperature").alias("max_temperature"))
        .select(
            "station",
            utc_date(F.col("window.start"), ts_type).alias("obs_date"),
            "max_temperature",
        )
    )


def run_watermarked_daily_max(
    readings: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    delay: str = "2 days",
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Append each finished day's maximum to a Parquet folder once the watermark passes it."""
    trigger = _trigger(available_now, processing_time)
    return _append(watermarked_daily_max(readings, delay), output_dir, checkpoint_dir, trigger, "watermarked-daily-max")

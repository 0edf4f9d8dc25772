"""Jobs that build, query, export and reconcile the episode archive.

The archive is built from raw fixed-width lines: either gzip files under a
root folder (``build_archive`` and friends) or a table of lines
(``raw_lines``), which hold the same text.  Builds are one lazy plan (scan,
parse, daily maximum, detection, write) with one action and no rows
collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatspell.operators import ingest, records, reports, requests, runs, series
from heatspell.operators.runs import RECORD_COLUMNS
from heatspell.params import DEFAULT_LAYOUT, DEFAULT_RULE, EpisodeRule, FixedWidthLayout
from heatspell.plans.feed_jobs import feed_heatwave_records, readings_daily_max
from heatspell.sources import archive_store, fs, versioned
from heatspell.sources.gzip_text import OBSERVATION_GLOB, scan_gzip_text
from heatspell.sources.tables import read_table


def build_params(
    root: str,
    stations: Iterable[str] | None,
    rule: EpisodeRule,
    layout: FixedWidthLayout,
    pattern: str = OBSERVATION_GLOB,
) -> dict:
    """The parameters that identify a build, as stored in the archive manifest."""
    return {
        "root": root,
        "pattern": pattern,
        "stations": None if stations is None else sorted(stations),
        "rule": rule.as_dict(),
        "layout": layout.__dict__.copy(),
    }


def records_from_files(
    spark: SparkSession,
    root: str,
    stations: Iterable[str] | None = None,
    rule: EpisodeRule = DEFAULT_RULE,
    layout: FixedWidthLayout = DEFAULT_LAYOUT,
    pattern: str = OBSERVATION_GLOB,
) -> DataFrame:
    """Records of every (or the named) station, from the gzip files under ``root``.

    ``pattern`` may narrow the folders read, but a narrower set of months
    turns runs that cross its edges into open runs, which are not records;
    narrow the records, not the input, to query a period.
    """
    lines = scan_gzip_text(spark, root, pattern)
    return runs.heatwave_records(ingest.daily_max_from_raw(lines, layout, stations), rule)


def build_archive(
    spark: SparkSession,
    root: str,
    output_path: str,
    stations: Iterable[str] | None = None,
    rule: EpisodeRule = DEFAULT_RULE,
    layout: FixedWidthLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build the archive from raw gzip files and store it with its manifest.

    Returns the stored archive read back.  With no station list every
    station is kept.
    """
    stations = None if stations is None else list(stations)
    params = build_params(root, stations, rule, layout)
    built = records_from_files(spark, root, stations, rule, layout)
    return archive_store.store_with_manifest(spark, built, output_path, params)


def archive_once(
    spark: SparkSession,
    root: str,
    output_path: str,
    stations: Iterable[str] | None = None,
    rule: EpisodeRule = DEFAULT_RULE,
    layout: FixedWidthLayout = DEFAULT_LAYOUT,
    refresh: bool = False,
) -> DataFrame:
    """The archive, built only when no completed build with equal parameters exists."""
    stations = None if stations is None else list(stations)
    params = build_params(root, stations, rule, layout)
    return archive_store.materialize_once(
        spark,
        output_path,
        params,
        lambda: records_from_files(spark, root, stations, rule, layout),
        refresh=refresh,
    )


def convert_raw_to_parquet(
    spark: SparkSession,
    root: str,
    output_path: str,
    layout: FixedWidthLayout = DEFAULT_LAYOUT,
    max_records_per_file: int = 5_000_000,
) -> DataFrame:
    """Convert the gzip files once into a typed observation table partitioned by year and month.

    Kept lines only (comments, unreadable and non-finite lines removed;
    repeated lines stay).  ``output_path`` must not exist yet.  The reading's own month decides the partition.
    Rows are rebalanced by month before the write, so that the number of files
    follows each month's data; files are capped in size.
    """
    obs = ingest.observations_from_lines(scan_gzip_text(spark, root), layout)
    typed = obs.select(
        "station",
        "obs_date",
        "temperature",
        F.year("obs_date").cast("int").alias("year"),
        F.month("obs_date").cast("int").alias("month"),
    )
    (
        typed.hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("year", "month")
        .parquet(output_path)
    )
    stored = spark.read.parquet(output_path)
    return stored.select(
        "station",
        "obs_date",
        "temperature",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    )


def records_from_observations(
    spark: SparkSession,
    observations_path: str,
    stations: Iterable[str] | None = None,
    rule: EpisodeRule = DEFAULT_RULE,
) -> DataFrame:
    """Records from the typed observation table written by ``convert_raw_to_parquet``.

    The fast path for repeated builds: the Parquet scan is splittable and
    reads three typed columns instead of parsing text, and a station list
    becomes a pushed filter.  The whole table is read on purpose: cutting
    the observations to a date range before detection would turn closed
    runs at the cut into open ones; filter the records instead.
    """
    obs = spark.read.parquet(observations_path).select("station", "obs_date", "temperature")
    if stations is not None:
        obs = obs.where(F.col("station").isin(list(stations)))
    return runs.heatwave_records(series.daily_max(obs), rule)


# ---------------------------------------------------------------------------
# Jobs over the table of raw lines


def raw_records(spark: SparkSession, tables_dir: str, rule: EpisodeRule = DEFAULT_RULE) -> DataFrame:
    """Records of every station from the table of raw lines."""
    lines = read_table(spark, tables_dir, "raw_lines")
    return runs.heatwave_records(ingest.daily_max_from_raw(lines), rule)


def raw_records_between(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | str | None = dt.date(2015, 6, 1),
    end: dt.date | str | None = dt.date(2021, 8, 31),
) -> DataFrame:
    """Records wholly inside the range, ranked by start; the range is checked first."""
    records.check_range(start, end)
    return records.records_between(raw_records(spark, tables_dir), start, end)


def raw_records_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the records as JSON lines to a folder and return the lines read back."""
    target = out_dir or fs.fresh_dir(spark, "records-json")
    archive_store.export_records_json(raw_records(spark, tables_dir), target)
    return archive_store.read_json_lines(spark, target)


def answer_logged_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answerable logged range request with the records it returns."""
    return requests.answer_range_requests(
        read_table(spark, tables_dir, "range_requests"), raw_records(spark, tables_dir)
    )


def logged_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answerable logged range request with its number of records."""
    return requests.range_request_counts(
        read_table(spark, tables_dir, "range_requests"), raw_records(spark, tables_dir)
    )


def refused_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged range requests that cannot be answered, with the reason."""
    return requests.rejected_range_requests(read_table(spark, tables_dir, "range_requests"))


# ---------------------------------------------------------------------------
# Record archives written by the feed


def stored_feed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed's records as a Parquet dataset (replacing it) and read them back."""
    target = out_dir or fs.fresh_dir(spark, "feed-records")
    archive_store.write_records(feed_heatwave_records(spark, tables_dir), target)
    return archive_store.read_records(spark, target)


def scanned_feed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feed's records in a fresh folder, then load that archive with the record schema."""
    return stored_feed_records(spark, tables_dir, out_dir)


# ---------------------------------------------------------------------------
# The legacy archive


def legacy_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows in the typed record schema; no row dropped."""
    return records.typed_records(read_table(spark, tables_dir, "legacy_archive"))


def legacy_checked(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed legacy rows with their list of violations of the default rule."""
    return records.validate_records(legacy_typed(spark, tables_dir), strict=strict)


def legacy_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed legacy rows without violations, each distinct row once."""
    return records.valid_distinct_records(legacy_checked(spark, tables_dir))


def publish_validated_archive(
    spark: SparkSession,
    tables_dir: str,
    archive_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Publish the valid legacy records and quarantine the others with their violations.

    The archive folder is replaced; the quarantine folder must not exist
    yet.  Returns the published archive read back.
    """
    base = fs.fresh_dir(spark, "legacy-publish") if archive_dir is None or quarantine_dir is None else None
    archive_dir = archive_dir or f"{base}/archive"
    quarantine_dir = quarantine_dir or f"{base}/quarantine"
    checked = legacy_checked(spark, tables_dir)
    records.invalid_records(checked).write.mode("errorifexists").parquet(quarantine_dir)
    archive_store.write_records(records.valid_distinct_records(checked), archive_dir)
    return archive_store.read_records(spark, archive_dir)


def merge_into_legacy_archive(
    spark: SparkSession, tables_dir: str, table_root: str | None = None
) -> DataFrame:
    """Upsert the raw-file build into the legacy archive, replacing whole stations.

    Every new record is kept (origin ``new``); a typed, de-duplicated legacy
    row is kept (origin ``legacy``) only when its station has no usable
    daily maximum in the raw lines, so a rebuilt station is replaced even if
    the new build found no record for it.  The merged table is published as
    a new version, so readers switch from the old content to the new at once.
    """
    lines = read_table(spark, tables_dir, "raw_lines")
    daily = ingest.daily_max_from_raw(lines)
    new = runs.heatwave_records(daily).select(*RECORD_COLUMNS, F.lit("new").alias("origin"))
    rebuilt = daily.select("station").distinct()
    kept = (
        legacy_typed(spark, tables_dir)
        .dropDuplicates()
        .join(rebuilt, "station", "left_anti")
        .select(*RECORD_COLUMNS, F.lit("legacy").alias("origin"))
    )
    merged = new.unionByName(kept)
    root = table_root or fs.fresh_dir(spark, "merged-archive")
    versioned.publish(merged, root)
    return versioned.read_current(spark, root)


def archive_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed and changed records between a fresh raw build and the published legacy archive.

    Compared per ``(station, from_inclusive)``; a key is changed when the
    old side holds several rows for it or any field differs (the peak
    rounded to one decimal).  Keys equal on both sides give no row.
    """
    new = raw_records(spark, tables_dir).select(
        "station",
        "from_inclusive",
        F.col("to_inclusive").alias("new_to"),
        F.col("duration").alias("new_duration"),
        F.col("number_tropical_days").alias("new_tropical"),
        F.round("max_temperature", 1).alias("new_peak"),
        F.lit(True).alias("in_new"),
    )
    old = legacy_valid(spark, tables_dir).groupBy("station", "from_inclusive").agg(
        F.count(F.lit(1)).alias("old_rows"),
        F.max("to_inclusive").alias("old_to"),
        F.max("duration").alias("old_duration"),
        F.max("number_tropical_days").alias("old_tropical"),
        F.max(F.round("max_temperature", 1)).alias("old_peak"),
    )
    both = new.join(old, ["station", "from_inclusive"], "full_outer")
    differs = (
        (F.col("old_rows") > 1)
        | ~F.col("new_to").eqNullSafe(F.col("old_to"))
        | ~F.col("new_duration").eqNullSafe(F.col("old_duration"))
        | ~F.col("new_tropical").eqNullSafe(F.col("old_tropical"))
        | ~F.col("new_peak").eqNullSafe(F.col("old_peak"))
    )
    status = (
        F.when(F.col("old_rows").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return both.select("station", "from_inclusive", status.alias("status")).where(
        F.col("status").isNotNull()
    )


# ---------------------------------------------------------------------------
# Both sources together


def all_sources_daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily series per station from the raw lines and the feed together."""
    raw_obs = ingest.parse_fixed_width(read_table(spark, tables_dir, "raw_lines"))
    feed_obs = series.observations_from_readings(read_table(spark, tables_dir, "readings"))
    return series.combine_daily_max(raw_obs, feed_obs)


def all_sources_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatwave records over the combined daily series."""
    return runs.heatwave_records(all_sources_daily_max(spark, tables_dir))


def unregistered_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station texts reporting data that the station register lacks, per source."""
    raw_daily = ingest.daily_max_from_raw(read_table(spark, tables_dir, "raw_lines"))
    return reports.unregistered_stations(
        {"raw": raw_daily, "feed": readings_daily_max(spark, tables_dir)},
        read_table(spark, tables_dir, "stations"),
    )

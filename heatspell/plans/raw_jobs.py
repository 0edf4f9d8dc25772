"""Jobs over raw fixed-width lines held in a table (``raw_lines``).

The same operators run on lines scanned from gzip files (see
``heatspell.sources.gzip_text``); the table form carries ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatspell.operators import ingest
from heatspell.sources import fs
from heatspell.sources.tables import read_table

MAIN_STATION = "4417_TX"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_lines")


def raw_without_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines minus comment lines."""
    return ingest.drop_comment_lines(raw_lines(spark, tables_dir))


def raw_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-comment raw line as typed station, date and temperature."""
    return ingest.parse_fixed_width(raw_lines(spark, tables_dir))


def raw_main_station(
    spark: SparkSession, tables_dir: str, stations: tuple[str, ...] = (MAIN_STATION,)
) -> DataFrame:
    """Parsed lines of the named stations only (exact, case-sensitive)."""
    return ingest.filter_station(raw_parsed(spark, tables_dir), stations)


def raw_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines with a real date and a finite temperature."""
    return ingest.drop_missing_readings(raw_parsed(spark, tables_dir))


def raw_daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One maximum per station and printed date over all raw lines."""
    return ingest.daily_max_from_raw(raw_lines(spark, tables_dir))


def raw_rejects_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write every rejected raw line with its reason to a new quarantine table, and read it back."""
    target = quarantine_dir or fs.fresh_dir(spark, "raw-line-rejects")
    ingest.raw_line_rejects(raw_lines(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def raw_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: lines, kept lines and rejected lines by reason."""
    return ingest.file_quality_report(raw_lines(spark, tables_dir))


def raw_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines delivered in a later month's folder than their own date."""
    return ingest.late_lines(raw_lines(spark, tables_dir))


def raw_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of raw files that hold the same observations under different paths."""
    return ingest.redelivered_files(raw_lines(spark, tables_dir))

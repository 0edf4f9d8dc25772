"""Gzip text observation files under ``<root>/1.0/1.0/YYYY/MM/<batch>/<name>.gz``.

Spark's text source decompresses by file extension.  A gzip file cannot be
split, so each file is read by one task; for repeated use convert the files
once to Parquet (``heatspell.plans.archive_jobs.convert_raw_to_parquet``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatspell.sources.fs import encoded_path

# Folder layout of the observation files below the root: year, month, batch, file.
OBSERVATION_GLOB = "1.0/1.0/*/*/*/*.gz"


def relative_path(file_path: Column, root_path: str) -> Column:
    """A file location made relative to the root it was found under, decoded to plain text.

    ``root_path`` is the root's URI-encoded absolute path (see
    ``fs.encoded_path``); it is found right after the scheme and authority
    of the location.  Spark reports locations URI-encoded (a space is
    ``%20``); the relative part is decoded, keeping a literal ``+``.
    """
    prefix = root_path.rstrip("/") + "/"
    at = F.instr(file_path, prefix)
    relative = F.when(at > 0, file_path.substr(at + len(prefix), F.lit(1 << 30))).otherwise(file_path)
    return F.url_decode(F.regexp_replace(relative, r"\+", "%2B"))


# Spark forgets streamed files after a week by default, and then skips new files
# that are older than that: a backfill or a copy that keeps its times would be lost.
NEVER_TOO_OLD = "36500d"

#: Bytes of new files that a batch of a stream takes.  Every batch has a cost of its own,
#: so their number must follow the amount of data, not the number of files it comes in.
BATCH_BYTES = 256 << 20


def batch_limit(max_files_per_trigger: int | None) -> dict[str, int]:
    """Options of a file stream for the size of its batches: so many files or, without a number, ``BATCH_BYTES``."""
    if max_files_per_trigger:
        return {"maxFilesPerTrigger": max_files_per_trigger}
    return {"maxBytesPerTrigger": BATCH_BYTES}


def _without_return(line: Column) -> Column:
    r"""A line without the carriage return of a ``\r\n`` ending; one inside the line stays."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def scan_gzip_text(spark: SparkSession, root: str, pattern: str = OBSERVATION_GLOB) -> DataFrame:
    r"""Every line of every file matching ``root/pattern``, with the file it came from.

    Comment and empty lines are kept and text is byte for byte, without the
    line break (``\n`` or ``\r\n``; a lone ``\r`` is text).  ``file_path`` is relative to ``root``.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/{pattern}", lineSep="\n")
    return lines.select(
        relative_path(F.col("_metadata.file_path"), encoded_path(spark, root)).alias("file_path"),
        _without_return(F.col("value")).alias("value"),
    )


def stream_gzip_text(
    spark: SparkSession, root: str, pattern: str = OBSERVATION_GLOB, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same lines as a stream: new files are picked up as they arrive.

    The streaming file source records every file it has processed in the
    query's checkpoint, so a restarted query never reads a file twice.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", NEVER_TOO_OLD)
    lines = reader.options(**batch_limit(max_files_per_trigger)).load(f"{root.rstrip('/')}/{pattern}")
    return lines.select(
        relative_path(F.col("_metadata.file_path"), encoded_path(spark, root)).alias("file_path"),
        _without_return(F.col("value")).alias("value"),
    )

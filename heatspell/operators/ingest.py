"""Raw fixed-width lines -> typed observations, and the quality of those lines.

A *lines* table has a ``value`` column holding one text line, plus any
identifying columns (``file_path``, ``line_no``), which are carried through.
Every step is a projection or filter over the lines, so parsing stays inside
one whole-stage-codegen span right after the scan and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatspell.functions import (
    decimal_number,
    fixed_field,
    is_comment,
    is_usable_temperature,
    iso_date,
)
from heatspell.operators.series import daily_max
from heatspell.params import DEFAULT_LAYOUT, FixedWidthLayout

# Reasons a raw line does not become an observation, in the order they are
# tested; the first that applies is reported.
REJECT_REASONS = [
    "comment",
    "empty",
    "bad_date",
    "missing_temperature",
    "bad_temperature",
    "non_finite",
]

OBSERVATION_FIELDS = ["station", "obs_date", "temperature"]


def _carried(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "value"]


def drop_comment_lines(lines: DataFrame, prefix: str = "#") -> DataFrame:
    """Lines whose very first character is not the comment prefix.

    A line that starts with a space and then ``#`` is kept, as is an empty line.
    """
    return lines.where(~is_comment(F.col("value"), prefix))


def _fields(value: Column, layout: FixedWidthLayout) -> dict[str, Column]:
    temperature_text = fixed_field(value, layout.temperature_start, layout.temperature_width)
    date_text = fixed_field(value, layout.date_start, layout.date_width, trim=False)
    return {
        "station": fixed_field(value, layout.station_start, layout.station_width),
        "date_text": date_text,
        "obs_date": iso_date(date_text),
        "temperature_text": temperature_text,
        "temperature": decimal_number(temperature_text),
    }


def parse_fixed_width(lines: DataFrame, layout: FixedWidthLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Non-comment lines as ``station, obs_date, temperature``; no other row is dropped.

    ``station`` is right-trimmed only (case and leading spaces are kept, blank
    gives an empty string).  ``obs_date`` is null unless the date field is a
    real ``yyyy-MM-dd`` date.  ``temperature`` is null when blank or not a
    number; ``NaN`` and ``-Infinity`` texts parse to those values.
    """
    f = _fields(F.col("value"), layout)
    return drop_comment_lines(lines, layout.comment_prefix).select(
        *_carried(lines),
        f["station"].alias("station"),
        f["obs_date"].alias("obs_date"),
        f["temperature"].alias("temperature"),
    )


def filter_station(observations: DataFrame, stations: Iterable[str]) -> DataFrame:
    """Observations of the named stations only, by exact case-sensitive match."""
    return observations.where(F.col("station").isin(list(stations)))


def drop_missing_readings(observations: DataFrame) -> DataFrame:
    """Observations with a date and a usable (present, finite) temperature."""
    return observations.where(
        F.col("obs_date").isNotNull() & is_usable_temperature(F.col("temperature"))
    )


def observations_from_lines(
    lines: DataFrame,
    layout: FixedWidthLayout = DEFAULT_LAYOUT,
    stations: Iterable[str] | None = None,
) -> DataFrame:
    """Kept observations of raw lines, optionally of some stations only."""
    obs = drop_missing_readings(parse_fixed_width(lines, layout))
    if stations is not None:
        obs = filter_station(obs, stations)
    return obs


def daily_max_from_raw(
    lines: DataFrame,
    layout: FixedWidthLayout = DEFAULT_LAYOUT,
    stations: Iterable[str] | None = None,
) -> DataFrame:
    """One maximum per station and printed date, from raw lines of every station.

    Files, folders, repeated lines and late delivery do not matter: the
    maximum ignores duplicates and order.

    Each field is parsed once per line (see ``series.daily_max``).
    """
    obs = parse_fixed_width(lines, layout)
    if stations is not None:
        obs = filter_station(obs, stations)
    return daily_max(obs.select(*OBSERVATION_FIELDS))


def classify_lines(lines: DataFrame, layout: FixedWidthLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every line with ``reason``: why it is rejected, or null when it is kept.

    The fields are parsed in one projection and the reason is derived from
    the parsed columns in a second one, so each field is parsed once per
    line and the generated code stays small enough to be compiled.
    """
    value = F.col("value")
    f = _fields(value, layout)
    parsed = lines.select(
        "*",
        f["obs_date"].alias("_obs_date"),
        f["temperature_text"].alias("_temperature_text"),
        f["temperature"].alias("_temperature"),
    )
    t = F.col("_temperature")
    reason = (
        F.when(is_comment(value, layout.comment_prefix), F.lit("comment"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(F.col("_obs_date").isNull(), F.lit("bad_date"))
        .when(F.col("_temperature_text") == "", F.lit("missing_temperature"))
        .when(t.isNull(), F.lit("bad_temperature"))
        .when(~is_usable_temperature(t), F.lit("non_finite"))
    )
    return parsed.select(*lines.columns, reason.alias("reason"))


def raw_line_rejects(lines: DataFrame, layout: FixedWidthLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every line that does not become an observation, with the first reason that applies."""
    return (
        classify_lines(lines, layout)
        .where(F.col("reason").isNotNull())
        .select(*_carried(lines), "reason")
    )


def file_quality_report(lines: DataFrame, layout: FixedWidthLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per file: all lines, kept lines and rejected lines per reason.

    One conditional aggregate; partial aggregation runs before the shuffle, so
    a very large file costs no more than its share of the scan.
    """
    reason = F.col("reason")
    return (
        classify_lines(lines, layout)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(reason.isNull()).alias("kept"),
            *[F.count_if(reason == r).alias(r) for r in REJECT_REASONS],
        )
    )


# Delivery folders are <root>/1.0/1.0/YYYY/MM/<batch>/<file>.gz; the YYYY/MM
# parts name the month the file was delivered.
FOLDER_MONTH_PATTERN = r"(^|/)1\.0/1\.0/([0-9]{4})/([0-9]{2})/"


def folder_month(file_path: Column) -> Column:
    """First day of the delivery month named by a file's folder."""
    year = F.regexp_extract(file_path, FOLDER_MONTH_PATTERN, 2)
    month = F.regexp_extract(file_path, FOLDER_MONTH_PATTERN, 3)
    return iso_date(F.concat_ws("-", year, month, F.lit("01")))


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def late_lines(lines: DataFrame, layout: FixedWidthLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Kept lines delivered in a folder month later than the month of their own date."""
    obs = observations_from_lines(lines, layout)
    fm = folder_month(F.col("file_path"))
    late = obs.select(
        *[c for c in obs.columns if c not in OBSERVATION_FIELDS],
        "station",
        "obs_date",
        fm.alias("folder_month"),
        (_month_index(fm) - _month_index(F.col("obs_date"))).cast("bigint").alias("months_late"),
    )
    return late.where(F.col("months_late") >= 1)


def with_observation(lines: DataFrame, layout: FixedWidthLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Lines with ``observation``: the station, date and temperature of a kept line, null for any other."""
    f = _fields(F.col("value"), layout)
    parsed = lines.select("*", *[f[c].alias(c) for c in OBSERVATION_FIELDS])
    kept = (
        ~is_comment(F.col("value"), layout.comment_prefix)
        & F.col("obs_date").isNotNull() & is_usable_temperature(F.col("temperature"))
    )
    # Adding zero makes the negative zero a plain one.
    fields = F.struct("station", "obs_date", (F.col("temperature") + F.lit(0.0)).alias("temperature"))
    return parsed.select(*lines.columns, F.when(kept, fields).alias("observation"))


def redelivered_files(lines: DataFrame, layout: FixedWidthLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Unordered pairs of distinct file paths that hold the same observations.

    Two files match when they have the same line numbers and at each of them
    the same station, date and temperature, or no observation in either: a
    second delivery may differ in fields that no job reads.  Files without
    any observation match only when all their lines are equal.

    Files are first fingerprinted by line count and two order-independent
    hashes, computed as partial aggregates.  Every file of a fingerprint is
    then compared line by line with one of them, so many copies of a file
    cost one comparison each; only names are paired.
    """
    parsed = with_observation(lines.select("file_path", "line_no", "value"), layout)
    observed = F.count("observation") > 0

    def hashes(content: str) -> Column:
        first, second = F.xxhash64("line_no", content), F.xxhash64(F.lit("second hash"), content, "line_no")
        return F.struct(F.sum(first.cast("decimal(20,0)")).alias("sum"), F.bit_xor(second).alias("xor"))

    fingerprints = parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        observed.alias("observed"),
        F.when(observed, hashes("observation")).otherwise(hashes("value")).alias("content"),
    )
    same = ["lines", "observed", "content"]
    groups = fingerprints.groupBy(*same).agg(F.min("file_path").alias("first"), F.count("*").alias("files"))
    copies = fingerprints.join(groups.where("files > 1"), same).select("file_path", "first", "lines", "observed")
    others = copies.where("file_path != first")
    first_lines = parsed.select(
        F.col("file_path").alias("first"), "line_no",
        F.col("value").alias("first_value"), F.col("observation").alias("first_observation"),
    )
    agree = F.col("observation").eqNullSafe(F.col("first_observation")) & (
        F.col("observed") | (F.col("value") == F.col("first_value"))
    )
    equal = (
        others.join(parsed, "file_path")
        .join(first_lines, ["first", "line_no"])
        .groupBy("file_path", "first", "lines")
        .agg(F.count_if(agree).alias("equal_lines"))
        .where(F.col("equal_lines") == F.col("lines"))
        .select("file_path", "first", "lines")
    )
    files = equal.unionByName(equal.select(F.col("first").alias("file_path"), "first", "lines").distinct())
    a = files.select(F.col("file_path").alias("file_a"), "first", "lines")
    b = files.select(F.col("file_path").alias("file_b"), "first")
    return a.join(b, "first").where("file_a < file_b").select("file_a", "file_b", "lines")

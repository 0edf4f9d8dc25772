"""Episode records: date-range filters, ordering, typing of stored rows, validation.

A *records* table has ``station, from_inclusive, to_inclusive, duration,
number_tropical_days, max_temperature``.  Date bounds test containment, never
overlap, and records are never clipped.  Filters on real ``DATE`` columns
reach the Parquet scan of a stored archive as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatspell.functions import iso_date
from heatspell.operators.ordering import global_position
from heatspell.operators.runs import RECORD_COLUMNS
from heatspell.params import DEFAULT_RULE, EpisodeRule


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def records_from(records: DataFrame, start: dt.date | str) -> DataFrame:
    """Records that start on or after ``start``; an earlier start is dropped even if it ends later."""
    return records.where(F.col("from_inclusive") >= F.lit(_as_date(start)))


def records_to(records: DataFrame, end: dt.date | str) -> DataFrame:
    """Records that end on or before ``end``; a later end is dropped even if it starts earlier."""
    return records.where(F.col("to_inclusive") <= F.lit(_as_date(end)))


def check_range(start: dt.date | str | None, end: dt.date | str | None) -> tuple:
    """Parsed bounds; raises ValueError when both are given and start is not before end."""
    s, e = _as_date(start), _as_date(end)
    if s is not None and e is not None and s >= e:
        raise ValueError(f"from_inclusive ({s}) must be before to_inclusive ({e})")
    return s, e


def records_between(
    records: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Records wholly inside an optional range, with their 1-based ``position``.

    The range is checked before any data is touched.  ``position`` ranks by
    start date, then station, across all stations; it is computed without
    funnelling rows through a single task.  Computing it checkpoints the
    range-partitioned rows when this function is called (see
    ``ordering.global_position``), so the session needs a checkpoint folder.
    """
    s, e = check_range(start, end)
    kept = records
    if s is not None:
        kept = records_from(kept, s)
    if e is not None:
        kept = records_to(kept, e)
    return global_position(kept, [F.col("from_inclusive"), F.col("station")])


def sort_records(records: DataFrame) -> DataFrame:
    """Records with ``position``: the 1-based rank of the start among the station's records."""
    w = Window.partitionBy("station").orderBy("from_inclusive")
    return records.select(*records.columns, F.row_number().over(w).cast("bigint").alias("position"))


def records_bridging_gaps(records: DataFrame) -> DataFrame:
    """Records whose calendar span is longer than their observed days.

    ``missing_days`` = span in calendar days minus ``duration``.
    """
    span = F.datediff("to_inclusive", "from_inclusive") + 1
    return records.where(span > F.col("duration")).select(
        *records.columns, (span - F.col("duration")).cast("bigint").alias("missing_days")
    )


def typed_records(stored: DataFrame) -> DataFrame:
    """Stored rows with text dates and single-precision peaks, in the record schema.

    Dates become ``DATE`` only when the text is exactly ``yyyy-MM-dd`` naming
    a real day, else null; the peak is widened exactly to double.  No row is
    dropped.
    """
    return stored.select(
        F.col("station").cast("string").alias("station"),
        iso_date(F.col("from_inclusive").cast("string")).alias("from_inclusive"),
        iso_date(F.col("to_inclusive").cast("string")).alias("to_inclusive"),
        F.col("duration").cast("bigint").alias("duration"),
        F.col("number_tropical_days").cast("bigint").alias("number_tropical_days"),
        F.col("max_temperature").cast("double").alias("max_temperature"),
    )


def violations(rule: EpisodeRule = DEFAULT_RULE):
    """Array of violation codes of a record row, in a fixed order; empty when valid.

    A null field gives only its ``missing_`` code.  Limits are inclusive.
    """
    codes = [
        F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in RECORD_COLUMNS[1:]
    ] + [
        F.when(F.col("duration") < rule.min_days, F.lit(f"duration_below_{rule.min_days}")),
        F.when(
            F.col("number_tropical_days") < rule.min_tropical,
            F.lit(f"tropical_below_{rule.min_tropical}"),
        ),
        F.when(
            F.col("max_temperature") < float(rule.tropical),
            F.lit(f"peak_below_{rule.tropical:g}"),
        ),
    ]
    return F.array_compact(F.array(*codes))


def validate_records(
    records: DataFrame, rule: EpisodeRule = DEFAULT_RULE, strict: bool = False
) -> DataFrame:
    """Every row with ``violations``; in strict mode the job fails on the first violation."""
    checked = records.select(*records.columns, violations(rule).alias("violations"))
    if strict:
        failure = F.raise_error(
            F.concat(
                F.lit("invalid record of station "),
                F.coalesce(F.col("station"), F.lit("?")),
                F.lit(": "),
                F.array_join("violations", ", "),
            )
        )
        checked = checked.where(F.when(F.size("violations") > 0, failure).isNull())
    return checked


def valid_distinct_records(checked: DataFrame) -> DataFrame:
    """Rows without violations, each distinct row once."""
    return (
        checked.where(F.size("violations") == 0).select(*RECORD_COLUMNS).dropDuplicates()
    )


def invalid_records(checked: DataFrame) -> DataFrame:
    """Rows with at least one violation, with their violations."""
    return checked.where(F.size("violations") > 0)

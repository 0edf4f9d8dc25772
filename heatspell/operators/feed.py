"""The live reading feed: re-sent and repeated rows, and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id`` with its first arrival and number of copies.

    Copies agree on station, time and temperature, so any of them may be
    kept; ``max`` keeps null and NaN temperatures as they are.  A partial
    aggregate runs before the shuffle, so repeated rows never cross the
    network more than once per input partition.
    """
    return readings.groupBy("reading_id").agg(
        F.max("station").alias("station"),
        F.max("obs_ts").alias("obs_ts"),
        F.max("temperature").alias("temperature"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


MICROS_PER_HOUR = 3_600_000_000


def late_readings(readings: DataFrame, more_than_hours: float = 24.0) -> DataFrame:
    """Readings whose first arrival came more than ``more_than_hours`` after they were taken.

    ``hours_late`` is fractional; exactly the limit is not late.
    """
    first = readings.groupBy("reading_id").agg(
        F.max("station").alias("station"),
        F.max("obs_ts").alias("obs_ts"),
        F.min("received_at").alias("first_received_at"),
    )
    lag_micros = F.unix_micros("first_received_at") - F.unix_micros("obs_ts")
    hours = lag_micros.cast("double") / F.lit(float(MICROS_PER_HOUR))
    return first.where(lag_micros > F.lit(int(more_than_hours * MICROS_PER_HOUR))).select(
        "reading_id", "station", "obs_ts", "first_received_at", hours.alias("hours_late")
    )

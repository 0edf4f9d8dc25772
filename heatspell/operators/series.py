"""Observations and daily series.

An *observation* table has ``station, obs_date, temperature``; a *daily
series* has ``station, obs_date, max_temperature`` with one row per station
and day on which at least one usable temperature was observed.

The daily maximum is the reduction that makes everything after it cheap: it
runs as a partial aggregate before the shuffle, so only one row per station,
day and input partition crosses the network, and each station's series is at
most one row per calendar day (about 36,500 rows per century) however many
readings the station sends.  That bound is what lets the window operators
below partition by station alone without salting, even when one station
sends a third of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatspell.functions import is_usable_temperature, utc_date

DAILY_COLUMNS = ["station", "obs_date", "max_temperature"]


def observations_from_readings(
    readings: DataFrame,
    station: str = "station",
    timestamp: str = "obs_ts",
    temperature: str = "temperature",
) -> DataFrame:
    """Feed rows as observations: station, UTC date of the reading, temperature.

    Unusable temperatures (null, NaN, infinite) are removed here, before any
    shuffle.  Re-sent readings and copies stay; they cannot change a maximum.
    """
    ts_type = readings.schema[timestamp].dataType
    return readings.where(is_usable_temperature(F.col(temperature))).select(
        F.col(station).alias("station"),
        utc_date(F.col(timestamp), ts_type).alias("obs_date"),
        F.col(temperature).cast("double").alias("temperature"),
    )


def daily_max(observations: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """One row per key and day: the day's largest usable temperature.

    Rows without a date or with an unusable temperature are ignored, so the
    result does not depend on duplicates or input order.  Such rows are
    turned into nulls (which ``max`` skips) rather than filtered out first:
    a filter would be pushed below the projections that parse the fields and
    make Spark evaluate the parsing twice.  Station-days left without any
    usable value are dropped after the partial aggregate.
    """
    t = F.col("temperature")
    usable = F.when(F.col("obs_date").isNotNull() & is_usable_temperature(t), t)
    return (
        observations.select(*keys, "obs_date", usable.alias("temperature"))
        .groupBy(*keys, "obs_date")
        .agg(F.max("temperature").alias("max_temperature"))
        .where(F.col("max_temperature").isNotNull())
    )


def daily_max_of_readings(readings: DataFrame) -> DataFrame:
    """Daily maxima of the live feed, by station and UTC day."""
    return daily_max(observations_from_readings(readings))


def series_window(keys: tuple[str, ...] = ("station",)) -> Window:
    """Each key's days in date order; windows over it look at observed rows."""
    return Window.partitionBy(*keys).orderBy("obs_date")


def previous_day_value(daily: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Adds ``previous_max``: the maximum of the key's previous observed day.

    Days without readings are skipped, however many; null on the first day.
    """
    return daily.withColumn("previous_max", F.lag("max_temperature").over(series_window(keys)))


def next_day_value(daily: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Adds ``next_max``: the maximum of the key's next observed day; null on the last."""
    return daily.withColumn("next_max", F.lead("max_temperature").over(series_window(keys)))


def forward_rolling_min(
    daily: DataFrame, n: int = 5, keys: tuple[str, ...] = ("station",)
) -> DataFrame:
    """Adds ``forward_min``: lowest maximum over this and the next ``n - 1`` observed days.

    Near the end of a series fewer rows exist and the minimum is over those.
    """
    frame = series_window(keys).rowsBetween(Window.currentRow, n - 1)
    return daily.withColumn("forward_min", F.min("max_temperature").over(frame))


def trailing_rolling_min(
    daily: DataFrame, n: int = 5, keys: tuple[str, ...] = ("station",)
) -> DataFrame:
    """Adds ``trailing_min``: lowest maximum over this and the previous ``n - 1`` observed days."""
    frame = series_window(keys).rowsBetween(-(n - 1), Window.currentRow)
    return daily.withColumn("trailing_min", F.min("max_temperature").over(frame))


def filter_warm_days(daily: DataFrame, warm: float = 25.0) -> DataFrame:
    """Days whose maximum reaches ``warm`` (inclusive)."""
    return daily.where(F.col("max_temperature") >= F.lit(warm))


def combine_daily_max(*observation_sets: DataFrame) -> DataFrame:
    """One daily series from several observation sources.

    The sources are unioned *before* the reduction, so the combined series
    costs one aggregate and one shuffle, and a station-day present in several
    sources keeps the largest maximum.  Station texts are matched exactly.
    """
    cols = ["station", "obs_date", "temperature"]
    union = observation_sets[0].select(*cols)
    for other in observation_sets[1:]:
        union = union.unionByName(other.select(*cols))
    return daily_max(union)

"""Stations seen together as regions: shared heatwaves and gaps filled from neighbours.

A station belongs to the region of the register row with exactly its code.
What a region has in common is kept per calendar day, so that these tables
grow with the calendar and the number of regions, not with the stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatspell.operators.series import DAILY_COLUMNS, series_window

T = "max_temperature"


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``region`` from the station register; null where the station or its region is unknown."""
    return df.join(stations.select("station", "region"), "station", "left")


def lower_median(value: str) -> Column:
    """Aggregate: the middle value, the lower one of two.  Memory follows the distinct values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")


def regional_heatwaves(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Every record with the regional heatwave it belongs to and the number of records it overlaps.

    Records overlap when they share a region and a calendar day; records
    linked by overlaps, also through others, form one regional heatwave.
    Records are never paired.  Per region and day the starts and ends so far
    are counted: a record overlaps all that started by its last day, less
    those that ended before its first, and a new heatwave begins on a day on
    which all earlier records have ended.  Two records of one station never
    share a day, so every overlap is between stations.
    """
    # Few rows, used four times below.
    placed = with_region(records.select("station", "from_inclusive", "to_inclusive", T), stations).checkpoint()
    located = placed.where(F.col("region").isNotNull())
    edges = located.select(
        "region",
        F.explode(
            F.array(
                F.struct(F.col("from_inclusive").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                F.struct(F.col("to_inclusive").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
            )
        ).alias("edge"),
    ).select("region", "edge.*")
    by_day = Window.partitionBy("region").orderBy("day")
    days = (
        edges.groupBy("region", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("started", F.sum("starts").over(by_day))
        .withColumn("ended_before", F.sum("ends").over(by_day) - F.col("ends"))
        .withColumn("first_of_heatwave", F.col("started") - F.col("starts") == F.col("ended_before"))
        .withColumn("heatwave_from", F.last(F.when(F.col("first_of_heatwave"), F.col("day")), True).over(by_day))
    )
    linked = located.join(
        days.select("region", F.col("day").alias("from_inclusive"), "heatwave_from", "ended_before"),
        ["region", "from_inclusive"],
    ).join(days.select("region", F.col("day").alias("to_inclusive"), "started"), ["region", "to_inclusive"])
    heatwaves = linked.groupBy("region", "heatwave_from").agg(
        F.max("to_inclusive").alias("heatwave_to"), F.count_distinct("station").alias("stations")
    )
    grouped = linked.join(heatwaves, ["region", "heatwave_from"]).withColumn(
        "overlapping_records", F.col("started") - F.col("ended_before") - 1
    )
    alone = placed.where(F.col("region").isNull()).select(
        "*",
        F.col("from_inclusive").alias("heatwave_from"),
        F.col("to_inclusive").alias("heatwave_to"),
        F.lit(1).cast("bigint").alias("stations"),
        F.lit(0).cast("bigint").alias("overlapping_records"),
    )
    columns = [*placed.columns, "heatwave_from", "heatwave_to", "stations", "overlapping_records"]
    return grouped.select(*columns).unionByName(alone.select(*columns))


def fill_missing_days(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """The daily series with days missing inside each station's span estimated from its region.

    The estimate is the region's median maximum of that date plus the median
    difference between the station and its region, to two decimals.  Only
    observed days enter the medians.  A day stays missing when the station
    has no region or the region has no maximum on that date.  Adds ``filled``.
    """
    series = with_region(daily.select(*DAILY_COLUMNS), stations)
    levels = series.where(F.col("region").isNotNull()).groupBy("region", "obs_date").agg(lower_median(T).alias("level"))
    offsets = (
        series.join(levels, ["region", "obs_date"])
        .withColumn("difference", F.col(T) - F.col("level"))
        .groupBy("station").agg(lower_median("difference").alias("offset"))
    )
    previous = F.lag("obs_date").over(series_window())
    missing = (
        series.withColumn("previous", previous)
        .where(F.col("region").isNotNull() & (F.datediff("obs_date", "previous") > 1))
        .select(
            "station", "region",
            F.explode(F.sequence(F.date_add("previous", 1), F.date_sub("obs_date", 1))).alias("obs_date"),
        )
    )
    estimated = (
        missing.join(levels, ["region", "obs_date"]).join(offsets, "station")
        .select("station", "obs_date", F.round(F.col("level") + F.col("offset"), 2).alias(T), F.lit(True).alias("filled"))
    )
    return series.select(*DAILY_COLUMNS, F.lit(False).alias("filled")).unionByName(estimated)


def station_breaks(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """When each station's temperatures shifted most against the other stations of its region.

    Monthly means of the daily differences are split, in order, where both
    parts keep the least squared deviation from their own means; of equal
    splits the earliest counts.  Returns months, break_month (the first of
    the later part), shift (later less earlier mean) and share (of the
    squared deviation that the split explains).  Days on which the region has
    no other station are skipped, as are stations without a region and those
    whose monthly differences are all equal.

    Regions enter as sums per day, so stations are never paired.
    """
    series = with_region(daily.select(*DAILY_COLUMNS), stations).where(F.col("region").isNotNull())
    sums = series.groupBy("region", "obs_date").agg(F.sum(T).alias("total"), F.count("*").alias("n")).where("n > 1")
    others = (F.col("total") - F.col(T)) / (F.col("n") - 1)
    monthly = (
        series.join(sums, ["region", "obs_date"])
        .groupBy("station", F.trunc("obs_date", "month").alias("month")).agg(F.avg(F.col(T) - others).alias("difference"))
    )
    station = Window.partitionBy("station")
    ordered = station.orderBy("month")
    # Around the station's own mean, both parts have opposite sums, and one of them tells the split's worth.
    split = (
        monthly.withColumn("months", F.count("*").over(station))
        .withColumn("distance", F.col("difference") - F.avg("difference").over(station))
        .withColumn("whole", F.sum(F.col("distance") * F.col("distance")).over(station))
        .withColumn("equal", F.max("difference").over(station) == F.min("difference").over(station))
        .withColumn("earlier", F.row_number().over(ordered))
        .withColumn("sum", F.sum("distance").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("break_month", F.lead("month").over(ordered))
        .where(~F.col("equal") & F.col("break_month").isNotNull())
        .withColumn("later", F.col("months") - F.col("earlier"))
        .withColumn("explained", F.col("sum") * F.col("sum") * (1 / F.col("earlier") + 1 / F.col("later")))
    )
    best = Window.partitionBy("station").orderBy(F.desc("explained"), "break_month")
    return split.withColumn("nth", F.row_number().over(best)).where("nth = 1").select(
        "station", "months", "break_month",
        (-F.col("sum") / F.col("later") - F.col("sum") / F.col("earlier")).alias("shift"),
        (F.col("explained") / F.col("whole")).alias("share"),
    )

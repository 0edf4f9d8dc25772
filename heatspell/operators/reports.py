"""Summaries over records and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatspell.operators.runs import RECORD_COLUMNS
from heatspell.operators.series import series_window
from heatspell.params import DEFAULT_RULE, EpisodeRule

T = "max_temperature"


def yearly_heatwave_summary(records: DataFrame) -> DataFrame:
    """Per station and year of the start: records, their days, tropical days and peak."""
    return records.groupBy("station", F.year("from_inclusive").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("duration").cast("bigint").alias("heatwave_days"),
        F.sum("number_tropical_days").cast("bigint").alias("tropical_days"),
        F.max(T).alias("peak"),
    )


def rule_sensitivity(records_by_rule: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: how many records and stations it yields, their days and the longest record.

    Takes the output of ``runs.heatwave_records_by_rule``; rules that yield
    nothing appear with zero counts, so rule definitions can be compared.
    """
    per_rule = records_by_rule.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("station").alias("stations"),
        F.sum("duration").cast("bigint").alias("heatwave_days"),
        F.max("duration").alias("longest"),
    )
    return (
        rules.select(F.col("rule_id").cast("bigint").alias("rule_id"), "rule_name")
        .join(per_rule, "rule_id", "left")
        .select(
            "rule_id",
            "rule_name",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
            F.coalesce("heatwave_days", F.lit(0)).cast("bigint").alias("heatwave_days"),
            "longest",
        )
    )


def heatwave_degree_days(heatwave_days: DataFrame, rule: EpisodeRule = DEFAULT_RULE) -> DataFrame:
    """Per record: degree-days above the warm threshold, a severity measure.

    Takes the output of ``runs.heatwave_days``; the degree-days of a record
    are the sum over its observed days of ``max_temperature - warm``, and
    ``mean_excess`` is that sum divided by the record's observed days.
    """
    excess = F.col(T) - F.lit(float(rule.warm))
    return heatwave_days.groupBy("station", "from_inclusive").agg(
        F.count(F.lit(1)).alias("duration"),
        F.sum(excess).alias("degree_days"),
        F.avg(excess).alias("mean_excess"),
    )


def monthly_heatwave_days(heatwave_days: DataFrame) -> DataFrame:
    """Per station and calendar month: observed days inside a heatwave, and the tropical ones.

    Takes the output of ``runs.heatwave_days``; a record spanning two months
    counts its days in each month they fall in.
    """
    return heatwave_days.groupBy(
        "station",
        F.year("obs_date").cast("int").alias("year"),
        F.month("obs_date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("heatwave_days"),
        F.count_if("tropical").alias("tropical_days"),
        F.count_distinct("from_inclusive").alias("records"),
    )


def yearly_day_counts(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE) -> DataFrame:
    """Per station and calendar year: observed, warm and tropical days, and the hottest maximum."""
    t = F.col(T)
    return daily.groupBy("station", F.year("obs_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.count_if(t >= float(rule.warm)).alias("warm_days"),
        F.count_if(t >= float(rule.tropical)).alias("tropical_days"),
        F.max(t).alias("hottest"),
    )


def longest_heatwaves(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest records overall, ranked 1..k.

    The limit is the report.  Spark runs it as a distributed top-k: each
    partition keeps its own best ``k`` and only those are merged.
    """
    order = [
        F.col("duration").desc(),
        F.col(T).desc(),
        F.col("station").asc(),
        F.col("from_inclusive").asc(),
    ]
    top = records.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *RECORD_COLUMNS
    )


def top_heatwaves_per_station(records: DataFrame, k: int = 3) -> DataFrame:
    """Each station's ``k`` hottest records, ranked 1..k within the station.

    The rank filter lets Spark keep only ``k`` rows per station before the
    final sort (window group limit).
    """
    w = Window.partitionBy("station").orderBy(
        F.col(T).desc(), F.col("duration").desc(), F.col("from_inclusive").asc()
    )
    ranked = records.select(F.row_number().over(w).cast("int").alias("rank"), *RECORD_COLUMNS)
    return ranked.where(F.col("rank") <= k)


def heatwaves_by_region(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Per region and year of the start: records, distinct stations and heatwave days.

    A station without a register row, or with a null region, falls in the
    null region.  The register is joined as a dimension; adaptive execution
    broadcasts it when its measured size allows.
    """
    register = stations.select("station", "region").dropDuplicates(["station"])
    tagged = records.join(register, "station", "left")
    return tagged.groupBy("region", F.year("from_inclusive").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("station").alias("stations"),
        F.sum("duration").cast("bigint").alias("heatwave_days"),
    )


def concurrent_heatwaves(records: DataFrame) -> DataFrame:
    """For each calendar day covered by some record, the number of distinct stations covering it.

    Each record expands to its calendar span (days without readings
    included); the work is proportional to the covered days.
    """
    days = records.select(
        "station",
        F.explode(F.sequence("from_inclusive", "to_inclusive", F.expr("INTERVAL 1 DAY"))).alias(
            "obs_date"
        ),
    )
    return days.groupBy("obs_date").agg(F.count_distinct("station").alias("stations"))


def station_coverage(daily: DataFrame) -> DataFrame:
    """Per station: first and last observed day, observed days and days without readings."""
    agg = daily.groupBy("station").agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count(F.lit(1)).alias("observed_days"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return agg.select(
        "station",
        "first_day",
        "last_day",
        "observed_days",
        (span - F.col("observed_days")).cast("bigint").alias("missing_days"),
    )


def station_day_gaps(daily: DataFrame) -> DataFrame:
    """Stretches of calendar days without readings inside each station's observed span."""
    prev = F.lag("obs_date").over(series_window())
    with_prev = daily.select("station", "obs_date", prev.alias("previous_day"))
    gap = F.datediff("obs_date", "previous_day") - 1
    return with_prev.where(gap > 0).select(
        "station",
        F.date_add("previous_day", 1).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"),
        gap.cast("bigint").alias("days"),
    )


def approx_daily_max_quantiles(
    daily: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per station: the exact number of daily maxima and approximate percentiles.

    ``percentile_approx`` keeps a bounded sketch per station and merges
    partial sketches across partitions; with the default accuracy the rank
    error is at most n / 1,000, well inside a tolerance of 1% of n, while
    the sketch per station stays a tenth of Spark's default size.
    """
    names = [f"p{round(q * 100):d}" for q in quantiles]
    agg = daily.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(T, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        "station", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def unregistered_stations(daily_by_source: dict[str, DataFrame], stations: DataFrame) -> DataFrame:
    """Station texts with daily maxima that are not in the register, per source, with day counts.

    Case and leading spaces count.  The anti-join is on the exact text.
    """
    register = stations.select("station")
    parts = None
    for source, daily in daily_by_source.items():
        counted = (
            daily.join(register, "station", "left_anti")
            .groupBy("station")
            .agg(F.count(F.lit(1)).alias("days"))
            .select("station", F.lit(source).alias("source"), "days")
        )
        parts = counted if parts is None else parts.unionByName(counted)
    return parts


def rule_problems(rules: DataFrame) -> DataFrame:
    """Each episode rule with the list of its internal inconsistencies (empty when consistent)."""
    codes = F.array_compact(
        F.array(
            F.when(F.col("tropical") < F.col("warm"), F.lit("tropical_below_warm")),
            F.when(F.col("min_tropical") > F.col("min_days"), F.lit("min_tropical_above_min_days")),
            F.when(F.col("min_days") < 1, F.lit("min_days_below_1")),
            F.when(F.col("min_tropical") < 0, F.lit("min_tropical_below_0")),
        )
    )
    return rules.select("rule_id", "rule_name", codes.alias("problems"))

"""Daily maxima judged by the past: warm spells, the odds of a running heatwave and heat to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatspell.operators.regions import with_region
from heatspell.operators.runs import count_tropical_days, mark_warm_days
from heatspell.operators.series import series_window
from heatspell.params import DEFAULT_RULE, EpisodeRule

T = "max_temperature"
YEAR_DAYS = 365


def calendar_day(date: Column) -> Column:
    """The day of the year from 1 to 365; 29 February counts as 28 February."""
    leap = F.dayofyear(F.make_date(F.year(date), F.lit(12), F.lit(31))) > YEAR_DAYS
    day = F.dayofyear(date)
    return F.when(leap & (day > 59), day - 1).otherwise(day)


def warm_spell_index(
    daily: DataFrame, percent: int = 90, reach: int = 2, min_days: int = 6
) -> DataFrame:
    """Per station and year: observed days, hot days and hot days inside warm spells.

    A day is hot when its maximum exceeds the threshold of its calendar day:
    the smallest value that at least ``percent`` % of the station's maxima
    within ``reach`` calendar days, of any year, do not exceed.  The calendar
    is a circle, so 31 December and 1 January are neighbours.  A warm spell
    is a run of at least ``min_days`` hot days among the observed ones, and
    may touch the ends of the series.

    The series is dealt by station once.  Each day is then copied to the
    calendar days it counts for, and all windows work within the station; a
    sample holds one value per year and neighbouring day.
    """
    day = calendar_day(F.col("obs_date"))
    targets = F.array(*[F.pmod(day - 1 + F.lit(i), F.lit(YEAR_DAYS)) for i in range(-reach, reach + 1)])
    copies = (
        daily.select("station", "obs_date", T).repartition("station")
        .select("station", "obs_date", T, F.posexplode(targets).alias("copy", "target"))
    )
    sample = F.sort_array(F.collect_list(T).over(Window.partitionBy("station", "target")))
    # In whole numbers: the least rank that holds percent % of the sample.
    threshold = F.element_at("sample", F.floor((F.size("sample") * percent + 99) / 100).cast("int"))
    judged = (
        copies.withColumn("sample", sample).where(F.col("copy") == reach)
        .select("station", "obs_date", (F.col(T) > threshold).alias("hot"))
    )
    spell = F.count_if(~F.col("hot")).over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    length = F.count_if("hot").over(Window.partitionBy("station", "spell"))
    return (
        judged.withColumn("spell", spell)
        .withColumn("in_spell", F.col("hot") & (length >= min_days))
        .groupBy("station", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("observed_days"),
            F.count_if("hot").alias("hot_days"),
            F.count_if("in_spell").alias("spell_days"),
        )
    )


def heatwave_odds_by_stage(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE) -> DataFrame:
    """How often a closed warm run at a given stage went on to become a heatwave.

    On its k-th observed day a run is at the stage (k, tropical days among
    its first k).  One row per stage that a closed run passed: the runs, the
    heatwaves among them and their share.  Runs still open, or warm from the
    first observed day on, are left out.
    """
    tropical = F.lit(float(rule.tropical))
    run = Window.partitionBy("station", "run_id")
    so_far = run.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    closed = F.bool_or(F.col("next_max") < rule.warm).over(run)
    stages = mark_warm_days(daily, F.lit(float(rule.warm))).where("run_id > 0").select(
        F.count("*").over(so_far).alias("day"),
        count_tropical_days(tropical).over(so_far).alias("tropical_days"),
        ((F.count("*").over(run) >= rule.min_days)
         & (count_tropical_days(tropical).over(run) >= rule.min_tropical)).alias("heatwave"),
        closed.alias("closed"),
    )
    return (
        stages.where("closed").groupBy("day", "tropical_days")
        .agg(F.count("*").alias("runs"), F.count_if("heatwave").alias("heatwaves"))
        .withColumn("share", F.col("heatwaves") / F.col("runs"))
    )


def heat_return_levels(
    daily: DataFrame,
    stations: DataFrame,
    return_periods: tuple[int, ...] = (2, 5, 10, 20, 50, 100),
    min_summer_days: int = 46,
) -> DataFrame:
    """Per region, the daily maximum that a station reaches once in so many years.

    The sample holds the highest maximum of each station and year observed on
    at least ``min_summer_days`` days of June to August.  A Gumbel
    distribution is fitted by maximum likelihood: its scale is the only root
    of a rising function between zero and the mean excess over the smallest
    value, and is halved in on.  Regions with fewer than two different values
    are left out.

    A region is fitted from its distinct values and their counts, so its size
    follows the precision of the temperatures and not the number of stations.
    """
    yearly = (
        daily.groupBy("station", F.year("obs_date").alias("year"))
        .agg(F.max(T).alias("hottest"), F.count_if(F.month("obs_date").between(6, 8)).alias("summer_days"))
        .where(F.col("summer_days") >= min_summer_days)
    )
    samples = (
        with_region(yearly, stations).where(F.col("region").isNotNull())
        .groupBy("region", "hottest").agg(F.count("*").alias("n"))
        .groupBy("region").agg(
            F.sum("n").alias("station_years"),
            F.min("hottest").alias("least"),
            (F.sum(F.col("hottest") * F.col("n")) / F.sum("n")).alias("mean"),
            F.collect_list(F.struct("hottest", "n")).alias("values"),
        )
        .where(F.size("values") > 1)
    )
    # Values enter as excesses over the least one, which keeps the exponentials within bounds.
    sums = """aggregate(values, struct(0D AS weight, 0D AS excess), (total, v) -> struct(
        total.weight + v.n * exp((least - v.hottest) / {scale}) AS weight,
        total.excess + v.n * exp((least - v.hottest) / {scale}) * (v.hottest - least) AS excess))"""
    middle = "((bounds.low + bounds.high) / 2)"
    halved = f"""aggregate(sequence(1, 60), struct(0D AS low, mean - least AS high), (bounds, step) ->
        transform(array({sums.format(scale=middle)}), s ->
            if({middle} + s.excess / s.weight < mean - least,
               struct({middle} AS low, bounds.high AS high), struct(bounds.low AS low, {middle} AS high)))[0])"""
    fitted = (
        samples.withColumn("scale", F.expr(halved)["high"])
        .withColumn("location", F.expr(f"least - scale * ln({sums.format(scale='scale')}.weight / station_years)"))
    )
    period = F.explode(F.array(*map(F.lit, return_periods))).alias("return_period")
    level = F.col("location") - F.col("scale") * F.log(-F.log(1 - 1 / F.col("return_period")))
    return fitted.select("*", period).select("region", "return_period", "station_years", level.alias("temperature"))

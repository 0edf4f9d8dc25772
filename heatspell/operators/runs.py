"""Warm runs, candidate runs and episode records (gaps and islands).

Per key (a station by default), days are taken in date order *by observed
row*: a day without readings is bridged and not counted, so neighbours are
rows, not calendar days.  A *run* is a maximal sequence of consecutive warm
days.  It is *closed* when an observed cool day lies directly before and
after it.  A *candidate* is a closed run of at least ``min_days`` days and a
*record* is a candidate with at least ``min_tropical`` tropical days.

Method: one window pass gives every day ``run_id``, the running count of
cool days up to it.  All warm days of one run share a ``run_id``, and
``run_id > 0`` proves that a cool day precedes the run.  ``lead`` of the
last warm day shows whether an observed (hence cool) day follows.  A single
group-by on ``(key, run_id)`` then yields the runs.  The window's hash
partitioning on the key already satisfies the group-by, so the whole
detection costs one shuffle of daily rows and one sort, with a plan whose
size does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatspell.operators.series import series_window
from heatspell.params import DEFAULT_RULE, EpisodeRule

RECORD_COLUMNS = [
    "station",
    "from_inclusive",
    "to_inclusive",
    "duration",
    "number_tropical_days",
    "max_temperature",
]

T = "max_temperature"


class _Thresholds:
    """An episode rule as column expressions: literals, or columns of a rule table."""

    def __init__(self, warm: Column, tropical: Column, min_days: Column, min_tropical: Column):
        self.warm = warm
        self.tropical = tropical
        self.min_days = min_days
        self.min_tropical = min_tropical

    @classmethod
    def of(cls, rule: EpisodeRule) -> _Thresholds:
        return cls(
            F.lit(float(rule.warm)),
            F.lit(float(rule.tropical)),
            F.lit(int(rule.min_days)),
            F.lit(int(rule.min_tropical)),
        )

    @classmethod
    def from_columns(cls) -> _Thresholds:
        return cls(F.col("warm"), F.col("tropical"), F.col("min_days"), F.col("min_tropical"))


def mark_warm_days(daily: DataFrame, warm: Column, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Warm days with ``run_id`` (cool days seen so far) and ``next_max``.

    Every input column is kept.  Both window columns share one partitioning
    and one ordering, so Spark evaluates them in a single window operator.
    """
    w = series_window(keys)
    t = F.col(T)
    cool = F.when(t < warm, F.lit(1)).otherwise(F.lit(0))
    marked = daily.select(
        "*",
        F.sum(cool).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run_id"),
        F.lead(t).over(w).alias("next_max"),
    )
    return marked.where(t >= warm)


def summarize_marked(
    marked: DataFrame,
    th: _Thresholds,
    keys: tuple[str, ...] = ("station",),
    carry: tuple[str, ...] = (),
    extra: tuple[Column, ...] = (),
) -> DataFrame:
    """One row per run: span, length, tropical days, peak, closure flags and any ``extra`` aggregates."""
    t = F.col(T)
    return (
        marked.groupBy(*keys, *carry, "run_id")
        .agg(
            F.min("obs_date").alias("from_inclusive"),
            F.max("obs_date").alias("to_inclusive"),
            F.count(F.lit(1)).alias("duration"),
            count_tropical_days(th.tropical).alias("number_tropical_days"),
            F.max(t).alias(T),
            F.coalesce(F.bool_or(F.col("next_max") < th.warm), F.lit(False)).alias("closed_after"),
            *extra,
        )
        .withColumn("closed_before", F.col("run_id") > 0)
    )


def warm_runs(
    daily: DataFrame,
    rule: EpisodeRule = DEFAULT_RULE,
    keys: tuple[str, ...] = ("station",),
) -> DataFrame:
    """Every maximal warm run, open or closed, with ``run_id`` and closure flags."""
    th = _Thresholds.of(rule)
    return summarize_marked(mark_warm_days(daily, th.warm, keys), th, keys)


Keys = tuple[str, ...]
STATION: Keys = ("station",)
RUN_COLUMNS = RECORD_COLUMNS[1:]


def all_warm_runs(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION) -> DataFrame:
    """Every maximal warm run with its summary and whether cool days bound it."""
    return warm_runs(daily, rule, keys).select(*keys, *RUN_COLUMNS, "closed_before", "closed_after")


def count_tropical_days(tropical: float | Column = 30.0) -> Column:
    """Aggregate: the number of days in the group whose maximum reaches ``tropical``."""
    threshold = tropical if isinstance(tropical, Column) else F.lit(float(tropical))
    return F.count_if(F.col(T) >= threshold)


def having_tropical_days(runs: DataFrame, min_tropical: int | Column = 3) -> DataFrame:
    """Runs with at least ``min_tropical`` tropical days (the HAVING step of detection)."""
    limit = min_tropical if isinstance(min_tropical, Column) else F.lit(int(min_tropical))
    return runs.where(F.col("number_tropical_days") >= limit)


def _closed_long(runs: DataFrame, th: _Thresholds) -> DataFrame:
    return runs.where(
        F.col("closed_before") & F.col("closed_after") & (F.col("duration") >= th.min_days)
    )


def summarize_runs(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION) -> DataFrame:
    """Closed runs of at least ``min_days`` days, before any tropical-day condition."""
    th = _Thresholds.of(rule)
    return _closed_long(warm_runs(daily, rule, keys), th).select(*keys, *RUN_COLUMNS)


def heatwave_records(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION) -> DataFrame:
    """Episode records: closed runs long enough and with enough tropical days.

    ``keys`` names the series key columns; the record columns follow them.
    """
    th = _Thresholds.of(rule)
    runs = _closed_long(warm_runs(daily, rule, keys), th)
    return having_tropical_days(runs, th.min_tropical).select(*keys, *RUN_COLUMNS)


def filled_heatwave_records(completed: DataFrame, rule: EpisodeRule = DEFAULT_RULE) -> DataFrame:
    """Records over a series with estimated days, each with its number of ``filled`` days."""
    th = _Thresholds.of(rule)
    filled = F.count_if("filled").alias("filled_days")
    runs = summarize_marked(mark_warm_days(completed, th.warm), th, extra=(filled,))
    return having_tropical_days(_closed_long(runs, th), th.min_tropical).select(*RECORD_COLUMNS, "filled_days")


def candidate_runs(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION) -> DataFrame:
    """Closed runs of at least ``min_days`` days, numbered per key from 0 by start.

    The numbering window reuses the partitioning of the detection window, so
    it adds a local sort and no shuffle.
    """
    runs = summarize_runs(daily, rule, keys)
    by_start = Window.partitionBy(*keys).orderBy("from_inclusive")
    return runs.select(
        *keys,
        F.col("from_inclusive").alias("start_date"),
        F.col("to_inclusive").alias("end_date"),
        (F.row_number().over(by_start) - 1).cast("bigint").alias("interval_id"),
        "duration",
    )


def ongoing_heatwaves(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION) -> DataFrame:
    """Per key, the warm run holding its last observed day, if it already meets the rule.

    The run has no observed day after it (it is still going); whether a cool
    day precedes it does not matter.  At most one row per key.
    """
    th = _Thresholds.of(rule)
    runs = warm_runs(daily, rule, keys)
    return runs.where(
        ~F.col("closed_after")
        & (F.col("duration") >= th.min_days)
        & (F.col("number_tropical_days") >= th.min_tropical)
    ).select(*keys, *RUN_COLUMNS)


def heatwave_days(daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION) -> DataFrame:
    """The observed days of every record, each with its record's first day.

    Run statistics are computed as window aggregates over ``(key, run_id)``
    instead of a group-by joined back to the days; the data is already
    partitioned by key, so no join and no extra shuffle is needed.  Each
    record yields exactly ``duration`` rows.
    """
    th = _Thresholds.of(rule)
    t = F.col(T)
    marked = mark_warm_days(daily, th.warm, keys)
    run = Window.partitionBy(*keys, "run_id")
    with_run = marked.select(
        *keys,
        "obs_date",
        T,
        "run_id",
        F.min("obs_date").over(run).alias("from_inclusive"),
        F.count(F.lit(1)).over(run).alias("duration"),
        count_tropical_days(th.tropical).over(run).alias("number_tropical_days"),
        F.coalesce(F.bool_or(F.col("next_max") < th.warm).over(run), F.lit(False)).alias(
            "closed_after"
        ),
    )
    return with_run.where(
        (F.col("run_id") > 0)
        & F.col("closed_after")
        & (F.col("duration") >= th.min_days)
        & (F.col("number_tropical_days") >= th.min_tropical)
    ).select(*keys, "obs_date", T, "from_inclusive", (t >= th.tropical).alias("tropical"))


def heatwave_records_by_rule(daily: DataFrame, rules: DataFrame) -> DataFrame:
    """Records under every rule of a rule table at once, one set per ``rule_id``.

    Each rule needs its own run segmentation (runs break below that rule's
    ``warm``), so every day is looked at once per rule.  The rule table is
    folded into one array, which a scalar subquery hands to every task, and
    ``explode`` expands each daily row into one row per rule; no join is
    needed.  The daily series is partitioned by station first, which the
    per-(rule, station) window accepts as it is, so only daily rows cross
    the network, not their copies per rule.  Rules are applied as written,
    even when inconsistent.
    """
    params = rules.select(
        F.col("rule_id").cast("bigint").alias("rule_id"),
        F.col("warm").cast("double").alias("warm"),
        F.col("tropical").cast("double").alias("tropical"),
        F.col("min_days").cast("bigint").alias("min_days"),
        F.col("min_tropical").cast("bigint").alias("min_tropical"),
    )
    rule_values = params.agg(F.collect_list(F.struct(*params.columns)).alias("rules")).scalar()
    per_rule = (
        daily.repartition("station")
        .select(*daily.columns, F.explode(rule_values).alias("_rule"))
        .select(*daily.columns, "_rule.*")
    )
    th = _Thresholds.from_columns()
    keys = ("rule_id", "station")
    carry = ("warm", "tropical", "min_days", "min_tropical")
    marked = mark_warm_days(per_rule, th.warm, keys)
    runs = summarize_marked(marked, th, keys, carry)
    records = having_tropical_days(_closed_long(runs, th), th.min_tropical)
    return records.select("rule_id", *RECORD_COLUMNS)

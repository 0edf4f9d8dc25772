"""Run boundaries (possible starts and ends) and the intervals built from them.

This is a second route to the candidate runs of ``runs.candidate_runs``: a
*start* is a warm day after a cool one whose next ``min_days`` observed days
are all warm (fewer at the end of the series); an *end* mirrors it.  Pairing
a start with the end of the same run gives the candidate intervals.  The two
routes must agree, which the tests check.

All boundary columns come from one window operator (one sort per station);
each row also carries the run id, so pairing is an equi-join on
``(station, run_id)`` instead of a positional zip or a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatspell.operators.runs import mark_warm_days
from heatspell.operators.series import series_window
from heatspell.params import DEFAULT_RULE, EpisodeRule

T = "max_temperature"


Keys = tuple[str, ...]
STATION: Keys = ("station",)


def _boundary_marks(daily: DataFrame, rule: EpisodeRule, keys: Keys) -> DataFrame:
    w = series_window(keys)
    t = F.col(T)
    warm = F.lit(float(rule.warm))
    n = rule.min_days
    return daily.select(
        *keys,
        "obs_date",
        T,
        F.lag(t).over(w).alias("previous_max"),
        F.lead(t).over(w).alias("next_max"),
        F.min(t).over(w.rowsBetween(Window.currentRow, n - 1)).alias("forward_min"),
        F.min(t).over(w.rowsBetween(-(n - 1), Window.currentRow)).alias("trailing_min"),
        F.sum(F.when(t < warm, 1).otherwise(0))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("run_id"),
    )


def _starts(marks: DataFrame, rule: EpisodeRule, keys: Keys) -> DataFrame:
    warm = F.lit(float(rule.warm))
    return marks.where(
        (F.col(T) >= warm) & (F.col("previous_max") < warm) & (F.col("forward_min") >= warm)
    ).select(*keys, F.col("obs_date").alias("start_date"), "run_id")


def _ends(marks: DataFrame, rule: EpisodeRule, keys: Keys) -> DataFrame:
    warm = F.lit(float(rule.warm))
    return marks.where(
        (F.col(T) >= warm) & (F.col("next_max") < warm) & (F.col("trailing_min") >= warm)
    ).select(*keys, F.col("obs_date").alias("end_date"), "run_id")


def run_starts(
    daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION
) -> DataFrame:
    """Days that may start an episode.

    A warm day whose previous observed day exists and is cool, and whose
    next ``min_days - 1`` observed days are warm too (fewer at the end of
    the series, so a run reaching the last day qualifies at any length).
    """
    return _starts(_boundary_marks(daily, rule, keys), rule, keys).select(*keys, "start_date")


def run_ends(
    daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION
) -> DataFrame:
    """Days that may end an episode: the mirror image of ``run_starts``."""
    return _ends(_boundary_marks(daily, rule, keys), rule, keys).select(*keys, "end_date")


def number_run_boundaries(
    daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION
) -> DataFrame:
    """Every run start with ``interval_id``: the number of earlier starts of its key."""
    by_start = Window.partitionBy(*keys).orderBy("start_date")
    return run_starts(daily, rule, keys).select(
        *keys,
        "start_date",
        (F.row_number().over(by_start) - 1).cast("bigint").alias("interval_id"),
    )


def pair_run_boundaries(
    daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION
) -> DataFrame:
    """Intervals: each start joined to the end of the same warm run.

    Starts and ends without a partner (runs open at an edge of the series)
    give no row.  Equals the intervals of the candidate runs.
    """
    marks = _boundary_marks(daily, rule, keys)
    starts = _starts(marks, rule, keys)
    ends = _ends(marks, rule, keys)
    return starts.join(ends, [*keys, "run_id"]).select(*keys, "start_date", "end_date")


def _candidate_days(daily: DataFrame, rule: EpisodeRule, keys: Keys) -> DataFrame:
    """Warm days with their run's candidate flag and, for candidates, interval_id.

    Run statistics are window aggregates over ``(station, run_id)`` and the
    interval number is a running count of candidate starts, so labelling
    needs neither a range join nor a join back to the runs.
    """
    warm = F.lit(float(rule.warm))
    marked = mark_warm_days(daily, warm, keys)
    run = Window.partitionBy(*keys, "run_id")
    flagged = marked.select(
        *keys,
        "obs_date",
        T,
        (
            (F.col("run_id") > 0)
            & F.coalesce(F.bool_or(F.col("next_max") < warm).over(run), F.lit(False))
            & (F.count(F.lit(1)).over(run) >= F.lit(rule.min_days))
        ).alias("candidate"),
        F.min("obs_date").over(run).alias("run_start"),
    )
    first_of_candidate = F.when(
        F.col("candidate") & (F.col("obs_date") == F.col("run_start")), 1
    ).otherwise(0)
    running = F.sum(first_of_candidate).over(
        series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flagged.select(
        *keys,
        "obs_date",
        T,
        "candidate",
        F.when(F.col("candidate"), running - 1).cast("bigint").alias("interval_id"),
    )


def label_days_by_interval(
    daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION
) -> DataFrame:
    """Every warm day with the id of the candidate interval holding it, else null."""
    return _candidate_days(daily, rule, keys).select(*keys, "obs_date", T, "interval_id")


def days_in_intervals(
    daily: DataFrame, rule: EpisodeRule = DEFAULT_RULE, keys: Keys = STATION
) -> DataFrame:
    """The daily maxima that fall inside some candidate interval, each day once."""
    return _candidate_days(daily, rule, keys).where(F.col("candidate")).select(*keys, "obs_date", T)

"""Jobs over the live reading feed (table ``readings``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatspell.operators import boundaries, feed, records, reports, runs, series
from heatspell.params import DEFAULT_RULE, EpisodeRule
from heatspell.sources.tables import read_table


def readings_daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One maximum temperature per station and UTC day of the feed."""
    return series.daily_max_of_readings(read_table(spark, tables_dir, "readings"))


def feed_heatwave_records(
    spark: SparkSession, tables_dir: str, rule: EpisodeRule = DEFAULT_RULE
) -> DataFrame:
    """Every heatwave record of every station in the feed."""
    return runs.heatwave_records(readings_daily_max(spark, tables_dir), rule)


def feed_candidate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed warm runs of at least five observed days, numbered per station."""
    return runs.candidate_runs(readings_daily_max(spark, tables_dir))


def feed_run_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed run of five or more warm days, whatever its tropical days."""
    return runs.summarize_runs(readings_daily_max(spark, tables_dir))


def feed_all_warm_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal warm run of the feed, open or closed."""
    return runs.all_warm_runs(readings_daily_max(spark, tables_dir))


def feed_ongoing_heatwaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose latest data sits inside a heatwave that has not ended."""
    return runs.ongoing_heatwaves(readings_daily_max(spark, tables_dir))


def feed_heatwave_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observed days of every heatwave record."""
    return runs.heatwave_days(readings_daily_max(spark, tables_dir))


def feed_records_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records under every rule of ``episode_rules`` at once."""
    return runs.heatwave_records_by_rule(
        readings_daily_max(spark, tables_dir), read_table(spark, tables_dir, "episode_rules")
    )


def feed_rule_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule of ``episode_rules``: records, stations, heatwave days and the longest record."""
    rules = read_table(spark, tables_dir, "episode_rules")
    by_rule = runs.heatwave_records_by_rule(readings_daily_max(spark, tables_dir), rules)
    return reports.rule_sensitivity(by_rule, rules)


def feed_records_as_of(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Records from only the readings that had arrived by ``cutoff`` (inclusive).

    The cut-off is an instant; the filter on ``received_at`` is pushed to the
    Parquet scan.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    readings = read_table(spark, tables_dir, "readings")
    arrived = readings.where(F.col("received_at") <= F.lit(cutoff))
    return runs.heatwave_records(series.daily_max_of_readings(arrived))


def feed_previous_day_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day with the maximum of the station's previous observed day."""
    return series.previous_day_value(readings_daily_max(spark, tables_dir))


def feed_next_day_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day with the maximum of the station's next observed day."""
    return series.next_day_value(readings_daily_max(spark, tables_dir))


def feed_forward_rolling_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day with the lowest maximum over it and the next four observed days."""
    return series.forward_rolling_min(readings_daily_max(spark, tables_dir))


def feed_trailing_rolling_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day with the lowest maximum over it and the previous four observed days."""
    return series.trailing_rolling_min(readings_daily_max(spark, tables_dir))


def feed_warm_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days whose maximum reaches 25.0."""
    return series.filter_warm_days(readings_daily_max(spark, tables_dir))


def feed_run_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that may start an episode."""
    return boundaries.run_starts(readings_daily_max(spark, tables_dir))


def feed_run_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that may end an episode."""
    return boundaries.run_ends(readings_daily_max(spark, tables_dir))


def feed_numbered_run_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run starts numbered per station from zero by date."""
    return boundaries.number_run_boundaries(readings_daily_max(spark, tables_dir))


def feed_paired_run_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals from pairing each run start with the end of its run."""
    return boundaries.pair_run_boundaries(readings_daily_max(spark, tables_dir))


def feed_days_labelled_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warm days labelled with the candidate interval holding them."""
    return boundaries.label_days_by_interval(readings_daily_max(spark, tables_dir))


def feed_days_in_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maxima inside some candidate interval."""
    return boundaries.days_in_intervals(readings_daily_max(spark, tables_dir))


def feed_records_from(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2019, 1, 1)
) -> DataFrame:
    """Records starting on or after ``start``."""
    return records.records_from(feed_heatwave_records(spark, tables_dir), start)


def feed_records_to(
    spark: SparkSession, tables_dir: str, end: dt.date = dt.date(2020, 12, 31)
) -> DataFrame:
    """Records ending on or before ``end``."""
    return records.records_to(feed_heatwave_records(spark, tables_dir), end)


def feed_sorted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their position among the station's records."""
    return records.sort_records(feed_heatwave_records(spark, tables_dir))


def feed_records_bridging_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records spanning calendar days without readings."""
    return records.records_bridging_gaps(feed_heatwave_records(spark, tables_dir))


def feed_yearly_heatwave_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: heatwave count, days, tropical days and peak."""
    return reports.yearly_heatwave_summary(feed_heatwave_records(spark, tables_dir))


def feed_heatwave_degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per heatwave record: degree-days above 25.0 and the mean daily excess."""
    return reports.heatwave_degree_days(feed_heatwave_days(spark, tables_dir))


def feed_monthly_heatwave_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: days inside heatwaves, tropical ones, and records touching the month."""
    return reports.monthly_heatwave_days(feed_heatwave_days(spark, tables_dir))


def feed_yearly_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: observed, warm and tropical days and the hottest maximum."""
    return reports.yearly_day_counts(readings_daily_max(spark, tables_dir))


def feed_longest_heatwaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest heatwave records."""
    return reports.longest_heatwaves(feed_heatwave_records(spark, tables_dir))


def feed_top_heatwaves_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's three hottest heatwave records."""
    return reports.top_heatwaves_per_station(feed_heatwave_records(spark, tables_dir))


def feed_heatwaves_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and year: records, stations with records and heatwave days."""
    return reports.heatwaves_by_region(
        feed_heatwave_records(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )


def feed_concurrent_heatwaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day, the number of stations inside a heatwave."""
    return reports.concurrent_heatwaves(feed_heatwave_records(spark, tables_dir))


def feed_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: observed span and days without readings."""
    return reports.station_coverage(readings_daily_max(spark, tables_dir))


def feed_station_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days without readings inside each station's span."""
    return reports.station_day_gaps(readings_daily_max(spark, tables_dir))


def feed_daily_max_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each station's daily maxima."""
    return reports.approx_daily_max_quantiles(readings_daily_max(spark, tables_dir))


def feed_deduped_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading id, with first arrival and copy count."""
    return feed.dedupe_readings(read_table(spark, tables_dir, "readings"))


def feed_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that first arrived more than a day after they were taken."""
    return feed.late_readings(read_table(spark, tables_dir, "readings"))


def rule_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named episode rule with its internal inconsistencies."""
    return reports.rule_problems(read_table(spark, tables_dir, "episode_rules"))

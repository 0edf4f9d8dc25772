"""Jobs over the combined daily series of raw files and feed: regions, climate and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatspell.operators import changelog, climate, positions, regions, runs
from heatspell.plans.archive_jobs import all_sources_daily_max, all_sources_records
from heatspell.sources import archive_store, fs
from heatspell.sources.tables import read_table


def regional_heatwaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the regional heatwave it is part of and its number of overlapping records."""
    return regions.regional_heatwaves(
        all_sources_records(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )


def gap_filled_heatwaves(spark: SparkSession, tables_dir: str, series_dir: str | None = None) -> DataFrame:
    """Records over series whose missing days are estimated from the region.

    The completed daily series, each day marked observed or filled, is
    written to ``series_dir`` (which must not exist yet) and read from there.
    """
    target = series_dir or fs.fresh_dir(spark, "completed-series")
    completed = regions.fill_missing_days(
        all_sources_daily_max(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )
    completed.write.mode("errorifexists").parquet(target)
    return runs.filled_heatwave_records(spark.read.parquet(target))


def warm_spell_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: days in spells that are warm for the station and season."""
    return climate.warm_spell_index(all_sources_daily_max(spark, tables_dir))


def heatwave_odds_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often warm runs of a given length and number of tropical days became heatwaves."""
    return climate.heatwave_odds_by_stage(all_sources_daily_max(spark, tables_dir))


def archive_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each monthly delivery of raw files added to, changed in or removed from the archive."""
    return changelog.archive_changelog(read_table(spark, tables_dir, "raw_lines"))


def station_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station's temperatures shifted most against its region, as after a move or a new sensor."""
    return regions.station_breaks(
        all_sources_daily_max(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )


def heat_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hot a day to expect per region once in 2 to 100 years, to plan for heat beyond what was observed."""
    return climate.heat_return_levels(
        all_sources_daily_max(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )


def gridded_heatwaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatwave records at grid points, so that places without a station get an answer too."""
    return positions.gridded_heatwaves(
        all_sources_daily_max(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )


def screen_daily_maxima(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Daily maxima that the nearest stations contradict, since one faulty reading can make or break a heatwave.

    The archive rebuilt without them is written to ``archive_dir``, replacing
    what was there.
    """
    screened = positions.with_expected(
        all_sources_daily_max(spark, tables_dir), read_table(spark, tables_dir, "stations")
    ).withColumn("suspect", positions.is_suspect()).checkpoint()
    archive_store.write_records(
        runs.heatwave_records(screened.where("NOT suspect")), archive_dir or fs.fresh_dir(spark, "screened-archive")
    )
    return screened.where("suspect").drop("suspect")

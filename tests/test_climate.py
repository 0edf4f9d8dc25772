"""Regional heatwaves, filled gaps, warm spells, odds by stage and archive changes against plain versions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from heatspell.operators import changelog, climate, ingest, regions, runs
from tests.support import observation_line

RECORDS = "station string, from_inclusive date, to_inclusive date, max_temperature double"
DAILY = "station string, obs_date date, max_temperature double"
FIRST = dt.date(2019, 6, 1)


def _day(n):
    return FIRST + dt.timedelta(days=n)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_regional_heatwaves_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    region = {f"s{i}": rng.choice(["north", "south", None]) for i in range(9)} | {"unlisted": None}
    records = []
    for station in region:
        day = rng.randint(0, 20)
        while day < 200:
            length = rng.randint(5, 12)
            records.append((station, _day(day), _day(day + length - 1), 31.0))
            day += length + rng.randint(1, 40)
    # Adjacent days are no overlap.
    region |= {"a": "coast", "b": "coast"}
    records += [("a", _day(0), _day(4), 30.0), ("b", _day(5), _day(9), 30.0)]

    def overlap(x, y):
        return (region[x[0]] is not None and region[x[0]] == region[y[0]] and x[0] != y[0]
                and x[1] <= y[2] and y[1] <= x[2])

    expected = []
    for record in records:
        group, fresh = {record}, [record]
        while fresh:
            near = [r for r in records if r not in group and overlap(r, fresh[-1])]
            fresh.pop()
            group.update(near)
            fresh.extend(near)
        expected.append((
            *record, region[record[0]], min(r[1] for r in group), max(r[2] for r in group),
            len({r[0] for r in group}), sum(overlap(record, r) for r in records),
        ))
    listed = [(s, r) for s, r in region.items() if s != "unlisted"]
    got = regions.regional_heatwaves(
        spark.createDataFrame(records, RECORDS), spark.createDataFrame(listed, "station string, region string")
    )
    assert _rows(got) == sorted(expected, key=str)


def test_missing_days_are_estimated_from_observed_neighbours_only(spark):
    stations = spark.createDataFrame(
        [("a", "north"), ("b", "north"), ("c", "north"), ("lone", None)], "station string, region string"
    )
    values = {
        # Two degrees above the level where observed; days 2 and 3 are missing.
        "a": [22.0, 33.0, None, None, 24.0],
        "b": [20.0, 31.0, 30.0, None, 22.0],
        "c": [20.0, 31.0, 28.0, None, 22.0],
        "lone": [20.0, None, None, 20.0, None],
    }
    daily = [(s, _day(i), v) for s, days in values.items() for i, v in enumerate(days) if v is not None]
    completed = regions.fill_missing_days(spark.createDataFrame(daily, DAILY), stations)
    # Level of day 2: the lower of 28 and 30.  No station of the region observed day 3.
    assert _rows(completed.where("filled")) == [("a", _day(2), 30.0, True)]
    assert _rows(completed.where("NOT filled").drop("filled")) == sorted(daily, key=str)


def test_filled_days_count_in_records(spark):
    days = [20.0, 31.0, 31.0, 31.0, 26.0, 26.0, 20.0]
    rows = [("a", _day(i), v, i == 3) for i, v in enumerate(days)]
    found = runs.filled_heatwave_records(spark.createDataFrame(rows, DAILY + ", filled boolean"))
    assert _rows(found) == [("a", _day(1), _day(5), 5, 3, 31.0, 1)]


def test_calendar_days_skip_the_leap_day(spark):
    dates = [dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1), dt.date(2019, 3, 1),
             dt.date(2020, 12, 31), dt.date(2019, 12, 31), dt.date(2019, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date").select(climate.calendar_day(F.col("d")))
    assert [r[0] for r in df.collect()] == [59, 59, 60, 60, 365, 365, 1]


def test_warm_spells_equal_a_plain_version(spark):
    rng = random.Random(3)
    daily = {}
    for n in range(12 * 365):
        date = dt.date(2009, 1, 1) + dt.timedelta(days=n)
        # Around the turn of the year and the leap day; other days have no readings.
        if (date.month, date.day // 20) in [(12, 1), (1, 0), (2, 1), (3, 0)] and rng.random() < 0.95:
            warm = dt.date(2015, 12, 25) <= date <= dt.date(2016, 1, 8) or dt.date(2016, 2, 24) <= date <= dt.date(2016, 3, 4)
            daily["a", date] = rng.randint(0, 9) + (8.0 if warm else 0.0)

    def number(date):
        return 59 if (date.month, date.day) == (2, 29) else date.replace(year=2019).timetuple().tm_yday

    hot = {}
    for (station, date), value in daily.items():
        near = [v for (s, d), v in daily.items()
                if s == station and min((number(d) - number(date)) % 365, (number(date) - number(d)) % 365) <= 2]
        hot[station, date] = value > sorted(near)[math.ceil(len(near) * 9 / 10) - 1]
    expected = {}
    for station in "a":
        run = []
        for date in [*sorted(d for s, d in daily if s == station), None]:
            if date is not None:
                counts = expected.setdefault((station, date.year), [0, 0, 0])
                counts[0] += 1
                counts[1] += hot[station, date]
            if date is not None and hot[station, date]:
                run.append(date)
                continue
            for day in run if len(run) >= 6 else []:
                expected[station, day.year][2] += 1
            run = []
    got = climate.warm_spell_index(spark.createDataFrame([(*k, v) for k, v in daily.items()], DAILY))
    assert _rows(got) == sorted([(*k, *v) for k, v in expected.items()], key=str)
    assert sum(v[2] for v in expected.values()) > 0


def test_odds_keep_their_laws(spark):
    rng = random.Random(8)
    rows = [(s, _day(n), rng.choice([20.0, 26.0, 30.0, 31.0, 33.0])) for s in "abcd" for n in range(300)]
    daily = spark.createDataFrame(rows, DAILY)
    odds = climate.heatwave_odds_by_stage(daily).collect()
    closed = runs.all_warm_runs(daily).where("closed_before AND closed_after").count()
    assert sum(r.runs for r in odds if r.day == 1) == closed
    assert all(r.share == 1 for r in odds if r.day >= 5 and r.tropical_days >= 3)
    assert any(0 < r.share < 1 for r in odds)


@pytest.mark.parametrize("seed", range(4))
def test_changelog_equals_a_rebuild_after_every_delivery(spark, seed):
    rng = random.Random(seed)
    months = ["2019/06", "2019/07", "2019/09", "2019/10", "2020/01"]
    lines = []
    for station in ["a", "b", "c"]:
        for n in range(80):
            # Mostly delivered on time; some days late or raised later, which joins and splits runs.
            on_time = 0 if n < 30 else 1 if n < 60 else 2
            for month in {on_time, *([rng.randint(on_time, 4)] if rng.random() < 0.4 else [])} - (
                {on_time} if rng.random() < 0.15 else set()
            ):
                value = rng.choice([20, 24.9, 27, 31, 31, 32, 33])
                lines.append((f"1.0/1.0/{months[month]}/b0/{station}.gz", observation_line(_day(n), value, station)))
    table = spark.createDataFrame(lines, "file_path string, value string").cache()
    archive, expected = {}, []
    for month in months:
        delivered = table.where(F.regexp_extract("file_path", r"1\.0/1\.0/(\d+/\d+)/", 1) <= month)
        after = {(r[0], r[1]): tuple(r) for r in runs.heatwave_records(ingest.daily_max_from_raw(delivered)).collect()}
        day = dt.datetime.strptime(month, "%Y/%m").date()
        for key in archive.keys() | after.keys():
            if key not in after:
                expected.append((day, "removed", *archive[key]))
            elif archive.get(key) != after[key]:
                expected.append((day, "changed" if key in archive else "added", *after[key]))
        archive = after
    assert _rows(changelog.archive_changelog(table)) == sorted(expected, key=str)
    assert {"added", "removed", "changed"} <= {e[1] for e in expected}

"""Neighbours, screened maxima, grid estimates and return levels against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatspell.operators import climate, positions
from heatspell.operators.positions import Grid

DAILY = "station string, obs_date date, max_temperature double"
STATIONS = "station string, latitude double, longitude double"
FIRST = dt.date(2019, 6, 1)


def _km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in c] for c in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("n", [6, 64, 65, 700])
def test_nearest_equals_a_comparison_of_all_pairs(n):
    rng = random.Random(n)
    # Crowded places, both sides of the date line, the poles and stations that share a position.
    places = [(52.0, 5.0), (0.0, 179.9), (0.0, -179.9), (90.0, 0.0), (-90.0, 77.0)]
    spots = [(max(-90, min(90, p[0] + rng.choice([0, rng.gauss(0, 2)]))), max(-180, min(180, p[1] + rng.choice([0, rng.gauss(0, 2)]))))
             for p in rng.choices(places, k=n)]
    expected = [sorted((round(_km(a, b), 6), j) for j, b in enumerate(spots) if i != j)[:5] for i, a in enumerate(spots)]
    found = positions.nearest(*np.array(spots).T, 5)
    for i, near in enumerate(found):
        got = [round(_km(spots[i], spots[j]), 6) for j in near]
        assert i not in near and len(set(near)) == 5
        assert got == pytest.approx([km for km, _ in expected[i]], abs=2e-6)
        if expected[i][-1][0] == 0:
            assert list(near) == [j for _, j in expected[i]]


def test_expected_maxima_take_neighbours_that_report_on_the_date(spark):
    stations = [(f"s{i}", 50.0 + i / 10, 5.0) for i in range(8)] + [("lost", None, 5.0), ("beyond", 95.0, 5.0), ("nan", math.nan, 5.0)]
    daily = [(f"s{i}", FIRST, 20.0 + i) for i in range(8) if i != 1]
    daily += [(s, FIRST, 50.0) for s in ("lost", "beyond", "nan", "unlisted")]
    # Five stations are too few.
    daily += [(f"s{i}", FIRST + dt.timedelta(days=1), 20.0) for i in range(5)]
    checked = positions.with_expected(spark.createDataFrame(daily, DAILY), spark.createDataFrame(stations, STATIONS))
    rows = checked.withColumn("suspect", positions.is_suspect(3.0)).collect()
    assert sorted((r.station, r.obs_date, r.max_temperature) for r in rows) == sorted(daily)
    values = {"s0": 20, "s2": 22, "s3": 23, "s4": 24, "s5": 25, "s6": 26, "s7": 27}
    # Neighbours are those with the nearest numbers; of two equally near, the first.
    near = {s: sorted(values.keys() - {s}, key=lambda o: (abs(int(o[1]) - int(s[1])), o))[:5] for s in values}
    expected = {s: sorted(values[o] for o in near[s])[2] for s in values}
    assert {r.station: r.expected for r in rows if r.expected is not None} == expected
    assert {r.station for r in rows if r.suspect} == {s for s in values if abs(values[s] - expected[s]) > 3}


def test_a_grid_point_at_a_station_repeats_it(spark):
    days = [20.0, 31.0, 31.0, 31.0, 26.0, 26.0, 20.0]
    daily = [("a", FIRST + dt.timedelta(days=i), v) for i, v in enumerate(days)]
    # The second station is out of reach of the first point, and the third has no position.
    daily += [(s, d, 10.0) for s in ("far", "lost") for _, d, _ in daily[:7]]
    stations = [("a", 52.0, 5.0), ("far", 52.9, 5.0), ("lost", None, None)]
    found = positions.gridded_heatwaves(
        spark.createDataFrame(daily, DAILY), spark.createDataFrame(stations, STATIONS), Grid(520, 529, 50, 50)
    )
    rows = sorted(map(tuple, found.collect()))
    assert rows[0] == (520, 50, FIRST + dt.timedelta(days=1), FIRST + dt.timedelta(days=5), 5, 3, 31.0)
    assert [r[0] for r in rows] == [520, 521, 522, 523, 524]


def test_return_levels_maximise_the_likelihood(spark):
    rng = random.Random(4)
    sample = [round(33 - 1.7 * math.log(-math.log(rng.random())), 1) for _ in range(60)]
    days = [dt.date(2019, 6, 1) + dt.timedelta(days=i) for i in range(46)]
    daily = [(f"s{n}", d, hottest if i == 7 else 15.0) for n, hottest in enumerate(sample) for i, d in enumerate(days)]
    # One summer day too few, no region, and a region with a single value.
    daily += [("short", d, 60.0) for d in days[1:]] + [("lost", d, 60.0) for d in days] + [("lone", d, 30.0) for d in days]
    region = [(f"s{n}", "north") for n in range(60)] + [("short", "north"), ("lost", None), ("lone", "south")]
    table, stations = spark.createDataFrame(daily, DAILY), spark.createDataFrame(region, "station string, region string")
    levels = {r.return_period: r for r in climate.heat_return_levels(table, stations).collect()}
    assert {(r.region, r.station_years) for r in levels.values()} == {("north", 60)}

    def reduced(period):
        return -math.log(-math.log(1 - 1 / period))

    def likelihood(location, scale):
        return sum(-math.log(scale) - (x - location) / scale - math.exp(-(x - location) / scale) for x in sample)

    scale = (levels[100].temperature - levels[2].temperature) / (reduced(100) - reduced(2))
    location = levels[2].temperature - scale * reduced(2)
    best = likelihood(location, scale)
    assert all(likelihood(location + a, scale + b) < best for a in (-1e-3, 0, 1e-3) for b in (-1e-3, 0, 1e-3) if a or b)
    warmer = climate.heat_return_levels(table.withColumn("max_temperature", F.col("max_temperature") + 5), stations)
    for r in warmer.collect():
        assert r.temperature == pytest.approx(levels[r.return_period].temperature + 5)

"""Episode detection on small series with known answers, and agreement of the two routes."""

import datetime as dt

import pytest

from heatspell.operators import boundaries, runs, series
from heatspell.params import EpisodeRule
from tests.daily_cases import CASES, daily_rows, expected_records

DAILY_DDL = "station string, obs_date date, max_temperature double"


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(daily_rows(), DAILY_DDL)


def _records(df):
    return sorted(
        (r.station, r.from_inclusive, r.to_inclusive, r.duration, r.number_tropical_days, r.max_temperature)
        for r in df.collect()
    )


def test_all_cases_together_give_the_expected_records(daily):
    assert _records(runs.heatwave_records(daily)) == expected_records()


@pytest.mark.parametrize("name", sorted(CASES))
def test_each_case_alone(spark, name):
    one = spark.createDataFrame(daily_rows({name: CASES[name]}), DAILY_DDL)
    assert _records(runs.heatwave_records(one)) == expected_records({name: CASES[name]})


def test_run_boundaries_pair_into_the_candidate_intervals(daily):
    pairs = sorted(tuple(r) for r in boundaries.pair_run_boundaries(daily).collect())
    cands = sorted(
        (r.station, r.start_date, r.end_date)
        for r in runs.candidate_runs(daily).collect()
    )
    assert pairs == cands and pairs


def test_candidates_ignore_the_tropical_condition(daily):
    cands = {(r.station, r.start_date) for r in runs.candidate_runs(daily).collect()}
    assert ("too_few_tropical", dt.date(2019, 7, 2)) in cands
    assert ("split_by_cool_day", dt.date(2019, 7, 2)) not in cands


def test_labels_and_days_in_intervals_follow_the_candidates(daily):
    cands = runs.candidate_runs(daily).collect()
    labelled = {(r.station, r.obs_date): r.interval_id for r in boundaries.label_days_by_interval(daily).collect()}
    inside = {(r.station, r.obs_date) for r in boundaries.days_in_intervals(daily).collect()}
    expect_inside = set()
    for c in cands:
        d = c.start_date
        while d <= c.end_date:
            if (c.station, d) in labelled:
                assert labelled[(c.station, d)] == c.interval_id
                expect_inside.add((c.station, d))
            d += dt.timedelta(days=1)
    assert inside == expect_inside
    assert all(v is None for k, v in labelled.items() if k not in inside)


def test_heatwave_days_expand_each_record_to_its_duration(daily):
    days = runs.heatwave_days(daily).groupBy("station", "from_inclusive").count()
    got = {(r.station, r.from_inclusive): r["count"] for r in days.collect()}
    want = {(r[0], r[1]): r[3] for r in expected_records()}
    assert got == want


def test_all_warm_runs_flags_open_runs(daily):
    rows = {(r.station, r.from_inclusive): (r.closed_before, r.closed_after)
            for r in runs.all_warm_runs(daily).collect()}
    assert rows[("open_left", dt.date(2019, 7, 1))] == (False, True)
    assert rows[("open_right", dt.date(2019, 7, 2))] == (True, False)
    assert rows[("all_warm", dt.date(2019, 7, 1))] == (False, False)


def test_ongoing_heatwave_reaches_the_last_day(spark):
    one = spark.createDataFrame(
        [("s", dt.date(2019, 7, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate([31, 31, 20, 31, 32, 33, 26, 27])],
        DAILY_DDL,
    )
    got = [(r.from_inclusive, r.to_inclusive, r.duration) for r in runs.ongoing_heatwaves(one).collect()]
    assert got == [(dt.date(2019, 7, 4), dt.date(2019, 7, 8), 5)]


def test_a_stricter_tropical_threshold_rejects_candidates(daily):
    strict = runs.heatwave_records(daily, EpisodeRule(tropical=33.0))
    assert {r.station for r in strict.collect()} == {"two_runs"}


def test_rules_are_applied_per_rule(spark, daily):
    rules = spark.createDataFrame(
        [(1, "default", 25.0, 30.0, 5, 3), (2, "long", 25.0, 30.0, 7, 3), (3, "inverted", 30.0, 25.0, 3, 5)],
        "rule_id long, rule_name string, warm double, tropical double, min_days long, min_tropical long",
    )
    got = runs.heatwave_records_by_rule(daily, rules)
    by_rule = {}
    for r in got.collect():
        by_rule.setdefault(r.rule_id, []).append((r.station, r.from_inclusive, r.duration))
    assert sorted(by_rule[1]) == sorted((s, f, d) for s, f, _, d, _, _ in expected_records())
    assert sorted(by_rule[2]) == [("scattered_tropical", dt.date(2019, 7, 2), 7)]
    assert 3 not in by_rule


def test_duplicates_and_order_do_not_change_daily_maxima(spark):
    obs = spark.createDataFrame(
        [("a", dt.date(2019, 7, 1), 20.0), ("a", dt.date(2019, 7, 1), 31.5), ("a", dt.date(2019, 7, 1), 31.5),
         ("a", dt.date(2019, 7, 1), float("nan")), ("a", dt.date(2019, 7, 2), None),
         ("a", dt.date(2019, 7, 3), float("inf")), ("b", None, 40.0)],
        "station string, obs_date date, temperature double",
    )
    got = sorted(tuple(r) for r in series.daily_max(obs).collect())
    assert got == [("a", dt.date(2019, 7, 1), 31.5)]


def test_windows_count_observed_rows_not_calendar_days(spark):
    d = dt.date(2019, 7, 1)
    rows = [("s", d, 20.0), ("s", d + dt.timedelta(days=5), 26.0), ("s", d + dt.timedelta(days=6), 27.0)]
    daily = spark.createDataFrame(rows, DAILY_DDL)
    prev = {r.obs_date: r.previous_max for r in series.previous_day_value(daily).collect()}
    assert prev[d + dt.timedelta(days=5)] == 20.0
    fwd = {r.obs_date: r.forward_min for r in series.forward_rolling_min(daily).collect()}
    assert fwd[d] == 20.0 and fwd[d + dt.timedelta(days=6)] == 27.0


def test_any_key_columns_can_name_a_series(spark):
    rows = [(1, "north", d, t) for (_, d, t) in daily_rows({"basic": CASES["basic"]})]
    rows += [(1, "south", d, t) for (_, d, t) in daily_rows({"two_runs": CASES["two_runs"]})]
    df = spark.createDataFrame(rows, "site long, sensor string, obs_date date, max_temperature double")
    keys = ("site", "sensor")
    recs = sorted((r.sensor, r.from_inclusive) for r in runs.heatwave_records(df, keys=keys).collect())
    assert recs == [("north", dt.date(2019, 7, 2)), ("south", dt.date(2019, 7, 2)), ("south", dt.date(2019, 7, 8))]
    cands = runs.candidate_runs(df, keys=keys)
    assert cands.columns[:2] == ["site", "sensor"]
    assert sorted((r.sensor, r.interval_id) for r in cands.collect()) == [("north", 0), ("south", 0), ("south", 1)]
    days = runs.heatwave_days(df, keys=keys).groupBy("sensor").count()
    assert {r.sensor: r["count"] for r in days.collect()} == {"north": 5, "south": 11}
    assert runs.all_warm_runs(df, keys=keys).columns[:2] == ["site", "sensor"]


def test_boundary_operators_take_key_columns(spark):
    rows = [(1, "north", d, t) for (_, d, t) in daily_rows({"two_runs": CASES["two_runs"]})]
    df = spark.createDataFrame(rows, "site long, sensor string, obs_date date, max_temperature double")
    keys = ("site", "sensor")
    pairs = sorted(tuple(r) for r in boundaries.pair_run_boundaries(df, keys=keys).collect())
    assert pairs == [(1, "north", dt.date(2019, 7, 2), dt.date(2019, 7, 6)), (1, "north", dt.date(2019, 7, 8), dt.date(2019, 7, 13))]
    labels = boundaries.label_days_by_interval(df, keys=keys)
    assert {r.interval_id for r in labels.collect()} == {0, 1}


def test_any_number_of_rules_applies(spark):
    rows = daily_rows({"basic": CASES["basic"]})
    daily = spark.createDataFrame(rows, DAILY_DDL)
    rules = spark.range(1_001).selectExpr(
        "id rule_id", "25.0 warm", "30.0 tropical", "cast(5 as bigint) min_days", "cast(3 as bigint) min_tropical"
    )
    expected = runs.heatwave_records(daily).count()
    assert runs.heatwave_records_by_rule(daily, rules).count() == 1_001 * expected > 0
    assert runs.heatwave_records_by_rule(daily, rules.limit(0)).count() == 0

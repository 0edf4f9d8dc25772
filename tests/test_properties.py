"""Episode detection agrees with a plain Python run finder on random series."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from heatspell.operators import runs
from heatspell.operators import series as series_ops
from heatspell.params import EpisodeRule

DAILY_DDL = "station string, obs_date date, max_temperature double"
VALUES = [20.0, 24.9, 25.0, 29.9, 30.0, 35.0]


def python_records(days, rule):
    """Records of one station's (date, max) rows, by walking the rows in date order."""
    days = sorted(days)
    out, i, n = [], 0, len(days)
    while i < n:
        if days[i][1] < rule.warm:
            i += 1
            continue
        j = i
        while j + 1 < n and days[j + 1][1] >= rule.warm:
            j += 1
        run = days[i : j + 1]
        tropical = sum(1 for _, t in run if t >= rule.tropical)
        if i > 0 and j < n - 1 and len(run) >= rule.min_days and tropical >= rule.min_tropical:
            out.append((run[0][0], run[-1][0], len(run), tropical, max(t for _, t in run)))
        i = j + 1
    return out


series_strategy = st.lists(
    st.lists(st.one_of(st.none(), st.sampled_from(VALUES)), min_size=0, max_size=40),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=series_strategy, seed=st.integers(0, 10_000), rule_pick=st.integers(0, 2))
def test_spark_matches_python_run_finder(spark, series, seed, rule_pick):
    rule = [EpisodeRule(), EpisodeRule(min_days=3, min_tropical=1), EpisodeRule(warm=29.9, tropical=35.0)][rule_pick]
    first = dt.date(2019, 6, 1)
    rows, expected = [], []
    for k, values in enumerate(series):
        days = [(first + dt.timedelta(days=i), v) for i, v in enumerate(values) if v is not None]
        station = f"s{k}"
        expected += [(station, *r) for r in python_records(days, rule)]
        rows += [(station, d, v) for d, v in days]
    rng = random.Random(seed)
    rng.shuffle(rows)
    rows += rows[: len(rows) // 5]  # repeated rows must not change anything
    df = spark.createDataFrame(rows, DAILY_DDL).repartition(3)
    obs = df.withColumnRenamed("max_temperature", "temperature")
    got = sorted(tuple(r) for r in runs.heatwave_records(series_ops.daily_max(obs), rule).collect())
    assert got == sorted(expected)
    for earlier, later in zip(got, got[1:]):
        if earlier[0] == later[0]:
            assert earlier[2] < later[1], "records of one station overlap"

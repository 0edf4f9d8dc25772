"""The live feed: copies, re-sent readings and lateness."""

import datetime as dt
import math

from heatspell.operators import feed

UTC = dt.timezone.utc
DDL = "reading_id long, station string, obs_ts timestamp, temperature double, received_at timestamp"


def _t(h):
    return dt.datetime(2019, 7, 1, tzinfo=UTC) + dt.timedelta(hours=h)


def test_dedupe_keeps_first_arrival_copies_and_nan(spark):
    # Feed rows made up for the test: a re-sent reading, an exact copy and a failed sensor.
    rows = [
        (1, "a", _t(0), 20.5, _t(1)), (1, "a", _t(0), 20.5, _t(30)), (1, "a", _t(0), 20.5, _t(1)),
        (2, "a", _t(1), float("nan"), _t(2)), (3, "b", _t(2), None, _t(2)),
    ]
    got = {r.reading_id: r for r in feed.dedupe_readings(spark.createDataFrame(rows, DDL)).collect()}
    assert got[1].copies == 3 and got[1].first_received_at.astimezone(UTC) == _t(1)
    assert math.isnan(got[2].temperature) and got[3].temperature is None


def test_exactly_one_day_is_not_late(spark):
    rows = [(1, "a", _t(0), 20.0, _t(24)), (2, "a", _t(0), 20.0, _t(24.5)), (2, "a", _t(0), 20.0, _t(20))]
    rows += [(3, "a", _t(0), 20.0, _t(48))]
    got = {r.reading_id: r.hours_late for r in feed.late_readings(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {3: 48.0}

"""Streaming tables equal the batch results after restarts and late rows."""

import datetime as dt
import gzip
import os
import random

import pandas as pd
import pytest
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heatspell.operators import runs, series
from heatspell.streaming.jobs import (
    run_archive_build_stream,
    run_feed_stream,
    run_watermarked_daily_max,
    stream_readings,
)
from heatspell.streaming.tables import read_alerts, read_daily_max, read_processed_files, read_records

UTC = dt.timezone.utc
SCHEMA = "reading_id long, station string, obs_ts timestamp, temperature double, received_at timestamp"


def _ts(day, hour=12):
    return dt.datetime(2019, 7, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)


def _arrivals():
    """Three arrival files of made-up feed rows for two stations.

    Station a has a heatwave on days 1-7 in the first file, bridging day 4,
    which has no reading; a cool reading for day 4 arrives late in the third
    file and splits the run, so no record may survive.  Station b's heatwave
    (days 1-5) is completed only by its closing cool day arriving in the
    second file.
    """
    a = [20, 31, 32, 33, None, 31, 32, 33, 20]
    first = [(i, "a", _ts(d), float(v), _ts(d, 13)) for i, (d, v) in enumerate(enumerate(a)) if v is not None]
    b = [20, 31, 32, 33, 34, 30]
    first += [(100 + d, "b", _ts(d), float(v), _ts(d, 13)) for d, v in enumerate(b)]
    first.append((200, "b", _ts(2), float("nan"), _ts(2, 14)))
    second = [(106, "b", _ts(6), 21.0, _ts(6, 13)), (106, "b", _ts(6), 21.0, _ts(7, 13))]
    third = [(300, "a", _ts(4, 18), 22.0, _ts(20)), (1, "a", _ts(1), 31.0, _ts(20))]
    return [first, second, third]


def _write(rows, path, mtime):
    df = pd.DataFrame(rows, columns=["reading_id", "station", "obs_ts", "temperature", "received_at"])
    pq.write_table(pa.Table.from_pandas(df, preserve_index=False), path, coerce_timestamps="us")
    os.utime(path, (mtime, mtime))


def _deliver(source, files, first):
    for i, rows in enumerate(files):
        _write(rows, os.path.join(source, f"arrival-{first + i:03d}.parquet"), 1_600_000_000 + (first + i) * 60)


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def _batch_records(spark, files):
    rows = [r for f in files for r in f]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["reading_id", "station", "obs_ts", "temperature", "received_at"]))
    return sorted(tuple(r) for r in runs.heatwave_records(series.daily_max_of_readings(df)).collect())


def test_records_stream_survives_restarts_and_revises_late_rows(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = _arrivals()
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _deliver(source, files[:1], 0)
    run_feed_stream(stream_readings(spark, source, _schema(spark), 1), table, ckpt).awaitTermination()
    early = {(r.station, r.from_inclusive) for r in read_records(spark, table).collect()}
    assert ("a", dt.date(2019, 7, 2)) in early and ("b", dt.date(2019, 7, 2)) not in early
    _deliver(source, files[1:], 1)
    run_feed_stream(stream_readings(spark, source, _schema(spark), 1), table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_records(spark, table).collect())
    assert got == _batch_records(spark, files)
    assert got == [("b", dt.date(2019, 7, 2), dt.date(2019, 7, 6), 5, 5, 34.0)]


def test_daily_max_stream_equals_the_batch_maxima(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = _arrivals()
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, f in enumerate(files):
        _deliver(source, [f], i)
        run_feed_stream(stream_readings(spark, source, _schema(spark)), table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_daily_max(spark, table).collect())
    rows = [r for f in files for r in f]
    pdf = pd.DataFrame(rows, columns=["reading_id", "station", "obs_ts", "temperature", "received_at"])
    want = sorted(tuple(r) for r in series.daily_max_of_readings(spark.createDataFrame(pdf)).collect())
    assert got == want


def test_watermark_drops_readings_that_arrive_too_late(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    early = [(i, "a", _ts(i), 20.0 + i, _ts(i)) for i in range(10)]
    on_time = [(10, "a", _ts(10), 30.0, _ts(10))]
    too_late = [(99, "a", _ts(0, 15), 50.0, _ts(12))]
    _deliver(source, [early, on_time, too_late], 0)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_watermarked_daily_max(
        stream_readings(spark, source, _schema(spark), 1), out, ckpt, delay="1 day"
    ).awaitTermination()
    got = {r.obs_date: r.max_temperature for r in spark.read.parquet(out).collect()}
    assert got[dt.date(2019, 7, 1)] == 20.0
    assert dt.date(2019, 7, 10) not in got


def _line(day, temperature, station="s"):
    """An observation line made up for the test, in the fixed-width layout."""
    ts = (dt.datetime(2019, 7, 1) + dt.timedelta(days=day)).strftime("%Y-%m-%d 12:00:00")
    return f"{ts:<21}{station:<20}{'':268}{temperature:<20}"


def _gz(root, month, name, lines):
    folder = os.path.join(root, "1.0", "1.0", "2019", month, "b000")
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wb") as f:
        f.write(("# header\n" + "\n".join(lines) + "\n").encode())


def test_archive_build_resumes_over_new_files(spark, scratch):
    root, table, ckpt = (os.path.join(scratch, n) for n in ("raw", "table", "ckpt"))
    _gz(root, "07", "a.gz", [_line(d, v) for d, v in enumerate([20, 31, 32, 33, 34, 31])])
    run_archive_build_stream(spark, root, table, ckpt).awaitTermination()
    assert read_records(spark, table).count() == 0
    # A late file closes the run; another file repeats a processed one's content.
    _gz(root, "08", "b.gz", [_line(6, 20), _line(2, 35.5)])
    run_archive_build_stream(spark, root, table, ckpt).awaitTermination()
    got = [tuple(r) for r in read_records(spark, table).collect()]
    assert got == [("s", dt.date(2019, 7, 2), dt.date(2019, 7, 6), 5, 5, 35.5)]
    run_archive_build_stream(spark, root, table, ckpt).awaitTermination()
    assert [tuple(r) for r in read_records(spark, table).collect()] == got
    done = sorted(r.file_path.rsplit("/", 1)[-1] for r in read_processed_files(spark, table).collect())
    assert done == ["a.gz", "b.gz"]


def test_a_batch_that_fails_halfway_is_redone_on_restart(spark, scratch):
    from pyspark.errors import StreamingQueryException

    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = _arrivals()
    _deliver(source, files, 0)
    broken = os.path.join(source, "arrival-001.parquet")
    with open(broken, "wb") as f:
        f.write(b"not a table yet")
    os.utime(broken, (1_600_000_060, 1_600_000_060))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    with pytest.raises(StreamingQueryException):
        run_feed_stream(stream_readings(spark, source, _schema(spark), 2), table, ckpt).awaitTermination()
    _deliver(source, files[1:2], 1)
    run_feed_stream(stream_readings(spark, source, _schema(spark), 2), table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_records(spark, table).collect())
    assert got == _batch_records(spark, files)


@pytest.mark.parametrize("seed", [1, 2])
def test_tables_equal_a_full_recompute_after_every_batch(spark, scratch, seed):
    """Records, alerts and daily maxima, with rows in any order, copies and unusable temperatures."""
    rng = random.Random(seed)
    rows = []
    for station in ["a", "b", "c"]:
        for day in range(70):
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                value = rng.choice([20.0, 26.0, 28.0, 31.0, 31.0, 33.0, float("nan"), None])
                late = rng.choice([0, 0, 0, 5, 30])
                rows.append((len(rows), station, _ts(day), value, _ts(day + late, 13 + len(rows) % 9)))
    rows += [(*row[:4], row[4] + dt.timedelta(days=1)) for row in rng.sample(rows, 20)]
    rng.shuffle(rows)
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "ckpt"))
    os.makedirs(source)
    for i in range(4):
        _write(rows[i::4], os.path.join(source, f"{i}.parquet"), 1_600_000_000 + i)
        run_feed_stream(stream_readings(spark, source, SCHEMA), table, ckpt).awaitTermination()
        seen = [row for j in range(i + 1) for row in rows[j::4]]
        df = spark.createDataFrame(seen, SCHEMA)
        daily = series.daily_max_of_readings(df)
        assert sorted(map(tuple, read_daily_max(spark, table).collect())) == sorted(map(tuple, daily.collect()))
        expected = runs.heatwave_records(daily).collect()
        assert sorted(map(tuple, read_records(spark, table).collect())) == sorted(map(tuple, expected))
        assert sorted(map(tuple, read_alerts(spark, table).select(
            "station", "from_inclusive", "rule_met_on", F.unix_micros("alerted_at")
        ).collect())) == _alerts(daily, seen)
    assert expected


def _alerts(daily, readings):
    """Alerts by trying every arrival time of a run's readings."""
    maxima = {(r.station, r.obs_date): r.max_temperature for r in daily.collect()}
    found = []
    for run in runs.all_warm_runs(daily).where("duration >= 5 AND number_tropical_days >= 3").collect():
        days = sorted(d for s, d in maxima if s == run.station and run.from_inclusive <= d <= run.to_inclusive)
        met = next(d for i, d in enumerate(days)
                   if i >= 4 and sum(maxima[run.station, x] >= 30 for x in days[:i + 1]) >= 3)
        own = [(r[4], r[2].date(), r[3]) for r in readings if r[1] == run.station and r[2].date() in days and r[3]]
        for time in sorted({r[0] for r in own}):
            arrived = [r for r in own if r[0] <= time]
            if len({d for _, d, t in arrived if t >= 25}) >= 5 and len({d for _, d, t in arrived if t >= 30}) >= 3:
                found.append((run.station, run.from_inclusive, met, round(time.timestamp() * 1_000_000)))
                break
    return sorted(found)


def test_files_older_than_those_already_read_are_not_skipped(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "ckpt"))
    os.makedirs(source)
    first, second, third = _arrivals()
    month = 30 * 86_400
    _write(second, os.path.join(source, "b.parquet"), 1_600_000_000)
    run_feed_stream(stream_readings(spark, source, SCHEMA), table, ckpt).awaitTermination()
    _write(first + third, os.path.join(source, "a.parquet"), 1_600_000_000 - month)
    run_feed_stream(stream_readings(spark, source, SCHEMA), table, ckpt).awaitTermination()
    expected = series.daily_max_of_readings(spark.read.schema(SCHEMA).parquet(source))
    assert sorted(map(tuple, read_daily_max(spark, table).collect())) == sorted(map(tuple, expected.collect()))


def test_a_new_checkpoint_on_an_existing_table_loses_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    sources = []
    for i, rows in enumerate(_arrivals()):
        source = os.path.join(scratch, f"source-{i}")
        os.makedirs(source)
        _write(rows, os.path.join(source, "a.parquet"), 1_600_000_000)
        sources.append(source)
        checkpoint = os.path.join(scratch, f"ckpt-{i}")
        stream = stream_readings(spark, source, SCHEMA)
        run_feed_stream(stream, table, checkpoint).awaitTermination()
    everything = series.daily_max_of_readings(spark.read.schema(SCHEMA).parquet(*sources))
    got = read_records(spark, table).collect()
    expected = runs.heatwave_records(everything).select(got[0].__fields__ if got else "*").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected)) and expected


def test_files_of_a_failed_batch_are_not_listed_as_processed(spark, scratch):
    root, table, ckpt = (os.path.join(scratch, x) for x in ("raw", "table", "ckpt"))
    folder = os.path.join(root, "1.0", "1.0", "2019", "07", "b000")
    os.makedirs(folder)

    def deliver(name, content=gzip.compress(b"# made-up file without observations\n")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)

    deliver("one.gz")
    run_archive_build_stream(spark, root, table, ckpt).awaitTermination()
    deliver("two.gz", b"not compressed")
    with pytest.raises(Exception):
        run_archive_build_stream(spark, root, table, ckpt).awaitTermination()

    def names():
        return sorted(r.file_path.rsplit("/", 1)[-1] for r in read_processed_files(spark, table).collect())

    assert names() == ["one.gz"]
    deliver("two.gz")
    run_archive_build_stream(spark, root, table, ckpt).awaitTermination()
    assert names() == ["one.gz", "two.gz"]

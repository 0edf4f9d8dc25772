"""Record filters, ordering, typing, validation, the archive store and range requests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from heatspell.operators import records
from heatspell.sources import archive_store

D = dt.date
A = ("s", D(2019, 7, 2), D(2019, 7, 6), 5, 3, 30.0)
B = ("s", D(2019, 7, 8), D(2019, 7, 13), 6, 3, 35.0)
REC_DDL = (
    "station string, from_inclusive date, to_inclusive date, duration long, "
    "number_tropical_days long, max_temperature double"
)


@pytest.fixture(scope="module")
def two(spark):
    return spark.createDataFrame([A, B], REC_DDL)


@pytest.mark.parametrize(
    "start,end,want",
    [
        (None, None, [A, B]),
        ("2019-07-02", "2019-07-06", [A]),
        ("2019-07-03", None, [B]),
        (None, "2019-07-12", [A]),
        ("2019-07-04", "2019-07-10", []),
        ("2000-01-01", "2000-12-31", []),
    ],
)
def test_records_between_tests_containment(two, start, end, want):
    got = records.records_between(two, start, end).orderBy("position").collect()
    assert [tuple(r)[:6] for r in got] == want
    assert [r.position for r in got] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("start,end", [("2010-01-01", "2010-01-01"), ("2010-12-21", "2010-01-01")])
def test_records_between_refuses_a_bad_range_before_reading(spark, start, end):
    poisoned = spark.range(1).select(F.raise_error(F.lit("data was read")).alias("x"))
    with pytest.raises(ValueError):
        records.records_between(poisoned, start, end)


def test_global_position_spans_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.lit("s").alias("station"), F.date_add(F.lit(D(2000, 1, 1)), (F.col("id") * 7919 % 5000).cast("int")).alias("from_inclusive")
    )
    got = records.records_between(df.select("station", "from_inclusive")).collect()
    by_pos = sorted((r.position, r.from_inclusive) for r in got)
    assert [p for p, _ in by_pos] == list(range(1, 5001))
    assert [d for _, d in by_pos] == sorted(d for _, d in by_pos)


def test_sort_records_numbers_per_station(spark, two):
    other = spark.createDataFrame([("t", D(2019, 6, 1), D(2019, 6, 9), 9, 3, 31.0)], REC_DDL)
    got = sorted((r.station, r.from_inclusive, r.position) for r in records.sort_records(two.unionByName(other)).collect())
    assert got == [("s", A[1], 1), ("s", B[1], 2), ("t", D(2019, 6, 1), 1)]


def test_validation_codes(spark):
    rows = [
        A,
        ("s", D(2019, 7, 2), D(2019, 7, 6), 4, 3, 30.0),
        ("s", D(2019, 7, 2), D(2019, 7, 6), 5, 2, 30.0),
        ("s", D(2019, 7, 2), D(2019, 7, 6), 5, 3, 29.9),
        ("s", None, D(2019, 7, 6), 5, 3, 30.0),
        ("s", D(2019, 7, 2), D(2019, 7, 6), None, 3, 30.0),
    ]
    checked = records.validate_records(spark.createDataFrame(rows, REC_DDL)).collect()
    assert [list(r.violations) for r in checked] == [
        [],
        ["duration_below_5"],
        ["tropical_below_3"],
        ["peak_below_30"],
        ["missing_from_inclusive"],
        ["missing_duration"],
    ]


def test_strict_validation_fails_the_job(spark):
    bad = spark.createDataFrame([("s", D(2019, 7, 2), D(2019, 7, 6), 4, 3, 30.0)], REC_DDL)
    with pytest.raises(Exception, match="duration_below_5"):
        records.validate_records(bad, strict=True).collect()
    assert records.validate_records(spark.createDataFrame([A], REC_DDL), strict=True).count() == 1


def test_typed_records_are_strict_about_dates(spark):
    stored = spark.createDataFrame(
        [("s", "2019-07-02", "2019/07/06", 5, 3, 31.3), ("s", "20190702", "2019-02-30", 5, 3, None)],
        "station string, from_inclusive string, to_inclusive string, duration long, "
        "number_tropical_days long, max_temperature float",
    )
    got = [tuple(r) for r in records.typed_records(stored).collect()]
    assert got[0][:3] == ("s", D(2019, 7, 2), None)
    assert got[0][5] == pytest.approx(31.299999237060547, abs=0)
    assert got[1][1:3] == (None, None) and got[1][5] is None


def test_archive_is_built_once_and_rebuilt_when_needed(spark, two, scratch):
    path = os.path.join(scratch, "archive")
    calls = []

    def build():
        calls.append(1)
        return two

    p = {"rule": 1}
    assert archive_store.materialize_once(spark, path, p, build).count() == 2
    assert archive_store.materialize_once(spark, path, p, build).count() == 2
    assert len(calls) == 1
    archive_store.materialize_once(spark, path, {"rule": 2}, build)
    assert len(calls) == 2
    archive_store.materialize_once(spark, path, {"rule": 2}, build, refresh=True)
    assert len(calls) == 3
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    archive_store.materialize_once(spark, empty, p, build)
    assert len(calls) == 4


def test_empty_archive_reads_back_with_the_record_schema(spark, two, scratch):
    path = os.path.join(scratch, "none")
    archive_store.write_records(two.limit(0), path)
    back = archive_store.read_records(spark, path)
    assert back.count() == 0
    assert back.schema == archive_store.RECORD_SCHEMA


def test_json_export_round_trips(spark, two, scratch):
    path = os.path.join(scratch, "json")
    archive_store.export_records_json(two, path)
    objs = sorted((json.loads(r.json) for r in archive_store.read_json_lines(spark, path).collect()),
                  key=lambda o: o["from_inclusive"])
    assert objs[0] == {"station": "s", "from_inclusive": "2019-07-02", "to_inclusive": "2019-07-06",
                       "duration": 5, "number_tropical_days": 3, "max_temperature": 30.0}


def test_published_versions_switch_at_once(spark, two, scratch):
    from heatspell.sources import versioned

    root = os.path.join(scratch, "table")
    with pytest.raises(FileNotFoundError):
        versioned.read_current(spark, root)
    first = versioned.publish(two, root)
    assert versioned.read_current(spark, root).count() == 2
    second = versioned.publish(two.limit(1), root)
    assert first != second
    assert versioned.read_current(spark, root).count() == 1
    assert spark.read.parquet(first).count() == 2


def test_publishing_quarantines_every_invalid_row_with_its_violations(spark, scratch):
    from heatspell.plans import archive_jobs
    from tests.support import data_dir

    tables = data_dir("odd")
    archive_dir, quarantine_dir = os.path.join(scratch, "a"), os.path.join(scratch, "q")
    published = archive_jobs.publish_validated_archive(spark, tables, archive_dir, quarantine_dir)
    checked = archive_jobs.legacy_checked(spark, tables)
    quarantined = spark.read.parquet(quarantine_dir)
    assert quarantined.count() == checked.where(F.size("violations") > 0).count() > 0
    assert quarantined.where(F.size("violations") == 0).count() == 0
    assert published.count() == checked.where(F.size("violations") == 0).dropDuplicates().count()
    with pytest.raises(Exception):
        archive_jobs.publish_validated_archive(spark, tables, archive_dir, quarantine_dir)

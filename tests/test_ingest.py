"""Raw fixed-width lines: parsing, rejects and the reduction to daily maxima."""

import datetime as dt
import gzip
import os

import pytest

from heatspell.operators import ingest
from heatspell.sources.gzip_text import scan_gzip_text


def line(ts, station, temperature):
    """A 329-character observation line: timestamp, station, blanks, temperature."""
    return f"{ts:<21}{station:<20}{'':268}{temperature:<20}"


# Lines made up for the test; they follow the layout of the observation files.
LINES = [
    ("# header", "260_T_a", "99.0", "comment"),
    ("2019-07-01 12:00:00", "260_T_a", "24.1", None),
    ("2019-07-01 12:10:00", "260_T_a", "35.7", None),
    ("2019-07-01 12:10:00", "260_T_a", "35.7", None),
    ("2019-07-01 12:10:00", "999_T_a", "41.0", None),
    ("2019-07-01 12:20:00", "260_t_a", "42.0", None),
    ("2019-07-02 12:00:00", "260_T_a", "", "missing_temperature"),
    ("2019-07-02 12:10:00", "260_T_a", "abc", "bad_temperature"),
    ("2019-07-02 12:20:00", "260_T_a", "NaN", "non_finite"),
    ("2019-02-30 12:00:00", "260_T_a", "20.0", "bad_date"),
    ("2019-07-03 00:00:00", "260_T_a", "-3.5", None),
    ("2019-07-03 00:10:00", "260_T_a", "24,5", "bad_temperature"),
    ("2019-07-03 00:20:00", "260_T_a", "25.0f", "bad_temperature"),
    ("2019-07-03 00:30:00", "260_T_a", "-Infinity", "non_finite"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.gz", i + 1, line(*ln[:3]) if not ln[0].startswith("#") else "# header") for i, ln in enumerate(LINES)]
    rows.append(("f.gz", len(rows) + 1, ""))
    rows.append(("f.gz", len(rows) + 1, line("2019-07-04 00:00:00", "260_T_a", "30.0")[:200]))
    rows.append(("f.gz", len(rows) + 1, " " + line("2019-07-04 00:00:00", "260_T_a", "30.0")))
    return spark.createDataFrame(rows, "file_path string, line_no long, value string")


def test_daily_maxima_of_one_station(lines):
    got = sorted(tuple(r) for r in ingest.daily_max_from_raw(lines, stations=["260_T_a"]).collect())
    assert got == [("260_T_a", dt.date(2019, 7, 1), 35.7), ("260_T_a", dt.date(2019, 7, 3), -3.5)]


def test_station_match_is_exact(lines):
    parsed = ingest.parse_fixed_width(lines)
    kept = {r.station for r in ingest.filter_station(parsed, ["260_T_a"]).collect()}
    assert kept == {"260_T_a"}
    stations = {r.station for r in parsed.collect()}
    assert "260_t_a" in stations and "" in stations


def test_reject_reasons(lines):
    reasons = {r.line_no: r.reason for r in ingest.raw_line_rejects(lines).collect()}
    for i, ln in enumerate(LINES):
        assert reasons.get(i + 1) == ln[3], (ln, reasons.get(i + 1))
    n = len(LINES)
    assert reasons[n + 1] == "empty"
    assert reasons[n + 2] == "missing_temperature"
    assert reasons[n + 3] == "bad_date"


def test_quality_counts_add_up(lines):
    (row,) = ingest.file_quality_report(lines).collect()
    parts = row.kept + row.comment + row.empty + row.bad_date + row.missing_temperature + row.bad_temperature + row.non_finite
    assert row.lines == parts == len(LINES) + 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_never_raises_whatever_the_ansi_mode(spark, lines, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert ingest.daily_max_from_raw(lines).count() > 0
        assert ingest.raw_line_rejects(lines).count() > 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_late_lines_measure_whole_months(spark):
    rows = [
        ("1.0/1.0/2019/09/b000/x.gz", 1, line("2019-07-15 10:00:00", "s", "20.0")),
        ("1.0/1.0/2019/07/b000/x.gz", 1, line("2019-07-15 10:00:00", "s", "20.0")),
        ("1.0/1.0/2020/01/b000/y.gz", 1, line("2019-12-31 23:50:00", "s", "1.0")),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    got = sorted((r.file_path, r.months_late, r.folder_month) for r in ingest.late_lines(df).collect())
    assert got == [
        ("1.0/1.0/2019/09/b000/x.gz", 2, dt.date(2019, 9, 1)),
        ("1.0/1.0/2020/01/b000/y.gz", 1, dt.date(2020, 1, 1)),
    ]


def test_redelivered_files_are_found_exactly(spark):
    a = [line("2019-07-01 10:00:00", "s", "20.0"), line("2019-07-01 11:00:00", "s", "21.0")]
    rows = []
    for path, content in [("a.gz", a), ("a_copy.gz", a), ("b.gz", list(reversed(a))), ("c.gz", a[:1]), ("d.gz", a)]:
        rows += [(path, i + 1, v) for i, v in enumerate(content)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    got = sorted(tuple(r) for r in ingest.redelivered_files(df).collect())
    assert got == [("a.gz", "a_copy.gz", 2), ("a.gz", "d.gz", 2), ("a_copy.gz", "d.gz", 2)]


def test_redelivered_files_may_differ_in_fields_that_no_job_reads(spark):
    first = line("2019-07-01 10:00:00", "s", "20.0")
    other_dew_point = first[:45] + "7.5" + first[48:]
    files = {
        "a.gz": ["# one", first, "n/a"],
        "again.gz": ["# two", other_dew_point, ""],
        "warmer.gz": ["# one", line("2019-07-01 10:00:00", "s", "20.1"), "n/a"],
        "shifted.gz": [first, "# one", "n/a"],
        # Without any observation only equal lines match.
        "note.gz": ["# x"], "note_copy.gz": ["# x"], "other_note.gz": ["# y"],
    }
    rows = [(path, i + 1, v) for path, content in files.items() for i, v in enumerate(content)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    got = sorted(tuple(r) for r in ingest.redelivered_files(df).collect())
    assert got == [("a.gz", "again.gz", 3), ("note.gz", "note_copy.gz", 1)]


def test_gzip_scan_keeps_every_line(spark, scratch):
    folder = os.path.join(scratch, "1.0", "1.0", "2019", "07", "b000")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "obs.gz"), "wb") as f:
        f.write(b"# comment\n\nvalue one\n")
    got = sorted((r.file_path, r.value) for r in scan_gzip_text(spark, scratch).collect())
    assert got == [
        ("1.0/1.0/2019/07/b000/obs.gz", ""),
        ("1.0/1.0/2019/07/b000/obs.gz", "# comment"),
        ("1.0/1.0/2019/07/b000/obs.gz", "value one"),
    ]


def test_gzip_scan_paths_with_spaces_and_signs(spark, scratch):
    root = os.path.join(scratch, "raw files")
    folder = os.path.join(root, "1.0", "1.0", "2019", "07", "b 1+2")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "obs 50%.gz"), "wb") as f:
        f.write(b"x\n")
    got = [(r.file_path, r.value) for r in scan_gzip_text(spark, root).collect()]
    assert got == [("1.0/1.0/2019/07/b 1+2/obs 50%.gz", "x")]


def test_conversion_partitions_by_reading_month(spark, scratch):
    from heatspell.plans import archive_jobs

    root = os.path.join(scratch, "raw")
    for month, rows in [("07", [line("2019-07-01 10:00:00", "s", "20.0")]),
                        ("08", [line("2019-08-02 10:00:00", "s", "21.0"), line("2019-07-30 10:00:00", "s", "22.0")])]:
        folder = os.path.join(root, "1.0", "1.0", "2019", month, "b000")
        os.makedirs(folder)
        with gzip.open(os.path.join(folder, "obs.gz"), "wb") as f:
            f.write(("# header\n" + "\n".join(rows) + "\n").encode())
    out = os.path.join(scratch, "observations")
    converted = archive_jobs.convert_raw_to_parquet(spark, root, out)
    assert sorted(os.listdir(os.path.join(out, "year=2019"))) == ["month=7", "month=8"]
    july = converted.where("year = 2019 AND month = 7")
    assert sorted(r.temperature for r in july.collect()) == [20.0, 22.0]
    plan = july._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_only_line_feeds_end_a_line(spark, scratch):
    folder = os.path.join(scratch, "1.0", "1.0", "2019", "07", "b000")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "obs.gz"), "wb") as f:
        f.write(b"one\rtwo\nthree\r\nfour")
    assert sorted(r.value for r in scan_gzip_text(spark, scratch).collect()) == ["four", "one\rtwo", "three"]

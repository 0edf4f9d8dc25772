"""The command line builds an archive from gzip files, reuses it, and answers a range query."""

import gzip
import json
import os

import pytest

from heatspell.plans import cli


def _line(day, temperature):
    """An observation line made up for the test, in the fixed-width layout."""
    return f"2019-07-{day:02d} 12:00:00  {'260_T_a':<20}{'':268}{temperature:<20}"


def test_build_then_query(spark, scratch, capsys):
    folder = os.path.join(scratch, "raw", "1.0", "1.0", "2019", "07", "b000")
    os.makedirs(folder)
    values = [20, 26, 31, 32, 33, 27, 20]
    with gzip.open(os.path.join(folder, "obs.gz"), "wb") as f:
        f.write(("# header\n" + "\n".join(_line(i + 1, v) for i, v in enumerate(values)) + "\n").encode())
    root, archive = os.path.join(scratch, "raw"), os.path.join(scratch, "archive")
    assert cli.main(["build-archive", "--root", root, "--output", archive, "--station", "260_T_a"]) == 0
    assert "1 records" in capsys.readouterr().out
    out = os.path.join(scratch, "json")
    assert cli.main(["query", "--archive", archive, "--from", "2019-07-01", "--to", "2019-07-31", "--json-out", out]) == 0
    lines = [json.loads(x) for p in os.listdir(out) if p.endswith(".txt") for x in open(os.path.join(out, p))]
    assert lines == [{"station": "260_T_a", "from_inclusive": "2019-07-02", "to_inclusive": "2019-07-06",
                      "duration": 5, "number_tropical_days": 3, "max_temperature": 33.0}]


def test_query_refuses_a_reversed_range():
    with pytest.raises(ValueError):
        cli.main(["query", "--archive", "unused", "--from", "2010-12-21", "--to", "2010-01-01"])

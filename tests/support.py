"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

PROJECT_TABLES = ["raw_lines", "readings", "stations", "episode_rules", "range_requests", "legacy_archive"]


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collected rows with timestamps as UTC epoch microseconds (zone-independent)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
                        if isinstance(f.dataType, TimestampType)
                        else F.col(f.name))
        else:
            cols.append(F.col(f.name))
    rows = []
    for r in df.select(*cols).collect():
        rows.append(tuple(_norm(x) for x in r))
    return rows


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = []
    for r in cur.fetchall():
        out = []
        for x in r:
            if isinstance(x, dt.datetime):
                if x.tzinfo is None:
                    x = x.replace(tzinfo=dt.timezone.utc)
                out.append(int(round(x.timestamp() * 1_000_000)))
            else:
                out.append(_norm(x))
        rows.append(tuple(out))
    return names, rows


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Same column names and the same multiset of rows; returns the row count."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        only_got = [r for r in got_sorted if r not in exp_sorted][:5]
        only_exp = [r for r in exp_sorted if r not in got_sorted][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} rows, sql {len(expected)} rows; "
            f"only in spark {only_got}; only in sql {only_exp}"
        )
    return len(got)


def observation_line(date: dt.date, temperature, station: str = "s", dew_point: str = "") -> str:
    """A raw line in the default fixed-width layout, made up for a test."""
    return f"{date:%Y-%m-%d} 12:00:00  {station:<20}{dew_point:<268}{temperature:<20}"

"""Scalar column functions: fields, dates, numbers, usability and UTC days."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from heatspell.functions import (
    decimal_number,
    fixed_field,
    is_comment,
    is_usable_temperature,
    iso_date,
    iso_text,
    utc_date,
)


def _one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("x")).first().x


@pytest.mark.parametrize(
    "text,expected",
    [
        ("-3.5", -3.5), ("25", 25.0), ("+3", 3.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
        ("", None), ("abc", None), ("n/a", None), ("-", None), ("24,5", None), ("--.-", None),
        ("25.0f", None), ("25d", None), (" 25", None), ("0x10", None), ("inf", None), ("99999x", None),
    ],
)
def test_decimal_number(spark, text, expected):
    assert _one(spark, decimal_number(F.col("v")), text) == expected


@pytest.mark.parametrize("text,check", [("NaN", math.isnan), ("-Infinity", lambda v: v == float("-inf"))])
def test_non_finite_texts_parse(spark, text, check):
    assert check(_one(spark, decimal_number(F.col("v")), text))


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2019-07-01", dt.date(2019, 7, 1)), ("2019-02-30", None), ("2019-7-1", None), ("20190701", None),
        ("01/07/2019", None), (" 2019-07-01", None), ("2019-07-01 00:00", None), ("", None), (None, None),
    ],
)
def test_iso_date_is_strict(spark, text, expected):
    assert _one(spark, iso_date(F.col("v")), text) == expected


def test_iso_text(spark):
    assert _one(spark, iso_text(F.col("v")), dt.date(2019, 7, 1), "v date") == "2019-07-01"


def test_fixed_field_reads_past_the_end_as_empty(spark):
    line = "2019-07-01 12:00:00  260_T_a     "
    assert _one(spark, fixed_field(F.col("v"), 22, 20), line) == "260_T_a"
    assert _one(spark, fixed_field(F.col("v"), 310, 20), line) == ""
    assert _one(spark, fixed_field(F.col("v"), 1, 10, trim=False), "  x  ") == "  x  "


def test_comment_prefix_is_only_the_first_character(spark):
    assert _one(spark, is_comment(F.col("v")), "# x") is True
    assert _one(spark, is_comment(F.col("v")), " # x") is False


@pytest.mark.parametrize("value,usable", [(20.0, True), (-40.0, True), (float("nan"), False),
                                          (float("inf"), False), (float("-inf"), False), (None, None)])
def test_usable_temperature(spark, value, usable):
    assert _one(spark, is_usable_temperature(F.col("v")), value, "v double") is usable


def test_utc_date_ignores_the_session_zone(spark):
    instant = dt.datetime(2019, 7, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "v timestamp")
    assert df.select(utc_date(F.col("v"), df.schema["v"].dataType).alias("d")).first().d == dt.date(2019, 7, 1)
    before_epoch = dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(before_epoch,)], "v timestamp")
    assert df.select(utc_date(F.col("v"), df.schema["v"].dataType).alias("d")).first().d == dt.date(1969, 12, 31)
    ntz = spark.createDataFrame([(dt.datetime(2019, 7, 1, 0, 0),)], "v timestamp_ntz")
    assert ntz.select(utc_date(F.col("v"), ntz.schema["v"].dataType).alias("d")).first().d == dt.date(2019, 7, 1)


def test_iso_dates_have_no_sign(spark):
    from heatspell.functions import iso_date

    df = spark.createDataFrame([("-2019-07-02",), ("+12019-07-02",), ("2019-07-02",)], "t string")
    assert [str(r[0]) for r in df.select(iso_date(df.t)).collect()] == ["None", "None", "2019-07-02"]

"""Column functions on hand-picked values, under both ANSI settings."""

import datetime

import pytest
from pyspark.sql import functions as F

from h2olake.functions import text


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def values(spark, fn, raws, out_type="string"):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    rows = df.select("raw", fn(F.col("raw")).alias("out")).collect()
    return {r["raw"]: r["out"] for r in rows}


def test_pad_code(spark, ansi):
    got = values(spark, lambda c: text.pad_code(c, 5), ["", "-", "1234567", "2A004", "9", " 480 ", None])
    assert got == {"": "00000", "-": "0000-", "1234567": "12345", "2A004": "2A004", "9": "00009",
                   " 480 ": "00480", None: None}


def test_trim_and_upper(spark, ansi):
    assert values(spark, text.trim_text, [" A-77  ", "\tx ", "   ", None]) == {
        " A-77  ": "A-77", "\tx ": "\tx", "   ": "", None: None}
    assert values(spark, text.upper_label, [" Bourg ", "  ajaccio", "null", "straße œil", "\t"]) == {
        " Bourg ": "BOURG", "  ajaccio": "AJACCIO", "null": "NULL", "straße œil": "STRASSE ŒIL", "\t": "\t"}


def test_null_if_placeholder(spark, ansi):
    assert values(spark, text.null_if_placeholder, ["-", " - ", "", "null", "NULL", " q1 ", None]) == {
        "-": None, " - ": None, "": None, "null": None, "NULL": "NULL", " q1 ": "q1", None: None}


def test_parse_date(spark, ansi):
    got = values(spark, text.parse_date, ["2019-11-30", "-", "2021-02-30", "2021-3-4", "04/03/2021",
                                          " 2021-03-04", "2021-03-04\n", None])
    assert got == {"2019-11-30": datetime.date(2019, 11, 30), "-": None, "2021-02-30": None, "2021-3-4": None,
                   "04/03/2021": None, " 2021-03-04": None, "2021-03-04\n": None, None: None}


def test_digits_to_int(spark, ansi):
    got = values(spark, text.digits_to_int, ["25 %", "12,5 %", "-5", "%", "99999999999", "40%", None])
    assert got == {"25 %": 25, "12,5 %": 125, "-5": 5, "%": None, "99999999999": None, "40%": 40, None: None}


def test_clock_time(spark, ansi):
    got = values(spark, text.clock_time, ["08h34", "8h34", " 08h34", "99h99", "08:34", "08h34\n", None])
    assert got == {"08h34": "08:34", "8h34": "8h34", " 08h34": " 08h34", "99h99": "99:99", "08:34": "08:34",
                   "08h34\n": "08h34\n", None: None}


def test_decimal_comma(spark, ansi):
    got = values(spark, text.decimal_comma, ["3,4", "2,5", "-0,5", "3", "<=50 mg/L", "1,234,5", "-", None])
    assert got == {"3,4": 3.4, "2,5": 2.5, "-0,5": -0.5, "3": 3.0, "<=50 mg/L": None, "1,234,5": None,
                   "-": None, None: None}
    nan = values(spark, text.decimal_comma, ["NaN"])["NaN"]
    assert nan != nan


def test_sample_year(spark):
    df = spark.createDataFrame([("2019-12-31",), ("x",)], "raw string")
    got = {r[0]: r[1] for r in df.select("raw", text.sample_year(text.parse_date("raw"))).collect()}
    assert got == {"2019-12-31": 2019, "x": None}

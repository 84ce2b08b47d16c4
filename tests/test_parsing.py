"""Lenient parsers on odd values made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions.parsing import (
    null_if_missing,
    parse_finite_double,
    parse_instant,
    parse_whole_number,
    standard_name,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_numbers(spark):
    values = ["24", " 24 ", "24.0", "1e2", "07", "018", "+5", "-3", "1.0", "TBD", "--", "7d", "1,000",
              "forfeit", "17.5", "", None, "9223372036854775807", "9223372036854775808", "0x10", "NaN", "٣"]
    want = [24, 24, 24, 100, 7, 18, 5, -3, 1, None, None, None, None, None, None, None, None,
            9223372036854775807, None, None, None, None]
    assert _one_col(spark, values, parse_whole_number) == want


def test_finite_doubles(spark):
    values = ["27.7543", "-106.1132", " 0 ", "0", "NaN", "Infinity", "7d", "1e3", "abc", None]
    want = [27.7543, -106.1132, 0.0, 0.0, None, None, None, 1000.0, None, None]
    assert _one_col(spark, values, parse_finite_double) == want


def test_instants(spark):
    values = ["2016-09-08T00:20Z", "2016-09-08T00:20:00Z", "2016-09-08 00:20:00+00:00",
              "2016-09-08T02:20+02:00", "2016-09-07T19:20-05:00", "TBD", "2016-02-30T00:20Z",
              "2016-09-08", "2016-09-08T00:20:00.5Z", "2016-9-8T00:20Z"]
    at = dt.datetime(2016, 9, 8, 0, 20)
    want = [at, at, at, at, at, None, None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert _one_col(spark, values, parse_instant) == want


def test_missing_tokens_exact(spark):
    values = ["", "NA", "N/A", "null", "#N/A N/A", " NA ", "na", "x"]
    assert _one_col(spark, values, null_if_missing) == [None, None, None, None, None, " NA ", "na", "x"]


def test_standard_name():
    assert standard_name(" Team  ID ") == "team_id"
    assert standard_name("Win-%") == "win-%"
    assert standard_name("a\tb\n c") == "a_b_c"
    for n in (" Team  ID ", "Win-%", "x"):
        assert standard_name(standard_name(n)) == standard_name(n)

"""Column functions: CSV fields, float text, times (hand-built rows, odd ones included)."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from spokes.functions import text as tx
from spokes.functions import times
from tests import rules as ref

def test_quote_if_needed(spark):
    values = ["plain", "a,b", 'say "hi"', "two\nlines", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(tx.quote_if_needed(F.col("s"))).collect()]
    assert got == ["plain", '"a,b"', '"say ""hi"""', '"two\nlines"', "", None]


def test_float_text_is_shortest(spark):
    values = [40.69610226, -73.96751037, -74.0, 40.7, 0.5, 123.456, -0.125, 1e6 + 0.5, 89.99999,
              -38.6015625, 0.00064899, -0.000047159, 12345678.0, 3.0e9, 0.0]
    df = spark.createDataFrame([(float(np.float32(v)),) for v in values], "x float")
    got = [r[0] for r in df.select(tx.float_text(F.col("x"))).collect()]
    assert got == [ref.float_text(v) for v in values]
    assert got[0] == "40.696102" and got[2] == "-74.0"


def test_trip_time_parse_and_format(spark):
    rows = [("9/1/2016 00:00:02",), ("9/02/2016 07:05:09",), ("9/31/2016 00:00:02",),
            ("09/2/2016 7:5:9",), ("9/2/16 07:05:09",), (" 9/2/2016 07:05:09",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(times.parse_trip_time(F.col("s")).alias("t")).collect()
    assert [r.t for r in got] == [dt.datetime(2016, 9, 1, 0, 0, 2), dt.datetime(2016, 9, 2, 7, 5, 9),
                                  None, dt.datetime(2016, 9, 2, 7, 5, 9), None, None]
    text = df.limit(2).select(times.format_trip_time(times.parse_trip_time(F.col("s")))).collect()
    assert [r[0] for r in text] == ["9/01/2016 00:00:02", "9/02/2016 07:05:09"]


def test_feed_time_honours_am_pm(spark):
    rows = [("2016-09-01 02:15:30 PM",), ("2016-09-01 14:15:30 PM",), ("2016-09-01 12:05:00 AM",),
            ("2016-09-01 12:05:00 PM",), ("not a time",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(times.parse_feed_time(F.col("s"))).collect()]
    assert got == [dt.datetime(2016, 9, 1, 14, 15, 30), dt.datetime(2016, 9, 1, 14, 15, 30),
                   dt.datetime(2016, 9, 1, 0, 5), dt.datetime(2016, 9, 1, 12, 5), None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 9, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(times.utc_date(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got is not None

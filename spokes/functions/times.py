"""Parsing and rendering of the two time formats in the data. All UTC, unless a feed has a zone of its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip times: month/day/year hour:minute:second, one or two digits each.
TRIP_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
TRIP_TIME_PARSE = "M/d/yyyy H:m:s"
# Rendered with an unpadded month and a two-digit day: 9/02/2016 07:05:09.
TRIP_TIME_FORMAT = "M/dd/yyyy HH:mm:ss"
# Feed times are 12-hour with AM/PM: 2016-09-02 03:17:52 PM.
FEED_TIME_12H = "yyyy-MM-dd hh:mm:ss a"
FEED_TIME_24H = "yyyy-MM-dd HH:mm:ss a"
# Dates in written reports.
REPORT_DATE_FORMAT = "M/d/yyyy"


def parse_trip_time(text: Column) -> Column:
    """A real calendar instant, or null (9/31/2016 is null)."""
    return F.when(text.rlike(TRIP_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(TRIP_TIME_PARSE)))


def format_trip_time(ts: Column) -> Column:
    return F.date_format(ts, TRIP_TIME_FORMAT)


def parse_feed_time(text: Column, zone: str = "UTC") -> Column:
    """12-hour time with AM/PM honoured; an hour above 12 is taken as is.

    The text is a local time of ``zone``. Of a time that the clock shows twice
    the earlier instant is meant; one that it skips moves forward by the gap.
    """
    shown = F.coalesce(F.try_to_timestamp(text, F.lit(FEED_TIME_12H)),
                       F.try_to_timestamp(text, F.lit(FEED_TIME_24H)))
    return shown if zone == "UTC" else F.to_utc_timestamp(shown, zone)


def format_feed_time(ts: Column) -> Column:
    return F.date_format(ts, FEED_TIME_12H)


def epoch_millis_text(ts: Column) -> Column:
    """Epoch milliseconds as decimal text; null stays null."""
    return F.unix_millis(ts).cast("string")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))

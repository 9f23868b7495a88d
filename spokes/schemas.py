"""Fixed record layouts. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Trip record, in the column order of the trip CSV files.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_duration", T.LongType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("start_station_id", T.LongType()),
    ("start_station_name", T.StringType()),
    ("start_station_lat", T.FloatType()),
    ("start_station_lon", T.FloatType()),
    ("end_station_id", T.LongType()),
    ("end_station_name", T.StringType()),
    ("end_station_lat", T.FloatType()),
    ("end_station_lon", T.FloatType()),
    ("bike_id", T.LongType()),
    ("user_type", T.StringType()),
    ("birth_year", T.IntegerType()),
    ("gender", T.StringType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_FIELDS])

# Station record: (JSON property in the feed, our column, type), in feed order.
STATION_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("id", "id", T.IntegerType()),
    ("stationName", "station_name", T.StringType()),
    ("availableDocks", "available_docks", T.IntegerType()),
    ("totalDocks", "total_docks", T.IntegerType()),
    ("latitude", "latitude", T.FloatType()),
    ("longitude", "longitude", T.FloatType()),
    ("statusValue", "status_value", T.StringType()),
    ("statusKey", "status_key", T.IntegerType()),
    ("availableBikes", "available_bikes", T.IntegerType()),
    ("stAddress1", "st_address1", T.StringType()),
    ("stAddress2", "st_address2", T.StringType()),
    ("city", "city", T.StringType()),
    ("location", "location", T.StringType()),
    ("postalCode", "postal_code", T.StringType()),
    ("altitude", "altitude", T.StringType()),
    ("testStation", "test_station", T.BooleanType()),
    ("lastCommunicationTime", "last_communication_time", T.TimestampType()),
    ("landMark", "land_mark", T.BooleanType()),
]
STATION_COLUMNS = [col for _, col, _ in STATION_FIELDS]
STATION_SCHEMA = T.StructType([T.StructField(c, t) for _, c, t in STATION_FIELDS])

# Typed station readings: one row per station per snapshot.
READING_SCHEMA = T.StructType(
    [T.StructField("execution_time", T.TimestampType())] + list(STATION_SCHEMA.fields))

# Feed documents are bound leniently: every station property is read as raw
# JSON text and typed afterwards, so "" in a number or boolean does not spoil
# the whole snapshot.
RAW_STATION_SCHEMA = T.StructType(
    [T.StructField(prop, T.StringType()) for prop, _, _ in STATION_FIELDS])
RAW_FEED_SCHEMA = T.StructType([
    T.StructField("executionTime", T.StringType()),
    T.StructField("stationBeanList", T.ArrayType(RAW_STATION_SCHEMA)),
])

# Messages as a broker consumer (or a file-backed topic) presents them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Log of feed fetches: one row per HTTP fetch of the live feed document.
FETCH_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Default topic names of the trip and station pipelines.
WINDOW_TOPIC = "rides_window"
TABLE_TOPIC = "rides_table"
STATION_TOPIC = "station_feed"
STATION_JSON_TOPIC = "station_json"

"""Window and station queries over ``rides`` and ``station_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import stations, windows
from spokes.plans.catalog import table
from spokes.schemas import STATION_TOPIC
from spokes.session import workspace
from spokes.sinks.search_index import AlertIndex
from spokes.sinks.topics import as_messages, publish
from spokes.sources.topics import read_topic

# Equal doc_ids keep the reading of the latest snapshot, then the most bikes.
READING_ORDER = ("execution_time", "available_bikes")


def departure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A departure event per ride: start station name, true, start time."""
    return windows.departure_events(table(spark, data_dir, "rides"))


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's start time with the three 15-minute windows (sliding by 5) holding it."""
    return windows.sliding_windows(table(spark, data_dir, "rides").select("start_time"))


def station_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start station name and sliding window, all windows."""
    return windows.station_window_counts(departure_events(spark, data_dir))


def popularity_filter(spark: SparkSession, data_dir: str,
                      min_count: int = windows.MIN_DEPARTURES) -> DataFrame:
    """Station windows with at least ``min_count`` departures."""
    return windows.popularity_filter(station_window_counts(spark, data_dir), min_count)


def low_availability(spark: SparkSession, data_dir: str, below: int = stations.LOW_BIKES) -> DataFrame:
    """Readings of non-test stations with fewer than ``below`` bikes."""
    return stations.low_availability(table(spark, data_dir, "station_readings"), below)


def alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert documents (time, location, name, bike count) of low readings."""
    return stations.alert_documents(low_availability(spark, data_dir))


def alert_index_sink(spark: SparkSession, data_dir: str, index: AlertIndex | None = None) -> DataFrame:
    """Index the alert documents of all readings; return the index content."""
    index = index or AlertIndex(folder=workspace(spark, "alert-index"))
    low = low_availability(spark, data_dir)
    docs = (stations.alert_documents(low, keep=("id", *READING_ORDER))
            .select(stations.doc_id().alias("doc_id"), *stations.DOC_FIELDS, *READING_ORDER))
    index.upsert(docs, READING_ORDER)
    return index.content(spark)


def station_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading in the 6-field text form of the station topic."""
    return table(spark, data_dir, "station_readings").select(stations.station_text().alias("value"))


def station_encode_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with all 18 fields as text; equal text, equal station."""
    readings = table(spark, data_dir, "station_readings")
    return readings.select(stations.station_full_text().alias("value"))


def station_topic_sink(spark: SparkSession, data_dir: str, topic: str = STATION_TOPIC,
                       fmt: str = "csv", servers: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """Publish every reading as one message, 6-field text or JSON.

    Returns the published messages (topic, value bytes) as read back from a
    file-backed topic; with a broker, the messages that were sent.
    """
    value = stations.station_text() if fmt == "csv" else stations.station_json()
    readings = table(spark, data_dir, "station_readings")
    messages = readings.select(F.lit(topic).alias("topic"), value.alias("value"))
    if servers:
        publish(messages, servers=servers)
        return as_messages(messages).select("topic", "value")
    folder = folder or workspace(spark, "station-topic")
    publish(messages, folder=folder)
    return read_topic(spark, topic, folder=folder).select("topic", "value")


# DuckDB SQL over the tables as views, stating what each query returns.
DEPARTURE_EVENTS_SQL = """SELECT start_station_name AS station_name, true AS is_start,
       start_time AS event_time FROM rides"""
SLIDING_WINDOW_SQL = """SELECT start_time,
       make_timestamp((epoch_us(start_time) // 300000000 - k) * 300000000) AS window_start,
       make_timestamp((epoch_us(start_time) // 300000000 - k) * 300000000 + 900000000) AS window_end
FROM rides, range(0, 3) r(k)"""
STATION_WINDOW_COUNTS_SQL = """SELECT start_station_name AS station_name,
       (epoch_ms(start_time) // 300000 + k) * 300000 AS window_end_ms,
       true AS is_start, count(*) AS cnt
FROM rides, range(1, 4) r(k) GROUP BY 1, 2"""
POPULARITY_FILTER_SQL = f"SELECT * FROM ({STATION_WINDOW_COUNTS_SQL}) WHERE cnt >= 25"
LOW_AVAILABILITY_SQL = """SELECT * FROM station_readings
WHERE coalesce(available_bikes, 0) < 2 AND NOT coalesce(test_station, false)"""


def _sql_text(col: str) -> str:
    """DuckDB: text as is, or double-quoted when it holds , " or a line break."""
    return (f"CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE coalesce({col}, '') END")


def _sql_bool(col: str) -> str:
    return f"CASE WHEN coalesce({col}, false) THEN 'true' ELSE 'false' END"


def _sql_int(col: str) -> str:
    return f"CAST(coalesce({col}, 0) AS VARCHAR)"


ALERT_DOCUMENTS_SQL = f"""SELECT id, CAST(epoch_ms(last_communication_time) AS VARCHAR) AS time,
       CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS location,
       station_name AS name, {_sql_int("available_bikes")} AS cnt
FROM ({LOW_AVAILABILITY_SQL})"""
ALERT_INDEX_SQL = f"""SELECT DISTINCT ON (doc_id) doc_id, time, location, name, cnt FROM (
  SELECT CAST(id AS VARCHAR) || '_' || coalesce(CAST(epoch_ms(last_communication_time) AS VARCHAR), '')
           AS doc_id,
         CAST(epoch_ms(last_communication_time) AS VARCHAR) AS time,
         CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS location,
         station_name AS name, {_sql_int("available_bikes")} AS cnt,
         execution_time, available_bikes
  FROM ({LOW_AVAILABILITY_SQL}))
ORDER BY doc_id, execution_time DESC, available_bikes DESC NULLS LAST"""
STATION_TEXT_SQL = (f"concat_ws(',', {_sql_int('id')}, {_sql_text('station_name')}, "
                    f"{_sql_int('available_bikes')}, {_sql_int('available_docks')}, "
                    f"{_sql_bool('land_mark')}, {_sql_bool('test_station')})")
STATION_ENCODE_SQL = f"SELECT {STATION_TEXT_SQL} AS value FROM station_readings"
STATION_ENCODE_FULL_SQL = f"""SELECT concat_ws(',', {_sql_int('id')}, {_sql_text('station_name')},
  {_sql_int('available_docks')}, {_sql_int('total_docks')},
  coalesce(CAST(latitude AS VARCHAR), '0.0'), coalesce(CAST(longitude AS VARCHAR), '0.0'),
  {_sql_text('status_value')}, {_sql_int('status_key')}, {_sql_int('available_bikes')},
  {_sql_text('st_address1')}, {_sql_text('st_address2')}, {_sql_text('city')},
  {_sql_text('location')}, {_sql_text('postal_code')}, {_sql_text('altitude')},
  {_sql_bool('test_station')},
  coalesce(strftime(last_communication_time, '%Y-%m-%d %I:%M:%S %p'), ''),
  {_sql_bool('land_mark')}) AS value
FROM station_readings"""
STATION_TOPIC_SINK_SQL = f"""SELECT 'station_feed' AS topic, encode({STATION_TEXT_SQL}) AS value
FROM station_readings"""

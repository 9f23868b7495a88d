"""Running the stations: shortages of bikes, demand around them, and where bikes go between trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import demand, fleet, snapshots, windows
from spokes.operators.stations import LOW_BIKES
from spokes.plans.catalog import stream_table, table
from spokes.plans.records import TRIP_TOPIC_SOURCE_SQL
from spokes.schemas import WINDOW_TOPIC
from spokes.session import workspace
from spokes.sources.topics import messages_of
from spokes.streaming import late_trips as late
from spokes.streaming import status


def station_alert_history(spark: SparkSession, data_dir: str, below: int = LOW_BIKES) -> DataFrame:
    """Per station and day, the snapshots in which it had fewer than ``below`` bikes."""
    return snapshots.alert_history(table(spark, data_dir, "station_readings"), below)


def low_bike_periods(spark: SparkSession, data_dir: str, below: int = LOW_BIKES) -> DataFrame:
    """When each station ran short of bikes, for how many snapshots, and when it recovered."""
    return snapshots.low_bike_periods(table(spark, data_dir, "station_readings"), below)


def alerts_with_demand(spark: SparkSession, data_dir: str, below: int = LOW_BIKES) -> DataFrame:
    """Low-bike alerts with the station's departures and arrivals in the 15 minutes before."""
    return demand.alerts_with_demand(table(spark, data_dir, "station_readings"), table(spark, data_dir, "rides"), below)


def station_bikes_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that each station needs at midnight so that no departure of the day fails."""
    return demand.bikes_needed(table(spark, data_dir, "rides"))


def bikes_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the bikes at its start station at the last reading before departure."""
    return demand.bikes_at_departure(table(spark, data_dir, "rides"), table(spark, data_dir, "station_readings"))


def bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that began a trip elsewhere than their last one ended, per pair of stations."""
    return fleet.bike_moves(table(spark, data_dir, "rides"))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once in each hour, and those under way at its end."""
    return fleet.trips_under_way(table(spark, data_dir, "rides"))


def station_arrival_windows(spark: SparkSession, data_dir: str, size: str = windows.WINDOW_SIZE,
                            slide: str = windows.WINDOW_SLIDE) -> DataFrame:
    """Arrivals per end station name and sliding window."""
    return windows.station_window_counts(windows.arrival_events(table(spark, data_dir, "rides")), size, slide)


def station_bikes_by_month(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Different bikes per station and month, from daily summaries kept in the folder ``summaries``.

    Days that are already summarised there are not read again.
    """
    summaries = summaries or workspace(spark, "daily-bikes")
    fleet.summarise_days(table(spark, data_dir, "rides"), summaries)
    return fleet.monthly_bikes(spark.read.parquet(summaries))


def live_station_status(spark: SparkSession, data_dir: str, feed_tz: str = "America/New_York") -> DataFrame:
    """Every station's latest status from the fetch log, read as a stream, with local feed times."""
    root = workspace(spark, "station-status")
    status.keep_status(stream_table(spark, data_dir, "feed_fetches"), f"{root}/status", f"{root}/checkpoint", f"{root}/rejects", feed_tz)
    return status.current_status(spark, f"{root}/status")


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the window topic that arrived after some of their departure windows had closed."""
    root = workspace(spark, "late-trips")
    messages = messages_of(stream_table(spark, data_dir, "topic_messages"), [WINDOW_TOPIC])
    late.set_late_trips_aside(messages, f"{root}/out", f"{root}/checkpoint")
    return late.late_trips(spark, f"{root}/out")


# DuckDB SQL over the tables as views, stating what each query returns.
_LOW = "coalesce(available_bikes, 0) < 2 AND NOT coalesce(test_station, false)"
_MOVES = """SELECT start_station_id AS station_id, start_time AS t, 1 AS d FROM rides
  UNION ALL SELECT end_station_id, end_time, -1 FROM rides WHERE end_station_id IS NOT NULL"""
STATION_ALERT_HISTORY_SQL = f"""SELECT id, CAST(execution_time AS DATE) AS day, count(DISTINCT execution_time) AS alerts
FROM station_readings WHERE {_LOW} GROUP BY ALL"""
LOW_BIKE_PERIODS_SQL = f"""WITH s AS (SELECT id, execution_time AS t, bool_or({_LOW}) AS low FROM station_readings GROUP BY ALL),
n AS (SELECT *, row_number() OVER w - sum(CAST(low AS INT)) OVER w AS high_before, lead(t) OVER w AS next_t
      FROM s WINDOW w AS (PARTITION BY id ORDER BY t))
SELECT id, min(t) AS first_low, max(t) AS last_low, count(*) AS snapshots, last(next_t ORDER BY t) AS recovered_at
FROM n WHERE low GROUP BY id, high_before"""
ALERTS_WITH_DEMAND_SQL = f"""WITH a AS (SELECT id, execution_time AS t, min(coalesce(available_bikes, 0)) AS bikes
  FROM station_readings WHERE {_LOW} GROUP BY ALL)
SELECT id, t AS execution_time, bikes AS available_bikes,
  (SELECT count(*) FROM rides WHERE start_station_id = id AND start_time < t AND start_time >= t - INTERVAL 15 MINUTE) AS departures,
  (SELECT count(*) FROM rides WHERE end_station_id = id AND end_time < t AND end_time >= t - INTERVAL 15 MINUTE) AS arrivals
FROM a"""
STATION_BIKES_NEEDED_SQL = f"""WITH m AS ({_MOVES}),
b AS (SELECT *, sum(d) OVER (PARTITION BY station_id, CAST(t AS DATE) ORDER BY t RANGE UNBOUNDED PRECEDING) AS short FROM m)
SELECT station_id, CAST(t AS DATE) AS day, count(*) FILTER (d = 1) AS departures, count(*) FILTER (d = -1) AS arrivals,
  greatest(max(short), 0) AS bikes_needed FROM b GROUP BY ALL"""
BIKES_AT_DEPARTURE_SQL = """WITH s AS (SELECT id, execution_time AS t, min(coalesce(available_bikes, 0)) AS bikes FROM station_readings GROUP BY ALL)
SELECT bike_id, start_station_id, start_time, t AS reading_time, bikes AS available_bikes
FROM rides ASOF LEFT JOIN s ON start_station_id = id AND start_time > t"""
BIKE_MOVES_SQL = """WITH o AS (SELECT DISTINCT bike_id, start_time, end_time, start_station_id, end_station_id FROM rides),
p AS (SELECT lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, end_time, start_station_id, end_station_id NULLS FIRST) AS a,
  start_station_id AS b FROM o)
SELECT a AS from_station_id, b AS to_station_id, count(*) AS moves FROM p WHERE a <> b GROUP BY ALL"""
TRIPS_UNDER_WAY_SQL = """WITH e AS (SELECT start_time AS t, 1 AS d FROM rides WHERE end_time > start_time
  UNION ALL SELECT end_time, -1 FROM rides WHERE end_time > start_time),
i AS (SELECT t, sum(d) AS d FROM e GROUP BY t),
l AS (SELECT t, date_trunc('hour', t) AS h, sum(d) OVER (ORDER BY t) AS level, d FROM i)
SELECT h AS hour, greatest(max(level), max(level - d) FILTER (t > h)) AS most_trips, arg_max(level, t) AS trips_at_end FROM l GROUP BY h"""
STATION_ARRIVAL_WINDOWS_SQL = """SELECT end_station_name AS station_name, (epoch_ms(end_time) // 300000 + k) * 300000 AS window_end_ms,
       false AS is_start, count(*) AS cnt FROM rides, range(1, 4) r(k) GROUP BY 1, 2"""
LATE_TRIPS_SQL = f"""WITH w AS (SELECT partition, "offset", start_station_name, start_time, max(start_time) OVER (
    PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM ({TRIP_TOPIC_SOURCE_SQL})),
l AS (SELECT *, (SELECT count(*) FROM range(1, 4) r(k)
  WHERE (epoch_us(start_time) // 300000000 + k) * 300000000 <= epoch_us(watermark)) AS lost_windows FROM w)
SELECT * FROM l WHERE lost_windows > 0"""

"""Shortages, demand, bike moves and station status, against SQL and plain-Python versions."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import duckdb
import pytest
from pyspark.sql import functions as F

from spokes.operators import demand, fleet, snapshots
from spokes.plans import operations
from spokes.schemas import READING_SCHEMA, TRIP_SCHEMA
from spokes.streaming import late_trips as late
from spokes.streaming import status

WITH_SQL = ["station_alert_history", "low_bike_periods", "alerts_with_demand", "station_bikes_needed", "bikes_at_departure",
            "bike_moves", "trips_under_way", "station_arrival_windows", "late_trips"]
START = datetime(2016, 9, 1)


def plain(rows):
    return Counter(tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in row) for row in rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_equals_its_sql(spark, data_root, name, sf):
    duck = duckdb.connect()
    duck.execute("SET TimeZone='UTC'")
    for table in ("rides", "station_readings", "topic_messages"):
        duck.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/{sf}/{table}.parquet'")
    want = duck.execute(getattr(operations, f"{name.upper()}_SQL")).fetchall()
    assert want and plain(getattr(operations, name)(spark, f"{data_root}/{sf}").collect()) == plain(want)


def trips(spark, rows):
    """Made-up trips: (bike, start, start station, end, end station), times in minutes."""
    full = [{"bike_id": b, "start_time": START + timedelta(minutes=s), "start_station_id": a,
             "end_time": START + timedelta(minutes=e), "end_station_id": z} for b, s, a, e, z in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in TRIP_SCHEMA.names) for row in full], TRIP_SCHEMA)


def readings(spark, rows):
    """Made-up readings: (station, minute, bikes, test station)."""
    full = [{"id": i, "execution_time": START + timedelta(minutes=m), "available_bikes": n, "test_station": t} for i, m, n, t in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in READING_SCHEMA.names) for row in full], READING_SCHEMA)


def test_periods_over_midnight_and_without_recovery(spark):
    day = 24 * 60
    rows = [(1, day - 10, 5, False), (1, day - 5, 1, False), (1, day - 5, 1, False), (1, day + 5, None, None), (1, 3 * day, 0, False),
            (1, 3 * day + 5, 2, False), (1, 3 * day + 9, 0, False), (2, 0, 0, True), (2, 5, 0, False), (2, 5, 9, False)]
    got = {(r.id, r.first_low, r.last_low, r.snapshots, r.recovered_at) for r in snapshots.low_bike_periods(readings(spark, rows)).collect()}
    at = lambda minute: START + timedelta(minutes=minute)
    assert got == {(1, at(day - 5), at(3 * day), 3, at(3 * day + 5)), (1, at(3 * day + 9), at(3 * day + 9), 1, None), (2, at(5), at(5), 1, None)}


def test_an_arrival_serves_a_departure_of_the_same_instant(spark):
    rows = [(1, 10, 7, 30, 8), (2, 5, 8, 10, 7), (3, 10, 7, 40, None), (3, 10, 7, 40, None)]
    got = {(r.station_id, r.departures, r.arrivals, r.bikes_needed) for r in demand.bikes_needed(trips(spark, rows)).collect()}
    assert got == {(7, 3, 1, 2), (8, 1, 1, 1)}


def test_moves_over_days_repeats_and_null_ends(spark):
    day = 24 * 60
    rows = [(1, 0, 5, 9, 6), (1, 0, 5, 9, 6), (1, 20, 7, 30, None), (1, day, 9, day + 5, 4), (1, 3 * day, 3, 3 * day + 5, 3), (1, 3 * day + 1, 3, 3 * day + 2, 3)]
    assert plain(fleet.bike_moves(trips(spark, rows)).collect()) == {(6, 7, 1): 1, (4, 3, 1): 1}


def test_moves_with_null_keys_and_repeats_first_and_last_in_a_day(spark):
    """Trips without a bike count as one bike's; copies of a day's first and last trip change nothing."""
    day = 24 * 60
    rows = [(None, 0, 5, 9, 6), (None, 20, 7, 30, 8), (2, 0, 1, 9, 2), (2, 20, 2, 30, 3), (2, 20, None, 40, 5), (2, day, 4, day + 5, 4)]
    for copies in (1, 3):
        assert plain(fleet.bike_moves(trips(spark, rows * copies)).collect()) == {(6, 7, 1): 1, (5, 4, 1): 1}


def test_moves_shuffle_each_station_once(spark):
    """The station where a trip starts gets its second name only after the trips are in order."""
    plan = fleet.bike_moves(trips(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert "start_station_id" in plan[plan.rindex("Window"):] and "to_station_id" not in plan[plan.rindex("Window"):]


def test_no_rows_give_no_rows(spark):
    none, unread = trips(spark, []), readings(spark, [])
    for result in (fleet.bike_moves(none), fleet.trips_under_way(none), demand.bikes_needed(none), demand.bikes_at_departure(none, unread),
                   demand.alerts_with_demand(unread, none), snapshots.low_bike_periods(unread), snapshots.alert_history(unread)):
        assert result.collect() == []


def test_monthly_bikes_grow_by_days(spark, data_root, scratch):
    rides = spark.read.parquet(f"{data_root}/sf0.1/rides.parquet")
    fleet.summarise_days(rides.where("start_time < '2016-09-11'"), scratch)
    written = spark.read.parquet(scratch).select("station_id", "day", "trips").collect()
    fleet.summarise_days(rides, scratch)
    assert set(written) <= set(spark.read.parquet(scratch).select("station_id", "day", "trips").collect())
    got = {r.station_id: (r.month, r.trips, r.bikes) for r in fleet.monthly_bikes(spark.read.parquet(scratch)).collect()}
    exact = rides.groupBy("start_station_id").agg(F.count("*").alias("trips"), F.countDistinct("bike_id").alias("bikes")).collect()
    assert len(got) == len(exact)
    for row in exact:
        month, count, bikes = got[row.start_station_id]
        assert month == START.date() and count == row.trips and abs(bikes - row.bikes) <= max(1, 0.05 * row.bikes)


FEED = "fetch_id long, url string, fetched_at timestamp, status int, body string"


def local_instant(text, zone):
    """The instant of a local feed time, by Python's own rules for doubled and skipped hours."""
    return datetime.strptime(text, "%Y-%m-%d %I:%M:%S %p").replace(tzinfo=ZoneInfo(zone)).astimezone(timezone.utc).replace(tzinfo=None)


def made_up_fetches():
    """Snapshots around both changes of the clock, with ties, repeats, failures and a station that goes missing."""
    rng = random.Random(8)
    times = ["2016-11-06 12:30:00 AM", "2016-11-06 01:30:00 AM", "2016-03-13 02:30:00 AM", "2016-03-13 03:10:00 AM", None]
    fetches = []
    for i in range(40):
        stations = [{"id": rng.randint(1, 6), "stationName": f"S{i}.{k}", "availableBikes": rng.randint(0, 9), "lastCommunicationTime": rng.choice(times)}
                    for k in range(rng.randint(0, 5))]
        body = json.dumps({"executionTime": rng.choice(times), "stationBeanList": stations})
        fetches.append((i, "u", START + timedelta(minutes=rng.randint(0, 5)), rng.choice([200, 200, 201, 500]), body if i % 9 else body[:-5]))
    return fetches + fetches[:10]


def expected_status(fetches, zone):
    best = {}
    for number, _, fetched, code, body in fetches:
        try:
            document = json.loads(body) if code in (200, 201) else {}
        except ValueError:
            continue
        shown = document.get("executionTime")
        executed = local_instant(shown, zone) if shown else None
        for place, station in enumerate(document.get("stationBeanList", [])):
            key = (executed or datetime.min, fetched, number, place)
            said = station["lastCommunicationTime"]
            if station["id"] not in best or key > best[station["id"]][0]:
                best[station["id"]] = key, (station["stationName"], station["availableBikes"], said and local_instant(said, zone), executed)
    return {i: values for i, (_, values) in best.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_status_is_the_same_for_any_order_and_batching(spark, tmp_path, scratch, seed):
    zone, fetches, rng = "America/New_York", made_up_fetches(), random.Random(seed)
    rng.shuffle(fetches)
    cuts = [0, *sorted(rng.sample(range(len(fetches)), seed * 2)), len(fetches)]
    for start, end in zip(cuts, cuts[1:]):
        spark.createDataFrame(fetches[start:end], FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = spark.readStream.schema(FEED).parquet(f"{tmp_path}/log")
        status.keep_status(stream, f"{scratch}/status", f"{scratch}/checkpoint", f"{scratch}/rejects", zone)
    rows = status.current_status(spark, f"{scratch}/status").collect()
    assert {r.id: (r.station_name, r.available_bikes, r.last_communication_time, r.execution_time) for r in rows} == expected_status(fetches, zone)
    assert {r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {"status", "corrupt"}


def test_late_trips_are_the_same_for_any_batching(spark, data_root, tmp_path, scratch, monkeypatch):
    """Batches of any size, each in a run of its own, with blocks of a few offsets."""
    monkeypatch.setattr(late, "BLOCK", 50)
    messages = spark.read.parquet(f"{data_root}/sf0.1/topic_messages.parquet").where("topic = 'rides_window'")
    whole = plain(operations.late_trips(spark, f"{data_root}/sf0.1").collect())
    for low, high in ((0, 700), (700, 900), (900, 10 ** 9)):
        messages.where((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(2).write.mode("append").parquet(f"{tmp_path}/topic")
        late.set_late_trips_aside(spark.readStream.schema(messages.schema).parquet(f"{tmp_path}/topic"), scratch, f"{scratch}.checkpoint")
    assert plain(late.late_trips(spark, scratch).collect()) == whole and {row[-1] for row in whole} == {1, 2, 3}

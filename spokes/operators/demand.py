"""Trips against the bikes that stations had.

Departures and arrivals are counted per station and instant before they are
shuffled any further, so that a station with a large share of all trips arrives
as a few thousand rows a day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import times
from spokes.operators.snapshots import is_low
from spokes.operators.stations import LOW_BIKES

#: How long before an alert its trips count, and how much time is searched together for a last reading.
BEFORE_ALERT = SEARCHED_TOGETHER = timedelta(minutes=15)


def _slot(time: Column, length: timedelta) -> Column:
    """The number of the time slot holding an instant."""
    return F.floor(F.unix_micros(time) / F.lit(length // timedelta(microseconds=1)))


def station_movements(trips: DataFrame) -> DataFrame:
    """``station_id``, ``time``, ``departures`` and ``arrivals``; a null end station has no arrival."""
    def movement(station: str, time: str, departs: int) -> Column:
        return F.struct(F.col(station).cast("long").alias("station_id"), F.col(time).alias("time"), F.lit(departs).alias("departs"))

    both = F.array(movement("start_station_id", "start_time", 1), movement("end_station_id", "end_time", 0))
    return trips.select(F.inline(both)).where("station_id is not null").groupBy("station_id", "time").agg(
        F.sum("departs").alias("departures"), F.sum(1 - F.col("departs")).alias("arrivals"))


def bikes_needed(trips: DataFrame) -> DataFrame:
    """The bikes each station must have at midnight so that no departure of the day fails.

    That is the greatest surplus of departures over arrivals at any instant of
    the day, each instant's movements taken together.
    """
    moves = station_movements(trips).withColumn("day", times.utc_date(F.col("time")))
    so_far = Window.partitionBy("station_id", "day").orderBy("time")
    return moves.withColumn("missing", F.sum(F.col("departures") - F.col("arrivals")).over(so_far)).groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.greatest(F.max("missing"), F.lit(0)).alias("bikes_needed"))


def alerts_with_demand(readings: DataFrame, trips: DataFrame, below: int = LOW_BIKES, before: timedelta = BEFORE_ALERT) -> DataFrame:
    """Low-bike alerts with the station's departures and arrivals in the time ``before`` each of them.

    Time is cut into slots of that length. An alert meets only its station's
    movements in its own slot and the one before.
    """
    alerts = readings.where(is_low(below)).groupBy("id", "execution_time").agg(
        F.min(F.coalesce("available_bikes", F.lit(0))).alias("available_bikes"))
    slot = _slot(F.col("execution_time"), before)
    wanted = alerts.select("*", F.explode(F.array(slot - 1, slot)).alias("slot"))
    moves = station_movements(trips).withColumn("slot", _slot(F.col("time"), before))
    in_time = (F.col("time") < F.col("execution_time")) & (F.col("time") >= F.col("execution_time") - F.lit(before))
    met = wanted.join(moves, (F.col("id") == F.col("station_id")) & (wanted["slot"] == moves["slot"]), "left")
    return met.groupBy("id", "execution_time", "available_bikes").agg(
        *(F.coalesce(F.sum(F.when(in_time, F.col(count))), F.lit(0)).alias(count) for count in ("departures", "arrivals")))


def bikes_at_departure(trips: DataFrame, readings: DataFrame, together: timedelta = SEARCHED_TOGETHER) -> DataFrame:
    """Every trip with its start station's last reading before departure.

    For each station and slot of time in which trips start, the slot's readings
    and the last one before it are put in one row. A trip meets that row alone,
    and Spark may split a busy slot's trips over several tasks.
    """
    states = readings.groupBy("id", F.col("execution_time").alias("reading_time")).agg(
        F.min(F.coalesce("available_bikes", F.lit(0))).alias("available_bikes"))
    read = states.groupBy(F.col("id").cast("long").alias("start_station_id"), _slot(F.col("reading_time"), together).alias("slot")).agg(
        F.sort_array(F.collect_list(F.struct("reading_time", "available_bikes"))).alias("readings"))
    departures = trips.select("bike_id", "start_station_id", "start_time", _slot(F.col("start_time"), together).alias("slot"))
    keys = ["start_station_id", "slot"]
    earlier = Window.partitionBy("start_station_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    known = departures.select(*keys, F.lit(True).alias("wanted")).distinct().join(read, keys, "full").withColumn(
        "before", F.last(F.element_at("readings", -1), ignorenulls=True).over(earlier)).where("wanted").select(
        *keys, F.concat(F.array("before"), F.coalesce("readings", F.array())).alias("readings"))
    last = F.try_element_at(F.filter("readings", lambda r: r["reading_time"] < F.col("start_time")), F.lit(-1))
    # An array with the found reading binds it to a name, so that it is looked up once.
    found = departures.join(known, keys, "left").select("bike_id", "start_station_id", "start_time", F.explode(F.array(last)).alias("last"))
    return found.select("bike_id", "start_station_id", "start_time", "last.reading_time", "last.available_bikes")

"""Where the fleet's bikes are: moves between trips, trips under way, and different bikes a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import times
from spokes.session import path_exists

#: Size of the sketches of distinct bikes: 2**14 counters are off by about 0.8 %.
SKETCH_BITS = 14
TRIP_ORDER = ("start_time", "end_time", "start_station_id", "end_station_id")


def bike_moves(trips: DataFrame) -> DataFrame:
    """Bikes found elsewhere than their last trip ended: ``from_station_id``, ``to_station_id`` and ``moves``.

    Repeated trips count once. Successive trips are found within a bike's day;
    the last trip of a day and the first of the bike's next day are then joined
    up, so that no task orders all trips of a bike that has very many.
    """
    once = trips.select("bike_id", *TRIP_ORDER).distinct().withColumn("day", times.utc_date(F.col("start_time")))
    in_day = Window.partitionBy("bike_id", "day").orderBy(*TRIP_ORDER)
    ordered = once.select("bike_id", "day", F.lag("end_station_id").over(in_day).alias("from_station_id"), "start_station_id", "end_station_id",
                          F.row_number().over(in_day).alias("number"), F.lead("start_time").over(in_day).isNull().alias("is_last"))
    over_days = Window.partitionBy("bike_id").orderBy("day")
    edges = ordered.where("number = 1 or is_last").groupBy("bike_id", "day").agg(
        F.max(F.when(F.col("number") == 1, F.col("start_station_id"))).alias("to_station_id"),
        F.max(F.when(F.col("is_last"), F.col("end_station_id"))).alias("last_end"))
    overnight = edges.select(F.lag("last_end").over(over_days).alias("from_station_id"), "to_station_id")
    pairs = ordered.where("number > 1").select("from_station_id", F.col("start_station_id").alias("to_station_id")).union(overnight)
    return pairs.where("from_station_id <> to_station_id").groupBy("from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("moves"))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """For each hour in which trips start or end: the most trips under way at once, and those at its end.

    A trip counts from its start until just before its end. Starts and ends are
    summed per instant and hour; only one row an hour goes through a single task.
    """
    changes = trips.where("end_time > start_time").select(F.inline(F.array(
        F.struct(F.col("start_time").alias("time"), F.lit(1).alias("change")), F.struct(F.col("end_time").alias("time"), F.lit(-1).alias("change")))))
    instants = changes.groupBy("time").agg(F.sum("change").alias("change")).withColumn("hour", F.date_trunc("hour", "time"))
    so_far = Window.partitionBy("hour").orderBy("time")
    hours = instants.withColumn("level", F.sum("change").over(so_far)).groupBy("hour").agg(
        F.max("level").alias("highest"), F.sum("change").alias("change"), F.min("time").alias("first"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    # What was under way before counts for the hour, unless something changes in its very first instant.
    highest = F.when(F.col("first") > F.col("hour"), F.greatest("highest", F.lit(0))).otherwise(F.col("highest"))
    return hours.select("hour", (before + highest).alias("most_trips"), (before + F.col("change")).alias("trips_at_end"))


def daily_bikes(trips: DataFrame) -> DataFrame:
    """One summary per station and day: ``trips``, and a sketch of the different ``bikes`` of bounded size."""
    return trips.groupBy(F.col("start_station_id").alias("station_id"), times.utc_date(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg("bike_id", F.lit(SKETCH_BITS)).alias("bikes"))


def monthly_bikes(summaries: DataFrame) -> DataFrame:
    """Trips and different bikes per station and month, from daily summaries alone."""
    return summaries.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bikes"))


def summarise_days(trips: DataFrame, folder: str) -> None:
    """Add the summaries of the days that ``folder`` doesn't have yet; earlier days stay as they are."""
    spark = trips.sparkSession
    days = daily_bikes(trips)
    if path_exists(spark, folder):
        known = [row.day for row in spark.read.parquet(folder).select("day").distinct().collect()]
        days = daily_bikes(trips.where(~times.utc_date(F.col("start_time")).isin(known)))
    days.write.mode("append").partitionBy("day").parquet(folder)

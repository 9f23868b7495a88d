"""Busy stations: departures counted in event-time sliding windows.

Windows are epoch-aligned and half-open; with a 15-minute size and a 5-minute
slide every departure falls in three of them. The same functions serve batch
(every window) and streams (windows closed by the watermark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
MIN_DEPARTURES = 25
WATERMARK_DELAY = "60 seconds"


def departure_events(trips: DataFrame) -> DataFrame:
    """A departure per trip: start station name, the flag true, start time.

    Stations sharing a name merge; arrivals are not counted.
    """
    return trips.select(F.col("start_station_name").alias("station_name"),
                        F.lit(True).alias("is_start"),
                        F.col("start_time").alias("event_time"))


def arrival_events(trips: DataFrame) -> DataFrame:
    """An arrival per trip: end station name, the flag false, end time."""
    return trips.select(F.col("end_station_name").alias("station_name"),
                        F.lit(False).alias("is_start"),
                        F.col("end_time").alias("event_time"))


def sliding_windows(df: DataFrame, time_col: str = "start_time",
                    size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per (row, window containing its time): time, window start, end."""
    w = F.window(time_col, size, slide)
    return df.select(F.col(time_col), w.start.alias("window_start"), w.end.alias("window_end"))


def station_window_counts(events: DataFrame, size: str = WINDOW_SIZE,
                          slide: str = WINDOW_SLIDE) -> DataFrame:
    """Departures per (station name, window), labelled by the window end.

    Grouping on name and window lets the partial aggregate before the shuffle
    absorb a station that holds a large share of all trips.
    """
    counted = (events.groupBy("station_name", "is_start",
                              F.window("event_time", size, slide).alias("window"))
               .agg(F.count(F.lit(1)).alias("cnt")))
    return counted.select("station_name", F.unix_millis(F.col("window.end")).alias("window_end_ms"),
                          "is_start", "cnt")


def popularity_filter(counts: DataFrame, min_count: int = MIN_DEPARTURES) -> DataFrame:
    """Windows with at least ``min_count`` departures: a threshold, not a top-k."""
    return counts.where(F.col("cnt") >= min_count)


def closed_by(counts: DataFrame, max_event_time, delay_seconds: int = 60) -> DataFrame:
    """Windows whose end is at or before ``max_event_time`` minus the delay.

    What an append-mode stream has emitted once every event has arrived.
    ``max_event_time`` is a column or literal timestamp.
    """
    horizon = F.unix_millis(max_event_time) - F.lit(delay_seconds * 1000)
    return counts.where(F.col("window_end_ms") <= horizon)


def replayed_window_counts(trips: DataFrame, arrival_col: str = "timestamp",
                           delay_seconds: int = 60, size: str = WINDOW_SIZE,
                           slide: str = WINDOW_SLIDE) -> DataFrame:
    """Window counts as a stream fed one arrival-second per micro-batch emits.

    Batch k holds the trips that arrived in the k-th whole second with
    arrivals. The watermark in force during batch k is the greatest start time
    of earlier batches minus the delay; a trip counts only in its windows that
    end after that watermark, so late trips are lost to closed windows and
    still count in open ones. The result holds the windows closed by the
    watermark after the last batch: (station_name, window_end_ms, cnt).

    The watermark table has one row per arrival second. Its running maximum is
    taken within each day, then over the days' maxima, so only one row a day
    goes through a single task.
    """
    from pyspark.sql import Window

    staged = trips.select(F.floor(F.unix_micros(F.col(arrival_col)) / F.lit(1_000_000)).alias("batch"),
                          F.col("start_station_name").alias("station_name"),
                          F.col("start_time"))
    delay_us = delay_seconds * 1_000_000
    per_batch = (staged.groupBy("batch").agg((F.unix_micros(F.max("start_time")) - delay_us).alias("mark_us"))
                 .withColumn("day", F.floor(F.col("batch") / 86400)))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_batch.groupBy("day").agg(F.max("mark_us").alias("day_us")).select(
        "day", F.max("day_us").over(earlier_days).alias("before_us"),
        F.max("day_us").over(Window.partitionBy()).alias("final_us"))
    earlier = Window.partitionBy("day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = (per_batch.withColumn("same_day_us", F.max("mark_us").over(earlier)).join(days, "day")
             .select("batch", F.greatest("same_day_us", "before_us").alias("watermark_us"), "final_us"))
    w = F.window("start_time", size, slide)
    placed = staged.join(marks, "batch").select(
        "station_name", F.unix_micros(w.end).alias("end_us"), "watermark_us", "final_us")
    counted = placed.where(F.col("watermark_us").isNull() | (F.col("end_us") > F.col("watermark_us")))
    return (counted.where(F.col("end_us") <= F.col("final_us"))
            .groupBy("station_name", (F.col("end_us") / 1000).cast("bigint").alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("cnt")))

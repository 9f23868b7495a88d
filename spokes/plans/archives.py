"""Queries over trip ZIP archives: scan, trend, replay to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import trends
from spokes.operators import trips as trip_ops
from spokes.plans.catalog import table
from spokes.schemas import TABLE_TOPIC, WINDOW_TOPIC
from spokes.session import workspace
from spokes.sinks.csv_files import read_report, write_report
from spokes.sinks.topics import fan_out, publish
from spokes.sinks.quarantine import stage_outcomes
from spokes.sources.archives import archive_lines, zip_trips
from spokes.sources.topics import read_topic
from spokes.streaming import trips as trip_streams

TRIP_TOPICS = (WINDOW_TOPIC, TABLE_TOPIC)


def trip_zip_scan(spark: SparkSession, data_dir: str, staging: str | None = None) -> DataFrame:
    """Typed trips of every archive entry, rejected lines set aside.

    The archives are unpacked once into ``staging`` split by outcome (its
    reject side is the quarantine) and the trips are read from there.
    """
    decoded = trip_ops.decode_trips(archive_lines(table(spark, data_dir, "trip_archives")))
    trips, _ = stage_outcomes(decoded, staging or workspace(spark, "zip-scan"),
                              reject_keep=("path", "entry", "line_no", "line"))
    return trips


def trips_by_generation_from_zip(spark: SparkSession, data_dir: str,
                                 output: str | None = None) -> DataFrame:
    """Generation trend straight from the archives, written as a CSV report."""
    output = output or workspace(spark, "generation-from-zip")
    result = trends.trips_by_generation(zip_trips(table(spark, data_dir, "trip_archives")))
    write_report(result, output)
    return read_report(spark, output, "generation string, trips bigint")


def _archived_messages(spark: SparkSession, data_dir: str, topics, sub_day: bool,
                       staging: str) -> DataFrame:
    """(topic, value) for every valid archived trip and topic.

    The archives are unpacked and decoded once, into ``staging`` split by
    outcome; the rejected lines stay there as the quarantine.
    """
    decoded = trip_ops.decode_trips(archive_lines(table(spark, data_dir, "trip_archives")))
    trips, _ = stage_outcomes(decoded, staging, reject_keep=("path", "entry", "line_no", "line"))
    if sub_day:
        trips = trip_ops.sub_day_trips(trips)
    return fan_out(trips, trip_ops.trip_text(), topics)


def publish_trips(spark: SparkSession, data_dir: str, topics=TRIP_TOPICS,
                  servers: str | None = None, folder: str | None = None,
                  sub_day: bool = False) -> DataFrame:
    """Replay archived trips to both topics in one pass; rejects set aside.

    Returns the published (topic, value) messages: read back from the
    file-backed topic, or, with a broker, the messages that were sent.
    """
    root = workspace(spark, "publish-trips")
    messages = _archived_messages(spark, data_dir, topics, sub_day, f"{root}/staging")
    if servers:
        publish(messages, servers=servers)
        return messages
    folder = folder or f"{root}/topic"
    publish(messages, folder=folder)
    msgs = read_topic(spark, list(topics), folder=folder)
    return msgs.select("topic", msgs["value"].cast("string").alias("value"))


def publish_sub_day_trips(spark: SparkSession, data_dir: str, topics=TRIP_TOPICS,
                          folder: str | None = None) -> DataFrame:
    """As publish_trips, keeping only trips under 24 hours by their timestamps."""
    return publish_trips(spark, data_dir, topics, folder=folder, sub_day=True)


def replay_popular_stations(spark: SparkSession, data_dir: str, slice_days: int | None = 7) -> DataFrame:
    """Publish archived trips to the window topic, then find busy windows there.

    The trips are decoded once into a staging table partitioned by event-time
    slice (``slice_days`` days of start times). Slices are published in time
    order, and after each one the consumer catches up from its checkpoint, so
    no trip ever arrives behind a window the watermark has closed, and window
    state holds about one slice instead of the whole history. With
    ``slice_days=None`` the whole backlog is published and consumed at once.
    """
    root = workspace(spark, "replay")
    topic, out, ck = f"{root}/topic", f"{root}/out", f"{root}/checkpoint"

    def consume() -> None:
        messages = read_topic(spark, WINDOW_TOPIC, folder=topic, stream=True)
        trip_streams.popular_stations(trip_streams.decoded_trips(messages), out, ck)

    if slice_days is None:
        publish(_archived_messages(spark, data_dir, (WINDOW_TOPIC,), False, f"{root}/staging"),
                folder=topic)
        consume()
        return spark.read.parquet(out)
    decoded = trip_ops.decode_trips(archive_lines(table(spark, data_dir, "trip_archives")))
    slice_no = F.floor(F.unix_seconds("start_time") / F.lit(86400 * slice_days)).cast("bigint")
    staged, _ = stage_outcomes(decoded.withColumn("slice", slice_no), f"{root}/staging",
                               reject_keep=("path", "entry", "line_no", "line"),
                               partition_by=("slice",))
    for number in sorted(r[0] for r in staged.select("slice").distinct().collect()):
        part = staged.where(F.col("slice") == number)
        publish(fan_out(part, trip_ops.trip_text(), (WINDOW_TOPIC,)), folder=topic)
        consume()
    return spark.read.parquet(out)

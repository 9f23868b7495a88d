"""Streaming trip jobs: archive a topic to CSV, running trends, busy stations.

Each job is a function from a streaming DataFrame to a started query, so the
source (broker, topic folder, landed files) is chosen by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import trends, windows
from spokes.operators import trips as trip_ops
from spokes.sinks.csv_files import ARCHIVE_WRITE_OPTIONS, trip_archive_rows
from spokes.sinks.versions import VersionedTable
from spokes.streaming import run


def decoded_trips(messages: DataFrame) -> DataFrame:
    """Valid trips of a message stream; rejects and invalid UTF-8 dropped."""
    return trip_ops.valid_trips(trip_ops.decode_trip_messages(messages))


def archive_trips(messages: DataFrame, output: str, quarantine: str, checkpoint: str,
                  until_caught_up: bool = True):
    """Append every decoded trip to a CSV folder; rejects go to a quarantine.

    Each micro-batch is decoded once and written to folders named after its
    batch id, replacing whatever an interrupted attempt of the same batch left,
    so a restart from the checkpoint writes every trip exactly once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = trip_ops.decode_trip_messages(batch).persist()
        try:
            valid = trip_ops.valid_trips(decoded)
            (trip_archive_rows(valid).write.mode("overwrite").options(**ARCHIVE_WRITE_OPTIONS)
             .csv(f"{output}/batch={batch_id}"))
            (trip_ops.rejected_lines(decoded, keep=("topic", "partition", "offset", "value"))
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        finally:
            decoded.unpersist()

    return run(messages.writeStream.foreachBatch(write_batch), checkpoint, until_caught_up)


def _write_each_batch(output: str):
    """Each micro-batch's whole trend, a single small file, becomes the newest version of a table."""
    versions = VersionedTable(output)
    return lambda batch, batch_id: versions.write(batch.coalesce(1), batch_id)


def latest_trend(spark: SparkSession, output: str) -> DataFrame:
    """The newest counts that a running trend has written; readable while it runs."""
    trend = VersionedTable(output).read(spark)
    if trend is None:
        raise FileNotFoundError(f"no trend has been written to {output}")
    return trend


def generation_trend(messages: DataFrame, output: str, checkpoint: str,
                     until_caught_up: bool = True, state_partitions: int | None = None):
    """Running trips per generation, read with :func:`latest_trend`."""
    counts = trends.trips_by_generation(decoded_trips(messages))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_each_batch(output))
    return run(writer, checkpoint, until_caught_up, spark=messages.sparkSession,
               state_partitions=state_partitions)


def gender_trend(messages: DataFrame, output: str, checkpoint: str, until_caught_up: bool = True,
                 state_partitions: int | None = None):
    """Running daily male and female counts, kept for days with both; see :func:`latest_trend`."""
    counts = trends.daily_gender_counts(decoded_trips(messages))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_each_batch(output))
    return run(writer, checkpoint, until_caught_up, spark=messages.sparkSession,
               state_partitions=state_partitions)


def window_counts(trips: DataFrame, delay: str = windows.WATERMARK_DELAY,
                  min_count: int | None = windows.MIN_DEPARTURES) -> DataFrame:
    """Departures per station name and sliding window, closed by the watermark."""
    events = windows.departure_events(trips).withWatermark("event_time", delay)
    counts = windows.station_window_counts(events)
    return counts if min_count is None else windows.popularity_filter(counts, min_count)


def popular_stations(trips: DataFrame, output: str | None, checkpoint: str,
                     delay: str = windows.WATERMARK_DELAY,
                     min_count: int | None = windows.MIN_DEPARTURES,
                     until_caught_up: bool = True, sink: str = "parquet",
                     state_partitions: int | None = None):
    """Emit each busy (station, window) once, when the watermark passes its end.

    Append mode. With the default parquet sink the file sink's log makes the
    output folder exactly-once; ``sink="console"`` prints each micro-batch's
    new windows, and ``sink="memory"`` keeps them in a table named ``output``.
    Window state and watermark survive a restart either way.
    """
    counts = window_counts(trips, delay, min_count)
    writer = counts.writeStream.outputMode("append").format(sink)
    if sink == "parquet":
        writer = writer.option("path", output)
    elif sink == "console":
        writer = writer.option("truncate", "false").option("numRows", 2**31 - 1)
    elif sink == "memory":
        writer = writer.queryName(output)
    return run(writer, checkpoint, until_caught_up, spark=trips.sparkSession,
               state_partitions=state_partitions)


def archive_trip_stream(trips: DataFrame, output: str, checkpoint: str,
                        until_caught_up: bool = True):
    """Append a typed trip stream to a CSV folder with a header per file."""
    writer = (trip_archive_rows(trips).writeStream.format("csv").options(**ARCHIVE_WRITE_OPTIONS)
              .option("path", output).outputMode("append"))
    return run(writer, checkpoint, until_caught_up)


def typed_trip_stream(trips: DataFrame, output: str, checkpoint: str,
                      until_caught_up: bool = True):
    """Land a typed trip stream as parquet, exactly once."""
    writer = trips.writeStream.format("parquet").option("path", output).outputMode("append")
    return run(writer, checkpoint, until_caught_up)

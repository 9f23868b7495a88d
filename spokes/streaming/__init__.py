"""Structured Streaming jobs: every query keeps a checkpoint and resumes from it."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True,
        processing_time: str | None = None, spark: SparkSession | None = None,
        state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint.

    ``until_caught_up`` processes what is available (in as many micro-batches
    as the source's limits allow), then stops; otherwise the query keeps
    running on a processing-time trigger and is returned running.

    A stateful query fixes its number of state partitions when it first
    starts (the checkpoint keeps it afterwards): ``state_partitions`` with
    ``spark`` given, else ``spark.sql.shuffle.partitions``. Choose it for the
    largest state the stream will ever hold.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    previous = None
    if spark is not None and state_partitions:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        if until_caught_up:
            query = writer.trigger(availableNow=True).start()
        else:
            if processing_time:
                writer = writer.trigger(processingTime=processing_time)
            query = writer.start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    if until_caught_up:
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(f"stream failed: {query.exception()}")
    return query

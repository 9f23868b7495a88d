"""Trips that reach their topic too late for some of their departure windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators import trips as trip_ops
from spokes.sinks.versions import VersionedTable
from spokes.streaming import run

DELAY, SIZE, SLIDE = timedelta(seconds=60), timedelta(minutes=15), timedelta(minutes=5)
#: Messages of a partition that one task puts in order.
BLOCK = 1_000_000
MESSAGE = ("partition", "offset")


def _micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def lost_windows(start_time: Column, watermark: Column) -> Column:
    """How many of the sliding windows around ``start_time`` end at or before the watermark."""
    first_end = (F.floor(F.unix_micros(start_time) / F.lit(_micros(SLIDE))) + 1) * _micros(SLIDE)
    return sum(F.when(first_end + k * _micros(SLIDE) <= F.unix_micros(watermark), 1).otherwise(0) for k in range(SIZE // SLIDE))


def judged(trips: DataFrame, tops: DataFrame, delay: timedelta = DELAY) -> DataFrame:
    """Each trip with the ``watermark`` at its message and the windows lost by then.

    ``tops`` (``partition``, ``top``) holds the greatest start time of earlier
    batches. Greatest times so far are taken inside blocks of offsets, then over
    the blocks, so a long backlog of one partition is spread over tasks.
    """
    placed = trips.withColumn("block", F.floor(F.col("offset") / BLOCK))
    in_block = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    over_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("partition", "block").agg(F.max("start_time").alias("top")).select(
        "partition", "block", F.max("top").over(over_blocks).alias("earlier_blocks"))
    watermark = F.greatest("in_block", "earlier_blocks", "top") - F.lit(delay)
    return placed.withColumn("in_block", F.max("start_time").over(in_block)).join(blocks, ["partition", "block"]).join(
        tops, "partition", "left").withColumn("watermark", watermark).select(
        *MESSAGE, "start_station_name", "start_time", "watermark", lost_windows(F.col("start_time"), F.col("watermark")).alias("lost_windows"))


def set_late_trips_aside(messages: DataFrame, output: str, checkpoint: str, delay: timedelta = DELAY, until_caught_up: bool = True):
    """Write every trip with a lost window to ``output``, a folder per micro-batch, as the messages arrive.

    Each partition is judged alone and in the order of its offsets. Its greatest
    start time so far is kept below ``output`` with every batch, so batches of any
    size, a stop and a restart give the same rows. Messages that are no trips are passed over.
    """
    kept = VersionedTable(f"{output}/tops")

    def judge(batch: DataFrame, batch_id: int) -> None:
        decoded = trip_ops.decode_trip_messages(batch)
        trips = trip_ops.valid_trips(decoded, keep=MESSAGE, columns=("start_station_name", "start_time")).persist()
        try:
            before = kept.read(batch.sparkSession, before=batch_id)
            tops = before if before is not None else trips.sparkSession.createDataFrame([], "partition int, top timestamp")
            late = judged(trips, tops, delay).where("lost_windows > 0")
            late.write.mode("overwrite").parquet(f"{output}/late/batch={batch_id}")
            both = trips.select("partition", F.col("start_time").alias("top")).union(tops)
            kept.write(both.groupBy("partition").agg(F.max("top").alias("top")), batch_id)
        finally:
            trips.unpersist()

    return run(messages.writeStream.foreachBatch(judge), checkpoint, until_caught_up)


def late_trips(spark, output: str) -> DataFrame:
    """All trips set aside so far."""
    return spark.read.parquet(f"{output}/late").drop("batch")

"""Publishing messages: to a Kafka broker, or to a file-backed topic folder.

Input rows carry ``topic`` and ``value``; one write covers every topic, so a
fan-out to two topics reads its input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fan_out(df: DataFrame, value: Column, topics: Sequence[str]) -> DataFrame:
    """(topic, value) for every row and every topic; each value is made once."""
    return df.select(value.alias("value")).select(
        F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"), "value")


def as_messages(df: DataFrame) -> DataFrame:
    """topic and value (UTF-8 bytes) with a null key, as a producer sends them."""
    return df.select("topic", F.lit(None).cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"))


def publish(df: DataFrame, servers: str | None = None, folder: str | None = None) -> None:
    """Send (topic, value) rows: to Kafka with ``servers``, else append to ``folder``.

    A file-backed topic gets the consumer columns too: partition and offset are
    left null (no broker assigns them) and timestamp is the write time.
    """
    messages = as_messages(df)
    if servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return
    if not folder:
        raise ValueError("give either broker servers or a topic folder")
    (messages.select("topic", F.lit(None).cast("int").alias("partition"),
                     F.lit(None).cast("bigint").alias("offset"),
                     F.current_timestamp().alias("timestamp"), "key", "value")
     .write.mode("append").parquet(folder))

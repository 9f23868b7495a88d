"""Message topics: a Kafka broker, or a file-backed topic folder.

A file-backed topic is a parquet folder with the columns a Kafka consumer
sees (topic, partition, offset, timestamp, key, value). Batch and streaming
readers return the same columns either way, so the decoding downstream does
not care which transport carried the messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.schemas import MESSAGE_SCHEMA

KAFKA_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_topic(spark: SparkSession, topics: str | Sequence[str], servers: str | None = None,
               folder: str | None = None, stream: bool = False,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topics`` from the earliest offset.

    With ``servers`` the Kafka source is used (``startingOffsets=earliest``;
    a stream resumes from its checkpoint instead; ``max_offsets_per_trigger``
    bounds a micro-batch). Otherwise ``folder`` is a file-backed topic; a
    stream over it sees each file once, at most ``max_files_per_trigger`` files
    per micro-batch.
    """
    names = [topics] if isinstance(topics, str) else list(topics)
    if servers:
        reader = spark.readStream if stream else spark.read
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", ",".join(names)).option("startingOffsets", "earliest"))
        if stream and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        df = reader.load()
        return df.select(*KAFKA_COLUMNS)
    if not folder:
        raise ValueError("give either broker servers or a topic folder")
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(MESSAGE_SCHEMA)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return messages_of(reader.parquet(folder), names)


def messages_of(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Keep the messages of some topics; the filter reaches the scan."""
    return messages.where(F.col("topic").isin(*topics)).select(*KAFKA_COLUMNS)

"""Availability alerts over a stream of landed feed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators import stations
from spokes.sinks.search_index import AlertIndex
from spokes.streaming import run

# Equal doc_ids keep the document of the latest fetch.
FETCH_ORDER = ("fetched_at", "fetch_id")


def snapshot_alerts(snapshots: DataFrame, below: int = stations.LOW_BIKES, feed_tz: str = "UTC") -> DataFrame:
    """Alert documents (doc_id, fields, fetched_at, fetch_id) of snapshots."""
    decoded = stations.decode_feeds(snapshots, keep=("fetch_id", "fetched_at"), feed_tz=feed_tz)
    readings = stations.explode_feeds(decoded, keep=("fetch_id", "fetched_at"), feed_tz=feed_tz)
    low = stations.low_availability(readings, below)
    docs = stations.alert_documents(low, keep=("id", "fetch_id", "fetched_at"))
    return docs.select(stations.doc_id().alias("doc_id"), *stations.DOC_FIELDS,
                       "fetched_at", "fetch_id")


def index_alerts(snapshots: DataFrame, index: AlertIndex, feed_tz: str = "UTC") -> None:
    """Batch form: index the alerts of a set of snapshots."""
    index.upsert(snapshot_alerts(snapshots, feed_tz=feed_tz), FETCH_ORDER)


def alert_stream(snapshots: DataFrame, index: AlertIndex, checkpoint: str,
                 quarantine: str | None = None, until_caught_up: bool = True, feed_tz: str = "UTC"):
    """Decode, filter and index each micro-batch of snapshots as it arrives.

    Documents are upserted by doc_id with the fetch time as version, so a
    replayed micro-batch or a restart leaves each document once. Corrupt
    bodies of a batch go to ``quarantine/batch=<id>``, replaced on replay.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if quarantine:
                corrupt_snapshots(batch).write.mode("overwrite").parquet(
                    f"{quarantine}/batch={batch_id}")
            index_alerts(batch, index, feed_tz)
        finally:
            batch.unpersist()

    return run(snapshots.writeStream.foreachBatch(write_batch), checkpoint, until_caught_up)


def corrupt_snapshots(snapshots: DataFrame) -> DataFrame:
    """Landed snapshots whose body does not decode."""
    decoded = stations.decode_feeds(snapshots, keep=("fetch_id", "fetched_at", "body"))
    return decoded.where(F.col("corrupt")).select("fetch_id", "fetched_at", "body")

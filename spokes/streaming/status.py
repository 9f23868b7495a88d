"""The latest status of every station, kept up to date from a stream of feed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators import stations
from spokes.sinks.versions import VersionedTable
from spokes.sources import feeds
from spokes.streaming import run

STATUS_COLUMNS = ("station_name", "available_bikes", "available_docks", "total_docks", "status_value", "test_station",
                  "last_communication_time", "execution_time")
#: Of two readings of a station the one that is greater by these columns, in this order, is the later. Nulls come first.
LATER = ("execution_time", "fetched_at", "fetch_id", "place")


def station_rows(fetches: DataFrame, feed_tz: str = "UTC") -> DataFrame:
    """Every station row of good fetches with all that decides which one is the latest."""
    good = fetches.where(F.col("status").isin(*stations.OK_STATUSES))
    keep = ("fetch_id", "fetched_at")
    decoded = stations.decode_feeds(good, keep=keep, feed_tz=feed_tz)
    return stations.explode_feeds(decoded, keep=keep, feed_tz=feed_tz, place="place").select(
        "id", *STATUS_COLUMNS, "fetched_at", "fetch_id", "place")


def latest_status(rows: DataFrame) -> DataFrame:
    """One row per station id: the latest. Rows may come in any order and repeat."""
    later = F.struct(*LATER)
    return rows.groupBy("id").agg(F.max_by(F.struct(*(c for c in rows.columns if c != "id")), later).alias("latest")).select("id", "latest.*")


def keep_status(fetches: DataFrame, folder: str, checkpoint: str, quarantine: str, feed_tz: str = "UTC",
                until_caught_up: bool = True, processing_time: str | None = None):
    """Update the status table below ``folder`` with each micro-batch of fetches; read it with :func:`current_status`.

    ``feed_tz`` is the zone of the feed's local times. Failed fetches and corrupt
    bodies go to ``quarantine``, a folder per batch. As a station's row only gives
    way to a later one, neither the order of arrival nor a rerun matters.
    """
    table = VersionedTable(folder)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the rejects and the stations come from one fetch of each URL
        try:
            feeds.feed_rejects(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            rows, before = station_rows(batch, feed_tz), table.read(batch.sparkSession, before=batch_id)
            table.write(latest_status(rows if before is None else rows.union(before)), batch_id)
        finally:
            batch.unpersist()

    return run(fetches.writeStream.foreachBatch(update), checkpoint, until_caught_up, processing_time=processing_time)


def current_status(spark, folder: str) -> DataFrame:
    """The newest status table: one row per station."""
    table = VersionedTable(folder).read(spark)
    if table is None:
        raise FileNotFoundError(f"no station status has been written to {folder}")
    return table.select("id", *STATUS_COLUMNS)

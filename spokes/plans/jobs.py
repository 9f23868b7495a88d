"""End-to-end jobs with file, topic and index endpoints, runnable with spark-submit.

    spark-submit --py-files spokes.zip spokes/plans/jobs.py trips-by-generation --input DIR --output DIR

Each job is also a function taking the session and its endpoints.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import trends, windows
from spokes.operators import trips as trip_ops
from spokes.schemas import TABLE_TOPIC, TRIP_COLUMNS, WINDOW_TOPIC
from spokes.session import build_session, path_exists, staged, use_utc, workspace
from spokes.sinks.csv_files import read_report, read_trip_archive, write_report
from spokes.sinks.quarantine import set_aside, stage_outcomes
from spokes.sinks.search_index import AlertIndex
from spokes.sinks.topics import fan_out, publish
from spokes.sources import feeds
from spokes.sources.archives import archive_lines, list_archives
from spokes.sources.topics import read_topic
from spokes.sources.trip_files import TRIP_FILE_GLOB, new_trip_files, read_trip_lines, stream_trip_lines
from spokes.streaming import alerts as alert_streams
from spokes.streaming import late_trips as late_stream
from spokes.streaming import status as status_stream
from spokes.streaming import trips as trip_streams

GENERATION_REPORT = "generation string, trips bigint"
GENDER_REPORT = "trip_date date, male bigint, female bigint"
#: Most broker messages in one micro-batch, so that a backlog is not one batch.
BATCH_OFFSETS = 10_000_000


def trips_by_generation(spark: SparkSession, input_path: str, output_path: str,
                        name_glob: str | None = TRIP_FILE_GLOB) -> DataFrame:
    """Trips per rider generation from landed trip CSV files, as a CSV report.

    Only the birth-year field is typed: a line counts when it has 15 fields
    and a blank or integer birth year, whatever damage the other fields have.
    """
    use_utc(spark)
    lines = read_trip_lines(spark, input_path, name_glob)
    decoded = trip_ops.decode_trips(lines, columns=["birth_year"])
    result = trends.trips_by_generation(trip_ops.valid_trips(decoded, columns=["birth_year"]))
    write_report(result, output_path)
    return read_report(spark, output_path, GENERATION_REPORT)


def trips_by_gender(spark: SparkSession, input_path: str, output_path: str,
                    name_glob: str | None = TRIP_FILE_GLOB) -> DataFrame:
    """Daily male and female trips for days with both, as a CSV report.

    Lines count when they have 15 fields and a real start time; one scan, one
    shuffle (both counts in a single aggregation).
    """
    use_utc(spark)
    lines = read_trip_lines(spark, input_path, name_glob)
    decoded = trip_ops.decode_trips(lines, columns=["start_time", "gender"])
    result = trends.daily_gender_counts(trip_ops.valid_trips(decoded, columns=["start_time", "gender"]))
    write_report(result, output_path)
    return read_report(spark, output_path, GENDER_REPORT)


def gender_trend_calendar(spark: SparkSession, input_path: str, output_path: str,
                          start: str = "2016-09-01", days: int = 30) -> DataFrame:
    """The gender trend laid on a calendar of ``days`` dates, as a CSV report."""
    trend = trips_by_gender(spark, input_path, f"{output_path}/trend")
    series = trends.daily_gender_series(trend, start, days)
    write_report(series, f"{output_path}/calendar")
    return read_report(spark, f"{output_path}/calendar", GENDER_REPORT)


def load_trip_history(spark: SparkSession, input_path: str, root: str,
                      name_glob: str | None = TRIP_FILE_GLOB) -> DataFrame:
    """Load new trip files into a typed table and rejected lines into a quarantine.

    One pass over the lines writes both, partitioned by outcome and source file:
    ``root/outcome=trip`` is the trip table, ``root/outcome=reject`` the
    quarantine (file_name, line, reason). Files already present under ``root``,
    told apart by their full path, are not read again, so loading the same files
    twice adds nothing; the append is committed as one job, so an interrupted
    load leaves no partial file behind.
    """
    use_utc(spark)
    source = input_path
    if path_exists(spark, root):
        source = new_trip_files(spark, input_path, spark.read.parquet(root).select("file_path").distinct(), name_glob)
        if not source:
            return loaded_trips(spark, root)
    decoded = trip_ops.decode_trips(read_trip_lines(spark, source, name_glob))
    outcome = F.when(F.col("reason").isNull(), F.lit("trip")).otherwise(F.lit("reject"))
    rows = decoded.select(
        "file_path", "file_name", *TRIP_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason",
        outcome.alias("outcome"))
    rows.write.mode("append").partitionBy("outcome", "file_name").parquet(root)
    return loaded_trips(spark, root)


def loaded_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip table of :func:`load_trip_history`."""
    return (spark.read.parquet(root).where(F.col("outcome") == "trip")
            .select("file_name", *TRIP_COLUMNS))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of :func:`load_trip_history`: file_name, line, reason."""
    return (spark.read.parquet(root).where(F.col("outcome") == "reject")
            .select("file_name", "line", "reason"))


def publish_trips(spark: SparkSession, archive_path: str, servers: str | None = None,
                  topic_folder: str | None = None, quarantine_path: str | None = None,
                  topics=(WINDOW_TOPIC, TABLE_TOPIC), sub_day: bool = False) -> None:
    """Replay trip ZIP archives to both topics in one write; rejects aside.

    The archives are unpacked once into a staging folder split by outcome
    (the rejected side is the quarantine), and both topics are published from
    the staged trips in one write.
    """
    use_utc(spark)
    decoded = trip_ops.decode_trips(archive_lines(list_archives(spark, archive_path)))
    trips, rejects = stage_outcomes(decoded, workspace(spark, "publish-staging"),
                                    reject_keep=("path", "entry", "line_no", "line"))
    if quarantine_path:
        set_aside(rejects, quarantine_path, mode="overwrite")
    if sub_day:
        trips = trip_ops.sub_day_trips(trips)
    publish(fan_out(trips, trip_ops.trip_text(), topics), servers=servers, folder=topic_folder)


def archive_trips(spark: SparkSession, output_path: str, checkpoint: str, quarantine_path: str,
                  servers: str | None = None, topic_folder: str | None = None,
                  topic: str = TABLE_TOPIC, max_files_per_trigger: int | None = None,
                  until_caught_up: bool = True, max_offsets_per_trigger: int = BATCH_OFFSETS):
    """Stream the trip table topic into a CSV archive folder.

    A broker's backlog is taken in batches of ``max_offsets_per_trigger`` messages.
    """
    use_utc(spark)
    messages = read_topic(spark, topic, servers=servers, folder=topic_folder, stream=True,
                          max_files_per_trigger=max_files_per_trigger,
                          max_offsets_per_trigger=max_offsets_per_trigger)
    return trip_streams.archive_trips(messages, output_path, quarantine_path, checkpoint,
                                      until_caught_up)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips of a CSV archive folder written by :func:`archive_trips`."""
    use_utc(spark)
    return read_trip_archive(spark, path)


def archived_trips_by_generation(spark: SparkSession, archive_path: str, output_path: str) -> DataFrame:
    """Trips per rider generation from a CSV archive folder, as a CSV report."""
    write_report(trends.trips_by_generation(read_archive(spark, archive_path)), output_path)
    return read_report(spark, output_path, GENERATION_REPORT)


def popular_stations(spark: SparkSession, output_path: str | None, checkpoint: str,
                     servers: str | None = None, topic_folder: str | None = None,
                     topic: str = WINDOW_TOPIC, min_count: int = windows.MIN_DEPARTURES,
                     max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                     sink: str = "parquet", max_offsets_per_trigger: int = BATCH_OFFSETS,
                     state_partitions: int | None = None):
    """Busy (station, window) pairs from the window topic, in append mode.

    ``state_partitions`` is fixed when the stream first starts; by default it
    is ``spark.sql.shuffle.partitions``.
    """
    use_utc(spark)
    messages = read_topic(spark, topic, servers=servers, folder=topic_folder, stream=True,
                          max_files_per_trigger=max_files_per_trigger,
                          max_offsets_per_trigger=max_offsets_per_trigger)
    return trip_streams.popular_stations(trip_streams.decoded_trips(messages), output_path,
                                         checkpoint, min_count=min_count,
                                         until_caught_up=until_caught_up, sink=sink,
                                         state_partitions=state_partitions)


def popular_stations_from_files(spark: SparkSession, input_path: str, output_path: str,
                                checkpoint: str, files_per_trigger: int | None = None):
    """Backfill of the busy-station job from landed trip files read as a stream."""
    use_utc(spark)
    trips = trip_ops.valid_trips(trip_ops.decode_trips(
        stream_trip_lines(spark, input_path, files_per_trigger)))
    return trip_streams.popular_stations(trips, output_path, checkpoint)


def _fetch_once(spark: SparkSession, urls: list[str], quarantine: str | None) -> DataFrame:
    """Good fetches of the feed URLs; failed and corrupt ones go to ``quarantine``.

    Raises ``ConnectionError`` when no URL gave a good status.
    """
    log = staged(feeds.fetch_feeds(spark, urls), "fetches")
    quarantine = set_aside(feeds.feed_rejects(log), quarantine or workspace(spark, "feed-rejects"))
    good = feeds.successful_fetches(log)
    if good.isEmpty():
        raise ConnectionError(f"no feed URL could be fetched; the answers are in {quarantine}")
    return good


def availability_alerts(spark: SparkSession, urls: list[str], index: AlertIndex,
                        quarantine: str | None = None, feed_tz: str = "UTC") -> DataFrame:
    """Fetch the feed URLs once and index the alerts of good snapshots, whose local times are of ``feed_tz``."""
    use_utc(spark)
    fetched = _fetch_once(spark, urls, quarantine)
    alert_streams.index_alerts(fetched, index, feed_tz)
    return index.content(spark) if index.folder else fetched


def publish_stations(spark: SparkSession, urls: list[str], servers: str | None = None,
                     topic_folder: str | None = None, topic: str = "station_feed",
                     fmt: str = "csv", quarantine: str | None = None,
                     feed_tz: str = "UTC") -> None:
    """Fetch the feed URLs and publish every station to the station topic, with times in UTC."""
    from spokes.operators import stations

    use_utc(spark)
    rows = stations.explode_feeds(stations.decode_feeds(_fetch_once(spark, urls, quarantine), feed_tz=feed_tz), feed_tz=feed_tz)
    value = stations.station_text() if fmt == "csv" else stations.station_json()
    publish(rows.select(F.lit(topic).alias("topic"), value.alias("value")),
            servers=servers, folder=topic_folder)


def poll_station_feeds(spark: SparkSession, urls: list[str], landing_path: str, checkpoint: str,
                       every: str = "15 seconds", until_caught_up: bool = False, polls: int | None = None):
    """Poll the feed URLs every ``every`` until stopped, landing each good body once.

    With ``polls`` the query fetches nothing more after so many polls, and can
    be stopped without cutting one off, however long each takes.

    Each micro-batch's successful fetches go to the snapshot landing folder
    (partitioned by fetch date) that the alert stream reads; a replayed batch
    lands nothing twice.
    """
    use_utc(spark)
    every_s = float(every.split()[0])
    fetches = feeds.poll_feeds(spark, urls, every_s, polls=polls)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # a second pass over the batch would fetch every URL again
        try:
            feeds.land_snapshots(batch, landing_path)
        finally:
            batch.unpersist()

    from spokes.streaming import run
    return run(fetches.writeStream.foreachBatch(land), checkpoint, until_caught_up,
               processing_time=None if until_caught_up else every)


def live_station_status(spark: SparkSession, urls: list[str], output_path: str, checkpoint: str, feed_tz: str = "UTC",
                        quarantine: str | None = None, every: str = "15 seconds", until_caught_up: bool = False):
    """Poll the feed URLs and keep a table of every station's latest status.

    ``feed_tz`` is the zone of the feed's local times. Read the table with
    ``spokes.streaming.status.current_status``.
    """
    use_utc(spark)
    polls = feeds.poll_feeds(spark, urls, float(every.split()[0]))
    return status_stream.keep_status(polls, output_path, checkpoint, quarantine or f"{output_path}.rejects", feed_tz,
                                     until_caught_up, None if until_caught_up else every)


def late_trips(spark: SparkSession, output_path: str, checkpoint: str, servers: str | None = None, topic_folder: str | None = None,
               topic: str = WINDOW_TOPIC, until_caught_up: bool = True, max_offsets_per_trigger: int = BATCH_OFFSETS):
    """Set aside the trips that reach the window topic after some of their departure windows have closed."""
    use_utc(spark)
    messages = read_topic(spark, topic, servers=servers, folder=topic_folder, stream=True, max_offsets_per_trigger=max_offsets_per_trigger)
    return late_stream.set_late_trips_aside(messages, output_path, checkpoint, until_caught_up=until_caught_up)


def running_trend(spark: SparkSession, trend: str, output_path: str, checkpoint: str, servers: str | None = None,
                  topic_folder: str | None = None, topic: str = TABLE_TOPIC, until_caught_up: bool = True):
    """Running trips per ``generation``, or per day and ``gender``, over the trip table topic."""
    use_utc(spark)
    messages = read_topic(spark, topic, servers=servers, folder=topic_folder, stream=True, max_offsets_per_trigger=BATCH_OFFSETS)
    start = {"generation": trip_streams.generation_trend, "gender": trip_streams.gender_trend}[trend]
    return start(messages, output_path, checkpoint, until_caught_up)


def _parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="spokes.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("trips-by-generation", "trips-by-gender", "gender-trend-calendar"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    p = sub.add_parser("load-trip-history")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("publish-trips")
    p.add_argument("--input", required=True)
    p.add_argument("--servers")
    p.add_argument("--topic-folder")
    p.add_argument("--quarantine")
    p.add_argument("--sub-day", action="store_true")
    p = sub.add_parser("popular-stations-from-files")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    for name in ("archive-trips", "popular-stations", "late-trips", "generation-trend", "gender-trend"):
        p = sub.add_parser(name)
        p.add_argument("--output", required=True, help="output folder ('-' prints to the console)")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--servers")
        p.add_argument("--topic-folder")
        p.add_argument("--quarantine")
        p.add_argument("--continuous", action="store_true")
        p.add_argument("--batch-offsets", type=int, default=BATCH_OFFSETS,
                       help="most broker messages in a micro-batch")
        if name == "popular-stations":
            p.add_argument("--state-partitions", type=int, help="fixed when the stream first starts")
    p = sub.add_parser("live-station-status")
    p.add_argument("--input", nargs="+", required=True, help="feed URLs")
    p.add_argument("--output", required=True, help="folder of the status table")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--feed-tz", default="UTC", help="zone of the feed's local times, such as America/New_York")
    p.add_argument("--quarantine", help="folder for failed fetches and corrupt bodies")
    for name in ("availability-alerts", "publish-stations", "poll-station-feeds"):
        p = sub.add_parser(name)
        p.add_argument("--feed-tz", default="UTC", help="zone of the feed's local times")
        p.add_argument("--input", nargs="+", required=True, help="feed URLs")
        p.add_argument("--endpoint")
        p.add_argument("--folder")
        p.add_argument("--doc-type", help="type of indexed documents, only for old servers that want one")
        p.add_argument("--quarantine", help="folder for failed fetches and corrupt bodies")
        p.add_argument("--format", choices=("csv", "json"), default="csv", help="of published stations")
        p.add_argument("--servers")
        p.add_argument("--checkpoint")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = _parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(f"spokes {args.job}")
    job = args.job
    if job == "trips-by-generation":
        trips_by_generation(spark, args.input, args.output)
    elif job == "trips-by-gender":
        trips_by_gender(spark, args.input, args.output)
    elif job == "gender-trend-calendar":
        gender_trend_calendar(spark, args.input, args.output)
    elif job == "load-trip-history":
        load_trip_history(spark, args.input, args.output)
    elif job == "publish-trips":
        publish_trips(spark, args.input, args.servers, args.topic_folder, args.quarantine,
                      sub_day=args.sub_day)
    elif job == "archive-trips":
        archive_trips(spark, args.output, args.checkpoint, args.quarantine or f"{args.output}.rejects",
                      args.servers, args.topic_folder, until_caught_up=not args.continuous,
                      max_offsets_per_trigger=args.batch_offsets)
    elif job == "popular-stations":
        console = args.output == "-"
        popular_stations(spark, None if console else args.output, args.checkpoint, args.servers,
                         args.topic_folder, until_caught_up=not args.continuous,
                         sink="console" if console else "parquet",
                         max_offsets_per_trigger=args.batch_offsets, state_partitions=args.state_partitions)
    elif job == "popular-stations-from-files":
        popular_stations_from_files(spark, args.input, args.output, args.checkpoint)
    elif job == "late-trips":
        late_trips(spark, args.output, args.checkpoint, args.servers, args.topic_folder, until_caught_up=not args.continuous,
                   max_offsets_per_trigger=args.batch_offsets).awaitTermination()
    elif job in ("generation-trend", "gender-trend"):
        running_trend(spark, job.removesuffix("-trend"), args.output, args.checkpoint, args.servers, args.topic_folder,
                      until_caught_up=not args.continuous).awaitTermination()
    elif job == "live-station-status":
        live_station_status(spark, args.input, args.output, args.checkpoint, args.feed_tz, args.quarantine).awaitTermination()
    elif job == "availability-alerts":
        availability_alerts(spark, args.input, AlertIndex(endpoint=args.endpoint, folder=args.folder, doc_type=args.doc_type),
                            args.quarantine, args.feed_tz)
    elif job == "publish-stations":
        publish_stations(spark, args.input, args.servers, args.folder, fmt=args.format,
                         quarantine=args.quarantine, feed_tz=args.feed_tz)
    elif job == "poll-station-feeds":
        query = poll_station_feeds(spark, args.input, args.folder, args.checkpoint)
        query.awaitTermination()


if __name__ == "__main__":
    main()

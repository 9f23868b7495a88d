"""Sliding windows: batch counts, the late-data replay and a real watermark trace."""

import datetime as dt
from collections import Counter

from spokes.operators import windows
from spokes.streaming import trips as trip_streams
from tests import rules as ref

FIVE_MIN_MS = 300_000


def _window_ends(start: dt.datetime):
    ms = ref.epoch_ms(start)
    first = (ms // FIVE_MIN_MS + 1) * FIVE_MIN_MS
    return [first, first + FIVE_MIN_MS, first + 2 * FIVE_MIN_MS]


def test_every_trip_adds_three(spark):
    rows = [("S", dt.datetime(2016, 9, 1, 8, m, 0)) for m in range(0, 20, 3)]
    df = spark.createDataFrame(rows, "start_station_name string, start_time timestamp")
    counts = windows.station_window_counts(windows.departure_events(df)).collect()
    assert sum(r.cnt for r in counts) == 3 * len(rows)
    slid = windows.sliding_windows(df).collect()
    assert len(slid) == 3 * len(rows)
    assert all(r.window_start <= r.start_time < r.window_end for r in slid)


def test_watermark_trace_file_by_file(spark, scratch):
    """One station, one file per run, restarted from the checkpoint each time."""
    files = [["08:01:00", "08:04:59"], ["08:05:00", "08:05:59"], ["08:04:30"], ["08:06:00"],
             ["08:02:00"], ["08:30:00"], ["08:03:00"]]
    expected_new = [{}, {}, {}, {"08:05": 3}, {}, {"08:10": 7, "08:15": 7, "08:20": 3}, {}]
    schema = "start_station_name string, start_time timestamp"
    folder, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    seen = set()
    for i, (times_, want) in enumerate(zip(files, expected_new)):
        rows = [("S", dt.datetime.strptime(f"2016-09-01 {t}", "%Y-%m-%d %H:%M:%S")) for t in times_]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        trip_streams.popular_stations(stream, out, ck, min_count=None)
        emitted = {(r.window_end_ms, r.cnt) for r in spark.read.parquet(out).collect()}
        new = emitted - seen
        seen |= emitted
        got = {dt.datetime.utcfromtimestamp(ms / 1000).strftime("%H:%M"): c for ms, c in new}
        assert got == want, f"after file {i + 1}"


def test_busy_windows_to_memory_and_console(spark, scratch):
    rows = [("S", dt.datetime(2016, 9, 1, 8, 0, s)) for s in range(30)] + [("S", dt.datetime(2016, 9, 1, 9))]
    schema = "start_station_name string, start_time timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    trip_streams.popular_stations(stream, "busy_windows", f"{scratch}/ck1", sink="memory")
    got = sorted((r.window_end_ms, r.cnt) for r in spark.table("busy_windows").collect())
    assert [c for _, c in got] == [30, 30, 30]
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    trip_streams.popular_stations(stream, None, f"{scratch}/ck2", sink="console")

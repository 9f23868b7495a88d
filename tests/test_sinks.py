"""Reports, the alert index and topics: what is written reads back the same."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from spokes.operators import stations
from spokes.schemas import TRIP_SCHEMA
from spokes.sinks import csv_files
from spokes.sinks.csv_files import read_report, write_report
from spokes.sinks.search_index import AlertIndex, latest_documents
from spokes.streaming.trips import archive_trip_stream


def test_report_round_trip_with_awkward_text(spark, scratch):
    rows = [("Gen X", 3), ('Say "hi", ok', 4), ("", 5)]
    df = spark.createDataFrame(rows, "generation string, trips long")
    write_report(df, scratch)
    write_report(df, scratch)
    back = read_report(spark, scratch, "generation string, trips bigint").collect()
    assert sorted((r.generation or "", r.trips) for r in back) == sorted(rows)
    text = "".join(open(os.path.join(scratch, f)).read() for f in os.listdir(scratch) if f.endswith(".csv"))
    assert text.startswith("generation,trips\n") and '"Say ""hi"", ok"' in text


def test_report_writes_dates_month_day_year(spark, scratch):
    df = spark.createDataFrame([(dt.date(2016, 9, 2), 1, 2)], "trip_date date, male long, female long")
    write_report(df, scratch)
    text = "".join(open(os.path.join(scratch, f)).read() for f in os.listdir(scratch) if f.endswith(".csv"))
    assert "9/2/2016,1,2" in text


def test_trip_archive_is_cut_into_short_files(spark, scratch, monkeypatch):
    """Each file has its header, and together they hold every trip once."""
    monkeypatch.setitem(csv_files.ARCHIVE_WRITE_OPTIONS, "maxRecordsPerFile", 4)
    at = dt.datetime(2016, 9, 1, 8, 30)
    rows = [(60, at, at, 1, "A\nB", 40.5, -74.0, 2, "C", 40.5, -74.0, i, "Subscriber", 1980, "1") for i in range(10)]
    spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    archive_trip_stream(spark.readStream.schema(TRIP_SCHEMA).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]) == 3
    back = csv_files.read_trip_archive(spark, f"{scratch}/out").collect()
    assert sorted(r.bike_id for r in back) == list(range(10)) and {r.start_station_name for r in back} == {"A\nB"}


def _docs(spark, rows):
    df = spark.createDataFrame(rows, "id int, time string, location string, name string, cnt string, "
                                     "fetched_at timestamp, fetch_id long")
    return df.select(stations.doc_id().alias("doc_id"), *stations.DOC_FIELDS, "fetched_at", "fetch_id")


def test_index_upserts_latest_and_bulks_of_ten(spark, scratch):
    t0, t1 = dt.datetime(2016, 9, 1), dt.datetime(2016, 9, 2)
    rows = [(i, str(1000 + i), "40.7,-74.0", f"S{i}", "1", t0, 1) for i in range(25)]
    rows += [(3, "1003", "40.7,-74.0", "S3 renamed", "0", t1, 2), (4, None, "40.7,-74.0", "S4", "1", t0, 1)]
    index = AlertIndex(folder=scratch, bulk_size=10)
    docs = _docs(spark, rows)
    index.upsert(docs, ("fetched_at", "fetch_id"))
    index.upsert(docs, ("fetched_at", "fetch_id"))
    content = {r.doc_id: r for r in index.content(spark).collect()}
    assert len(content) == 26
    assert content["3_1003"].name == "S3 renamed" and content["4_"].time is None
    sizes = [r.docs for r in index.bulk_requests(docs.select(
        "doc_id", *stations.DOC_FIELDS, F.array(F.lit(1)).alias("sort_key"))).collect()]
    assert max(sizes) <= 10 and sum(sizes) == len(rows)
    for name in os.listdir(scratch):
        if name.endswith(".txt"):
            for line in open(os.path.join(scratch, name)):
                json.loads(line)


def test_bulk_request_text(spark, scratch):
    """A version with every document, and a type only where one is asked for."""
    at = dt.datetime(2016, 9, 1, tzinfo=dt.timezone.utc)
    docs = _docs(spark, [(1, "1000", "40.7,-74.0", "S1", "0", at, 7)])
    for doc_type in (None, "bike-alerts"):
        index = AlertIndex(folder=scratch, index="alerts", doc_type=doc_type)
        [request] = index.bulk_requests(latest_documents(docs, ("fetched_at", "fetch_id"))).collect()
        action, source = map(json.loads, request.body.split("\n"))
        micros = int(at.timestamp()) * 1_000_000
        assert action == {"index": {"_index": "alerts", **({"_type": doc_type} if doc_type else {}), "_id": "1_1000",
                                    "version": micros, "version_type": "external_gte"}}
        assert source == {"doc_id": "1_1000", "time": "1000", "location": "40.7,-74.0", "name": "S1", "cnt": "0", "sort_key": [micros, 7]}


def test_unreachable_index_falls_back_to_bulk_files(spark, scratch):
    t0 = dt.datetime(2016, 9, 1)
    docs = _docs(spark, [(1, "1000", "40.7,-74.0", "S1", "0", t0, 1)])
    # A made-up local address that refuses connections, for the test.
    index = AlertIndex(endpoint="http://127.0.0.1:9", folder=scratch)
    index.upsert(docs, ("fetched_at", "fetch_id"))
    assert [r.doc_id for r in index.content(spark).collect()] == ["1_1000"]

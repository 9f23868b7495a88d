"""Loading trip files: every file and every line once, whatever their names and places."""

import os

from spokes.operators import trips as trip_ops
from spokes.plans import jobs
from spokes.sources.trip_files import read_trip_csv, stream_trip_lines
from spokes.streaming import trips as trip_streams

# Made-up trip lines for the test.
HEADER = '"tripduration","starttime","stoptime"'
LINE = ('"600","9/2/2016 07:05:09","9/2/2016 07:15:10","1","Oak St","40.69610226","-73.96751037",'
        '"2","Elm St","40.7","-74.0","77","Customer","1980","1"')


def _land(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write("\n".join((HEADER, *lines)) + "\n")


def test_files_of_one_name_in_two_folders_both_load(spark, tmp_path, scratch):
    _land(f"{tmp_path}/in/2016 [a]/tripdata.csv", LINE, LINE)
    assert jobs.load_trip_history(spark, f"{tmp_path}/in", scratch).count() == 2
    _land(f"{tmp_path}/in/2017 {{b}}/tripdata.csv", LINE, LINE, LINE)
    assert jobs.load_trip_history(spark, f"{tmp_path}/in", scratch).count() == 5
    assert jobs.load_trip_history(spark, f"{tmp_path}/in", scratch).count() == 5


def test_blank_lines_are_set_aside(spark, tmp_path, scratch):
    _land(f"{tmp_path}/in/tripdata.csv", LINE, "", "  ", "junk", LINE)
    assert jobs.load_trip_history(spark, f"{tmp_path}/in", f"{scratch}/table").count() == 2
    assert sorted(r.line for r in jobs.quarantined_lines(spark, f"{scratch}/table").collect()) == ["", "  ", "junk"]
    assert read_trip_csv(spark, f"{tmp_path}/in", staging=f"{scratch}/staging").count() == 2
    assert read_trip_csv(spark, f"{tmp_path}/in").count() == 2


def test_files_in_subfolders_are_read(spark, tmp_path):
    _land(f"{tmp_path}/in/deep/er/tripdata.csv", LINE)
    assert read_trip_csv(spark, f"{tmp_path}/in").count() == 1


def test_only_the_first_line_is_skipped_even_if_it_is_blank(spark, tmp_path, scratch):
    folder = tmp_path / "in"
    folder.mkdir()
    for number, first in enumerate(("", HEADER, LINE)):
        (folder / f"{number}-tripdata.csv").write_text("\n".join((first, LINE, LINE, HEADER, "")))
    assert read_trip_csv(spark, str(folder)).count() == 6
    assert jobs.load_trip_history(spark, str(folder), f"{scratch}/table").count() == 6
    assert [r.line for r in jobs.quarantined_lines(spark, f"{scratch}/table").collect()] == [HEADER] * 3
    trips = trip_ops.valid_trips(trip_ops.decode_trips(stream_trip_lines(spark, str(folder))))
    trip_streams.typed_trip_stream(trips, f"{scratch}/out", f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/out").count() == 6


def test_a_file_read_in_parts_loses_one_line(spark, tmp_path):
    (tmp_path / "long-tripdata.csv").write_text("\n".join((HEADER, *[LINE] * 2000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        trips = read_trip_csv(spark, str(tmp_path))
        assert trips.rdd.getNumPartitions() > 5 and trips.count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

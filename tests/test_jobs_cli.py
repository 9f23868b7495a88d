"""The command-line jobs, run on small hand-built files."""

import io
import os
import zipfile

from spokes.plans import jobs
from spokes.sinks.csv_files import read_report

# Made-up trip lines for the test, in the quoted file form.
HEADER = ('"tripduration","starttime","stoptime","start station id","start station name",'
          '"start station latitude","start station longitude","end station id","end station name",'
          '"end station latitude","end station longitude","bikeid","usertype","birth year","gender"')


def _line(year: str, gender: str, day: int = 2) -> str:
    return (f'"600","9/{day}/2016 07:05:09","9/{day}/2016 07:15:10","1","Oak St, North","40.69610226",'
            f'"-73.96751037","2","Elm St","40.7","-74.0","77","Customer","{year}","{gender}"')


def test_generation_and_gender_reports_from_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    lines = [HEADER, _line("1950", "1"), _line("1950", "2"), _line("", "1"), _line("1990", "0"),
             _line("abc", "1"), HEADER, _line("1999", "2", day=3)]
    with open(f"{scratch}/in/201609-tripdata.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(f"{scratch}/in/notes-readme.txt", "w") as fh:
        fh.write("not trips\n")
    jobs.main(["trips-by-generation", "--input", f"{scratch}/in", "--output", f"{scratch}/gen"])
    gen = {r.generation: r.trips for r in read_report(spark, f"{scratch}/gen", jobs.GENERATION_REPORT).collect()}
    assert gen == {"Boomers I": 2, "Gen Y": 1, "Gen Z": 1}
    jobs.main(["trips-by-gender", "--input", f"{scratch}/in", "--output", f"{scratch}/gender"])
    rows = read_report(spark, f"{scratch}/gender", jobs.GENDER_REPORT).collect()
    assert [(str(r.trip_date), r.male, r.female) for r in rows] == [("2016-09-02", 3, 1)]


def test_publish_then_popular_through_a_topic_folder(spark, scratch):
    os.makedirs(f"{scratch}/zips")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a-tripdata.csv", HEADER + "\r\n" + "\r\n".join(_line("1980", "1") for _ in range(30)))
    with open(f"{scratch}/zips/one.zip", "wb") as fh:
        fh.write(buf.getvalue())
    jobs.main(["publish-trips", "--input", f"{scratch}/zips", "--topic-folder", f"{scratch}/topic",
               "--quarantine", f"{scratch}/rejects"])
    jobs.main(["popular-stations", "--output", f"{scratch}/busy", "--checkpoint", f"{scratch}/ck",
               "--topic-folder", f"{scratch}/topic"])
    assert spark.read.parquet(f"{scratch}/topic").count() == 60
    # All 30 trips start at once, so the watermark closes none of their windows.
    assert spark.read.parquet(f"{scratch}/busy").count() == 0


def test_no_matching_trip_file_is_an_error(spark, scratch):
    import pytest
    from spokes.sources.trip_files import read_trip_lines
    os.makedirs(f"{scratch}/only-readme")
    with open(f"{scratch}/only-readme/notes-readme.txt", "w") as fh:
        fh.write("not trips\n")
    with pytest.raises(FileNotFoundError):
        read_trip_lines(spark, f"{scratch}/only-readme")


def test_trends_and_late_trips_of_a_topic_folder(spark, data_root, scratch):
    from spokes.streaming.late_trips import late_trips
    from spokes.streaming.trips import latest_trend

    messages = spark.read.parquet(f"{data_root}/sf0.01/topic_messages.parquet")
    messages.write.parquet(f"{scratch}/topic")
    for job in ("generation-trend", "gender-trend", "late-trips"):
        jobs.main([job, "--output", f"{scratch}/{job}", "--checkpoint", f"{scratch}/{job}.checkpoint", "--topic-folder", f"{scratch}/topic"])
    assert {r.generation for r in latest_trend(spark, f"{scratch}/generation-trend").collect()} <= {"Boomers I", "Boomers II", "Gen X", "Gen Y", "Gen Z"}
    assert latest_trend(spark, f"{scratch}/gender-trend").columns == ["trip_date", "male", "female"]
    assert late_trips(spark, f"{scratch}/late-trips").count() > 0


def test_live_status_of_a_feed_with_local_times(spark, tmp_path, scratch):
    import json
    import time

    from spokes.streaming.status import current_status

    # A made-up feed document.
    station = {"id": 7, "stationName": "Oak St", "availableBikes": 3}
    (tmp_path / "feed.json").write_text(json.dumps({"executionTime": "2016-09-01 08:00:00 AM", "stationBeanList": [station]}))
    query = jobs.live_station_status(spark, [f"file://{tmp_path}/feed.json"], f"{scratch}/status", f"{scratch}/checkpoint", "America/New_York", every="1 seconds")
    try:
        deadline = time.time() + 60
        while not os.path.exists(f"{scratch}/checkpoint/commits/0") and time.time() < deadline and not query.exception():
            time.sleep(0.1)
    finally:
        query.stop()
    assert [(r.id, r.available_bikes, str(r.execution_time)) for r in current_status(spark, f"{scratch}/status").collect()] == [(7, 3, "2016-09-01 12:00:00")]

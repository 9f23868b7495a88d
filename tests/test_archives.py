"""ZIP archives: every entry and line once, headers by content, CRLF endings."""

import datetime as dt
import io
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from spokes.plans import archives
from spokes.sources.archives import archive_lines, zip_trips
from tests import rules as ref

# A made-up trip line for the test.
LINE = ('"600","9/2/2016 07:05:09","9/2/2016 07:15:10","1","Oak St","40.69610226","-73.96751037",'
        '"2","Elm St","40.7","-74.0","77","Customer","1980","1"')
HEADER = '"tripduration","starttime","stoptime"'


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in entries:
            zf.writestr(name, text)
    return buf.getvalue()


def test_two_entries_one_header(spark):
    content = _zip([("a-tripdata.csv", HEADER + "\r\n" + LINE + "\r\n" + LINE + "\r\n"),
                    ("b-tripdata.csv", LINE + "\n" + LINE.replace('"600"', '"601"'))])
    df = spark.createDataFrame([("mem://one.zip", dt.datetime(2016, 10, 1), len(content), content)],
                               "path string, modification_time timestamp, length long, content binary")
    lines = archive_lines(df).collect()
    assert len(lines) == 4 and all(not r.line.endswith("\r") for r in lines)
    trips = zip_trips(df).collect()
    assert sorted(r.trip_duration for r in trips) == [600, 600, 600, 601]


def test_zip_scan_matches_python_reader(spark, data_root):
    d = f"{data_root}/sf0.01"
    want = Counter()
    for r in spark.read.parquet(f"{d}/trip_archives.parquet").collect():
        with zipfile.ZipFile(io.BytesIO(r.content)) as zf:
            for info in zf.infolist():
                text = zf.read(info).decode("utf-8", errors="replace")
                lines = text.split("\n")
                if lines and lines[-1] == "":
                    lines.pop()
                for i, line in enumerate(lines):
                    line = line[:-1] if line.endswith("\r") else line
                    if i == 0 and "tripduration" in line:
                        continue
                    row, _ = ref.decode_line(line)
                    if row is not None:
                        want[row] += 1
    got = Counter(tuple(r) for r in archives.trip_zip_scan(spark, d).collect())
    assert got == want and sum(want.values()) > 0


def test_publish_fans_out_to_both_topics(spark, data_root):
    d = f"{data_root}/sf0.01"
    published = archives.publish_trips(spark, d)
    per_topic = Counter(r.topic for r in published.collect())
    trips = archives.trip_zip_scan(spark, d).count()
    assert per_topic == {"rides_window": trips, "rides_table": trips}
    sub_day = archives.publish_sub_day_trips(spark, d).where(F.col("topic") == "rides_table").count()
    assert sub_day <= trips


def test_archives_listed_by_path_spread_by_entry(spark, scratch):
    import os
    from spokes.sources.archives import list_archives
    os.makedirs(scratch)
    entries = [(f"{i}-tripdata.csv", (HEADER + "\n" if i == 0 else "") + "\n".join([LINE] * (i + 1)) + "\n")
               for i in range(4)]
    with open(f"{scratch}/big.zip", "wb") as fh:
        fh.write(_zip(entries))
    with open(f"{scratch}/small.zip", "wb") as fh:
        fh.write(_zip([("x-tripdata.csv", LINE + "\r\n")]))
    listing = list_archives(spark, scratch)
    lines = archive_lines(listing).collect()
    assert len(lines) == 1 + 2 + 3 + 4 + 1
    assert {r.entry for r in lines} == {e for e, _ in entries} | {"x-tripdata.csv"}
    assert zip_trips(listing).count() == len(lines)


def test_entries_of_one_name_each_count_once(spark, tmp_path):
    import warnings
    from spokes.sources.archives import list_archives
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")  # zipfile warns of the repeated name
        content = _zip([("tripdata.csv", LINE), ("tripdata.csv", LINE.replace('"600"', '"601"') + "\n" + LINE)])
    (tmp_path / "one.zip").write_bytes(content)
    for with_content in (False, True):
        trips = zip_trips(list_archives(spark, str(tmp_path), with_content=with_content)).collect()
        assert sorted(r.trip_duration for r in trips) == [600, 600, 601]

"""Feed bodies that are nearly right: each gives stations or is a reject, never both or neither."""

import datetime as dt

import pytest

from spokes.operators import stations
from spokes.plans import jobs
from spokes.sinks.search_index import AlertIndex

STATION = '{"id":7,"stationName":"Oak St","availableBikes":5.0}'
GOOD = '{"executionTime":"2016-09-01 07:00:00 AM","stationBeanList":[%s]}'
# Made-up, deliberately damaged bodies for the test.
CORRUPT = [GOOD % STATION + " junk", GOOD % STATION * 2, GOOD % STATION + "," + GOOD % STATION, GOOD % STATION + "] [",
           (GOOD % STATION)[:-5], GOOD % 3, GOOD % f"{STATION},4", '{"stationBeanList":"none"}',
           '{"stationBeanList":{"id":7}}', f"[{GOOD % STATION}]", "", "  ", "null", "3", "<html></html>", None]
WHOLE = [GOOD % STATION, GOOD % "", "{}", f" {GOOD % STATION}\n", '{"stationBeanList":null}']


def test_station_message_with_text_behind_it_is_corrupt(spark):
    rows = [("t", 0, i, v.encode()) for i, v in enumerate([STATION, STATION + " junk", STATION * 2])]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.offset: r.corrupt for r in stations.decode_station_messages(messages).collect()}
    assert got == {0: False, 1: True, 2: True}


def test_failed_fetches_are_set_aside_and_reported(spark, tmp_path, scratch):
    (tmp_path / "good.json").write_text(GOOD % STATION.replace("5.0", "1"))
    missing, good = f"file://{tmp_path}/missing.json", f"file://{tmp_path}/good.json"
    alerts = jobs.availability_alerts(spark, [missing, good], AlertIndex(folder=f"{scratch}/index"), f"{scratch}/a")
    assert alerts.count() == 1
    assert [r.reason for r in spark.read.parquet(f"{scratch}/a").collect()] == ["status"]
    with pytest.raises(ConnectionError):
        jobs.publish_stations(spark, [missing], topic_folder=f"{scratch}/topic", quarantine=f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/b").count() == 1

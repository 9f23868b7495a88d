"""Fetching feed URLs: every URL once per poll, whatever its name and however many there are."""

import os
import time

from spokes.operators.stations import decode_feeds, explode_feeds
from spokes.plans.jobs import poll_station_feeds


def test_counts_with_a_decimal_point(spark):
    body = '{"executionTime": "2016-09-02 03:17:52 PM", "stationBeanList": [{"id": 7, "availableBikes": 5.0}]}'
    row = explode_feeds(decode_feeds(spark.createDataFrame([(1, body)], "fetch_id long, body string"))).head()
    assert (row.id, row.available_bikes) == (7, 5)

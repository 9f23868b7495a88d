"""Feed decoding, station text forms and alert documents against plain Python."""

import json
from collections import Counter

import numpy as np

from spokes.operators import stations
from spokes.plans import stations as station_plans
from spokes.schemas import STATION_FIELDS
from tests import rules as ref

INT_PROPS = {p for p, _, t in STATION_FIELDS if t.typeName() == "integer"}
FLOAT_PROPS = {"latitude", "longitude"}
BOOL_PROPS = {"testStation", "landMark"}


def _typed(station: dict) -> tuple:
    out = []
    for prop, _, _ in STATION_FIELDS:
        v = station.get(prop)
        if prop in INT_PROPS:
            try:
                out.append(int(v))
            except (TypeError, ValueError):
                out.append(0)
        elif prop in FLOAT_PROPS:
            try:
                out.append(float(np.float32(float(v))))
            except (TypeError, ValueError):
                out.append(0.0)
        elif prop in BOOL_PROPS:
            out.append(str(v).lower() == "true" if v is not None else False)
        elif prop == "lastCommunicationTime":
            out.append(ref.parse_feed_time(v))
        else:
            out.append(None if v is None else (v if isinstance(v, str) else json.dumps(v)))
    return tuple(out)


def _good_bodies(spark, path):
    log = spark.read.parquet(path).collect()
    seen, out = set(), []
    for r in log:
        if r.status in (200, 201) and r.fetch_id not in seen:
            seen.add(r.fetch_id)
            out.append(r)
    return out


def test_hand_made_feed_cases(spark):
    # Made-up snapshot bodies for the test: lenient fields, an empty list, a cut-short body.
    good = {"executionTime": "2016-09-01 02:15:30 PM", "stationBeanList": [
        {"id": 1, "stationName": "A", "availableBikes": 1, "testStation": False,
         "lastCommunicationTime": "2016-09-01 02:15:30 PM", "latitude": 40.69610226, "longitude": -74.0},
        {"id": 2, "stationName": "B", "landMark": "", "lastCommunicationTime": "2016-09-01 14:15:30 PM",
         "unknownProperty": 7},
        {"id": 3, "stationName": "C", "availableBikes": 0, "testStation": True},
        {"id": 4, "stationName": "D", "availableBikes": 2},
    ]}
    bodies = [(1, json.dumps(good)), (2, json.dumps({"executionTime": "x", "stationBeanList": []})),
              (3, json.dumps(good)[:40]), (4, "<html>error</html>"), (5, "")]
    df = spark.createDataFrame(bodies, "fetch_id long, body string")
    decoded = stations.decode_feeds(df)
    flags = {r.fetch_id: r.corrupt for r in decoded.collect()}
    assert flags == {1: False, 2: False, 3: True, 4: True, 5: True}
    rows = {r.id: r for r in stations.explode_feeds(decoded).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[2].available_bikes == 0 and rows[2].land_mark is False and rows[2].test_station is False
    assert rows[2].last_communication_time.hour == 14
    low = {r.id for r in stations.low_availability(stations.explode_feeds(decoded)).collect()}
    assert low == {1, 2}
    docs = {r.id: r for r in stations.alert_documents(
        stations.low_availability(stations.explode_feeds(decoded))).collect()}
    assert docs[1].location == "40.696102,-74.0" and docs[1].cnt == "1"


def test_alert_documents_match_plain_rules(spark, data_root):
    d = f"{data_root}/odd"
    readings = spark.read.parquet(f"{d}/station_readings.parquet").collect()
    want = Counter()
    for r in readings:
        if (r.available_bikes or 0) < 2 and not (r.test_station or False):
            want[(r.id, None if r.last_communication_time is None else str(ref.epoch_ms(r.last_communication_time)),
                  f"{ref.float_text(r.latitude)},{ref.float_text(r.longitude)}", r.station_name,
                  str(r.available_bikes or 0))] += 1
    got = Counter(tuple(r) for r in station_plans.alert_documents(spark, d).collect())
    assert got == want


def test_station_text_forms_match_plain_rules(spark, data_root):
    d = f"{data_root}/odd"
    readings = spark.read.parquet(f"{d}/station_readings.parquet").collect()

    def b(v):
        return "true" if v else "false"

    six = Counter(",".join([str(r.id or 0), ref.quote(r.station_name), str(r.available_bikes or 0),
                            str(r.available_docks or 0), b(r.land_mark), b(r.test_station)])
                  for r in readings)
    assert Counter(r.value for r in station_plans.station_encode(spark, d).collect()) == six
    full = Counter()
    for r in readings:
        parts = [str(r.id or 0), ref.quote(r.station_name), str(r.available_docks or 0), str(r.total_docks or 0),
                 ref.float_text(r.latitude) or "0.0", ref.float_text(r.longitude) or "0.0",
                 ref.quote(r.status_value), str(r.status_key or 0), str(r.available_bikes or 0),
                 ref.quote(r.st_address1), ref.quote(r.st_address2), ref.quote(r.city), ref.quote(r.location),
                 ref.quote(r.postal_code), ref.quote(r.altitude), b(r.test_station),
                 ref.feed_time_text(r.last_communication_time) or "", b(r.land_mark)]
        full[",".join(parts)] += 1
    assert Counter(r.value for r in station_plans.station_encode_full(spark, d).collect()) == full

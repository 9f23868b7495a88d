"""Queries without SQL, checked against plain-Python versions over whole tables."""

import json
from collections import Counter
from spokes.plans import stations as station_plans
from tests import rules as ref
from tests.test_stations import _good_bodies


def _alert_fields(bikes, test, lct, lat, lon, name):
    time = None if lct is None else str(ref.epoch_ms(lct))
    return time, f"{ref.float_text(lat)},{ref.float_text(lon)}", name, str(bikes or 0)


def test_alert_index_keeps_latest_snapshot_then_most_bikes(spark, data_root):
    d = f"{data_root}/odd"
    best = {}
    for r in spark.read.parquet(f"{d}/station_readings.parquet").collect():
        if (r.available_bikes or 0) < 2 and not (r.test_station or False):
            fields = _alert_fields(r.available_bikes, r.test_station, r.last_communication_time,
                                   r.latitude, r.longitude, r.station_name)
            doc_id = f"{r.id}_{fields[0] or ''}"
            key = (r.execution_time, r.available_bikes if r.available_bikes is not None else -1)
            if doc_id not in best or key > best[doc_id][0]:
                best[doc_id] = (key, fields)
    want = {k: v[1] for k, v in best.items()}
    got = {r.doc_id: (r.time, r.location, r.name, r.cnt)
           for r in station_plans.alert_index_sink(spark, d).collect()}
    assert got == want


def _feed_stations(spark, d):
    out = []
    for r in _good_bodies(spark, f"{d}/feed_fetches.parquet"):
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((r, doc.get("stationBeanList") or []))
    return out

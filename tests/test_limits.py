"""Limits of the generations, gender codes, windows and the busy-station threshold."""

import datetime as dt

from spokes.operators import trends, windows


def test_generation_limits(spark):
    expected = {1944: "invalid", 1945: "Boomers I", 1954: "Boomers I", 1955: "Boomers II", 1965: "Boomers II",
                1966: "Gen X", 1976: "Gen X", 1977: "Gen Y", 1994: "Gen Y", 1995: "Gen Z", 0: "invalid", None: "invalid"}
    trips = spark.createDataFrame([(year,) for year in expected], "birth_year int")
    assert {r.birth_year: r.generation for r in trends.label_generation(trips).collect()} == expected


def test_gender_codes(spark):
    expected = {"0": "unknown", "1": "Male", "2": "Female", " 1": "unknown", "": "unknown", None: "unknown"}
    codes = spark.createDataFrame([(code,) for code in expected], "gender string")
    labels = codes.select("gender", trends.gender_label(codes["gender"]).alias("label"))
    assert {r.gender: r.label for r in labels.collect()} == expected


def test_busy_windows_start_at_25_departures(spark):
    noon = dt.datetime(2016, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    trips = [("Quiet", noon)] * 24 + [("Busy", noon)] * 25
    events = windows.departure_events(spark.createDataFrame(trips, "start_station_name string, start_time timestamp"))
    busy = windows.popularity_filter(windows.station_window_counts(events)).collect()
    # A trip at noon lies in the windows that end 5, 10 and 15 minutes later, not in the one ending at noon.
    ends = {int((noon + dt.timedelta(minutes=m)).timestamp() * 1000) for m in (5, 10, 15)}
    assert {(r.station_name, r.cnt) for r in busy} == {("Busy", 25)}
    assert {r.window_end_ms for r in busy} == ends and len(busy) == 3

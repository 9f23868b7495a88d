"""Trip decoding, rejects and encoding against the plain-Python rules."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokes.operators import trips as trip_ops
from spokes.schemas import TRIP_COLUMNS

# Sample trip lines, made up for the test; the second is the first re-encoded.
QUOTED = ('"600","9/2/2016 07:05:09","9/2/2016 07:15:10","1","Oak St","40.69610226",'
          '"-73.96751037","2","Elm St","40.7","-74.0","77","Customer","",""')
PLAIN = "600,9/02/2016 07:05:09,9/02/2016 07:15:10,1,Oak St,40.696102,-73.967514,2,Elm St,40.7,-74.0,77,Customer,0,"


def _decode(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    return trip_ops.decode_trips(df).orderBy("line_no").collect()


def test_sample_lines_decode_and_reencode(spark):
    rows = _decode(spark, [QUOTED, PLAIN])
    assert rows[0].reason is None and rows[1].reason is None
    assert [rows[0][c] for c in TRIP_COLUMNS] == [rows[1][c] for c in TRIP_COLUMNS]
    assert rows[0].birth_year == 0 and rows[0].gender == ""
    typed = spark.createDataFrame([tuple(rows[0][c] for c in TRIP_COLUMNS)],
                                  trip_ops.decode_trips(spark.createDataFrame([(QUOTED,)], "line string"))
                                  .select(*TRIP_COLUMNS).schema)
    assert trip_ops.encode_trips(typed).first().value == PLAIN


@pytest.mark.parametrize("line,reason", [
    (QUOTED.replace('"Oak St"', '"Oak St, North"'), None),
    (QUOTED.rsplit(",", 2)[0], "field_count"),
    (QUOTED.rsplit(",", 1)[0], "field_count"),
    (QUOTED + ',"x"', "field_count"),
    (QUOTED.replace("9/2/2016 07:05:09", "9/31/2016 00:00:02"), "time"),
    (QUOTED.replace('"Customer",""', '"Customer","abc"'), "number"),
    (QUOTED.replace('"Oak St","40', '"Oak St","4x0'), "number"),
    (QUOTED.replace('"600","9/2', '"600","9/2').replace(',"1","Oak', ',"","Oak'), "number"),
    ('"tripduration","starttime","stoptime","start station id","start station name",'
     '"start station latitude","start station longitude","end station id","end station name",'
     '"end station latitude","end station longitude","bikeid","usertype","birth year","gender"', "number"),
    ("this is a readme line", "field_count"),
    ("", "field_count"),
])
def test_reject_reasons(spark, line, reason):
    assert _decode(spark, [line])[0].reason == reason


def test_comma_in_name_stays_one_field(spark):
    row = _decode(spark, [QUOTED.replace('"Oak St"', '"Oak St, North"')])[0]
    assert row.start_station_name == "Oak St, North"


def test_identical_lines_both_kept(spark):
    rows = _decode(spark, [QUOTED, QUOTED])
    assert [r.reason for r in rows] == [None, None]


def test_strict_mode_fails_on_reject(spark):
    df = spark.createDataFrame([(QUOTED,), ("bad line",)], "line string")
    with pytest.raises(Exception, match="rejected trip line"):
        trip_ops.decode_trips(df, strict=True).collect()


def test_encode_round_trip_on_rides(spark, data_root):
    rides = spark.read.parquet(f"{data_root}/sf0.01/rides.parquet")
    with_ids = rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                           & F.col("bike_id").isNotNull())
    encoded = trip_ops.encode_trips(with_ids).withColumnRenamed("value", "line")
    back = trip_ops.valid_trips(trip_ops.decode_trips(encoded))
    expected = with_ids.select(*[
        F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "birth_year"
        else F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("user_type", "gender", "start_station_name",
                                                           "end_station_name")
        else F.col(c) for c in TRIP_COLUMNS])
    assert back.count() == with_ids.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_sub_day_uses_timestamps(spark):
    rows = [(10, dt.datetime(2016, 9, 1, 23, 0), dt.datetime(2016, 9, 2, 1, 0)),
            (86399, dt.datetime(2016, 9, 1), dt.datetime(2016, 9, 1, 23, 59, 59)),
            (86399, dt.datetime(2016, 9, 1), dt.datetime(2016, 9, 2)),
            (5, dt.datetime(2016, 9, 1), dt.datetime(2016, 9, 8))]
    df = spark.createDataFrame(rows, "trip_duration long, start_time timestamp, end_time timestamp")
    assert [r.trip_duration for r in trip_ops.sub_day_trips(df).collect()] == [10, 86399]


def test_gender_join_forms_agree(spark, data_root):
    from spokes.operators import trends
    from spokes.plans import trends as trend_plans
    d = f"{data_root}/odd"
    counts = trend_plans.count_by_date_gender(spark, d)
    joined = trends.gender_join(trends.gender_slice(counts, "Male"), trends.gender_slice(counts, "Female"))
    assert Counter(tuple(r) for r in joined.collect()) == Counter(
        tuple(r) for r in trend_plans.gender_join(spark, d).collect())


def test_station_name_with_a_line_break_survives_the_archive(spark, scratch):
    from spokes.operators.trips import trip_text
    from spokes.plans import jobs
    from spokes.schemas import TABLE_TOPIC, TRIP_COLUMNS, TRIP_SCHEMA
    from spokes.sinks.topics import fan_out, publish
    at = dt.datetime(2016, 9, 2, 7, 5, 9)
    # Made-up trips for the test.
    rows = [(600, at, at, 1, name, 40.5, -74.0, 2, "Elm St", 40.5, -74.0, 77, "Customer", 1980, "1")
            for name in ("Oak St", "Oak\nSt", 'Oak "St"\n, north')]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    publish(fan_out(trips, trip_text(), [TABLE_TOPIC]), folder=f"{scratch}/topic")
    jobs.archive_trips(spark, f"{scratch}/out", f"{scratch}/ck", f"{scratch}/rejects", topic_folder=f"{scratch}/topic")
    back = jobs.read_archive(spark, f"{scratch}/out").select(TRIP_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    report = jobs.archived_trips_by_generation(spark, f"{scratch}/out", f"{scratch}/report")
    assert report.agg(F.sum("trips")).first()[0] == 3

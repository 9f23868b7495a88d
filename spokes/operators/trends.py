"""Ridership trends: trips per rider generation and per day and gender."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions.times import utc_date

INVALID = "invalid"
# Rider generations by birth year, bounds inclusive; the last has no upper bound.
GENERATION_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("Boomers I", 1945, 1954),
    ("Boomers II", 1955, 1965),
    ("Gen X", 1966, 1976),
    ("Gen Y", 1977, 1994),
    ("Gen Z", 1995, None),
)

MALE, FEMALE, UNKNOWN = "Male", "Female", "unknown"
# Raw gender codes of the trip records.
GENDER_CODES = {"1": MALE, "2": FEMALE}


def generation(birth_year: Column,
               bands: Sequence[tuple[str, int, int | None]] = GENERATION_BANDS) -> Column:
    """Generation label of a birth year, or 'invalid' (null and 0 included)."""
    out = None
    for label, low, high in bands:
        cond = birth_year >= low if high is None else birth_year.between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(INVALID))


def label_generation(trips: DataFrame, bands=GENERATION_BANDS) -> DataFrame:
    return trips.withColumn("generation", generation(F.col("birth_year"), bands))


def valid_generation(labelled: DataFrame, bands=GENERATION_BANDS) -> DataFrame:
    """Drop 'invalid'. The lower-bound test on birth_year reaches the scan."""
    earliest = min(low for _, low, _ in bands)
    return labelled.where((F.col("birth_year") >= earliest)
                          & (F.col("generation") != INVALID))


def count_by_generation(valid: DataFrame) -> DataFrame:
    """Trips (not riders) per generation; a generation without trips has no row."""
    return valid.groupBy("generation").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_generation(trips: DataFrame, bands=GENERATION_BANDS) -> DataFrame:
    return count_by_generation(valid_generation(label_generation(trips, bands), bands))


def gender_label(code: Column) -> Column:
    """Exactly '1' is Male, exactly '2' Female, anything else unknown."""
    out = None
    for raw, label in GENDER_CODES.items():
        out = F.when(code == raw, F.lit(label)) if out is None else out.when(code == raw, F.lit(label))
    return out.otherwise(F.lit(UNKNOWN))


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add the UTC calendar date of the start time."""
    return trips.withColumn("trip_date", utc_date(F.col("start_time")))


def known_gender(trips: DataFrame) -> DataFrame:
    """(trip_date, gender_label) of trips whose gender code is known."""
    return (trips.where(F.col("gender").isin(*GENDER_CODES))
            .select(utc_date(F.col("start_time")).alias("trip_date"),
                    gender_label(F.col("gender")).alias("gender_label")))


def count_by_date_gender(known: DataFrame) -> DataFrame:
    return known.groupBy("trip_date", "gender_label").agg(F.count(F.lit(1)).alias("cnt"))


def gender_slice(counts: DataFrame, label: str = MALE) -> DataFrame:
    """One gender's daily counts, the count column named after the gender."""
    return (counts.where(F.col("gender_label") == label)
            .select("trip_date", F.col("cnt").alias(label.lower())))


def gender_join(male: DataFrame, female: DataFrame) -> DataFrame:
    """Inner join on date: a day missing either gender disappears."""
    return male.join(female, "trip_date", "inner").select("trip_date", "male", "female")


def daily_gender_counts(trips: DataFrame, date_col: str | None = None) -> DataFrame:
    """The gender join computed in one aggregation.

    Equal to joining the male and female slices of :func:`count_by_date_gender`
    but with a single scan and a single shuffle: count both genders per day and
    keep days where both occur.
    """
    day = F.col(date_col) if date_col else utc_date(F.col("start_time"))
    known = trips.where(F.col("gender").isin(*GENDER_CODES))
    return (known.groupBy(day.alias("trip_date"))
            .agg(F.count_if(F.col("gender") == "1").alias("male"),
                 F.count_if(F.col("gender") == "2").alias("female"))
            .where((F.col("male") > 0) & (F.col("female") > 0)))


def calendar(spark, start: dt.date | str, days: int) -> DataFrame:
    """``days`` consecutive dates from ``start``: a parameter-sized table."""
    first = F.to_date(F.lit(str(start)))
    return spark.range(1).select(
        F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("trip_date"))


def daily_gender_series(trend: DataFrame, start: dt.date | str = "2016-09-01",
                        days: int = 30) -> DataFrame:
    """Lay a daily (trip_date, male, female) trend on a fixed calendar.

    Exactly ``days`` rows; a date without a trend row gets null counts, a date
    with several takes the larger counts. The trend is cut to the calendar
    before the join, so the joined side holds at most ``days`` rows.
    """
    spark = trend.sparkSession
    first = F.to_date(F.lit(str(start)))
    in_range = trend.where((F.col("trip_date") >= first)
                           & (F.col("trip_date") < F.date_add(first, days)))
    per_day = in_range.groupBy("trip_date").agg(F.max("male").alias("male"),
                                                F.max("female").alias("female"))
    return (calendar(spark, start, days)
            .join(F.broadcast(per_day), "trip_date", "left")
            .select("trip_date", "male", "female"))

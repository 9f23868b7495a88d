"""Trend queries over the typed ``rides`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import trends
from spokes.operators import trips as trip_ops
from spokes.plans.catalog import table
from spokes.session import workspace
from spokes.sinks.csv_files import read_report, write_report

GENERATION_REPORT_SCHEMA = "generation string, trips bigint"
GENDER_REPORT_SCHEMA = "trip_date date, male bigint, female bigint"


def generation_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's birth year with its generation label, or 'invalid'."""
    rides = table(spark, data_dir, "rides")
    return rides.select("birth_year", trends.generation(F.col("birth_year")).alias("generation"))


def valid_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose generation is not 'invalid' (birth year 1945 or later)."""
    labelled = trends.label_generation(table(spark, data_dir, "rides").select("birth_year"))
    return trends.valid_generation(labelled).select("birth_year", "generation")


def count_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips (not riders) per generation, one row per generation with trips."""
    return trends.trips_by_generation(table(spark, data_dir, "rides").select("birth_year"))


def trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's start time with its UTC calendar date."""
    return trends.with_trip_date(table(spark, data_dir, "rides").select("start_time"))


def gender_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's raw gender code with its label: Male, Female or unknown."""
    rides = table(spark, data_dir, "rides")
    return rides.select("gender", trends.gender_label(F.col("gender")).alias("gender_label"))


def known_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip_date, gender_label) of the rides whose gender code is '1' or '2'."""
    return trends.known_gender(table(spark, data_dir, "rides"))


def count_by_date_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start date and known gender."""
    return trends.count_by_date_gender(trends.known_gender(table(spark, data_dir, "rides")))


def gender_slice(spark: SparkSession, data_dir: str, label: str = trends.MALE) -> DataFrame:
    """One gender's daily counts, the count column named after the gender."""
    return trends.gender_slice(count_by_date_gender(spark, data_dir), label)


def gender_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with both genders and their counts.

    Joining the male and female slices of one aggregate makes Spark scan and
    aggregate the rides twice (each slice's filter is pushed into its own
    branch); counting both genders in one aggregation gives the same rows
    from one scan and one shuffle. The join form is ``trends.gender_join``.
    """
    return trends.daily_gender_counts(table(spark, data_dir, "rides"))


def daily_gender_series(spark: SparkSession, data_dir: str, start: str = "2016-09-01",
                        days: int = 30) -> DataFrame:
    """The daily gender trend on a calendar of ``days`` dates; missing days are null."""
    rides = table(spark, data_dir, "rides")
    first = F.to_timestamp(F.lit(str(start)))
    in_range = rides.where((F.col("start_time") >= first)
                           & (F.col("start_time") < first + F.make_interval(days=F.lit(days))))
    return trends.daily_gender_series(trends.daily_gender_counts(in_range), start, days)


def sub_day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose timestamps lie less than 24 hours apart."""
    return trip_ops.sub_day_trips(table(spark, data_dir, "rides"))


def report_csv_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the generation trend as a CSV report and return what reads back."""
    output = output or workspace(spark, "generation-report")
    write_report(count_by_generation(spark, data_dir), output)
    return read_report(spark, output, GENERATION_REPORT_SCHEMA)


# DuckDB SQL over the tables as views, stating what each query returns.
GENERATION_CASE_SQL = """CASE WHEN birth_year BETWEEN 1945 AND 1954 THEN 'Boomers I'
       WHEN birth_year BETWEEN 1955 AND 1965 THEN 'Boomers II'
       WHEN birth_year BETWEEN 1966 AND 1976 THEN 'Gen X'
       WHEN birth_year BETWEEN 1977 AND 1994 THEN 'Gen Y'
       WHEN birth_year >= 1995 THEN 'Gen Z'
       ELSE 'invalid' END"""
GENERATION_LABEL_SQL = f"SELECT birth_year, {GENERATION_CASE_SQL} AS generation FROM rides"
VALID_GENERATION_SQL = f"""SELECT * FROM ({GENERATION_LABEL_SQL}) WHERE generation <> 'invalid'"""
COUNT_BY_GENERATION_SQL = f"""SELECT generation, count(*) AS trips
FROM ({VALID_GENERATION_SQL}) GROUP BY generation"""
TRIP_DATE_SQL = "SELECT start_time, CAST(start_time AS DATE) AS trip_date FROM rides"
GENDER_LABEL_SQL = """SELECT gender, CASE WHEN gender = '1' THEN 'Male'
       WHEN gender = '2' THEN 'Female' ELSE 'unknown' END AS gender_label FROM rides"""
KNOWN_GENDER_SQL = """SELECT CAST(start_time AS DATE) AS trip_date,
       CASE WHEN gender = '1' THEN 'Male' ELSE 'Female' END AS gender_label
FROM rides WHERE gender IN ('1', '2')"""
COUNT_BY_DATE_GENDER_SQL = f"""SELECT trip_date, gender_label, count(*) AS cnt
FROM ({KNOWN_GENDER_SQL}) GROUP BY trip_date, gender_label"""
GENDER_SLICE_SQL = f"""SELECT trip_date, cnt AS male
FROM ({COUNT_BY_DATE_GENDER_SQL}) WHERE gender_label = 'Male'"""
GENDER_JOIN_SQL = f"""SELECT m.trip_date, m.cnt AS male, f.cnt AS female
FROM ({COUNT_BY_DATE_GENDER_SQL}) m JOIN ({COUNT_BY_DATE_GENDER_SQL}) f
  ON m.trip_date = f.trip_date AND m.gender_label = 'Male' AND f.gender_label = 'Female'"""
DAILY_GENDER_SERIES_SQL = f"""SELECT CAST(d AS DATE) AS trip_date, j.male, j.female
FROM generate_series(DATE '2016-09-01', DATE '2016-09-30', INTERVAL 1 DAY) AS s(d)
LEFT JOIN ({GENDER_JOIN_SQL}) j ON j.trip_date = CAST(d AS DATE)"""
SUB_DAY_TRIPS_SQL = """SELECT * FROM rides
WHERE abs(epoch_us(end_time) - epoch_us(start_time)) < 86400000000"""

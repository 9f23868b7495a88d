"""CSV outputs: trend reports and the trip archive.

Reports and archives are written with a header line per file. A value with a
comma or quote is double-quoted with inner quotes doubled, dates are M/d/yyyy,
and trip times use the same text as the trip topics, so the batch jobs can read
an archive folder back as trip CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.functions import text as tx
from spokes.functions.times import REPORT_DATE_FORMAT, TRIP_TIME_PARSE, format_trip_time
from spokes.schemas import TRIP_COLUMNS, TRIP_SCHEMA

# Writer options: RFC 4180 quoting, nothing trimmed, empty stays empty.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": REPORT_DATE_FORMAT,
}
# A file whose values may hold line breaks is read by one task, so an archive's files are kept short.
ARCHIVE_WRITE_OPTIONS = {**CSV_WRITE_OPTIONS, "maxRecordsPerFile": 250_000}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": REPORT_DATE_FORMAT,
    "mode": "FAILFAST",
}


def write_report(result: DataFrame, path: str, partitions: int = 1) -> None:
    """Write a small result as CSV with a header, replacing earlier output."""
    result.coalesce(partitions).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report folder back with its known schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def trip_archive_rows(trips: DataFrame) -> DataFrame:
    """Trips as archive text columns, in trip-record order.

    Times are written as in the topic form, coordinates as the shortest text
    of their 32-bit value, so reading the archive back gives the same values.
    """
    out = []
    for name in TRIP_COLUMNS:
        c = F.col(name)
        if name in ("start_time", "end_time"):
            c = format_trip_time(c)
        elif name.endswith(("_lat", "_lon")):
            c = tx.float_text(c)
        elif name == "birth_year":
            c = F.coalesce(c, F.lit(0))
        out.append(c.cast("string").alias(name))
    return trips.select(*out)


def read_trip_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a trip archive folder back into typed trips.

    Unlike the strict trip decoder, an empty id reads back as null (the typed
    table allows a missing end station); empty text stays ''. A station name
    may hold a line break, so the files are read as CSV, not line by line.
    """
    df = (spark.read.schema(TRIP_SCHEMA)
          .options(**dict(CSV_READ_OPTIONS, timestampFormat=TRIP_TIME_PARSE,
                          pathGlobFilter="*.csv", multiLine="true"))
          .csv(path))
    text = {"start_station_name", "end_station_name", "user_type", "gender"}
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
                       for c in TRIP_COLUMNS])

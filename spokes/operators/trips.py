"""Trip records: typing raw CSV text, finding rejects, rendering for topics.

A trip line is CSV with 15 fields in trip-record order. Fields may be quoted
("" inside quotes is one quote); values are taken as written, untrimmed.
A stray quote inside an unquoted field is kept as text.
Decoding is a projection over a string column, so it runs unchanged on file
lines, ZIP entries and topic messages, in batch or in a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.functions import text as tx
from spokes.functions import times
from spokes.schemas import TRIP_COLUMNS

TRIP_FIELD_COUNT = 15

# Reasons a line is turned away.
FIELD_COUNT = "field_count"
BAD_TIME = "time"
BAD_NUMBER = "number"
BAD_ENCODING = "encoding"

_LONGS = {"trip_duration", "start_station_id", "end_station_id", "bike_id"}
_FLOATS = {"start_station_lat", "start_station_lon", "end_station_lat", "end_station_lon"}
_TIMES = {"start_time", "end_time"}
_TEXTS = {"start_station_name", "end_station_name", "user_type", "gender"}


def _typed(name: str, field: Column) -> Column:
    if name in _LONGS:
        return tx.parse_long(field)
    if name in _FLOATS:
        return tx.parse_float(field)
    if name in _TIMES:
        return times.parse_trip_time(field)
    if name == "birth_year":
        # A blank birth year means "not given" and is recorded as 0.
        return F.when(field == "", F.lit(0)).otherwise(tx.parse_int(field))
    return field


# Spark's CSV parser splits a line into the 15 raw fields: double quotes are
# optional per field, "" inside quotes is a quote, nothing is trimmed, and a
# line with another number of fields is flagged in the corrupt-record column.
_CORRUPT = "_csv_corrupt"
_CSV_SCHEMA = T.StructType(
    [T.StructField(f"_csv_{i}", T.StringType()) for i in range(TRIP_FIELD_COUNT)]
    + [T.StructField(_CORRUPT, T.StringType())])
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": _CORRUPT,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def decode_trips(df: DataFrame, line: str = "line",
                 columns: Sequence[str] = TRIP_COLUMNS,
                 strict: bool = False) -> DataFrame:
    """Add the typed trip ``columns`` parsed from ``line`` and a ``reason``.

    ``reason`` is null for a valid line; otherwise ``field_count`` when the
    line does not hold exactly 15 fields, else the kind of the first invalid
    field among ``columns`` in field order (``time`` or ``number``). Only the
    requested columns are checked, so a job that needs the birth year ignores
    damage elsewhere. With ``strict`` the first reject fails the job.

    The raw fields come from Spark's CSV parser in one expression; an empty
    field reads as null and is taken as ''. They are spread into columns by a
    one-row generator (``inline``): optimizer rules do not copy expressions
    across a generator, so filters on ``reason`` stay above it, every line is
    parsed exactly once, and the typing above it refers to plain columns.
    """
    wanted = [c for c in TRIP_COLUMNS if c in set(columns)]
    parsed, count_ok = "_trip_csv", "_trip_fields_ok"
    text = {name: f"_trip_text_{TRIP_COLUMNS.index(name)}" for name in wanted}
    staged = df.withColumn(parsed, F.from_csv(F.col(line), F.lit(_CSV_SCHEMA.simpleString()), _CSV_OPTIONS))
    doc = F.col(parsed)
    parts = F.struct(
        ((F.col(line) != "") & doc.isNotNull() & doc[_CORRUPT].isNull()).alias(count_ok),
        *[F.coalesce(doc[f"_csv_{TRIP_COLUMNS.index(n)}"], F.lit("")).alias(t)
          for n, t in text.items()])
    unquoted = staged.select(*df.columns, F.inline(F.array(parts)))
    typed = unquoted.select("*", *[_typed(n, F.col(t)).alias(n) for n, t in text.items()])
    reason = F.when(~F.coalesce(F.col(count_ok), F.lit(False)), F.lit(FIELD_COUNT))
    for name in wanted:
        if name in _TEXTS:
            continue
        kind = BAD_TIME if name in _TIMES else BAD_NUMBER
        reason = reason.when(F.col(name).isNull(), F.lit(kind))
    if strict:
        reason = F.when(reason.isNull(), F.lit(None).cast("string")).otherwise(
            F.raise_error(F.concat(F.lit("rejected trip line ("), reason,
                                   F.lit("): "), F.col(line))))
    judged = typed.select("*", reason.alias("reason"))
    return judged.drop(count_ok, *text.values())


def valid_trips(decoded: DataFrame, keep: Sequence[str] = (),
                columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Rows of :func:`decode_trips` that passed, with ``keep`` + ``columns``."""
    return decoded.where(F.col("reason").isNull()).select(*keep, *columns)


def rejected_lines(decoded: DataFrame, keep: Sequence[str] = ("line",)) -> DataFrame:
    """Rows of :func:`decode_trips` that were turned away, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*keep, "reason")


def message_text(value: str = "value") -> Column:
    """A binary message value as text; null when it is not valid UTF-8."""
    as_text = F.col(value).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def decode_trip_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Type topic messages as trips; invalid UTF-8 is rejected as ``encoding``."""
    staged = messages.withColumn("line", message_text())
    decoded = decode_trips(staged, "line", strict=strict)
    return decoded.withColumn(
        "reason", F.when(F.col("line").isNull(), F.lit(BAD_ENCODING)).otherwise(F.col("reason")))


def trip_text() -> Column:
    """The 15-field text form published to the trip topics.

    Times as 9/02/2016 07:05:09, coordinates as the shortest text of their
    32-bit value, a null birth year as 0, null ids and text as empty fields;
    text is quoted only when it holds a comma, quote or line break.
    """
    c = F.col
    return tx.join_fields(
        c("trip_duration").cast("string"),
        times.format_trip_time(c("start_time")),
        times.format_trip_time(c("end_time")),
        c("start_station_id").cast("string"),
        tx.quote_if_needed(c("start_station_name")),
        tx.float_text(c("start_station_lat")),
        tx.float_text(c("start_station_lon")),
        c("end_station_id").cast("string"),
        tx.quote_if_needed(c("end_station_name")),
        tx.float_text(c("end_station_lat")),
        tx.float_text(c("end_station_lon")),
        c("bike_id").cast("string"),
        tx.quote_if_needed(c("user_type")),
        F.coalesce(c("birth_year"), F.lit(0)).cast("string"),
        tx.quote_if_needed(c("gender")),
    )


def encode_trips(trips: DataFrame) -> DataFrame:
    """One ``value`` per trip: its 15-field text."""
    return trips.select(trip_text().alias("value"))


def sub_day_trips(trips: DataFrame, limit_seconds: int = 86400) -> DataFrame:
    """Trips whose timestamps lie strictly less than a day apart.

    Judged from the timestamps, never from the recorded duration; crossing
    midnight is fine.
    """
    gap = F.abs(F.unix_micros("end_time") - F.unix_micros("start_time"))
    return trips.where(gap < F.lit(limit_seconds * 1_000_000))

"""Station records: feed snapshots in, station text and JSON out, alerts.

A feed snapshot is one JSON document ``{executionTime, stationBeanList}``.
Station properties are bound leniently: a missing or blank number is 0, a
missing or blank boolean is false, unknown properties are ignored, and a body
that is not one complete JSON object, or whose station list is no list of
objects, is set aside as corrupt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.functions import text as tx
from spokes.functions import times
from spokes.schemas import RAW_FEED_SCHEMA, RAW_STATION_SCHEMA, STATION_COLUMNS, STATION_FIELDS

OK_STATUSES = (200, 201)
CORRUPT = "_corrupt_record"
LOW_BIKES = 2


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def _typed_property(raw: Column, kind: T.DataType, feed_tz: str = "UTC") -> Column:
    if isinstance(kind, T.IntegerType):
        return F.coalesce(raw.try_cast("int"), raw.try_cast("decimal(20,4)").try_cast("int"), F.lit(0))
    if isinstance(kind, T.FloatType):
        return F.coalesce(raw.try_cast("float"), F.lit(0.0).cast("float"))
    if isinstance(kind, T.BooleanType):
        return tx.lenient_bool(raw)
    if isinstance(kind, T.TimestampType):
        return times.parse_feed_time(raw, feed_tz)
    return raw


def typed_station(raw: Column) -> Column:
    """Struct of the 18 typed, snake-case fields from a raw station struct."""
    return F.struct(*[_typed_property(raw[prop], kind).alias(col)
                      for prop, col, kind in STATION_FIELDS])


def decode_feeds(fetches: DataFrame, body: str = "body",
                 keep: Sequence[str] = ("fetch_id",), feed_tz: str = "UTC") -> DataFrame:
    """Parse snapshot bodies: ``keep``, corrupt, execution_time, stations.

    ``stations`` is the array of raw station structs (every property as its
    JSON text) in list order; it is null for a corrupt body and empty for an
    empty list. Typing happens after exploding, as plain column expressions.
    ``feed_tz`` is the zone of the feed's local times.
    """
    parsed = F.from_json(F.col(body), _with_corrupt(RAW_FEED_SCHEMA),
                         {"columnNameOfCorruptRecord": CORRUPT})
    staged = fetches.select(*keep, parsed.alias("_doc"), one_object(F.col(body)).alias("_whole"))
    doc = F.col("_doc")
    corrupt = ~F.col("_whole") | doc[CORRUPT].isNotNull()
    return staged.select(
        *keep, corrupt.alias("corrupt"),
        F.when(~corrupt, times.parse_feed_time(doc["executionTime"], feed_tz)).alias("execution_time"),
        F.when(~corrupt, F.coalesce(doc["stationBeanList"], F.array())).alias("stations"))


def one_object(text: Column) -> Column:
    """True when a text is one complete JSON object and nothing else.

    The JSON parser stops after the first value. So the text is read as an
    array element in front of a known last one, which is only reached when
    exactly one object stands before it.
    """
    mark = "end of text"
    read = F.from_json(F.concat(F.lit("["), text, F.lit(f'\n,{{"{mark}":1}}]')),
                       T.ArrayType(T.StructType([T.StructField(mark, T.StringType())])))
    kinds = F.transform(read, lambda x: F.when(x.isNull(), "null").when(x[mark].isNull(), "object").otherwise("end"))
    return F.coalesce(F.array_join(kinds, ",") == "object,end", F.lit(False))


def corrupt_body(body: Column) -> Column:
    """True for the bodies that :func:`decode_feeds` marks as corrupt.

    Parsed against a schema with one station property, which is enough to find
    a station list of the wrong type.
    """
    schema = T.StructType.fromDDL("executionTime string, stationBeanList array<struct<id string>>")
    doc = F.from_json(body, _with_corrupt(schema), {"columnNameOfCorruptRecord": CORRUPT})
    return ~one_object(body) | doc[CORRUPT].isNotNull()


def explode_feeds(decoded: DataFrame, keep: Sequence[str] = ("fetch_id",), feed_tz: str = "UTC",
                  place: str | None = None) -> DataFrame:
    """One typed row per station of each decoded snapshot; an empty list adds nothing.

    ``place`` names a column for the station's place in its list, counted from 0.
    """
    good = decoded.where(~F.col("corrupt"))
    if place:
        raw = good.select(*keep, "execution_time", F.posexplode("stations").alias(place, "station")).select(
            *keep, "execution_time", place, "station.*")
        keep = (*keep, place)
    else:
        raw = good.select(*keep, "execution_time", F.inline("stations"))
    return raw.select(*keep, "execution_time",
                      *[_typed_property(F.col(prop), kind, feed_tz).alias(col)
                        for prop, col, kind in STATION_FIELDS])


def _camel_struct(station: Column) -> Column:
    """Station struct renamed to the feed's camelCase properties."""
    fields = []
    for prop, col, kind in STATION_FIELDS:
        value = station[col]
        if isinstance(kind, T.TimestampType):
            value = times.format_feed_time(value)
        fields.append(value.alias(prop))
    return F.struct(*fields)


JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def feed_stations_json(decoded: DataFrame, keep: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Each snapshot as a bare JSON array of its stations, nulls written out."""
    as_json = F.transform("stations", lambda raw: _camel_struct(typed_station(raw)))
    return (decoded.where(~F.col("corrupt"))
            .select(*keep, "execution_time",
                    F.to_json(as_json, JSON_WITH_NULLS).alias("stations_json")))


def station_json() -> Column:
    """One station row as a JSON object with the 18 feed properties."""
    return F.to_json(_camel_struct(F.struct(*[F.col(c) for c in STATION_COLUMNS])),
                     JSON_WITH_NULLS)


def decode_station_messages(messages: DataFrame,
                            keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """One station per JSON message; a bad message gives null fields and corrupt."""
    text = F.col("value").cast("string")
    valid_text = F.when(F.is_valid_utf8(text), text)
    parsed = F.from_json(valid_text, _with_corrupt(RAW_STATION_SCHEMA),
                         {"columnNameOfCorruptRecord": CORRUPT})
    staged = messages.select(*keep, parsed.alias("_doc"), one_object(valid_text).alias("_whole"))
    doc = F.col("_doc")
    corrupt = ~F.col("_whole") | doc[CORRUPT].isNotNull()
    typed = typed_station(doc)
    return staged.select(*keep, corrupt.alias("corrupt"),
                         *[F.when(~corrupt, typed[c]).alias(c) for c in STATION_COLUMNS])


def _int_text(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("string")


def station_text() -> Column:
    """Six fields: id, name, available bikes, available docks, landmark, test."""
    c = F.col
    return tx.join_fields(_int_text(c("id")), tx.quote_if_needed(c("station_name")),
                          _int_text(c("available_bikes")), _int_text(c("available_docks")),
                          tx.bool_text(c("land_mark")), tx.bool_text(c("test_station")))


def station_full_text() -> Column:
    """All 18 fields in feed order; equal text means equal stations."""
    parts = []
    for _, col, kind in STATION_FIELDS:
        c = F.col(col)
        if isinstance(kind, T.IntegerType):
            parts.append(_int_text(c))
        elif isinstance(kind, T.FloatType):
            parts.append(F.coalesce(tx.float_text(c), F.lit("0.0")))
        elif isinstance(kind, T.BooleanType):
            parts.append(tx.bool_text(c))
        elif isinstance(kind, T.TimestampType):
            parts.append(times.format_feed_time(c))
        else:
            parts.append(tx.quote_if_needed(c))
    return tx.join_fields(*parts)


def low_availability(readings: DataFrame, below: int = LOW_BIKES) -> DataFrame:
    """Non-test stations with fewer than ``below`` bikes; status is ignored."""
    return readings.where((F.coalesce(F.col("available_bikes"), F.lit(0)) < below)
                          & ~F.coalesce(F.col("test_station"), F.lit(False)))


def alert_fields() -> list[Column]:
    """time (epoch ms text), location ('lat,lon'), name, cnt (bikes as text)."""
    return [
        times.epoch_millis_text(F.col("last_communication_time")).alias("time"),
        F.concat(tx.float_text(F.col("latitude")), F.lit(","),
                 tx.float_text(F.col("longitude"))).alias("location"),
        F.col("station_name").alias("name"),
        _int_text(F.col("available_bikes")).alias("cnt"),
    ]


def alert_documents(low: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    return low.select(*keep, *alert_fields())


def doc_id() -> Column:
    """Station id, '_', and the time text ('' when there is no time)."""
    return F.concat(F.col("id").cast("string"), F.lit("_"), F.coalesce(F.col("time"), F.lit("")))


DOC_FIELDS = ("time", "location", "name", "cnt")

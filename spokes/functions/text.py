"""Text forms of fields and numbers, built only from Spark SQL expressions.

Everything here runs in the executor JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def quote_if_needed(text: Column) -> Column:
    """Write text as is, or in double quotes when it holds , " or a line break."""
    return F.when(
        text.rlike('[,"\r\n]'),
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(text)


def join_fields(*values: Column) -> Column:
    """Join already-rendered fields with commas; a null renders as empty."""
    return F.concat_ws(",", *[F.coalesce(v, F.lit("")) for v in values])


def parse_long(text: Column) -> Column:
    """Base-10 integer, untrimmed; null when empty or not an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_float(text: Column) -> Column:
    """Decimal text rounded to the nearest 32-bit float; null if not a decimal."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def float_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same 32-bit float.

    Always keeps one digit after the point (``-74.0``, ``40.696102``). The
    JVM's float text is the shortest round-tripping decimal (the closest one,
    exact ties to even); it is used as is, except that its scientific form
    for magnitudes below 1e-3 or from 1e7 up is rewritten as a plain decimal
    with the same digits. One cast per value, inside generated code.
    """
    jvm_text = value.cast("string")
    plain = jvm_text.try_cast("decimal(38,20)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "\\.$", ".0")
    return (F.when(jvm_text.contains("E") & ~F.isnan(value),
                   F.coalesce(trimmed, jvm_text))
            .otherwise(jvm_text))


def bool_text(value: Column) -> Column:
    """'true' or 'false'; null is 'false'."""
    return F.when(F.coalesce(value, F.lit(False)), F.lit("true")).otherwise(F.lit("false"))


def lenient_bool(raw: Column) -> Column:
    """JSON boolean text: true/false (any case, quoted or not); else false."""
    text = F.lower(F.regexp_replace(raw, r'^"|"$', ""))
    return F.coalesce(text == F.lit("true"), F.lit(False))

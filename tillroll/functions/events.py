"""Expressions for sale-event messages: JSON decoding and encoding, event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillroll.schemas import EVENT_FIELDS, EVENT_SCHEMA

# A decoded string value that may have come from a JSON number, boolean,
# array or object rather than a JSON string (Spark's JSON reader renders
# such tokens as their text when the target type is STRING).
_NON_STRING_TEXT = r"^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false)$|^[\[{]"


def payload_text(payload: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return payload.cast("string")


def parse_event(text: Column) -> Column:
    """Parse text as one JSON sale event, for :func:`complete_event` to check.

    Fields match by exact name and unknown fields are ignored; integer fields
    accept only JSON integers and decimals are held to cents.  Spark's JSON
    reader stops after the first value and ignores what follows, so the text
    is read as the first item of an array that ends with the text's own hash:
    only a complete JSON object leaves exactly these two items.
    """
    item = StructType([*EVENT_SCHEMA.fields, StructField("text_hash", LongType())])
    listed = F.concat(F.lit("["), text, F.lit(',{"text_hash":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(listed, ArrayType(item), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def complete_event(text: Column, parsed: Column) -> Column:
    """The parsed event as a struct; NULL unless the whole text is one JSON object.

    String and money fields still need :func:`string_field` and
    :func:`number_field` to reject other tokens.
    """
    ends_there = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["text_hash"] == F.xxhash64(text))
    return F.when(ends_there, F.get(parsed, F.lit(0)))


def string_field(text: Column, parsed_value: Column, name: str) -> Column:
    """Keep a parsed string field only if the JSON token was a string.

    Spark's JSON reader renders a number, boolean, array or object as its
    text when the target type is STRING.  Only values that read like such a
    token are checked against the token's real type, by a second parse of
    that one field; ordinary text never takes that path.
    """
    token = F.from_json(text, f"`{name}` variant")[name]
    suspicious = parsed_value.rlike(_NON_STRING_TEXT)
    return F.when(suspicious & ~F.coalesce(F.schema_of_variant(token) == "STRING", F.lit(False)),
                  F.lit(None).cast("string")).otherwise(parsed_value)


def number_field(text: Column, parsed_value: Column, name: str) -> Column:
    """Keep a parsed money field only if the JSON token was a number, not a string holding one.

    The token is looked at only where the text shows the field before a quote,
    or spells ASCII letters as escapes and so may hide the field's name.
    """
    token = F.from_json(text, f"`{name}` variant")[name]
    suspicious = parsed_value.isNotNull() & text.rlike(rf'"{name}"\s*:\s*"|\\u00[5-7]')
    return F.when(suspicious & (F.schema_of_variant(token) == "STRING"), F.lit(None)).otherwise(parsed_value)


def utc_iso_micros(ts: Column) -> Column:
    """Instant as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    in_day = micros - day * F.lit(86_400_000_000)
    secs = F.floor(in_day / F.lit(1_000_000))
    frac = in_day - secs * F.lit(1_000_000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(secs / 60) % 60), F.lit(":"), two(secs % 60),
        F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("Z"),
    )


def encode_event(event_ts: Column) -> Column:
    """Compact UTF-8 JSON of one event in wire order; NULL fields written as null."""
    fields = []
    for name in EVENT_FIELDS:
        value = utc_iso_micros(event_ts) if name == "timestamp" else F.col(name)
        fields.append(value.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

"""Strict parsers from raw text to typed values.

Each parser returns NULL for text it does not accept and never raises, whatever
the session's ANSI setting: the text is first checked against a pattern and
only then cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_whitespace, trim_spaces

# yyyy-M-d with one or two digit month and day, optionally followed by 'T' or a
# space and anything else (a time of day).
DATE_TEXT_PATTERN = r"(?s)^(\d{4}-\d{1,2}-\d{1,2})(?:[T ].*)?$"

# A plain decimal number: optional sign, digits with an optional '.' fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"

# Exact working type for prices: 17 integer digits and 10 decimals, so that
# units (an int) times a price still fits DECIMAL(38, 10) without rounding.
PRICE_DECIMAL = "decimal(27,10)"


def parse_date_text(col: Column) -> Column:
    """Purchase-date text to DATE; NULL unless it names a real calendar date."""
    text = strip_whitespace(col)
    ymd = F.regexp_extract(text, DATE_TEXT_PATTERN, 1)
    return F.when(ymd != "", ymd.try_cast("date"))


def parse_units_text(col: Column) -> Column:
    """Units text to INT, truncating a fraction toward zero ('2.7' -> 2, '-1' -> -1)."""
    text = trim_spaces(col)
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    whole = F.regexp_extract(text, r"^[+-]?(\d*)", 1)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), F.concat(sign, whole).try_cast("int"))


def parse_price_text(col: Column) -> Column:
    """Price text to DOUBLE; only finite numbers with a '.' decimal mark are accepted."""
    text = trim_spaces(col)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


# Event time: date, 'T' or one space, HH:mm:ss, optional 1-6 digit fraction and
# an optional zone 'Z' or +HH:mm / -HH:mm.  No zone means UTC.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?\z"
)
_NO_ZONE_PATTERN = r"^(.{19}(?:\.\d{1,6})?)$"
_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_event_time(col: Column) -> Column:
    """ISO-8601 event-time text to TIMESTAMP (an instant), or NULL.

    Text that fits the pattern is rewritten to ``yyyy-MM-ddTHH:mm:ss[.f]zone``,
    with 'Z' added when no zone is given, then parsed with one strict format;
    any other text becomes empty and fails the parse.  ``col`` is referenced
    once, so the expression stays cheap when Spark inlines it into pushed-down filters.
    """
    fitting = F.translate(F.regexp_extract(col, EVENT_TIME_PATTERN, 0), " ", "T")
    return F.try_to_timestamp(F.regexp_replace(fitting, _NO_ZONE_PATTERN, "$1Z"), F.lit(_EVENT_TIME_FORMAT))

"""Strict parsers for raw string columns. Each returns null for invalid input.

Spark's built-in casts are too lenient for ingestion: they accept ``12d`` as a number and ``19:44:41`` as a timestamp
on the current date. Every cast here is therefore guarded by a regex that defines the accepted format.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from boltgrid.functions.geometry import make_point
from boltgrid.functions.sharing import evaluate_once
from boltgrid.functions.times import DAY, HOUR, MINUTE, SECOND, local_date

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"(?i)(?:[+-](?=nan))?({_DECIMAL}|[+-]?inf(?:inity)?|nan)"

_HOURS = r"(?:[01][0-9]|2[0-3])"
_MINUTES_OR_SECONDS = r":[0-5][0-9]"
_DATE = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-[0-3][0-9]"
_TIME_OF_DAY = (
    rf"{_HOURS}(?:{_MINUTES_OR_SECONDS}(?:{_MINUTES_OR_SECONDS}(?:\.[0-9]{{1,6}})?)?)?"
)
_OFFSET = rf"(?:Z|[+-]{_HOURS}{_MINUTES_OR_SECONDS}(?:{_MINUTES_OR_SECONDS})?)"
_TIMESTAMP = rf"({_DATE}(?:(?s:.){_TIME_OF_DAY}|\z)){_OFFSET}?"

# The common timestamp format, which Spark casts correctly as long as it includes a time zone.
_FULL_TIME = rf"\A{_DATE}[T ]{_HOURS}{_MINUTES_OR_SECONDS}{_MINUTES_OR_SECONDS}(?:\.[0-9]{{1,6}})?"
_COMMON_OFFSET = rf"(?:Z|[+-](?:0[0-9]|1[0-4]){_MINUTES_OR_SECONDS})"

# Prefix of a WGS 84 point in extended well-known text (EWKT).
_POINT_PREFIX = "SRID=4326;POINT("
_POINT = rf"\A{re.escape(_POINT_PREFIX)}({_DECIMAL}) ({_DECIMAL})\)\z"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return group 1 if the whole string matches, else null. Casting null is much faster than a failed cast."""
    return F.nullif(F.regexp_extract(text, rf"\A{pattern}\z", 1), F.lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Null is treated as an empty string."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    return _extract_full_match(text, f"{_PADDING}({_INTEGER}){_PADDING}").try_cast(
        "bigint"
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal (optional sign and exponent) or case-insensitive nan, inf or infinity, trimming whitespace."""
    return _extract_full_match(text, f"{_PADDING}{_NUMBER}{_PADDING}").try_cast(
        "double"
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date, optionally followed by any separator character, a time and an offset. Defaults to UTC.

    Uncommon formats are padded to a full timestamp and their offset is applied separately, because Spark's cast
    rejects offsets beyond 18 hours or after a time without seconds.
    """

    def parse_with_offset(local_text: Column) -> Column:
        suffix_start = F.length(local_text) + 1
        offset = F.substr(text, suffix_start)
        offset_us = _micros_as_utc(
            F.concat(F.lit("1970-01-01"), F.rpad(offset, len("+00:00:00"), ":00"))
        )
        correction = (
            F.when(offset.startswith("+"), -offset_us)
            .when(offset.startswith("-"), offset_us)
            .otherwise(0)
        )
        padded = F.concat(
            local_text, F.substr(F.lit("0000-00-00T00:00:00"), suffix_start)
        )
        return F.timestamp_micros(_micros_as_utc(padded) + correction)

    return (
        F.when(
            text.rlike(rf"{_FULL_TIME}{_COMMON_OFFSET}\z"), text.try_cast("timestamp")
        )
        .when(
            text.rlike(rf"{_FULL_TIME}\z"),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
        .otherwise(
            evaluate_once(_extract_full_match(text, _TIMESTAMP), parse_with_offset)
        )
    )


def _micros_as_utc(datetime_text: Column) -> Column:
    iso_text = F.concat(F.overlay(datetime_text, F.lit("T"), 11), F.lit("Z"))
    return F.unix_micros(iso_text.try_cast("timestamp"))


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp in UTC as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, regardless of the session time zone."""

    def format_part(unit: int, period: int, width: int) -> Column:
        return F.lpad(
            F.floor(F.pmod(F.unix_micros(ts), F.lit(period)) / unit).cast("string"),
            width,
            "0",
        )

    hms = F.concat_ws(
        ":",
        format_part(HOUR, DAY, 2),
        format_part(MINUTE, HOUR, 2),
        format_part(SECOND, MINUTE, 2),
    )
    return F.concat(
        local_date(ts).cast("string"),
        F.lit("T"),
        hms,
        F.lit("."),
        format_part(1, SECOND, 6),
        F.lit("+00:00"),
    )


def parse_point(text: Column) -> Column:
    """Parse an EWKT point formatted exactly as ``SRID=4326;POINT(x y)``."""
    x, y = (
        F.regexp_extract(text, _POINT, group).try_cast("double") for group in (1, 2)
    )
    return F.when(is_point_text(text), make_point(x, y))


def is_point_text(text: Column) -> Column:
    """Return whether :func:`parse_point` accepts the text, or null for null input."""
    return text.rlike(_POINT)


def format_point(x: Column, y: Column) -> Column:
    """Format coordinates as an EWKT point, readable by :func:`parse_point` and spatial databases."""
    return F.concat(
        F.lit(_POINT_PREFIX), x.cast("string"), F.lit(" "), y.cast("string"), F.lit(")")
    )

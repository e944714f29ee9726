"""Strict parsers for numbers, dates, timestamps and durations. Invalid input yields null.

Spark's casts are too permissive (they accept ``2024-3``, surrounding tabs and time zone names),
so each parser validates the format first.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.dates import timestamp_ntz_literal

_INTEGER = r"^[+-]?[0-9]+\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CHART_DATE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{2})\z"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_RFC_3339 = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]"
    rf"{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:[Zz]|[+-]{_HOUR_MINUTE})\z"
)
_DURATION = r"^P(?:([0-9]{1,9})D)?(?:T(?:([0-9]{1,9})H)?(?:([0-9]{1,9})M)?(?:([0-9]{1,9})S)?)?\z"
_SECONDS_PER_DURATION_UNIT = (86_400, 3_600, 60, 1)


def to_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null on overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-mm-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_chart_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yy.dd.mm`` format (day before month), with year 20yy."""
    iso_date = F.regexp_replace(text, _CHART_DATE, "20$1-$3-$2")
    return F.when(text.rlike(_CHART_DATE), iso_date.try_cast("date"))


def to_utc_time(text: Column) -> Column:
    """Parse an RFC 3339 timestamp into a UTC ``timestamp_ntz`` with microsecond precision."""
    is_utc = text.endswith("Z") | text.endswith("z")
    time_length = F.length(text) - 11 - F.when(is_utc, 1).otherwise(6)
    local_time = F.concat(
        text.substr(1, 10), F.lit(" "), text.substr(F.lit(12), time_length)
    ).try_cast("timestamp_ntz")
    offset = text.substr(-5, 2).try_cast("int") * 60 + text.substr(-2, 2).try_cast(
        "int"
    )
    minutes_to_utc = (
        F.when(is_utc, 0).when(text.substr(-6, 1) == "+", -offset).otherwise(offset)
    )
    utc_time = F.timestamp_add("MINUTE", minutes_to_utc, local_time)
    in_range = utc_time.between(
        timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
    )
    return F.when(text.rlike(_RFC_3339) & in_range, utc_time)


def duration_seconds(text: Column) -> Column:
    """Convert an ISO 8601 duration ``P[nD][T[nH][nM][nS]]`` to seconds; null unless positive.

    Live streams report ``P0D``, which means the duration is unknown.
    """
    seconds = sum(
        F.coalesce(F.regexp_extract(text, _DURATION, group).try_cast("long"), F.lit(0))
        * unit
        for group, unit in enumerate(_SECONDS_PER_DURATION_UNIT, start=1)
    )
    return F.nullif(seconds, F.lit(0))

"""Timezone-naive date and timestamp expressions. None depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.functions.expressions import ColumnOrName, column

SECONDS_PER_UNIT = {"second": 1, "minute": 60, "day": 86_400}

# Statistics packages store timestamps as seconds since the day before the Gregorian calendar began.
GREGORIAN_EPOCH = datetime(1582, 10, 14)

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_EPOCH_SQL = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def log_timestamp(text: ColumnOrName) -> Column:
    """Read ``2017-09-14 20:01:02,345``, with or without the fraction; anything else is null."""
    parsed = F.replace(text, F.lit(","), F.lit(".")).try_cast("timestamp_ntz")
    return F.when(column(text).rlike(_TIMESTAMP_PATTERN + r"(?:,\d{1,6})?\z"), parsed)


def parse_export_timestamp(text: ColumnOrName) -> Column:
    """Read ``2017-09-14 20:01:02``; anything else is null."""
    value = column(text)
    return F.when(
        value.rlike(_TIMESTAMP_PATTERN + r"\z"), value.try_cast("timestamp_ntz")
    )


def month_first_date(text: ColumnOrName) -> Column:
    """Parse a date like ``9/30/2016``, or return null if invalid."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
    parsed = F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date")
    return F.when(column(text).rlike(pattern), parsed)


def timestamp_to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since 0000-01-01, truncating fractional seconds."""
    return (column(timestamp) - F.expr(_EPOCH_SQL)).cast("bigint")


def seconds_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert the output of :func:`timestamp_to_seconds` back to a timestamp."""
    return F.expr(_EPOCH_SQL) + F.expr("INTERVAL '1' SECOND") * column(seconds)


def elapsed_time(
    start: ColumnOrName, end: ColumnOrName, unit: str = "second"
) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds, minutes or days."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / SECONDS_PER_UNIT[unit]


def days_since_gregorian_second(seconds: ColumnOrName, until: datetime) -> Column:
    """Return the fractional days from a timestamp, given in seconds since 1582-10-14, to ``until``."""
    return (
        (until - GREGORIAN_EPOCH).total_seconds() - column(seconds)
    ) / SECONDS_PER_UNIT["day"]

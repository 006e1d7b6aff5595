"""Conversions between timestamps, epoch seconds and strings. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallywick.functions.columns import ColumnOrName, column

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# The largest ten-digit epoch value. Anything greater is most likely in milliseconds.
MAX_EPOCH_SECONDS = 9_999_999_999

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_ISO_LOCAL = r"\A\d{4}-\d\d-\d\dT\d\d?:\d\d?:\d\d"
_ISO_FRACTION = r"(\.\d{1,3})?"
_ISO_ZONE = r"(Z|[+-]\d\d:[0-5]\d)\z"
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")


def parse_iso(text: ColumnOrName, *, fraction: bool = False) -> Column:
    """Parse an ISO 8601 string such as ``2024-12-30T7:4:09+05:30`` into a timestamp, or null if invalid.

    Hour and minute may be unpadded, the time zone is required and whitespace is not trimmed. ``fraction``
    allows one to three fractional-second digits. The offset's hours are not range-checked.
    """
    iso_regex = _ISO_LOCAL + (_ISO_FRACTION if fraction else "") + _ISO_ZONE
    normalized = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    # Spark rejects offsets beyond 18 hours, so parse the local time as UTC and subtract the offset.
    local_ts = F.concat(
        F.left(normalized, F.length(normalized) - 6), F.lit("Z")
    ).try_cast(TimestampType())
    offset_minutes = F.substring(normalized, -5, 2).try_cast("long") * 60 + F.substring(
        normalized, -2, 2
    ).try_cast("long")
    offset_micros = (
        F.when(F.substring(normalized, -6, 1) == "-", -MICROS_PER_SECOND).otherwise(
            MICROS_PER_SECOND
        )
        * offset_minutes
        * MINUTE
    )
    return F.when(
        column(text).rlike(iso_regex),
        F.timestamp_micros(F.unix_micros(local_ts) - offset_micros),
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert ``timestamp`` to epoch seconds, rounding down."""
    return F.unix_seconds(timestamp)


def is_valid_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Check whether ``seconds`` is in the valid event time range. Null yields null, which filters treat as false."""
    return column(seconds).between(0, MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.when(is_valid_epoch_seconds(seconds), F.timestamp_seconds(seconds))


def floor_to(value: ColumnOrName, step: int | Column, offset: int = 0) -> Column:
    """Round the integer ``value`` down to the nearest ``offset + n * step``."""
    return column(value) - F.pmod(column(value) - offset, F.lit(step))


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(column(seconds) / DAY).cast("int"))


def format_utc(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format ``timestamp`` in UTC using a Spark datetime pattern.

    ``date_format`` always uses the session time zone, and shifting the timestamp first gives wrong
    results in a daylight saving gap. Non-UTC sessions therefore format with ``to_json``, which
    accepts its own time zone option. The optimizer prunes the unused branch.
    """
    as_json = F.to_json(
        F.struct(column(timestamp).alias("at")),
        {"timeZone": "UTC", "timestampFormat": pattern},
    )
    is_utc_session = F.current_timezone().isin(*_UTC_NAMES)
    return F.when(is_utc_session, F.date_format(timestamp, pattern)).otherwise(
        F.get_json_object(as_json, "$.at")
    )


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as an ISO 8601 string such as ``2024-12-30T07:04:09.000Z``."""
    return format_utc(timestamp, ISO_PATTERN)


def iso_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO week-based year and week of ``timestamp``, such as ``2025-W01``."""
    date = utc_date(epoch_seconds(timestamp))
    year = F.extract(F.lit("YEAROFWEEK"), date).cast("string")
    return F.concat(
        year, F.lit("-W"), F.lpad(F.weekofyear(date).cast("string"), 2, "0")
    )


def event_time(df: DataFrame, time_col: ColumnOrName = "time") -> Column:
    """Convert an event time column or expression to a timestamp based on its data type.

    Integers are interpreted as epoch seconds, strings as ISO 8601, and dates and TIMESTAMP_NTZ values as UTC.
    Out-of-range integers and malformed strings yield null.
    """
    value = column(time_col)
    data_type = df.select(value).schema[0].dataType
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, IntegralType):
        return from_epoch_seconds(value)
    if isinstance(data_type, StringType):
        return parse_iso(value, fraction=True)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return F.concat(value.cast(TimestampNTZType()).cast("string"), F.lit("Z")).cast(
            TimestampType()
        )
    raise TypeError(
        f"cannot take an event time from a value of type {data_type.simpleString()}"
    )

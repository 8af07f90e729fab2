"""Timestamp functions. All arithmetic is in UTC, so results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

UNIT_MS = {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}

# The first millisecond of the year 1 and the last of the year 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Options that preserve microsecond precision in Spark's JSON and CSV readers and writers.
EXACT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_ISO_TIMESTAMP_NTZ_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"


def from_epoch_ms(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(
        milliseconds.between(MIN_EPOCH_MS, MAX_EPOCH_MS), timestamp_millis(milliseconds)
    )


def floor_to(timestamp: Column, unit: str) -> Column:
    """Round ``timestamp`` down to the start of its UTC second, minute, hour or day."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(UNIT_MS[unit] * 1000)))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "microsecond", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return to_utc_ntz(timestamp).cast("date")


def whole_seconds(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, truncating toward zero to whole seconds."""
    truncated = timestamp_millis(milliseconds - milliseconds % 1000)
    return when(milliseconds.between(MIN_EPOCH_MS, MAX_EPOCH_MS), to_utc_ntz(truncated))


def micros_to_millis(microseconds: Column) -> Column:
    """Convert a duration from microseconds to milliseconds, truncating toward zero."""
    return call_function("div", microseconds, lit(1000))


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 string without a time zone as ``timestamp_ntz``, returning null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz"))


def fixed_or_current_timestamp(fixed_time: datetime | None) -> Column:
    """Return ``fixed_time`` as a literal, or the start time of the query or micro-batch if it is ``None``."""
    if fixed_time is None:
        return current_timestamp()
    if fixed_time.tzinfo is None:
        raise ValueError("A fixed clock needs a time zone")
    return lit(fixed_time)

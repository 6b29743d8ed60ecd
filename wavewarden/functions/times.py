"""Strict timestamp parsing and elapsed-time calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    floor,
    lit,
    overlay,
    substring,
    unix_micros,
    when,
)

_FILE_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE


def parse_file_time(text: Column) -> Column:
    """Parse a timestamp formatted like `2025-02-25 23:45:00.25`; null if invalid."""
    return when(text.rlike(_FILE_TIME_PATTERN), text.try_cast("timestamp"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with optional seconds, fraction and offset; null if invalid."""
    # Spark accepts a UTC offset only after seconds, so insert them if they are missing.
    seconds_pos = len("2025-03-31T00:05") + 1
    has_seconds = substring(text, seconds_pos, 1) == ":"
    normalized = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), seconds_pos, 0)
    )
    return when(text.rlike(_ISO_TIME_PATTERN), normalized.try_cast("timestamp"))


def format_iso_time(timestamp: Column | str) -> Column:
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods, unlike `datediff`, which counts calendar date boundaries."""
    return floor(micros_between(start, end) / MICROS_PER_DAY)

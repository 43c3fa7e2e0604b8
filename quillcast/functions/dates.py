"""Date and timestamp expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
    unix_seconds,
)

_MONTH_PATTERN = r"\A[^-]*+-([0-9]{1,2})(?:-|\z)"


def month_of(date: Column) -> Column:
    """Extract the month (the second '-'-separated field) from a date or string, or null if not one or two digits."""
    return regexp_extract(date.cast("string"), _MONTH_PATTERN, 1).try_cast("int")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))

"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_timestamp(as_of: date | None = None) -> Column:
    """Return a UTC literal that can be cast to ``date``, ``timestamp`` or ``timestamp_ntz``.

    Uses ``as_of`` if given, otherwise the time of this call. Unlike ``current_timestamp``, the
    value stays fixed when a DataFrame is recomputed.
    """
    timestamp = as_of or datetime.now(UTC)
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time())
    utc_timestamp = (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
    return F.lit(utc_timestamp.isoformat(sep=" "))


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of whole years between two dates, negative if ``end`` is earlier.

    A year is complete once the start month and day are reached, so a year starting on 29 February
    is not yet complete on 28 February.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            F.year(date_col).cast("bigint") * 10000
            + F.month(date_col) * 100
            + F.day(date_col)
        )

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10000).cast("int")


def seconds_since_midnight(time_of_day: Column) -> Column:
    """Convert a stored ``time`` value to whole seconds since midnight."""
    return time_of_day.cast("int")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)

"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000


def as_utc(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC. Aware datetimes are returned unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(utc_day(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")

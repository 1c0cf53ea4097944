"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    localtimestamp,
    pmod,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from recordflow.functions.columns import ColumnOrName, as_column, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as local time."""
    return duration_micros(dt.astimezone(timezone.utc) - EPOCH)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration_micros(duration)} microseconds"


def shift(timestamp: ColumnOrName, delta: timedelta) -> Column:
    """Add exactly ``delta`` to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + duration_micros(delta))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def time_bucket_index(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), duration_micros(bucket_size))


def time_bucket_start(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the start of the epoch-aligned time bucket containing ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration_micros(bucket_size))))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def format_local_timestamp(timestamp_ntz: ColumnOrName | None = None) -> Column:
    """Format a local timestamp (default: now) as ``YYYY-MM-DDTHH:MM:SS``, truncated to seconds."""
    timestamp = localtimestamp() if timestamp_ntz is None else as_column(timestamp_ntz)
    return translate(substring_index(timestamp.cast("string"), ".", 1), " ", "T")


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse :func:`format_local_timestamp` output. Other formats and invalid dates return null."""
    text = as_column(text)
    return when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))

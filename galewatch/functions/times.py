"""Date and TIMESTAMP_NTZ helpers.

Spark's `date_trunc` and `date_format` use the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike `lit`, this supports years before 1000, as in `date.min`."""
    return F.lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as yyyy-MM-ddTHH:mm:ss, with fractional seconds if present."""
    return F.translate(timestamp.cast("string"), " ", "T")

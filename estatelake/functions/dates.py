"""UTC date and time functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.expr(f"unix_micros({timestamp}) / 1e6")


def epoch_to_timestamp(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, rounded down to the second."""
    return F.expr(f"timestamp_seconds(floor({seconds}))")


def utc_day(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.expr(f"date_from_unix_date(int(floor(floor({seconds}) / 86400)))")


def utc_month(seconds: str) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_day(seconds), "month")


def utc_date(timestamp: str) -> Column:
    """Convert a timestamp to a UTC date."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")

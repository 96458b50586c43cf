"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    trunc,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")

"""Calendar arithmetic on dates and ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert a ``timestamp_ntz`` using the session time
zone, which shifts times that fall in a daylight-saving gap. These helpers are independent of that zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayname,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    trunc,
    unix_date,
)

_MINUTES_PER_DAY = 24 * 60


def weekday_name(timestamp: Column) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return dayname(timestamp.cast("date"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def time_bucket(timestamp: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide bucket containing a timestamp. Adjacent buckets differ by one."""
    epoch_day = unix_date(timestamp.cast("date")).cast("bigint")
    return floor(
        (epoch_day * _MINUTES_PER_DAY + hour(timestamp) * 60 + minute(timestamp))
        / minutes
    )


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return make_dt_interval(mins=lit(minutes))

"""Date and time arithmetic for ``timestamp_ntz`` columns.

Several built-ins (``date_trunc``, ``date_format``, ``unix_micros``) convert these timestamps using the
session time zone, which shifts values that fall in a daylight-saving gap. These expressions avoid that.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY = 7

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to integer microseconds since the epoch, for exact range frames and differences."""
    return F.expr(
        f"CAST(CAST(`{column}` - {_EPOCH} AS decimal(18,6)) * 1000000 AS bigint)"
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``timestamp``, ignoring its time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = timestamp.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = F.to_date(column).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(column))


def week_start(column: str) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(F.to_date(column), F.dayofweek(column) - 1)


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(column), "month")


def calendar_week_sql(column: str, first_day: int = SUNDAY) -> str:
    """Return SQL for the week of the year, from 1 to 54. These are not ISO weeks.

    Week 1 starts on 1 January, and each later week starts on ``first_day`` (1 is Monday, 7 is Sunday).
    """
    if first_day not in range(1, 8):
        raise ValueError(
            f"first_day runs from 1 (Monday) to 7 (Sunday), not {first_day!r}"
        )
    days_into_week = f"pmod(weekday({column}) + 1 - {first_day}, 7)"
    return f"CAST((dayofyear({column}) - {days_into_week} + 12) DIV 7 AS int)"

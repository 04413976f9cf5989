"""Date and hour expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MICROS_PER_DAY = 86_400_000_000
# Width of an arrival window, the unit of the start-up stream's micro-batches.
ARRIVAL_WINDOW_SECONDS = 3


def two_digit(hour: Column) -> Column:
    return F.lpad(hour.cast("string"), 2, "0")


def epoch_ms_date_hour(ts: Column, tz: str = "UTC") -> tuple[Column, Column]:
    """(date, 'HH') of an epoch-millisecond instant as local time in ``tz``.

    UTC is plain integer arithmetic. Other zones shift an epoch-based
    TIMESTAMP_NTZ with ``convert_timezone``, which applies the zone's offset on
    that instant, daylight saving included, whatever the session zone is.
    """
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        day = F.floor(ts / F.lit(MS_PER_DAY))
        date = F.date_from_unix_date(day.cast("int"))
        hour = F.floor((ts - day * F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
        return date, two_digit(hour)
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    utc_wall = F.timestamp_add("MILLISECOND", ts, epoch)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return local.cast("date"), two_digit(F.hour(local))


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def arrival_window(arrival_ts: Column) -> Column:
    """floor(epoch seconds of arrival / 3): the micro-batch a message arrived in."""
    return F.floor(F.unix_micros(arrival_ts) / F.lit(ARRIVAL_WINDOW_SECONDS * 1_000_000)).cast("bigint")

"""Parse opening hours into periods indexed by the weekday they start on."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    hour,
    lit,
    pmod,
    split,
    struct,
    when,
)

from dinemart.schemas import WEEKDAYS

MINUTES_PER_DAY = 24 * 60

_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_VALID_HOURS = rf"^{_CLOCK}-{_CLOCK}\z"


def weekday_columns(hours: Column) -> list[Column]:
    """Return the seven fields of an hours struct, Monday to Sunday."""
    return [hours[weekday] for weekday in WEEKDAYS]


def has_valid_day(hours: Column) -> Column:
    """Return whether any field of an hours struct matches ``H:M-H:M``, or null if all fields are null."""
    return greatest(*(text.rlike(_VALID_HOURS) for text in weekday_columns(hours)))


def daily_period(text: Column) -> Column:
    """Parse ``H:M-H:M`` into a struct of ``opens_minute`` (since midnight) and ``open_minutes`` (duration).

    Both fields are null for invalid input. A closing time at or before the opening time falls on the
    next day, so ``0:0-0:0`` means open 24 hours.
    """
    time_parts = when(text.rlike(_VALID_HOURS), split(text, "[:-]").cast("array<int>"))
    start_minute = time_parts[0] * 60 + time_parts[1]
    end_minute = time_parts[2] * 60 + time_parts[3]
    duration = pmod(end_minute - start_minute - 1, MINUTES_PER_DAY) + 1
    return struct(start_minute.alias("opens_minute"), duration.alias("open_minutes"))


def weekly_periods(hours: Column) -> Column:
    """Return an array with the :func:`daily_period` of each day, Monday to Sunday."""
    return array(*map(daily_period, weekday_columns(hours)))


def is_open_at(periods: Column, timestamp: Column) -> Column:
    """Return whether a timestamp falls in that day's period or the previous day's overnight period. Never null."""

    def is_in_period(days_ago: int) -> Column:
        period = periods[pmod(F.weekday(timestamp) - days_ago, len(WEEKDAYS))]
        minute = days_ago * MINUTES_PER_DAY + hour(timestamp) * 60 + F.minute(timestamp)
        return (minute - period["opens_minute"]).between(0, period["open_minutes"] - 1)

    return coalesce(is_in_period(0) | is_in_period(1), lit(False))

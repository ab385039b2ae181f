"""Parse dates and timezone-naive timestamps, independently of the session time zone and ANSI mode.

Each cast is guarded by a regex, because Spark's casts accept more than the dump formats allow
(signs, time zones, five-digit years).
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring, trim, when

from dinemart.functions import ColumnOrName

_YEAR = r"^(?!0000)\d{4}"
_DAY = _YEAR + r"-\d\d-\d\d"
_TIME = _DAY + r" \d\d:\d\d:\d\d\z"
_LENIENT_DATE = _YEAR + r"(?:\z|-\d\d?(?:\z|-\d\d?(?:\z|[ T])))"


def leading_day(text: ColumnOrName) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of the trimmed string, returning null if it is not a valid date."""
    date_prefix = substring(trim(text), 1, len("yyyy-MM-dd"))
    return when(date_prefix.rlike(_DAY), date_prefix.try_cast("date"))


def calendar_day(text: ColumnOrName) -> Column:
    """Parse a date or timestamp string as a date, returning null if it is invalid.

    Also accepts ``2013-1-5``, ``2013-01`` and ``2013``.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_LENIENT_DATE), trimmed.try_cast("date"))


def wall_clock_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, returning null if it is invalid."""
    return when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))

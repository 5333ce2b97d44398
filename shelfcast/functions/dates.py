"""Calendar expressions. None of them depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numbers import ColumnOrName, as_column

_REFERENCE_MONDAY = "2024-01-01"
_SATURDAY = 5
_SECONDS_PER_HOUR = 3600


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Return month, ISO week, weekday (Monday is 0) and a 0/1 weekend flag, keyed by name."""
    weekday = F.weekday(date)
    return {
        "month": F.month(date),
        "week": F.weekofyear(date),
        "weekday": weekday,
        "is_weekend": (weekday >= _SATURDAY).cast("int"),
    }


def day_name(weekday: ColumnOrName) -> Column:
    """Return the full English name for a weekday number (Monday is 0)."""
    return F.date_format(
        F.date_add(F.lit(_REFERENCE_MONDAY).cast("date"), as_column(weekday)), "EEEE"
    )


def format_midnight_timestamp(date: ColumnOrName) -> Column:
    """Format a date as a midnight timestamp string, like ``2021-10-16 00:00:00``."""
    return F.concat(as_column(date).cast("date").cast("string"), F.lit(" 00:00:00"))


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))

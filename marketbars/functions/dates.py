"""Date and timestamp arithmetic that is independent of the session time zone.

All timestamps are stored in UTC as ``timestamp_ntz``. Many Spark time functions would first
interpret them in the session time zone, so these helpers use offsets from the epoch instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_weekday(day: Column) -> Column:
    """Return whether ``day`` falls on Monday through Friday."""
    return F.weekday(day) < 5


def date_range(start: Column, end: Column) -> Column:
    """Return an array of the dates in an inclusive range, or null if ``end`` precedes ``start``."""
    return F.when(start <= end, F.sequence(start, end))


def month_range(start: Column, end: Column) -> Column:
    """Return an array of the first day of each month that overlaps an inclusive date range."""
    return F.sequence(
        F.trunc(start, "month"), F.last_day(end), F.expr("INTERVAL 1 MONTH")
    )


def day_of_month_bitmask(col_name: str) -> Column:
    """Return a bitmask with only the day-of-month bit set, or bit 0 if the date is null."""
    return F.expr(f"shiftleft(1L, coalesce(dayofmonth(`{col_name}`), 0))")


def chunk_number(day: Column, start: Column, chunk_days: int) -> Column:
    """Return the 1-based index of the chunk that contains ``day``.

    Chunks begin at ``start`` and span ``chunk_days`` calendar days each.
    """
    return (F.floor(F.datediff(day, start) / chunk_days) + 1).cast("int")


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def to_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch."""
    seconds = (moment - F.expr(_EPOCH)).cast("decimal(20, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def hours_since_midnight(day: Column, moment: Column) -> Column:
    """Return the fractional hours from the start of ``day`` to the timestamp ``moment``."""
    midnight_micros = F.unix_date(day).cast("bigint") * (24 * MICROS_PER_HOUR)
    return (to_micros(moment) - midnight_micros) / MICROS_PER_HOUR

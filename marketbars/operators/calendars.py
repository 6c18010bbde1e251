"""Calendars derived from data. Their size depends on the date range, not on the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import chunk_number, date_range, is_weekday


def date_range_subquery(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery with a column's min and max dates as ``first`` and ``last``."""
    return df.agg(
        F.struct(F.min(column).alias("first"), F.max(column).alias("last"))
    ).scalar()


def explode_weekdays(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per weekday in an inclusive range, adding a ``date`` column."""
    return (
        df.withColumn("date", date_range(start, end))
        .withColumn("date", F.explode("date"))
        .filter(is_weekday(F.col("date")))
    )


def with_chunks(
    df: DataFrame, start: Column, end: Column, chunk_days: int
) -> DataFrame:
    """Split a date range into chunks of ``chunk_days`` days and assign each row by its ``date``.

    Adds ``chunk_no`` (1-based) and the inclusive bounds ``chunk_start`` and ``chunk_end``. The last
    chunk is truncated at ``end``.
    """
    next_chunk_start = F.date_add(start, F.col("chunk_no") * chunk_days)
    return df.withColumn(
        "chunk_no", chunk_number(F.col("date"), start, chunk_days)
    ).withColumns(
        {
            "chunk_start": F.date_sub(next_chunk_start, chunk_days),
            "chunk_end": F.least(F.date_sub(next_chunk_start, 1), end),
        }
    )

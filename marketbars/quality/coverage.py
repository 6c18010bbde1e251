"""Coverage checks: which watchlist symbols have data on which dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.calendars import (
    date_range_subquery,
    explode_weekdays,
    with_chunks,
)
from marketbars.operators.joins import broadcast_if_small
from marketbars.runtime import materialize
from marketbars.schemas import BATCH_KEY, RAW_KEY
from marketbars.sources.watchlist import (
    normalize_entries,
    count_expected_symbols,
    filter_watched,
)

# A missing-symbol ratio above this threshold is a vendor outage. Exactly this ratio only warns.
OUTAGE_RATIO = 0.5
CHUNK_DAYS = 30

_SYMBOL_KEY = ["source", "symbol"]


def is_outage(expected: Column, found: Column) -> Column:
    """Check if too many symbols are missing. Zero found is an outage even if none were expected."""
    return (found == 0) | (expected - found > OUTAGE_RATIO * expected)


def coverage_status(expected: Column, found: Column) -> Column:
    """Classify symbol coverage as ``outage``, ``warn`` or ``pass``."""
    return (
        F.when(is_outage(expected, found), "outage")
        .when(found < expected, "warn")
        .otherwise("pass")
    )


def expand_over_date_range(keys: DataFrame, bars: DataFrame) -> DataFrame:
    """Expand each key to one row per weekday ``date`` in the date range (``span``) of ``bars``."""
    keys_with_range = keys.withColumn("span", date_range_subquery(bars, "date"))
    return explode_weekdays(keys_with_range, F.col("span.first"), F.col("span.last"))


def symbol_coverage(
    bars: DataFrame, watchlist: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Report coverage per watchlist source and weekday in the data range, including empty days."""
    present_keys = filter_watched(bars.select(*RAW_KEY).distinct(), watchlist)
    symbol_counts = present_keys.groupBy(*BATCH_KEY).agg(F.count("*").alias("found"))
    holiday_flags = holidays.groupBy(*BATCH_KEY).agg(F.lit(True).alias("closed"))
    expected = F.col("expected")
    found = F.zeroifnull("found")
    return (
        expand_over_date_range(count_expected_symbols(watchlist), bars)
        .join(symbol_counts, BATCH_KEY, "left")
        .join(holiday_flags, BATCH_KEY, "left")
        .select(
            *BATCH_KEY,
            expected,
            found.alias("found"),
            (1 - found / expected).alias("missing_ratio"),
            coverage_status(expected, found).alias("status"),
            F.isnotnull("closed").alias("is_holiday"),
        )
    )


def missing_symbols(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist symbol and weekday with no data, flagging entirely empty batches."""
    present_keys = bars.select(*RAW_KEY).distinct()
    nonempty_batches = (
        filter_watched(present_keys, watchlist)
        .groupBy(*BATCH_KEY)
        .agg(F.lit(True).alias("busy"))
    )
    return (
        expand_over_date_range(watchlist, bars)
        .join(present_keys, RAW_KEY, "left_anti")
        .join(nonempty_batches, BATCH_KEY, "left")
        .select(*RAW_KEY, F.isnull("busy").alias("batch_empty"))
    )


def build_trading_calendar(
    bars: DataFrame,
    watchlist: DataFrame,
    holidays: DataFrame,
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Return each watchlist source's sessions in the date range of ``bars``, with their chunks."""
    weekdays = expand_over_date_range(watchlist.select("source").distinct(), bars)
    chunked = with_chunks(weekdays, F.col("span.first"), F.col("span.last"), chunk_days)
    return chunked.join(holidays, BATCH_KEY, "left_anti").drop("span")


def backfill_plan(
    bars: DataFrame,
    watchlist: DataFrame,
    holidays: DataFrame,
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Return the watchlist symbols and chunks that have missing sessions and need a backfill.

    Expected and loaded sessions are counted per chunk, which avoids a symbol-by-date cross join.
    """
    chunk_cols = ["chunk_no", "chunk_start", "chunk_end"]
    calendar = materialize(
        build_trading_calendar(bars, watchlist, holidays, chunk_days)
    )
    expected_counts = calendar.groupBy("source", *chunk_cols).agg(
        F.count("*").alias("sessions")
    )
    loaded_counts = (
        bars.select(*RAW_KEY)
        .join(broadcast_if_small(calendar), BATCH_KEY)
        .groupBy(*_SYMBOL_KEY, "chunk_no")
        .agg(F.count_distinct("date").alias("held"))
    )
    return (
        watchlist.join(expected_counts, "source")
        .join(loaded_counts, [*_SYMBOL_KEY, "chunk_no"], "left")
        .withColumn("missing_sessions", F.col("sessions") - F.zeroifnull("held"))
        .filter("missing_sessions > 0")
        .select(*_SYMBOL_KEY, *chunk_cols, "sessions", "missing_sessions")
    )


def session_gaps(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find each symbol's pairs of consecutive dates with one or more missing sessions between."""
    next_date = F.lead("prev_date").over(
        Window.partitionBy(*_SYMBOL_KEY).orderBy("prev_date")
    )
    date_pairs = (
        bars.select(*_SYMBOL_KEY, F.col("date").alias("prev_date"))
        .distinct()
        .withColumn("next_date", next_date)
    )
    return (
        explode_weekdays(
            date_pairs, F.date_add("prev_date", 1), F.date_sub("next_date", 1)
        )
        .join(holidays, BATCH_KEY, "left_anti")
        .groupBy(*_SYMBOL_KEY, "prev_date", "next_date")
        .agg(F.count("*").alias("missing_sessions"))
    )


def universe_audit(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Reconcile the manually maintained universe with loaded bars, per source and symbol."""
    entry_counts = (
        normalize_entries(universe)
        .groupBy(*_SYMBOL_KEY)
        .agg(F.count("*").alias("entries"))
    )
    load_stats = bars.groupBy(*_SYMBOL_KEY).agg(
        F.count_distinct("date").alias("raw_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    status = (
        F.when(F.col("raw_days") == 0, "never_loaded")
        .when(F.col("entries") == 0, "unwatched")
        .otherwise("ok")
    )
    is_shared_ticker = F.count("*").over(Window.partitionBy("symbol")) > 1
    return (
        entry_counts.join(load_stats, _SYMBOL_KEY, "full")
        .fillna(0, ["entries", "raw_days"])
        .withColumns({"status": status, "shared_ticker": is_shared_ticker})
    )

"""Staging: deduplicate the raw table to one bar per market, symbol and date.

Deduplication uses an aggregate rather than a window, so each task partially aggregates its
duplicates before the shuffle and a frequently reloaded symbol causes no skew. After this step a
symbol has at most one row per market and calendar day, which bounds the size of every per-symbol
window and array in this library.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.schemas import BAR_KEY, RAW_KEY, OHLCV_COLUMNS, symbol_first
from marketbars.vendors import SOURCES, Vendor, market_of_source

# Keep the row with the lowest close, not the latest. The other columns break ties deterministically.
DEDUP_ORDER = ["close", "open", "high", "low", "volume"]


def dedup_sort_key() -> Column:
    """Return the OHLCV values as a struct that sorts the preferred row first."""
    return F.struct(*DEDUP_ORDER)


def preferred_row_agg() -> Column:
    """Return the aggregate expression that selects a group's preferred row."""
    return F.min(dedup_sort_key())


def deduplicate_bars(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the preferred row for each key, according to ``DEDUP_ORDER``."""
    deduplicated = df.groupBy(symbol_first(key)).agg(
        preferred_row_agg().alias("chosen")
    )
    return deduplicated.select(*key, *(f"chosen.{name}" for name in OHLCV_COLUMNS))


def map_source_to_market(df: DataFrame) -> DataFrame:
    """Filter to known vendors and replace ``source`` with ``market``."""
    other_columns = [name for name in df.columns if name != "source"]
    return df.filter(F.col("source").isin(SOURCES)).select(
        market_of_source(), *other_columns
    )


def stage_vendor(raw: DataFrame, vendor: Vendor) -> DataFrame:
    """Return one vendor's deduplicated bars."""
    return deduplicate_bars(
        raw.filter(F.col("source") == vendor.source), ["symbol", "date"]
    )


def stage_bars(raw: DataFrame, unique_by: Sequence[str] = ()) -> DataFrame:
    """Stage all markets in a single scan, equivalent to the union of ``stage_vendor`` results.

    Skips the shuffle if ``unique_by`` declares the rows unique by source, symbol and date.
    """
    if set(unique_by) == set(RAW_KEY):
        return map_source_to_market(raw).select(*BAR_KEY, *OHLCV_COLUMNS)
    return deduplicate_bars(map_source_to_market(raw), BAR_KEY)


def stage_closes(raw: DataFrame) -> DataFrame:
    """Return only the closes of ``stage_bars``, to avoid reading and shuffling four columns."""
    closes = (
        map_source_to_market(raw)
        .groupBy(symbol_first(BAR_KEY))
        .agg(F.min("close").alias("close"))
    )
    return closes.select(*BAR_KEY, "close")

"""The watch list of symbols expected from each source.

The list grows with the data, so this module does not use broadcast hints.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.text import normalize_symbol
from marketbars.operators.joins import allow_skew_split
from marketbars.runtime import create_literal_df
from marketbars.schemas import UNIVERSE_SCHEMA
from marketbars.vendors import VENDORS, Vendor


def normalize_entries(universe_df: DataFrame) -> DataFrame:
    """Normalize symbols to match the bar contract and drop entries with a blank symbol."""
    normalized_df = universe_df.select(
        "source", normalize_symbol(F.col("symbol")).alias("symbol")
    )
    return normalized_df.filter(F.col("symbol").isNotNull())


def build_watch_list(universe_df: DataFrame) -> DataFrame:
    """Return the normalized, distinct (``source``, ``symbol``) pairs."""
    return normalize_entries(universe_df).distinct()


def watch_list_from_symbols(
    spark: SparkSession, symbols: Collection[str], vendors: Iterable[Vendor] = VENDORS
) -> DataFrame:
    """Build a watch list containing the given symbols for every vendor."""
    entries = (
        {"source": vendor.source, "symbol": symbol}
        for vendor in vendors
        for symbol in symbols
    )
    return build_watch_list(create_literal_df(spark, entries, UNIVERSE_SCHEMA))


def filter_watched(df: DataFrame, watch_list_df: DataFrame) -> DataFrame:
    """Keep the rows whose source and symbol exactly match a watch list entry."""
    return df.join(allow_skew_split(watch_list_df), ["source", "symbol"], "left_semi")


def count_expected_symbols(watch_list_df: DataFrame) -> DataFrame:
    """Count the symbols ``expected`` from each source on every trading day."""
    return watch_list_df.groupBy("source").agg(F.count("*").alias("expected"))

"""Price series per listing (market and symbol).

The marts partition by symbol across markets and keep every bar. Statistics need stricter input, so
these helpers also partition by market and filter out invalid closes.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_valid_price, relative_change
from marketbars.schemas import LISTING_KEY, symbol_first

# Minimum number of returns a listing needs for a meaningful comparison with other listings.
MIN_RETURNS = 60


def listing_window() -> WindowSpec:
    """Return an unordered window partitioned by listing."""
    return Window.partitionBy(symbol_first(LISTING_KEY))


def ordered_listing_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by date."""
    return listing_window().orderBy("date")


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep bars whose close is finite and positive."""
    return bars.filter(is_valid_price(F.col("close")))


def with_returns(bars: DataFrame) -> DataFrame:
    """Keep bars with a valid close and add ``prev_close`` and ``daily_return`` (null on the first)."""
    return (
        filter_priced_bars(bars)
        .withColumn("prev_close", F.lag("close").over(ordered_listing_window()))
        .withColumn(
            "daily_return", relative_change(F.col("close"), F.col("prev_close"))
        )
    )


def listing_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns per listing, dropping each listing's first bar, which has none."""
    return with_returns(bars).filter(F.col("prev_close").isNotNull())

"""Tables that back the dashboard's charts, lists and screener."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.marts.facts import (
    MOVING_AVERAGES,
    MAX_WARM_UP_BARS,
    RETURNS,
    VOLATILITY,
    series,
    with_indicators,
)
from marketbars.marts.listings import ordered_listing_window
from marketbars.marts.staging import stage_bars, stage_closes, map_source_to_market
from marketbars.operators.ordering import with_position
from marketbars.runtime import materialize
from marketbars.schemas import BAR_KEY, LISTING_KEY, symbol_first
from marketbars.vendors import VENDORS

DAYS_IN_52_WEEKS = 364


def build_chart_series(raw: DataFrame, selected_listings: DataFrame) -> DataFrame:
    """Return chart points for the selected (source, symbol) pairs, numbered per listing and metric.

    The close is plotted with its moving averages, so it starts after their warm-up period.
    """
    metrics = {
        "close": F.when(F.col("bar_no") > MOVING_AVERAGES.warm_up_bars, F.col("close")),
        "ma_20": F.col("ma_20"),
        "ma_50": F.col("ma_50"),
        "change_pct": 100 * F.col("daily_return"),
        "volatility_20d_annualized": F.col("volatility_20d_annualized"),
    }
    # A symbol's series spans markets, so the market filter must come after the window functions.
    bars = stage_closes(raw).join(selected_listings, "symbol", "left_semi")
    points = (
        F.struct(
            F.lit(name).alias("metric"),
            "date",
            F.count(value).over(ordered_listing_window()).cast("int").alias("point_no"),
            value.alias("value"),
        )
        for name, value in metrics.items()
    )
    return (
        with_indicators(bars, [RETURNS, MOVING_AVERAGES, VOLATILITY])
        .join(
            map_source_to_market(selected_listings),
            symbol_first(LISTING_KEY),
            "left_semi",
        )
        .withColumn("points", F.array(*points))
        .select(*LISTING_KEY, F.inline("points"))
        .filter(F.col("value").isNotNull())
    )


def list_volume_anomalies(volume_mart: DataFrame) -> DataFrame:
    """Return the volume mart's anomalies, ranked by date descending, then by symbol and market."""
    anomalies = volume_mart.filter("is_volume_anomaly").withColumn(
        "age", -F.unix_date("date")
    )
    return with_position(
        materialize(anomalies), [], ["age", "symbol", "market"]
    ).select(
        *BAR_KEY,
        "volume",
        "avg_volume_20d_prior",
        F.try_divide("volume", "avg_volume_20d_prior").alias("volume_ratio"),
        F.col("position").alias("list_position"),
    )


def build_screener(raw: DataFrame) -> DataFrame:
    """Return each listing's latest bar with its indicators and 52-week range, even if delisted.

    Rolling windows are computed only over each latest bar and the warm-up bars preceding it.
    """
    close_in_52w = F.when(F.col("age") < DAYS_IN_52_WEEKS, F.col("close"))
    # A symbol in two markets has two latest bars in one series, and either may be far from its end.
    latest_position = F.when(F.col("age") == 0, F.col("place"))
    latest_positions = F.collect_list(latest_position).over(_full_series_window())
    lookback_bars = (
        stage_bars(raw)
        .withColumn("place", F.row_number().over(series()))
        .withColumn(
            "age", F.datediff(_aggregate_over_listing(F.max, F.col("date")), "date")
        )
        .withColumns(
            {
                "high_52w": _aggregate_over_listing(F.max, close_in_52w),
                "low_52w": _aggregate_over_listing(F.min, close_in_52w),
                "ends": latest_positions,
            }
        )
        .filter(
            F.exists(
                "ends", lambda end: (end - F.col("place")).between(0, MAX_WARM_UP_BARS)
            )
        )
    )
    # Small enough to broadcast: one row per market.
    latest_market_dates = F.broadcast(
        map_source_to_market(raw).groupBy("market").agg(F.max("date").alias("today"))
    )
    return (
        with_indicators(lookback_bars)
        .filter(F.col("age") == 0)
        .join(latest_market_dates, "market")
        .select(
            *BAR_KEY,
            "close",
            "daily_return",
            "ma_20",
            "ma_50",
            "volatility_20d_annualized",
            "is_volume_anomaly",
            "high_52w",
            "low_52w",
            F.datediff("today", "date").alias("days_behind"),
        )
    )


def _full_series_window() -> WindowSpec:
    return series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _aggregate_over_listing(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    """Aggregate ``value`` per listing, reusing the series window to avoid a re-sort by market."""
    market_conditions = (F.col("market") == vendor.market for vendor in VENDORS)
    return F.coalesce(
        *(
            F.when(
                in_market,
                agg_func(F.when(in_market, value)).over(_full_series_window()),
            )
            for in_market in market_conditions
        )
    )

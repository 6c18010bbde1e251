"""Predefined analytics queries over a directory of input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.analytics import (
    correlation,
    dashboard,
    events,
    history,
    market,
    peers,
    risk,
    sketches,
)
from marketbars.marts import queries as marts
from marketbars.marts.facts import with_indicators
from marketbars.marts.listings import listing_returns
from marketbars.sources.extracts import validate_rows
from marketbars.sources.inputs import Inputs
from marketbars.sources.watchlist import watch_list_from_symbols


def symbol_series(
    spark: SparkSession, data_dir: str, symbols: Collection[str] | None = None
) -> DataFrame:
    """Return the dashboard chart series for the given symbols, defaulting to the watch list."""
    inputs = Inputs(spark, data_dir)
    if symbols is None:
        return dashboard.build_chart_series(inputs.raw(), inputs.watched())
    watch_list = watch_list_from_symbols(spark, symbols)
    normalized_symbols = {row.symbol for row in watch_list.collect()}
    return dashboard.build_chart_series(
        inputs.raw().filter(F.col("symbol").isin(normalized_symbols)), watch_list
    )


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all volume anomaly days, ranked from most recent to oldest."""
    return dashboard.list_volume_anomalies(marts.volume_anomaly(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one screener row per listing, with its latest mart values and 52-week range."""
    return dashboard.build_screener(Inputs(spark, data_dir).raw())


def point_in_time_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's point-in-time close and 20-bar average as of each month end."""
    return history.build_month_end_snapshots(Inputs(spark, data_dir).raw())


def fill_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily series with the last close forward-filled into missing sessions."""
    inputs = Inputs(spark, data_dir)
    return history.forward_fill_sessions(inputs.bars(), inputs.holidays())


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars, with their returns."""
    return history.resample_bars(Inputs(spark, data_dir).bars())


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted bars with bad prints removed."""
    return history.adjust_for_splits(Inputs(spark, data_dir).bars())


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 20-bar moving average crosses the 50-bar moving average."""
    return events.detect_crossovers(marts.moving_averages(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive volume anomaly days into episodes."""
    return events.group_volume_episodes(marts.volume_anomaly(spark, data_dir))


def anomaly_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns over the five bars before and after a volume anomaly."""
    return events.compute_event_study(with_indicators(Inputs(spark, data_dir).bars()))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per market and day."""
    return market.top_movers(with_indicators(Inputs(spark, data_dir).bars()))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, trend, volatility and volume anomalies per market."""
    return market.compute_market_breadth(
        with_indicators(Inputs(spark, data_dir).bars())
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily index per market, with a base value of 100."""
    return market.compute_equal_weight_index(Inputs(spark, data_dir).closes())


def volatility_quintile_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listings' transitions between monthly volatility quintiles."""
    return market.compute_quintile_transitions(marts.volatility(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's maximum drawdown and recovery date."""
    return risk.max_drawdown(Inputs(spark, data_dir).closes())


def rolling_beta(
    spark: SparkSession, data_dir: str, benchmark: tuple[str, str] = risk.BENCHMARK
) -> DataFrame:
    """Compute each listing's rolling 60-return beta and correlation against the benchmark."""
    return risk.rolling_beta(Inputs(spark, data_dir).closes(), benchmark)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling historical value at risk (VaR) and expected shortfall; flag VaR breaches."""
    return risk.value_at_risk(Inputs(spark, data_dir).closes())


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility."""
    return risk.exponential_indicators(Inputs(spark, data_dir).closes())


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's volatility, excluding outliers such as bad prints and splits."""
    return risk.clipped_volatility(Inputs(spark, data_dir).closes())


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-market pairs with 60 overlapping returns and a correlation of at least 0.8."""
    return correlation.correlated_pairs(Inputs(spark, data_dir).closes())


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of correlated pairs."""
    return correlation.comovement_groups(Inputs(spark, data_dir).closes())


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five approximate nearest neighbors by return history."""
    return peers.find_nearest_peers(listing_returns(Inputs(spark, data_dir).closes()))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles and medians of daily returns per market, by month and overall."""
    return sketches.estimate_return_quantiles(Inputs(spark, data_dir).closes())


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct traded symbols per source."""
    return sketches.estimate_active_symbols(Inputs(spark, data_dir).raw())


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for at least 0.5 percent of a vendor's delivered rows."""
    return sketches.find_heavy_hitters(
        validate_rows(Inputs(spark, data_dir).extracts())
    )

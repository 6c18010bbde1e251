"""Predefined data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.marts.adjustments import adjust_bars
from marketbars.quality import channels, coverage, loads, prices
from marketbars.sources import queries as sources
from marketbars.sources.extracts import extract
from marketbars.sources.inputs import Inputs
from marketbars.storage.landing import select_with_path_key


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source and weekday in the raw history as complete, partial or an outage."""
    inputs = Inputs(spark, data_dir)
    return coverage.symbol_coverage(inputs.raw(), inputs.watched(), inputs.holidays())


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol and weekday with no data in the landing zone."""
    inputs = Inputs(spark, data_dir)
    return coverage.missing_symbols(
        select_with_path_key(inputs.landed()), inputs.watched()
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's trading sessions over the raw history, with their backfill chunks."""
    inputs = Inputs(spark, data_dir)
    return coverage.build_trading_calendar(
        inputs.raw(), inputs.watched(), inputs.holidays()
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols and 30-day chunks to refetch to fill gaps in the raw history."""
    inputs = Inputs(spark, data_dir)
    return coverage.backfill_plan(inputs.raw(), inputs.watched(), inputs.holidays())


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing sessions within each symbol's raw history."""
    inputs = Inputs(spark, data_dir)
    return coverage.session_gaps(inputs.raw(), inputs.holidays())


def universe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the watchlist and raw table for duplicate, unloaded, unwatched and shared tickers."""
    inputs = Inputs(spark, data_dir)
    return coverage.universe_audit(inputs.raw(), inputs.universe())


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw keys and flag those where staging keeps an outdated close."""
    return loads.find_duplicate_keys(Inputs(spark, data_dir).raw())


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table's rows, symbols and loads per source: by day, by month and overall."""
    return loads.partition_row_counts(Inputs(spark, data_dir).raw())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving raw bars relative to the marts' lookback windows."""
    return loads.summarize_late_arrivals(Inputs(spark, data_dir).raw())


def reconcile_landing_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose rows differ between the landing zone and the raw table."""
    inputs = Inputs(spark, data_dir)
    return loads.reconcile_landing_with_raw(inputs.landed(), inputs.raw())


def bar_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged bars that fail consistency checks, such as a low above the high."""
    return prices.find_invalid_bars(Inputs(spark, data_dir).bars())


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more bars with an unchanged close."""
    return prices.find_stale_runs(Inputs(spark, data_dir).bars())


def price_jump_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jumps in closing prices and classify them as spikes, recoveries or level shifts."""
    return prices.find_price_jumps(Inputs(spark, data_dir).closes())


def reconcile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile price jumps with declared splits, e.g. as undeclared, confirmed or contradicted."""
    inputs = Inputs(spark, data_dir)
    action_verdicts = adjust_bars(inputs.bars(), inputs.corporate_actions()).verdicts
    return prices.reconcile_jumps_with_splits(inputs.closes(), action_verdicts)


def reconcile_vendor_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that differ between a vendor's CSV deliveries and its API responses."""
    inputs = Inputs(spark, data_dir)
    file_metadata = inputs.vendor_files().select("file_id", "received_at")
    file_bars = sources.ingest_vendor_files(spark, data_dir).join(
        file_metadata, "file_id"
    )
    return channels.find_channel_mismatches(
        file_bars, extract(inputs.extracts()).records
    )

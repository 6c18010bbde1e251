"""Lookback refresh: recompute a fixed number of recent days and upsert them.

This needs no change tracking and reads only recent partitions, but it is not exact. Warm-up restarts
inside the lookback window, which can leave gaps, and corrections to older data are missed.
``audit_drift`` finds the affected symbols; ``refresh.refresh_changes`` avoids the drift entirely.
"""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import differs
from marketbars.marts import facts
from marketbars.marts.facts import MARTS, Mart
from marketbars.marts.refresh import for_each_mart, get_mart_table
from marketbars.runtime import cached, run_concurrently
from marketbars.schemas import BAR_KEY, LISTING_KEY, symbol_first
from marketbars.storage.evolution import sync_columns
from marketbars.storage.warehouse import Warehouse

MERGE_KEY = ["symbol", "date"]

# For each mart, audit the measure that depends on the most history.
_AUDITED_COLUMNS = {
    facts.RETURNS: "daily_return",
    facts.MOVING_AVERAGES: "ma_50",
    facts.VOLATILITY: "volatility_20d",
    facts.VOLUME_ANOMALY: "avg_volume_20d_prior",
}


def refresh_with_lookback(
    warehouse: Warehouse, bars: DataFrame, marts: Sequence[Mart] = MARTS
) -> None:
    """Refresh each mart over its lookback window, measured from its own latest stored date.

    A downstream mart reads its upstream mart's table after that has been refreshed. Empty marts are
    built in full, and marts with an outdated schema are migrated first. Marts that read ``bars``
    share a single scan and a single shuffle by symbol.
    """

    def get_start_date(mart: Mart) -> date:
        table = get_mart_table(warehouse, mart)
        table.recover()
        latest_date = table.newest_date()
        return (
            latest_date - timedelta(days=mart.lookback_days)
            if latest_date
            else date.min
        )

    def refresh_mart(mart: Mart) -> None:
        table = get_mart_table(warehouse, mart)
        start_date = start_by_mart[mart]
        source_df = shared_bars
        if mart.upstream:
            upstream = get_mart_table(warehouse, mart.upstream)
            source_df = upstream.read(upstream.periods(first=start_date))
        if start_date == date.min:
            table.overwrite(mart.build(source_df))
        else:
            sync_columns(table)
            table.upsert(mart.build(_filter_since(source_df, start_date)), MERGE_KEY)

    warehouse.mark_untested()
    start_dates = run_concurrently(
        warehouse.spark, [partial(get_start_date, mart) for mart in marts]
    )
    start_by_mart = dict(zip(marts, start_dates))
    bar_start_dates = [start_by_mart[mart] for mart in marts if not mart.upstream]
    recent_bars = _filter_since(
        bars, min(bar_start_dates, default=date.min)
    ).repartition("symbol")
    with (
        cached(recent_bars) if len(bar_start_dates) > 1 else nullcontext(bars)
    ) as shared_bars:
        for_each_mart(warehouse, marts, refresh_mart)


def audit_drift(bars: DataFrame, stored_marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Count missing and stale rows per mart, market and symbol, compared with a full rebuild."""
    comparison = facts.with_indicators(bars)
    for mart, mart_df in stored_marts.items():
        stored_values = mart_df.select(
            *BAR_KEY, F.struct(_AUDITED_COLUMNS[mart]).alias(mart.relation)
        )
        comparison = comparison.join(stored_values, symbol_first(BAR_KEY), "left")
    return (
        comparison.select(
            *BAR_KEY, F.inline(F.array(*map(_classify_drift, stored_marts)))
        )
        .filter(F.col("fault").isNotNull())
        .groupBy("mart", *LISTING_KEY)
        .agg(
            F.count_if(F.col("fault") == "missing").alias("missing_rows"),
            F.count_if(F.col("fault") == "stale").alias("stale_rows"),
            F.min("date").alias("first_bad_date"),
        )
    )


def _filter_since(df: DataFrame, start_date: date) -> DataFrame:
    return df if start_date == date.min else df.filter(F.col("date") >= start_date)


def _classify_drift(mart: Mart) -> Column:
    stored = F.col(mart.relation)
    measure = _AUDITED_COLUMNS[mart]
    drift_type = (
        F.when(F.col("bar_no") <= mart.warm_up_bars, None)
        .when(stored.isNull(), "missing")
        .when(differs(stored[measure], F.col(measure)), "stale")
    )
    return F.struct(F.lit(mart.name).alias("mart"), drift_type.alias("fault"))

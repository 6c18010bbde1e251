"""Derived views of listing history: forward-filled, resampled, split-adjusted and point-in-time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import month_range
from marketbars.functions.numbers import relative_change
from marketbars.marts.facts import SHORT_WINDOW_BARS
from marketbars.marts.listings import (
    filter_priced_bars,
    ordered_listing_window,
    listing_window,
)
from marketbars.marts.staging import map_source_to_market
from marketbars.operators.calendars import explode_weekdays
from marketbars.quality.prices import JUMP_RATIO
from marketbars.schemas import BAR_KEY, LISTING_KEY, PRICE_COLUMNS, symbol_first

PERIODS = ["week", "month"]


def forward_fill_sessions(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per trading session between each listing's first and last priced bar.

    Missing sessions are forward-filled with the previous close, however stale, and a volume of 0.
    """
    fill_until = F.coalesce(
        F.date_sub(F.lead("date").over(ordered_listing_window()), 1), "date"
    )
    prices = filter_priced_bars(bars).select(
        *LISTING_KEY,
        F.col("date").alias("price_date"),
        "close",
        "volume",
        fill_until.alias("until"),
    )
    is_filled = F.col("price_date") < F.col("date")
    return (
        explode_weekdays(prices, F.col("price_date"), F.col("until"))
        .join(map_source_to_market(holidays), ["market", "date"], "left_anti")
        .select(
            *BAR_KEY,
            "close",
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            "price_date",
            is_filled.alias("is_filled"),
        )
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample priced daily bars to weekly and monthly OHLCV bars with period returns."""
    prev_close = F.lag("close").over(
        Window.partitionBy(*LISTING_KEY, "period").orderBy("period_start")
    )
    return (
        filter_priced_bars(bars)
        # Repartition by listing so that the aggregation and the window share one shuffle.
        .repartition(*LISTING_KEY)
        .withColumn("period", F.explode(F.lit(PERIODS)))
        .groupBy(
            *LISTING_KEY, "period", F.expr("trunc(date, period)").alias("period_start")
        )
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
        .withColumn("period_return", relative_change(F.col("close"), prev_close))
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Drop bad prints and back-adjust priced bars so that splits do not distort returns.

    Intended for listings without corporate action data: the whole of each persistent price jump is
    treated as a split. A jump is persistent if the next close is nearer the new level than the old
    one, so a jump on the latest bar is not adjusted yet. Earlier prices are multiplied by
    ``factor``, the product of all later persistent jump ratios, and volumes are divided by it.
    """
    close, prev_close, next_close = _get_adjacent_closes()
    is_jump = _max_min_ratio(close, prev_close) >= JUMP_RATIO
    is_persistent = _max_min_ratio(next_close, close) < _max_min_ratio(
        next_close, prev_close
    )
    later_bars_window = (
        listing_window()
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.col("factor")
    return (
        _drop_bad_prints(filter_priced_bars(bars))
        .withColumn("shift", F.when(is_jump & is_persistent, close / prev_close))
        .withColumn(
            "factor", F.coalesce(F.product("shift").over(later_bars_window), F.lit(1.0))
        )
        .select(
            *BAR_KEY,
            *((F.col(name) * factor).alias(name) for name in PRICE_COLUMNS),
            F.try_divide("volume", factor).alias("volume"),
            factor,
        )
    )


def _drop_bad_prints(bars: DataFrame) -> DataFrame:
    """Drop price spikes that revert on the next bar.

    A valid bar between two bad prints also looks like a spike, so in a run of consecutive spikes
    only every other bar is dropped, starting with the first.
    """
    close, prev_close, next_close = _get_adjacent_closes()
    is_double_jump = (
        F.least(_max_min_ratio(close, prev_close), _max_min_ratio(close, next_close))
        >= JUMP_RATIO
    )
    is_spike = F.coalesce(
        is_double_jump & (_max_min_ratio(prev_close, next_close) < JUMP_RATIO),
        F.lit(False),
    )
    numbered_bars = bars.withColumns(
        {"suspect": is_spike, "place": F.row_number().over(ordered_listing_window())}
    )
    last_valid_position = F.max(F.when(~F.col("suspect"), F.col("place"))).over(
        ordered_listing_window()
    )
    return numbered_bars.withColumn(
        "streak", F.col("place") - last_valid_position
    ).filter("streak % 2 = 0")


def _get_adjacent_closes() -> tuple[Column, Column, Column]:
    return (
        F.col("close"),
        F.lag("close").over(ordered_listing_window()),
        F.lead("close").over(ordered_listing_window()),
    )


def _max_min_ratio(price_a: Column, price_b: Column) -> Column:
    """Return the larger price divided by the smaller, or null if either is null."""
    return F.greatest(price_a / price_b, price_b / price_a)


def build_month_end_snapshots(raw: DataFrame) -> DataFrame:
    """Return each listing's close and 20-bar mean as of each month end, ignoring later corrections.

    The raw table is read once rather than once per month: each bar is reduced to the versions of
    its close, each with the validity interval ``[known_from, known_until)``.
    """
    load_month_end = F.last_day(F.col("loaded_at").cast("date"))
    revision_window = Window.partitionBy(symbol_first(BAR_KEY)).orderBy("known_from")
    version = F.struct("date", "close", "known_from", "known_until")
    version_history = (
        map_source_to_market(raw)
        .groupBy(*BAR_KEY, load_month_end.alias("known_from"))
        .agg(F.min("close").alias("close"))
        .repartition(*LISTING_KEY)
        .withColumns(
            {
                "close": F.min("close").over(revision_window),
                "known_until": F.lead("known_from").over(revision_window),
            }
        )
        .groupBy(symbol_first(LISTING_KEY))
        .agg(
            F.sort_array(F.collect_list(version), asc=False).alias("versions"),
            F.min("known_from").alias("first_cut_off"),
        )
        .withColumn("last_cut_off", raw.agg(F.max(load_month_end)).scalar())
    )
    as_of = F.col("as_of")
    months = month_range(F.col("first_cut_off"), F.col("last_cut_off"))
    effective_versions = F.filter(
        "versions",
        lambda v: (v.known_from <= as_of)
        & (v.known_until.isNull() | (as_of < v.known_until)),
    )
    close_sum = F.aggregate(
        F.slice("known", 1, SHORT_WINDOW_BARS), F.lit(0.0), lambda acc, v: acc + v.close
    )
    return (
        version_history.withColumn("as_of", F.explode(F.transform(months, F.last_day)))
        .withColumn("known", effective_versions)
        .select(
            "as_of",
            *LISTING_KEY,
            F.size("known").cast("bigint").alias("known_bars"),
            F.col("known")[0]["date"].alias("last_date"),
            F.col("known")[0]["close"].alias("close"),
            F.when(
                F.size("known") >= SHORT_WINDOW_BARS, close_sum / SHORT_WINDOW_BARS
            ).alias("mean_close_20"),
        )
    )

"""Audits of the raw table across all sources, before staging deduplicates it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import month_label, to_micros
from marketbars.marts.facts import MARTS
from marketbars.operators.calendars import date_range_subquery
from marketbars.schemas import RAW_KEY, OHLCV_COLUMNS, symbol_first
from marketbars.storage.landing import select_with_path_key

_LOOKBACK_DAYS = sorted({mart.lookback_days for mart in MARTS})


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate keys and flag those where the close kept by staging is outdated."""
    key_cols = symbol_first(RAW_KEY)
    versions = raw.groupBy(*key_cols, *OHLCV_COLUMNS).agg(
        F.count("*").alias("copies"), F.max("loaded_at").alias("loaded_at")
    )
    aggregations = {
        "copies": F.sum("copies"),
        "versions": F.count("*"),
        "min_close": F.min("close"),
        "max_close": F.max("close"),
        "newest_close": F.min(F.struct(-to_micros(F.col("loaded_at")), "close"))[
            "close"
        ],
    }
    is_outdated = F.col("newest_close") != F.col("min_close")
    return (
        versions.groupBy(key_cols)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .filter("copies > 1")
        .select(*RAW_KEY, *aggregations, is_outdated.alias("lowest_is_outdated"))
    )


def partition_row_counts(raw: DataFrame) -> DataFrame:
    """Compute exact row, symbol and load counts per source: by day, by month and overall."""
    loads = raw.groupBy("source", "date", "loaded_at").agg(F.count("*").alias("rows"))
    load_counts = (
        loads.withColumn("period", F.explode(_period_labels(F.array("date"))))
        .groupBy("source", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("loaded_at").alias("loads"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    symbol_counts = (
        raw.groupBy("source", "symbol")
        .agg(F.collect_set("date").alias("days"))
        .select("source", F.explode(_period_labels(F.col("days"))).alias("period"))
        .groupBy("source", "period")
        .agg(F.count("*").alias("symbols"))
    )
    return load_counts.join(symbol_counts, ["source", "period"]).select(
        "source", "period", "row_count", "symbols", "loads", "last_loaded_at"
    )


def summarize_late_arrivals(
    raw: DataFrame, lag_thresholds: Sequence[int] = tuple(_LOOKBACK_DAYS)
) -> DataFrame:
    """Summarize the lag in days between a bar's date and its first load, per source and month.

    A lookback refresh never picks up a bar whose lag exceeds the mart's lookback window.
    """
    lag = F.col("lag")
    return (
        raw.groupBy(*RAW_KEY)
        .agg(F.datediff(F.min("loaded_at").cast("date"), "date").alias("lag"))
        .groupBy("source", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            F.count_if(lag > 0).alias("late_bars"),
            *(
                F.count_if(lag > days).alias(f"over_{days}_days")
                for days in lag_thresholds
            ),
            F.avg(lag).alias("mean_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def reconcile_landing_with_raw(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Find keys in the landing date range whose landed and raw rows differ as multisets."""
    raw_in_range = raw.withColumn(
        "span", date_range_subquery(landed, "path_date")
    ).filter("date BETWEEN span.first AND span.last")
    combined = (
        select_with_path_key(landed, *OHLCV_COLUMNS)
        .withColumn("is_landed", F.lit(True))
        .union(raw_in_range.select(*RAW_KEY, *OHLCV_COLUMNS, F.lit(False)))
    )
    status = (
        F.when(F.col("raw_rows") == 0, "not_loaded")
        .when(F.col("landed_rows") == 0, "not_landed")
        .otherwise("different")
    )
    return (
        combined.groupBy(*RAW_KEY, *OHLCV_COLUMNS)
        .agg(
            F.count_if("is_landed").alias("landed"),
            F.count_if(~F.col("is_landed")).alias("raw"),
        )
        .groupBy(*RAW_KEY)
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("raw").alias("raw_rows"),
            F.bool_or(F.col("landed") != F.col("raw")).alias("disagrees"),
        )
        .filter("disagrees")
        .select(*RAW_KEY, status.alias("status"), "landed_rows", "raw_rows")
    )


def _period_labels(days: Column) -> Column:
    """Return the distinct day, month and overall period labels for an array of distinct dates."""
    months = F.array_distinct(F.transform(days, lambda day: F.trunc(day, "month")))
    return F.concat(
        days.cast("array<string>"), F.transform(months, month_label), F.lit(["all"])
    )

"""Approximate aggregations using mergeable sketches, for monitoring that tolerates some error."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.dates import month_label
from marketbars.marts.listings import listing_returns
from marketbars.operators.ordering import top_n_per_group

PERCENTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of an estimate is at most the row count divided by this value.
PERCENTILE_ACCURACY = 5_000
# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14
ACTIVE_WINDOW_DAYS = 30
HEAVY_HITTER_SHARE = 0.005


def estimate_return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate daily return percentiles per market, by month and overall (period ``all``)."""
    estimates = F.percentile_approx(
        "daily_return", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        listing_returns(bars)
        .withColumn(
            "period", F.explode(F.array(month_label(F.col("date")), F.lit("all")))
        )
        .groupBy("market", "period")
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[i] for i, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def estimate_active_symbols(raw: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct traded symbols per source.

    Only one HyperLogLog sketch per source and day is shuffled; longer windows union those sketches.
    """
    # Hash the symbols first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), HLL_PRECISION_BITS)
    daily_sketches = (
        raw.filter(F.col("volume") > 0)
        .groupBy("source", "date")
        .agg(F.count("*").alias("active_rows"), sketch.alias("sketch"))
    )
    source_window = Window.partitionBy("source").orderBy("day_no")

    def estimate_distinct(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.withColumn("day_no", F.unix_date("date")).select(
        "source",
        "date",
        "active_rows",
        F.hll_sketch_estimate("sketch").alias("symbols_1d"),
        estimate_distinct(
            source_window.rangeBetween(1 - ACTIVE_WINDOW_DAYS, Window.currentRow)
        ).alias("symbols_30d"),
        estimate_distinct(source_window).alias("symbols_to_date"),
    )


def find_heavy_hitters(
    df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find symbols with at least ``min_share`` of their source's rows, ignoring null symbols.

    Map-side partial aggregation makes an exact count no more expensive than a sketch plus a
    verification pass, so ``estimated_rows`` is in fact exact.
    """
    counts = (
        df.filter(F.col("symbol").isNotNull())
        .groupBy("source", "symbol")
        .agg(F.count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("source").agg(F.sum("estimated_rows").alias("source_rows"))
    # At most 1 / min_share symbols per source can reach the threshold.
    candidates = top_n_per_group(
        counts, ["source"], [F.desc("estimated_rows")], math.ceil(1 / min_share)
    )
    is_heavy_hitter = F.col("estimated_rows") / F.col("source_rows") >= min_share
    return candidates.drop("place").join(totals, "source").filter(is_heavy_hitter)

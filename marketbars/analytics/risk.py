"""Risk measures per listing.

Window functions are used where possible. Recurrences, iterative algorithms and long window frames,
which Spark would re-aggregate for every row, run in NumPy on one array per listing.
"""

from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import annualize_volatility
from marketbars.marts.facts import LONG_WINDOW_BARS, SHORT_WINDOW_BARS
from marketbars.marts.listings import (
    listing_returns,
    filter_priced_bars,
    ordered_listing_window,
    listing_window,
)
from marketbars.operators.arrays import collect_series, map_arrays
from marketbars.schemas import BAR_KEY, LISTING_KEY, Schema

BENCHMARK = ("INTL", "ZQIX0")
BETA_WINDOW_BARS = 60

RISK_WINDOW_BARS = 252
# Number of returns in the worst 5 percent of the risk window, rounded up.
TAIL_RETURN_COUNT = 13

VARIANCE_DECAY = 0.94
CLIP_SIGMAS = 3
MIN_CLIPPED_RETURNS = 20


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each listing's maximum drawdown with its peak, trough and recovery dates.

    Ties resolve to the earliest date. The dates are null for a listing with no drawdown.
    """
    date_tiebreaker = -F.unix_date("date")
    running_peak = F.max(F.struct("close", date_tiebreaker, "date")).over(
        ordered_listing_window()
    )
    drawdown = F.struct(
        (1 - F.col("close") / F.col("peak.close")).alias("depth"),
        date_tiebreaker,
        "date",
        "peak",
    )
    is_recovered = F.expr("date > worst.date AND close >= worst.peak.close")
    summary = (
        filter_priced_bars(bars)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.max(drawdown).over(listing_window()))
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("worst.depth").alias("max_drawdown"),
            F.max("worst.peak.date").alias("peak_date"),
            F.max("worst.date").alias("trough_date"),
            F.min(F.when(is_recovered, F.col("date"))).alias("recovery_date"),
        )
    )
    date_cols = ("peak_date", "trough_date", "recovery_date")
    return summary.withColumns(
        {c: F.when(F.col("max_drawdown") > 0, F.col(c)) for c in date_cols}
    )


def rolling_beta(
    bars: DataFrame,
    benchmark: tuple[str, str] = BENCHMARK,
    frame: int = BETA_WINDOW_BARS,
) -> DataFrame:
    """Compute beta and correlation against a benchmark over the last ``frame`` overlapping returns.

    Both are null if the benchmark has zero variance. If only the listing does, beta is 0.
    """
    market, symbol = benchmark
    index = listing_returns(
        bars.where((F.col("market") == market) & (F.col("symbol") == symbol))
    )
    # The benchmark has one row per date, so it is small enough to broadcast.
    index_returns = F.broadcast(
        index.select("date", F.col("daily_return").alias("index_return"))
    )
    return_cols = ["daily_return", "index_return"]
    moments = map_arrays(
        partial(_compute_rolling_comoments, frame=frame),
        return_cols,
        _double_array_schema("own", "joint", "index"),
    )
    daily_moments = F.arrays_zip(
        F.slice("date", frame, F.size("date")),
        "moments.own",
        "moments.joint",
        "moments.index",
    )
    return (
        collect_series(listing_returns(bars).join(index_returns, "date"), *return_cols)
        .where(F.size("date") >= frame)
        .withColumn("moments", moments)
        .select(
            *LISTING_KEY, F.inline(daily_moments).alias("date", "own", "joint", "index")
        )
        .select(
            *BAR_KEY,
            F.try_divide("joint", "index").alias("beta"),
            F.try_divide("joint", F.sqrt("own") * F.sqrt("index")).alias("correlation"),
        )
    )


def value_at_risk(bars: DataFrame) -> DataFrame:
    """Compute one-day historical 95% VaR and expected shortfall from the preceding trading year."""
    series = collect_series(listing_returns(bars), "daily_return").where(
        F.size("date") > RISK_WINDOW_BARS
    )
    tail_risk = map_arrays(
        _compute_tail_risk, ["daily_return"], _double_array_schema("limit", "mean")
    )
    backtest_arrays = [
        F.slice(name, RISK_WINDOW_BARS + 1, F.size(name))
        for name in ("date", "daily_return")
    ]
    daily_rows = F.inline(F.arrays_zip(*backtest_arrays, "tails.limit", "tails.mean"))
    return (
        series.withColumn("tails", tail_risk)
        .select(*LISTING_KEY, daily_rows.alias("date", "daily_return", "limit", "mean"))
        .select(
            *BAR_KEY,
            "daily_return",
            (0 - F.col("limit")).alias("var_95"),
            (0 - F.col("mean")).alias("expected_shortfall_95"),
            (F.col("daily_return") < F.col("limit")).alias("breach"),
        )
    )


def exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute EMAs of the close and annualized EWMA volatility over the full history."""
    field_names = ("ema_20", "ema_50", "variance")
    smoothed = map_arrays(_compute_ewma, ["close"], _double_array_schema(*field_names))
    daily_rows = F.posexplode(
        F.arrays_zip("date", "close", *(f"smoothed.{name}" for name in field_names))
    )
    volatility = F.when(F.col("index") > 0, annualize_volatility(F.sqrt("variance")))
    return (
        collect_series(filter_priced_bars(bars), "close")
        .withColumn("smoothed", smoothed)
        .select(*LISTING_KEY, daily_rows.alias("index", "day"))
        .select(*LISTING_KEY, "index", "day.*")
        .select(
            *BAR_KEY, "close", "ema_20", "ema_50", volatility.alias("ewma_volatility")
        )
    )


def clipped_volatility(bars: DataFrame) -> DataFrame:
    """Compute each listing's annualized volatility after iteratively sigma-clipping its returns."""
    result_schema = {"kept_count": "bigint", "rounds": "int", "deviation": "double"}
    return (
        collect_series(listing_returns(bars), "daily_return")
        .withColumn("return_count", F.size("date").cast("bigint"))
        .where(F.col("return_count") >= MIN_CLIPPED_RETURNS)
        .withColumn("clipped", map_arrays(_sigma_clip, ["daily_return"], result_schema))
        .select(*LISTING_KEY, "return_count", "clipped.*")
        .withColumn("volatility_annualized", annualize_volatility(F.col("deviation")))
        .drop("deviation")
    )


def _double_array_schema(*names: str) -> Schema:
    return dict.fromkeys(names, "array<double>")


def _compute_rolling_comoments(
    own: np.ndarray, index: np.ndarray, frame: int
) -> tuple[np.ndarray, ...]:
    """Return each window's centered sums of squares and cross products.

    A constant window yields exactly 0.
    """

    def center_windows(returns: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(returns, frame)
        shifted = windows - windows[:, :1]
        return shifted - shifted.mean(axis=1, keepdims=True)

    x, y = center_windows(own), center_windows(index)
    return (x * x).sum(axis=1), (x * y).sum(axis=1), (y * y).sum(axis=1)


def _compute_tail_risk(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-tail cutoff and mean for each full window that precedes a return."""
    windows = sliding_window_view(returns[:-1], RISK_WINDOW_BARS)
    tail_returns = np.partition(windows, TAIL_RETURN_COUNT - 1, axis=1)[
        :, :TAIL_RETURN_COUNT
    ]
    return tail_returns.max(axis=1), tail_returns.mean(axis=1)


def _compute_ewma(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the short EMA, long EMA and EWMA variance.

    The first bar has no return, so its variance is a placeholder.
    """

    def ewm_mean(values: np.ndarray, **ewm_kwargs: float) -> np.ndarray:
        return pd.Series(values).ewm(adjust=False, **ewm_kwargs).mean().to_numpy()

    returns = np.diff(closes) / closes[:-1]
    variances = np.append(0.0, ewm_mean(returns**2, alpha=1 - VARIANCE_DECAY))
    return (
        ewm_mean(closes, span=SHORT_WINDOW_BARS),
        ewm_mean(closes, span=LONG_WINDOW_BARS),
        variances,
    )


def _sigma_clip(returns: np.ndarray) -> tuple[int, int, float]:
    """Remove outliers until none remain.

    Return the retained count, the number of rounds that removed outliers, and the standard
    deviation of the retained returns.
    """
    rounds = 0
    while returns.min() < returns.max():
        stddev = returns.std(ddof=1)
        is_outlier = np.abs(returns - returns.mean()) > CLIP_SIGMAS * stddev
        if not is_outlier.any():
            return len(returns), rounds, stddev
        returns = returns[~is_outlier]
        rounds += 1
    return len(returns), rounds, 0.0

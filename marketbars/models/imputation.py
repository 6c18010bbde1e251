"""Impute the closes of missing sessions from the same-day returns of similar listings.

Forward-filling produces artificial zero returns followed by one artificial jump, which distorts
every rolling window. Instead, gaps are filled from peer returns, and the residual to the next
observed close is spread evenly over the gap. Estimates therefore have lookahead bias: use them to
repair history, not for trading.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.analytics.history import forward_fill_sessions
from marketbars.analytics.peers import find_nearest_peers
from marketbars.marts.listings import ordered_listing_window, listing_window
from marketbars.quality.prices import null_if_jump
from marketbars.runtime import materialize
from marketbars.schemas import BAR_KEY, LISTING_KEY

# Minimum similarity for a peer to be used. The search is sized to find such peers in any market.
MIN_SIMILARITY = 0.5

# Keeps the weight of a perfectly correlated peer finite.
_MIN_UNEXPLAINED_VARIANCE = 0.01


def estimate_missing_closes(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per missing session between a listing's first and last priced bar.

    Each row has the ``estimated_close``, the ``last_close`` before the gap, the number of ``peers``
    that traded that day, and the ``basis`` of the imputed return: ``peers``, falling back to
    ``market`` and then ``interpolation``. Of the OHLCV columns, only ``close`` is required.
    """
    sessions = materialize(_sessions(bars, holidays))
    returns = sessions.filter(F.col("daily_return").isNotNull())
    gap_rows = sessions.filter("is_filled OR ends_gap")
    # Small enough to broadcast: one row per market and date.
    market_returns = F.broadcast(
        returns.groupBy("market", "date").agg(
            F.avg("daily_return").alias("market_move")
        )
    )
    predictions = (
        gap_rows.join(_predict_returns_from_peers(gap_rows, returns), BAR_KEY, "left")
        .join(market_returns, ["market", "date"], "left")
        .withColumn("move", F.coalesce("peer_move", "market_move", F.lit(0.0)))
    )

    gap_window = Window.partitionBy(*LISTING_KEY, "gap_after")
    running_window = gap_window.orderBy("date")
    gap_return = F.max(
        F.when(F.col("ends_gap"), F.log(F.col("close") / F.col("last_close")))
    )
    # Do not spread a split or a bad print at the end of the gap across it.
    residual = F.zeroifnull(
        null_if_jump(gap_return.over(gap_window) - F.sum("move").over(gap_window))
    )
    gap_fraction = F.row_number().over(running_window) / F.count("*").over(gap_window)
    estimate = F.col("last_close") * F.exp(
        F.sum("move").over(running_window) + residual * gap_fraction
    )
    basis = (
        F.when(F.isnotnull("peer_move"), "peers")
        .when(F.isnotnull("market_move"), "market")
        .otherwise("interpolation")
    )
    return (
        predictions.withColumn("estimated_close", estimate)
        .filter("is_filled")
        .select(
            *BAR_KEY,
            "estimated_close",
            "last_close",
            F.zeroifnull("peers").alias("peers"),
            basis.alias("basis"),
        )
    )


def _sessions(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return all sessions, with log returns between consecutive observed closes, excluding jumps."""
    is_filled = F.col("is_filled")
    previous_close = F.lag("close").over(ordered_listing_window())
    previous_is_filled = F.lag(is_filled, 1, False).over(ordered_listing_window())
    log_return = null_if_jump(F.log(F.col("close") / previous_close))
    return (
        forward_fill_sessions(bars.withColumn("volume", F.lit(0)), holidays)
        .select(
            *BAR_KEY,
            "close",
            is_filled,
            (previous_is_filled & ~is_filled).alias("ends_gap"),
            F.when(is_filled, F.col("close"))
            .otherwise(previous_close)
            .alias("last_close"),
            F.when(is_filled, F.col("price_date"))
            .otherwise(F.lag("price_date").over(ordered_listing_window()))
            .alias("gap_after"),
            F.when(~is_filled & ~previous_is_filled, log_return).alias("daily_return"),
        )
        .withColumn(
            "typical_move",
            F.sqrt(F.avg(F.col("daily_return") ** 2).over(listing_window())),
        )
    )


def _predict_returns_from_peers(gap_rows: DataFrame, returns: DataFrame) -> DataFrame:
    """Average the per-peer regression predictions, weighted by signal-to-noise ratio."""
    peers = find_nearest_peers(
        returns, design_similarity=MIN_SIMILARITY, min_similarity=MIN_SIMILARITY
    )
    peer_scores = returns.select(
        "market",
        F.col("symbol").alias("peer_symbol"),
        "date",
        F.try_divide("daily_return", "typical_move").alias("peer_score"),
    )
    r_squared = F.col("similarity") ** 2
    weight = r_squared / F.greatest(1 - r_squared, F.lit(_MIN_UNEXPLAINED_VARIANCE))
    predicted_return = F.col("similarity") * F.col("typical_move") * F.col("peer_score")
    return (
        gap_rows.join(peers, LISTING_KEY)
        .join(peer_scores, ["market", "peer_symbol", "date"])
        .groupBy(*BAR_KEY)
        .agg(
            F.try_divide(F.sum(weight * predicted_return), F.sum(weight)).alias(
                "peer_move"
            ),
            F.count("*").alias("peers"),
        )
    )

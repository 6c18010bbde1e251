"""Per-market multivariate outlier scores based on each bar's return, range and volume change."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_valid_price
from marketbars.marts.listings import ordered_listing_window
from marketbars.models.moments import compute_moments_by_market
from marketbars.runtime import materialize, create_literal_df
from marketbars.schemas import BAR_KEY

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

_FEATURES = ["price_change", "price_range", "volume_change"]
_MODEL_SCHEMA = {
    "market": "string",
    "mean": "array<double>",
    "whitening": "array<array<double>>",
}


def compute_outlier_scores(
    bars: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Compute each bar's squared Mahalanobis distance; null if its market's covariance is singular."""
    features = materialize(_build_features(bars))
    models = [
        {
            "market": market,
            "mean": moments.mean.tolist(),
            "whitening": np.linalg.inv(np.linalg.cholesky(moments.covariance)).tolist(),
        }
        for market, moments in compute_moments_by_market(features, _FEATURES).items()
        if moments.has_full_rank(len(_FEATURES))
    ]
    centred = [f"({name} - mean[{i}])" for i, name in enumerate(_FEATURES)]
    whitened = (
        " + ".join(
            f"whitening[{row}][{col}] * {centred[col]}" for col in range(row + 1)
        )
        for row in range(len(_FEATURES))
    )
    score = F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened))
    # Small enough to broadcast: one row per market.
    models_df = F.broadcast(create_literal_df(bars.sparkSession, models, _MODEL_SCHEMA))
    return (
        features.join(models_df, "market", "left")
        .select(*BAR_KEY, score.alias("score"))
        .withColumn("is_outlier", F.col("score") > threshold)
    )


def _build_features(bars: DataFrame) -> DataFrame:
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    volume_plus_one = F.col("volume") + 1.0
    return (
        bars.filter(
            is_valid_price(high)
            & is_valid_price(low)
            & is_valid_price(close)
            & (F.col("volume") >= 0)
        )
        .select(
            *BAR_KEY,
            F.log(close / F.lag(close).over(ordered_listing_window())).alias(
                "price_change"
            ),
            F.log(high / low).alias("price_range"),
            F.log(
                volume_plus_one / F.lag(volume_plus_one).over(ordered_listing_window())
            ).alias("volume_change"),
        )
        .filter(F.col("volume_change").isNotNull())
    )

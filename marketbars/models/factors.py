"""Market-wide effects: the leading return factor and day fixed effects on volume."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_finite
from marketbars.marts.listings import MIN_RETURNS, listing_returns, listing_window
from marketbars.operators.gram import DaySummary, solve_by_day
from marketbars.runtime import materialize
from marketbars.schemas import BAR_KEY, LISTING_KEY

# The normalised Laplacian's eigenvalues lie between 0 and 1. Values below this are treated as 0.
_EIGENVALUE_TOLERANCE = 1e-12


def compute_factor_loadings(bars: DataFrame) -> DataFrame:
    """Return each listing's entry in the leading singular vector of its market's standardised returns.

    The vector has unit norm and a non-negative sum. ``explained_share`` is the fraction of total
    variance explained by the factor.
    """
    window = listing_window()
    returns = F.col("daily_return")
    has_variance = F.min(returns).over(window) < F.max(returns).over(window)
    z_score = F.try_divide(
        returns - F.avg(returns).over(window), F.stddev(returns).over(window)
    )
    is_eligible = has_variance & (F.count("*").over(window) >= MIN_RETURNS)
    scores = materialize(
        listing_returns(bars)
        .select(*BAR_KEY, F.when(is_eligible, z_score).alias("score"))
        .filter(is_finite(F.col("score")))
    )
    factor = solve_by_day(
        scores, "score", "score", _solve_leading_factor, ["weight", "explained_share"]
    )
    return (
        scores.join(factor, ["market", "date"])
        .groupBy(*LISTING_KEY)
        .agg(
            F.sum(F.col("score") * F.col("weight")).alias("loading"),
            F.max("explained_share").alias("explained_share"),
        )
    )


def compute_market_adjusted_volume(bars: DataFrame) -> DataFrame:
    """Compare each traded bar's volume with the expected volume for its listing and market day.

    Log volume is fitted by least squares with listing and day fixed effects. The listing effects
    are eliminated first, which leaves one equation per day.
    """
    window = listing_window()
    log_volume = F.log("volume")
    observations = materialize(
        bars.filter(F.col("volume") > 0).select(
            *BAR_KEY,
            "volume",
            (1 / F.sqrt(F.count("*").over(window))).alias("weight"),
            (log_volume - F.avg(log_volume).over(window)).alias("excess"),
        )
    )
    day_effects = solve_by_day(
        observations, "weight", "excess", _solve_day_effects, ["day_effect"]
    )
    fitted = F.avg(log_volume - F.col("day_effect")).over(window) + F.col("day_effect")
    return (
        observations.join(day_effects, ["market", "date"])
        .select(*BAR_KEY, "volume", F.exp(fitted).alias("expected_volume"))
        .withColumn("volume_ratio", F.col("volume") / F.col("expected_volume"))
    )


def _solve_leading_factor(summary: DaySummary) -> list[np.ndarray]:
    """Return the day weights that map z-scores to loadings, and the explained variance ratio."""
    eigenvalues, eigenvectors = np.linalg.eigh(summary.gram)
    weights = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    if summary.sums @ weights < 0:
        weights = -weights
    return [weights, np.full_like(weights, eigenvalues[-1] / np.trace(summary.gram))]


def _solve_day_effects(summary: DaySummary) -> list[np.ndarray]:
    """Solve the normal equations, whose matrix is the graph Laplacian of days that share listings.

    The matrix has one zero eigenvalue per connected component, and any solution gives the same fit.
    """
    scale = 1 / np.sqrt(summary.gram.sum(axis=1))
    laplacian = np.eye(len(scale)) - summary.gram * np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(laplacian)
    is_nonzero = eigenvalues > _EIGENVALUE_TOLERANCE
    basis = eigenvectors[:, is_nonzero]
    return [
        scale * (basis @ (basis.T @ (scale * summary.sums) / eigenvalues[is_nonzero]))
    ]

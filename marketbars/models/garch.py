"""Per-listing GARCH(1,1) with variance targeting: long-run variance is the mean squared return."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import TRADING_DAYS_PER_YEAR
from marketbars.marts.listings import listing_returns
from marketbars.operators.arrays import collect_series, map_arrays
from marketbars.schemas import LISTING_KEY

# alpha and beta are multiples of 1 / GRID_STEPS, subject to alpha + beta < 1.
GRID_STEPS = 100

_FIT_SCHEMA = dict.fromkeys(
    ("long_run_variance", "alpha", "beta", "loss", "next_volatility"), "double"
)


def fit_garch(bars: DataFrame, min_returns: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Fit each listing that has enough returns, and forecast its next-day volatility."""
    has_nonzero_return = F.exists("daily_return", lambda value: value != 0)
    return (
        collect_series(listing_returns(bars), "daily_return")
        .filter((F.size("daily_return") >= min_returns) & has_nonzero_return)
        .select(
            *LISTING_KEY,
            map_arrays(_fit_by_grid_search, ["daily_return"], _FIT_SCHEMA).alias("fit")
        )
        .select(*LISTING_KEY, "fit.*")
    )


def _fit_by_grid_search(
    returns: np.ndarray,
) -> tuple[float, float, float, float, float]:
    """Fit by exhaustive grid search, because bad prints give the loss several local minima.

    In units of the long-run variance, the variance at each step is 1 + alpha * shock_sum. The
    decayed sum of past shocks depends only on beta, so one recurrence per beta covers every alpha.
    """
    long_run_variance = np.mean(returns**2)
    scaled_squares = returns**2 / long_run_variance
    grid = np.arange(GRID_STEPS) / GRID_STEPS
    shock_sums = np.zeros((len(scaled_squares) + 1, GRID_STEPS))
    for step, square in enumerate(scaled_squares):
        shock_sums[step + 1] = grid * shock_sums[step] + (square - 1)

    # Single precision is enough to select a grid point, and about twice as fast.
    grid_f32 = grid.astype("float32")
    squares_f32 = scaled_squares.astype("float32")
    losses = np.full((GRID_STEPS, GRID_STEPS), np.inf)
    for beta_idx, path in enumerate(np.ascontiguousarray(shock_sums[:-1].T, "float32")):
        alphas = grid_f32[: GRID_STEPS - beta_idx]
        losses[beta_idx, : len(alphas)] = _negative_log_likelihood(
            1 + np.outer(alphas, path), squares_f32
        )
    beta_idx, alpha_idx = np.unravel_index(losses.argmin(), losses.shape)

    variances = long_run_variance * (1 + grid[alpha_idx] * shock_sums[:, beta_idx])
    loss = _negative_log_likelihood(variances[:-1], returns**2)
    return (
        long_run_variance,
        grid[alpha_idx],
        grid[beta_idx],
        loss,
        np.sqrt(variances[-1]),
    )


def _negative_log_likelihood(
    variances: np.ndarray, squared_returns: np.ndarray
) -> np.ndarray:
    """Return twice the mean negative Gaussian log-likelihood, omitting the constant term."""
    return (np.log(variances).sum(axis=-1) + (1 / variances) @ squared_returns) / len(
        squared_returns
    )

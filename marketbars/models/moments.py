"""Per-market means and covariances of a few columns, computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard deviations and correlation eigenvalues this small are floating-point noise around 0.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The mean vector and the sample covariance matrix."""

    mean: np.ndarray
    covariance: np.ndarray

    def has_full_rank(self, num_columns: int) -> bool:
        """Return whether none of the first ``num_columns`` columns is constant or collinear."""
        covariance = self.covariance[:num_columns, :num_columns]
        stddev = np.sqrt(np.diag(covariance))
        if not (
            stddev
            > _NUMERICAL_TOLERANCE * np.maximum(1, np.abs(self.mean[:num_columns]))
        ).all():
            return False
        return bool(
            np.linalg.eigvalsh(covariance / np.outer(stddev, stddev))[0]
            > _NUMERICAL_TOLERANCE
        )


def compute_moments_by_market(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Moments]:
    """Compute the moments of each market that has at least two rows."""
    covar_exprs = [F.covar_samp(*sorted((a, b))) for a in columns for b in columns]
    stats = (
        df.groupBy("market")
        .agg(F.array(*map(F.avg, columns)), F.array(*covar_exprs))
        .collect()
    )
    return {
        market: Moments(np.array(mean), np.array(covariance).reshape(len(columns), -1))
        for market, mean, covariance in stats
        if None not in covariance
    }

"""Calm and turbulent volatility regimes from a two-state hidden Markov model shared by all listings.

Each listing's log returns are scaled by its mean absolute return, so the states are relative to
that listing. Emissions follow a Student t distribution, so a single large return does not trigger a
regime change. The model is fitted by expectation maximisation (Baum-Welch): in each iteration the
executors run the E-step on their listings, and only eleven sums are collected to the driver.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_valid_price
from marketbars.marts.listings import ordered_listing_window, listing_window
from marketbars.operators.arrays import collect_series, flatten_arrays, split_batches
from marketbars.quality.prices import null_if_jump
from marketbars.runtime import cached, materialize, create_literal_df
from marketbars.schemas import LISTING_KEY, to_ddl
from marketbars.storage.table import store

log = logging.getLogger(__name__)

STATES = ("calm", "turbulent")
DEGREES_OF_FREEDOM = 8

_SERIES_PER_BATCH = 1000
_MAX_ITERATIONS = 100
# Stop when an iteration improves the log-likelihood per observation by less than this.
_CONVERGENCE_TOLERANCE = 1e-4
# Without a variance floor, a state could collapse onto the zero-return days.
_MIN_VARIANCE = 0.05


class SufficientStats(NamedTuple):
    """Sufficient statistics from one E-step, additive across listings."""

    starts: np.ndarray
    transitions: np.ndarray
    moves: np.ndarray
    squares: np.ndarray
    log_likelihood: np.ndarray


class RegimeModel(NamedTuple):
    """Per-state HMM parameters: initial probability, transition probabilities and squared scale."""

    start: np.ndarray
    transition: np.ndarray
    variance: np.ndarray

    @classmethod
    def first_guess(cls) -> "RegimeModel":
        """Return the initial model: two persistent states, with low and high variance."""
        transition = np.array([[0.97, 0.03], [0.06, 0.94]])
        return cls(np.array([0.5, 0.5]), transition, np.array([0.7, 2.5]))

    @classmethod
    def from_evidence(cls, stats: SufficientStats) -> "RegimeModel":
        """Re-estimate the parameters (M-step). Add-one smoothing keeps them well defined."""
        starts = stats.starts + 1
        transitions = stats.transitions.reshape(2, 2) + 1
        variance = np.maximum((stats.squares + 1) / (stats.moves + 1), _MIN_VARIANCE)
        transitions /= transitions.sum(axis=1, keepdims=True)
        order = np.argsort(variance)
        return cls(
            starts[order] / starts.sum(), transitions[order][:, order], variance[order]
        )

    def smooth(self, series: pa.Array) -> tuple[np.ndarray, SufficientStats]:
        """Run the E-step on a batch of series.

        Returns each bar's posterior probability of the turbulent state, concatenated across
        series, and the batch's sufficient statistics.
        """
        values, lengths = flatten_arrays(series)
        is_bar = np.arange(lengths.max())[:, None] < lengths
        squares = np.full(is_bar.shape, np.nan)
        squares.T[is_bar.T] = values**2
        is_observed = ~np.isnan(squares)
        kernel_base = 1 + squares[is_observed][:, None] / (
            DEGREES_OF_FREEDOM * self.variance
        )
        density = np.ones((*is_bar.shape, 2))
        density[is_observed] = kernel_base ** (-(DEGREES_OF_FREEDOM + 1) / 2) / np.sqrt(
            self.variance
        )

        forward, backward, scale = self._forward_backward(density)
        posterior = forward * backward
        next_likelihood = (density * backward / scale)[1:][is_bar[1:]]
        tail_weight = (1 + 1 / DEGREES_OF_FREEDOM) / kernel_base
        stats = SufficientStats(
            starts=posterior[0].sum(axis=0),
            transitions=(
                forward[:-1][is_bar[1:]].T @ next_likelihood * self.transition
            ).ravel(),
            moves=posterior[is_observed].sum(axis=0),
            squares=squares[is_observed] @ (posterior[is_observed] * tail_weight),
            log_likelihood=np.log(scale).sum(axis=(0, 1)),
        )
        return posterior[..., 1].T[is_bar.T], stats

    def _forward_backward(
        self, density: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run scaled forward-backward on all series at once. Axes are (step, series, state)."""
        forward = np.empty_like(density)
        backward = np.ones_like(density)
        scale = np.empty_like(density[..., :1])
        prior = self.start
        for step in range(len(density)):
            joint = prior * density[step]
            scale[step] = joint[:, :1] + joint[:, 1:]
            forward[step] = joint / scale[step]
            prior = forward[step] @ self.transition
        for step in range(len(density) - 1, 0, -1):
            backward[step - 1] = (
                density[step] * backward[step] / scale[step]
            ) @ self.transition.T
        return forward, backward, scale


def label_regimes(bars: DataFrame, model_dir: str) -> DataFrame:
    """Label each bar with its ``regime`` and ``turbulent_probability``, using the full history.

    A bar without a valid return (a first bar, a bad print, a split) has a null ``log_return``, and
    its label is inferred from neighbouring bars. The model is stored under ``model_dir``.
    """
    series = materialize(
        collect_series(_compute_scaled_returns(bars), "log_return", "move")
    )
    with cached(series.select("move")) as scaled_returns:
        model = fit(scaled_returns)
    store(_model_to_dataframe(bars.sparkSession, model), model_dir, "regime_model")

    probability_col = "turbulent_probability"
    scored = series.mapInArrow(
        partial(_add_state_probabilities, model=model, name=probability_col),
        to_ddl({**dict(series.dtypes), probability_col: "array<double>"}),
    )
    regime = F.when(F.col(probability_col) > 0.5, STATES[1]).otherwise(STATES[0])
    exploded_bars = F.inline(F.arrays_zip("date", "log_return", probability_col))
    return scored.select(*LISTING_KEY, exploded_bars).withColumn("regime", regime)


def fit(scaled_returns: DataFrame) -> RegimeModel:
    """Fit the model to the scaled return series in the array column ``move``."""
    model = RegimeModel.first_guess()
    best_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        stats = _compute_sufficient_stats(scaled_returns, model)
        if stats is None or not stats.moves.any():
            return model
        model = RegimeModel.from_evidence(stats)
        log_likelihood = stats.log_likelihood.item() / stats.moves.sum()
        if log_likelihood - best_log_likelihood < _CONVERGENCE_TOLERANCE:
            return model
        best_log_likelihood = log_likelihood
    log.warning("the regime model was still improving after %d passes", _MAX_ITERATIONS)
    return model


def _compute_scaled_returns(bars: DataFrame) -> DataFrame:
    price = F.when(is_valid_price(F.col("close")), F.col("close"))
    prior_window = ordered_listing_window().rowsBetween(Window.unboundedPreceding, -1)
    # A constant-price listing has a scale of 0, so keep its zero returns, which count as calm.
    scaled_return = F.coalesce(F.try_divide("log_return", "typical"), "log_return")
    return (
        bars.withColumn(
            "change", F.log(price / F.last(price, ignorenulls=True).over(prior_window))
        )
        .withColumn("log_return", null_if_jump(F.col("change")))
        .withColumn("typical", F.avg(F.abs("log_return")).over(listing_window()))
        .withColumn("move", scaled_return)
    )


def _compute_sufficient_stats(
    scaled_returns: DataFrame, model: RegimeModel
) -> SufficientStats | None:
    field_sizes = dict(zip(SufficientStats._fields, (2, 4, 2, 2, 1)))

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SERIES_PER_BATCH):
            _, stats = model.smooth(batch["move"])
            yield pa.RecordBatch.from_pylist([stats._asdict()])

    sum_exprs = (
        f"array({', '.join(f'sum({name}[{i}])' for i in range(size))})"
        for name, size in field_sizes.items()
    )
    partials = scaled_returns.mapInArrow(
        compute_batch_stats, to_ddl(dict.fromkeys(field_sizes, "array<double>"))
    )
    totals = partials.selectExpr(*sum_exprs).first()
    return None if None in totals[0] else SufficientStats(*map(np.array, totals))


def _add_state_probabilities(
    batches: Iterator[pa.RecordBatch], model: RegimeModel, name: str
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SERIES_PER_BATCH):
        probabilities, _ = model.smooth(batch["move"])
        offsets = np.append(0, np.cumsum(batch["move"].value_lengths()))
        yield batch.append_column(
            name, pa.ListArray.from_arrays(offsets, np.clip(probabilities, 0, 1))
        )


def _model_to_dataframe(spark: SparkSession, model: RegimeModel) -> DataFrame:
    schema = {"state": "string", "start": "double", "stay": "double", "scale": "double"}
    rows = zip(STATES, model.start, np.diag(model.transition), np.sqrt(model.variance))
    return create_literal_df(spark, (dict(zip(schema, row)) for row in rows), schema)

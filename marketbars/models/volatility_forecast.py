"""Forecast volatility 20 bars ahead with one log-log linear regression per market."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import TOLERANCE, is_finite
from marketbars.marts.listings import ordered_listing_window
from marketbars.models.moments import Moments, compute_moments_by_market
from marketbars.runtime import materialize, create_literal_df
from marketbars.schemas import BAR_KEY
from marketbars.storage.table import store

HORIZON = 20

_FEATURES = ["log_now", "log_before"]
_COEFFICIENTS_SCHEMA = {
    "market": "string",
    "intercept": "double",
    "weight_now": "double",
    "weight_before": "double",
}


def forecast_volatility(
    volatility_df: DataFrame, split_date: date, model_dir: str
) -> DataFrame:
    """Train on data available before ``split_date`` and predict for rows on or after that date.

    The coefficients are written to ``model_dir`` and read back for scoring. Markets without a
    unique least-squares solution have no coefficients and get null predictions.
    """
    examples_df = materialize(_build_examples(volatility_df))
    train_df = examples_df.filter(
        (F.col("target_date") < split_date) & F.col("log_target").isNotNull()
    )
    coefficient_rows = [
        dict(zip(_COEFFICIENTS_SCHEMA, (market, *_fit_least_squares(moments))))
        for market, moments in compute_moments_by_market(
            train_df, [*_FEATURES, "log_target"]
        ).items()
        if moments.has_full_rank(len(_FEATURES))
    ]
    coefficients_df = store(
        create_literal_df(
            examples_df.sparkSession, coefficient_rows, _COEFFICIENTS_SCHEMA
        ),
        model_dir,
        "volatility_coefficients",
    )
    prediction = F.expr(
        "exp(intercept + weight_now * log_now + weight_before * log_before)"
    )
    return (
        examples_df.filter(F.col("date") >= split_date)
        # Safe to broadcast: one row per market.
        .join(F.broadcast(coefficients_df), "market", "left").select(
            *BAR_KEY, prediction.alias("predicted_volatility"), "actual_volatility"
        )
    )


def _build_examples(volatility_df: DataFrame) -> DataFrame:
    """Build the log-volatility features and target.

    Zero volatility has no logarithm and is treated as null, but those rows still count toward the
    lag and lead offsets.
    """
    volatility = F.col("volatility_20d")
    valid_volatility = F.when(
        is_finite(volatility) & (volatility > TOLERANCE), volatility
    )
    return (
        volatility_df.select(
            *BAR_KEY,
            F.log(valid_volatility).alias("log_now"),
            F.log(
                F.lag(valid_volatility, HORIZON).over(ordered_listing_window())
            ).alias("log_before"),
            F.lead(valid_volatility, HORIZON)
            .over(ordered_listing_window())
            .alias("actual_volatility"),
            F.lead("date", HORIZON).over(ordered_listing_window()).alias("target_date"),
        )
        .dropna(subset=_FEATURES)
        .withColumn("log_target", F.log("actual_volatility"))
    )


def _fit_least_squares(moments: Moments) -> list[float]:
    """Regress the last column on the others and return the intercept followed by the weights."""
    weights = np.linalg.solve(moments.covariance[:-1, :-1], moments.covariance[:-1, -1])
    return [moments.mean[-1] - weights @ moments.mean[:-1], *weights]

"""Logistic regression forecast of whether a listing's next bar will be a volume anomaly."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.marts.facts import SHORT_WINDOW_BARS
from marketbars.marts.listings import ordered_listing_window
from marketbars.runtime import materialize, create_literal_df
from marketbars.schemas import BAR_KEY
from marketbars.storage.table import store

log = logging.getLogger(__name__)

FEATURES = [
    "surge",
    "excess",
    "flagged",
    "previous_surge",
    "previously_flagged",
    "recent_share",
]

# Clip volume to within a factor of e^3 (about 20) of its baseline.
_MAX_SURGE = 3.0
_L2_PENALTY = 1e-3
_ROC_STEPS = 100_000
_MODEL_SCHEMA = {"term": "string", "coefficient": "double"}


@dataclass(frozen=True)
class Forecast:
    """The holdout set's ``predictions`` and a stored row of evaluation ``metrics``."""

    predictions: DataFrame
    metrics: DataFrame


def forecast_anomalies(
    volume_mart: DataFrame, split_date: date, model_dir: str
) -> Forecast:
    """Train on labels dated before ``split_date`` and score every row from that date on.

    The model is stored under ``model_dir``, and scoring uses the stored copy.
    """
    examples = materialize(build_examples(volume_mart))
    model = store(
        train(examples.filter(F.col("next_date") < split_date)),
        model_dir,
        "anomaly_model",
    )
    predictions = score(examples.filter(F.col("date") >= split_date), model)
    metrics = store(evaluate(predictions), model_dir, "anomaly_model_metrics")
    log.info("volume anomaly forecast, held out: %s", metrics.first())
    return Forecast(predictions, metrics)


def build_examples(volume_mart: DataFrame) -> DataFrame:
    """Build each row's ``FEATURES``, without lookahead, plus the next row's date and anomaly flag."""
    volume, baseline = (
        F.greatest(name, F.lit(0)) for name in ("volume", "avg_volume_20d_prior")
    )
    surge = F.greatest(
        F.lit(-_MAX_SURGE),
        F.least(F.lit(_MAX_SURGE), F.log1p(volume) - F.log1p(baseline)),
    )
    trailing_window = ordered_listing_window().rowsBetween(
        1 - SHORT_WINDOW_BARS, Window.currentRow
    )
    return volume_mart.withColumns(
        {"surge": surge, "flagged": F.col("is_volume_anomaly").cast("double")}
    ).select(
        *BAR_KEY,
        "surge",
        F.greatest("surge", F.lit(0.0)).alias("excess"),
        "flagged",
        F.lag("surge", 1, 0.0).over(ordered_listing_window()).alias("previous_surge"),
        F.lag("flagged", 1, 0.0)
        .over(ordered_listing_window())
        .alias("previously_flagged"),
        (F.sum("flagged").over(trailing_window) / SHORT_WINDOW_BARS).alias(
            "recent_share"
        ),
        F.lead("date").over(ordered_listing_window()).alias("next_date"),
        F.lead("is_volume_anomaly")
        .over(ordered_listing_window())
        .alias("next_is_anomaly"),
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the model and return it as rows of ``term`` and ``coefficient``.

    Falls back to an intercept-only model of the smoothed base rate if either class is missing.
    """
    label = F.col("next_is_anomaly")
    positives, negatives = examples.agg(F.count_if(label), F.count_if(~label)).first()
    if positives and negatives:
        training_df = examples.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            label.cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(training_df)
        terms = {
            "intercept": model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray())),
        }
    else:
        terms = {"intercept": math.log((positives + 1) / (negatives + 1))}
    rows = ({"term": term, "coefficient": value} for term, value in terms.items())
    return create_literal_df(examples.sparkSession, rows, _MODEL_SCHEMA)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict a ``probability`` for each row of ``build_examples``, using a model from ``train``."""
    weights = dict(model.select(*_MODEL_SCHEMA).collect())
    logit = F.lit(weights.pop("intercept"))
    for name, weight in sorted(weights.items()):
        logit += weight * F.col(name)
    return examples.select(
        *BAR_KEY, "next_is_anomaly", (1 / (1 + F.exp(-logit))).alias("probability")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean ``log_loss`` and ``roc_area`` (AUC) of the labelled predictions.

    The ROC curve uses a fixed number of bins, so the AUC is computed without sorting all rows.
    """
    label = F.col("next_is_anomaly")
    probability = F.col("probability")
    bins = (
        predictions.filter(label.isNotNull())
        .groupBy(F.floor(probability * _ROC_STEPS).alias("step"))
        .agg(
            F.count_if(label).cast("double").alias("hits"),
            F.count_if(~label).cast("double").alias("misses"),
            F.sum(_log_loss(label, probability)).alias("loss"),
        )
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    return bins.withColumn("wins", F.col("hits") * negatives_below).agg(
        F.zeroifnull(positives + negatives).cast("bigint").alias("labelled_rows"),
        (F.sum("loss") / (positives + negatives)).alias("log_loss"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("roc_area"),
    )


def _log_loss(label: Column, probability: Column) -> Column:
    return -F.log(F.when(label, probability).otherwise(1 - probability))

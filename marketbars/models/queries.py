"""Query entry points that run the models on a directory of input tables.

Fitted models are stored under ``model_dir``, which defaults to a new subdirectory of the session's
shared work directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketbars.marts import queries as marts
from marketbars.models import factors, imputation
from marketbars.models.anomaly_forecast import forecast_anomalies
from marketbars.models.clusters import cluster_listings
from marketbars.models.garch import fit_garch
from marketbars.models.outliers import compute_outlier_scores
from marketbars.models.regimes import label_regimes
from marketbars.models.volatility_forecast import forecast_volatility
from marketbars.runtime import new_work_dir
from marketbars.sources.inputs import Inputs

SPLIT_DATE = date(2024, 7, 1)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's loading on the leading common factor of its market's returns."""
    return factors.compute_factor_loadings(Inputs(spark, data_dir).closes())


def market_adjusted_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's volume with the expected volume for its listing and market day."""
    return factors.compute_market_adjusted_volume(Inputs(spark, data_dir).bars())


def bar_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar by its distance from its market's mean return, range and volume change."""
    return compute_outlier_scores(Inputs(spark, data_dir).bars())


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's GARCH(1,1) parameters and next-day volatility forecast."""
    return fit_garch(Inputs(spark, data_dir).closes())


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual volatility 20 bars ahead, for rows from ``split_date`` on."""
    model_dir = model_dir or new_work_dir(spark, "model")
    return forecast_volatility(marts.volatility(spark, data_dir), split_date, model_dir)


def volume_anomaly_forecast(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a volume anomaly on the next bar, for rows from ``split_date`` on."""
    model_dir = model_dir or new_work_dir(spark, "model")
    forecast = forecast_anomalies(
        marts.volume_anomaly(spark, data_dir), split_date, model_dir
    )
    return forecast.predictions


def symbol_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Group listings into four clusters by volatility and trading volume."""
    model_dir = model_dir or new_work_dir(spark, "model")
    return cluster_listings(Inputs(spark, data_dir).bars(), model_dir)


def volatility_regimes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Label each bar's volatility regime as calm or turbulent."""
    model_dir = model_dir or new_work_dir(spark, "model")
    return label_regimes(Inputs(spark, data_dir).closes(), model_dir)


def estimate_missing_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a close for each missing session from the same-day returns of similar listings."""
    inputs = Inputs(spark, data_dir)
    return imputation.estimate_missing_closes(inputs.closes(), inputs.holidays())

"""K-means clustering of listings by volatility and trading volume."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_finite
from marketbars.marts.listings import MIN_RETURNS, with_returns
from marketbars.runtime import cached, run_concurrently, materialize, create_literal_df
from marketbars.schemas import LISTING_KEY
from marketbars.storage.table import store

NUM_CLUSTERS = 4
FEATURES = ["log_volatility", "log_volume"]

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_SEEDS = (1, 2, 3)


def cluster_listings(
    bars: DataFrame, model_dir: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each listing's features and ``cluster``, numbered by ascending centroid volatility.

    The scaler parameters and the centroids, in standardised units, are stored under ``model_dir``.
    """
    spark = bars.sparkSession
    features = materialize(_build_listing_features(bars))
    scaler_df = store(_fit_scaler(features), model_dir, "cluster_scaling")
    scales = {row.feature: row for row in scaler_df.collect()}
    if not scales:
        return features.withColumn("cluster", F.lit(0))

    scaled = [
        (F.col(name) - scales[name].mean) * scales[name].factor for name in FEATURES
    ]
    with cached(
        features.select(array_to_vector(F.array(*scaled)).alias("features"))
    ) as vectors:
        estimators = (
            KMeans(k=num_clusters, seed=s, initSteps=5, maxIter=300, tol=1e-6)
            for s in _SEEDS
        )
        models = run_concurrently(
            spark, [partial(kmeans.fit, vectors) for kmeans in estimators]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())

    rows = (
        {"cluster": i, **dict(zip(FEATURES, centroid))}
        for i, centroid in enumerate(centroids)
    )
    schema = {"cluster": "int", **dict.fromkeys(FEATURES, "double")}
    store(create_literal_df(spark, rows, schema), model_dir, "cluster_centres")
    return features.withColumn("cluster", _nearest_centroid(scaled, centroids))


def _build_listing_features(bars: DataFrame) -> DataFrame:
    returns = F.col("daily_return")
    return (
        with_returns(bars)
        .groupBy(*LISTING_KEY)
        .agg(
            (
                (F.count(returns) >= MIN_RETURNS) & (F.min(returns) < F.max(returns))
            ).alias("telling"),
            F.log(F.stddev(returns)).alias("log_volatility"),
            F.log(F.avg("volume")).alias("log_volume"),
        )
        .filter(
            F.col("telling") & is_finite(F.col("log_volatility") + F.col("log_volume"))
        )
        .drop("telling")
    )


def _fit_scaler(features: DataFrame) -> DataFrame:
    """Return each feature's mean and scale factor: 1 / stddev, or 0 for a constant feature."""
    factor = F.when(
        F.min("value") < F.max("value"), F.try_divide(F.lit(1), F.stddev("value"))
    )
    return (
        features.unpivot([], FEATURES, "feature", "value")
        .groupBy("feature")
        .agg(F.avg("value").alias("mean"), F.zeroifnull(factor).alias("factor"))
    )


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(point, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

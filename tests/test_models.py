"""Tests that validate fitted models against brute-force fits and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.marts.queries import volume_anomaly
from marketbars.marts.staging import stage_bars
from marketbars.models import queries
from marketbars.models.anomaly_forecast import (
    FEATURES,
    build_examples,
    forecast_anomalies,
)
from marketbars.models.factors import compute_market_adjusted_volume
from marketbars.models.imputation import estimate_missing_closes
from marketbars.models.outliers import compute_outlier_scores
from marketbars.models.regimes import label_regimes
from marketbars.runtime import create_literal_df
from marketbars.schemas import BAR_KEY, LISTING_KEY, RAW_SCHEMA
from marketbars.sources.inputs import Inputs
from tests.builders import bar, series, collect_tuples, make_weekdays
from tests.comparison import assert_same_rows, run_sql_to_pandas


def to_pandas(frame):
    return frame.toArrow().to_pandas()


def load_listing_returns(data_dir):
    return run_sql_to_pandas(data_dir, "FROM {{listing_returns}} ORDER BY date")


def roc_area(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def reference_garch_loss(returns, alpha, beta):
    """Return the loss and next variance from the standard GARCH(1,1) recurrence.

    `alpha` and `beta` may be scalars or arrays.
    """
    long_run_variance = variance = np.mean(returns**2)
    total_loss = 0
    for daily_return in returns:
        total_loss = total_loss + np.log(variance) + daily_return**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * daily_return**2
            + beta * variance
        )
    return total_loss / len(returns), variance


def test_factor_loadings_match_full_svd(spark, data_dir, many_partitions):
    result = to_pandas(queries.market_factor_loadings(spark, data_dir)).set_index(
        LISTING_KEY
    )
    for market, returns in load_listing_returns(data_dir).groupby("market"):
        return_matrix = returns.pivot(
            index="date", columns="symbol", values="daily_return"
        )
        return_matrix = return_matrix.loc[
            :, (return_matrix.count() >= 60) & (return_matrix.nunique() > 1)
        ]
        vectors, singular_values, _ = np.linalg.svd(
            ((return_matrix - return_matrix.mean()) / return_matrix.std()).fillna(0).T
        )
        actual = result.loc[market]
        assert set(actual.index) == set(return_matrix.columns)
        expected_loadings = vectors[:, 0] * np.sign(vectors[:, 0].sum())
        np.testing.assert_allclose(
            actual.loading[return_matrix.columns], expected_loadings, atol=1e-10
        )
        np.testing.assert_allclose(
            actual.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
        )


def test_volume_fit_matches_least_squares_on_dummy_variables(spark, data_dir):
    result = to_pandas(queries.market_adjusted_volume(spark, data_dir))
    assert len(result) == len(
        run_sql_to_pandas(data_dir, "FROM {{union_markets}} WHERE volume > 0")
    )
    for _, bars in result.groupby("market"):
        design_matrix = pd.get_dummies(bars[["symbol", "date"]]).to_numpy(float)
        fitted = np.exp(
            design_matrix @ np.linalg.lstsq(design_matrix, np.log(bars.volume))[0]
        )
        np.testing.assert_allclose(bars.expected_volume, fitted, rtol=1e-9)
        np.testing.assert_allclose(bars.volume_ratio, bars.volume / fitted, rtol=1e-9)


def test_volume_fit_handles_listings_with_disjoint_dates(spark):
    rows = [
        bar("AABBC"[n], day, 1, volume=10**n) for n, day in enumerate(make_weekdays(5))
    ]
    result = to_pandas(
        compute_market_adjusted_volume(
            stage_bars(create_literal_df(spark, rows, RAW_SCHEMA))
        )
    )
    np.testing.assert_allclose(result.volume_ratio, np.ones(5))


def test_singular_covariance_gives_null_scores(spark):
    zero_range_df = stage_bars(
        create_literal_df(spark, series("A", [1, 3, 2, 5, 4, 7]), RAW_SCHEMA)
    )
    assert (
        collect_tuples(compute_outlier_scores(zero_range_df), "score", "is_outlier")
        == [(None, None)] * 5
    )


def test_volatility_forecast_requires_training_data(spark, awkward_dir, tmp_path):
    forecast_df = queries.volatility_forecast(
        spark, awkward_dir, date(2020, 1, 1), str(tmp_path)
    )
    assert set(collect_tuples(forecast_df, "predicted_volatility")) == {(None,)}
    queries.volatility_forecast(spark, awkward_dir, model_dir=str(tmp_path))
    assert set(pd.read_parquet(tmp_path / "volatility_coefficients").market) == {
        "VN",
        "INTL",
    }


def test_garch_fit_reaches_grid_search_optimum(spark, data_dir):
    alphas, betas = (
        np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    )
    returns_by_listing = (
        load_listing_returns(data_dir).groupby(LISTING_KEY).daily_return
    )
    eligible_returns = {
        key: r.to_numpy() for key, r in returns_by_listing if len(r) >= 252 and r.any()
    }
    fits = queries.garch_volatility(spark, data_dir).collect()
    assert {(fit.market, fit.symbol) for fit in fits} == set(eligible_returns)
    for fit in fits:
        returns = eligible_returns[fit.market, fit.symbol]
        loss, variance = reference_garch_loss(returns, fit.alpha, fit.beta)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        assert (fit.loss, fit.next_volatility**2) == pytest.approx(
            (loss, variance), rel=1e-10
        )
        assert fit.long_run_variance == pytest.approx(np.mean(returns**2))
        assert loss <= reference_garch_loss(returns, alphas, betas)[0].min() + 1e-4


def test_clusters_converge_and_outperform_volatility_quartiles(
    spark, data_dir, tmp_path
):
    result = to_pandas(
        queries.symbol_clusters(spark, data_dir, str(tmp_path))
    ).set_index(LISTING_KEY)
    expected = run_sql_to_pandas(
        data_dir,
        """SELECT market, symbol, stddev(daily_return) AS spread, avg(volume) AS size
           FROM {{priced_bars}} GROUP BY ALL
           HAVING count(daily_return) >= 60 AND spread > 0 AND size > 0""",
    ).set_index(LISTING_KEY)
    features = result[["log_volatility", "log_volume"]]
    np.testing.assert_allclose(features.sort_index(), np.log(expected.sort_index()))

    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    quartiles = pd.qcut(scaled.log_volatility, 4, labels=False)
    baseline_cost = (
        ((scaled - scaled.groupby(quartiles).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (distances.min(axis=1) ** 2).sum() < baseline_cost
    saved_centroids = (
        pd.read_parquet(tmp_path / "cluster_centres").set_index("cluster").sort_index()
    )
    np.testing.assert_allclose(saved_centroids, centroids, atol=1e-2)


def test_anomaly_forecast_outperforms_base_rate_on_held_out_data(
    spark, sample_dir, tmp_path
):
    anomaly_df = volume_anomaly(spark, sample_dir)
    forecast = forecast_anomalies(anomaly_df, queries.SPLIT_DATE, str(tmp_path))
    mart = run_sql_to_pandas(
        sample_dir,
        """SELECT *, lead(is_volume_anomaly) OVER days AS outcome,
                  lead(date) OVER days AS next_date,
                  if(avg_volume_20d_prior > 0, volume / avg_volume_20d_prior, 0) AS ratio
           FROM {{volume_anomaly}} WINDOW days AS (PARTITION BY market, symbol ORDER BY date)
           QUALIFY outcome IS NOT NULL""",
    )
    held_out = mart.merge(to_pandas(forecast.predictions), on=BAR_KEY)
    assert len(held_out) == (mart.date >= queries.SPLIT_DATE).sum()
    assert (held_out.outcome == held_out.next_is_anomaly).all()

    labels = held_out.outcome
    base_rate = mart.outcome[mart.next_date < queries.SPLIT_DATE].mean()
    loss = log_loss(labels, held_out.probability)
    auc = roc_area(labels, held_out.probability)
    assert loss < log_loss(labels, base_rate)
    assert auc >= roc_area(labels, held_out.ratio) - 0.02
    assert forecast.metrics.first() == pytest.approx(
        (len(held_out), loss, auc), abs=1e-3
    )


def test_anomaly_features_have_no_lookahead_bias(spark, awkward_dir):
    mart_df = volume_anomaly(spark, awkward_dir)
    is_before_split = F.col("date") < queries.SPLIT_DATE
    columns = [*BAR_KEY, *FEATURES]
    past_only_df = build_examples(mart_df.where(is_before_split)).select(columns)
    assert_same_rows(
        build_examples(mart_df).where(is_before_split).select(columns), past_only_df
    )


@pytest.mark.parametrize("split_day", [date(2020, 1, 1), queries.SPLIT_DATE])
def test_anomaly_probability_is_valid_with_and_without_training_data(
    spark, awkward_dir, split_day
):
    probabilities = to_pandas(
        queries.volume_anomaly_forecast(spark, awkward_dir, split_day)
    ).probability
    assert len(probabilities) and probabilities.between(0, 1).all()


def test_regimes_are_recovered_regardless_of_listing_volatility_scale(
    spark, tmp_path, many_partitions
):
    rng, rows, true_states = np.random.default_rng(0), [], {}
    for i in range(12):
        is_turbulent = np.cumsum(rng.random(200 + 10 * i) < 0.03) % 2 == 1
        log_returns = rng.normal(0, np.where(is_turbulent, 3, 1) * 0.002 * (i + 1))
        bars = series(f"S{i}", 100 * np.exp(np.cumsum(log_returns)))
        bars[50]["close"] *= 10
        bars[90]["close"] = np.nan
        rows += bars
        true_states |= {
            (row["symbol"], row["date"]): state
            for row, state in zip(bars, is_turbulent)
        }
    labelled = label_regimes(
        stage_bars(create_literal_df(spark, rows, RAW_SCHEMA)), str(tmp_path)
    ).collect()
    assert len(labelled) == len(rows)
    assert (
        np.mean(
            [
                (r.regime == "turbulent") == true_states[r.symbol, r.date]
                for r in labelled
            ]
        )
        > 0.88
    )
    assert pd.read_parquet(tmp_path / "regime_model").stay.between(0.94, 0.99).all()


def test_every_bar_is_assigned_a_regime(spark, data_dir):
    result = to_pandas(queries.volatility_regimes(spark, data_dir))
    assert len(result) == len(run_sql_to_pandas(data_dir, "FROM {{union_markets}}"))
    assert result.turbulent_probability.between(0, 1).all()
    mean_abs_returns = result.log_return.abs().groupby(result.regime).mean()
    assert mean_abs_returns["turbulent"] > 1.5 * mean_abs_returns["calm"]


def test_imputed_closes_outperform_forward_fill_and_interpolation(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    is_held_out = F.pmod(F.xxhash64(*BAR_KEY), F.lit(20)) == 0
    estimates_df = estimate_missing_closes(
        inputs.bars().where(~is_held_out), inputs.holidays()
    )
    bars = to_pandas(
        inputs.bars().where("close > 0").withColumn("hidden", is_held_out).sort("date")
    )
    observed_log_closes = (
        np.log(bars.close).mask(bars.hidden).groupby([bars.market, bars.symbol])
    )
    bars["interpolated"] = np.exp(observed_log_closes.transform(pd.Series.interpolate))
    held_out = bars[bars.hidden].merge(to_pandas(estimates_df), on=BAR_KEY)
    predictions = held_out[["estimated_close", "interpolated", "last_close"]]
    errors = np.log(predictions.div(held_out.close, axis=0)).abs().median()
    assert len(held_out) > 1000
    assert errors.estimated_close < 0.9 * errors.interpolated < 0.9 * errors.last_close


def test_imputes_exactly_the_missing_sessions(spark, data_dir):
    result = to_pandas(queries.estimate_missing_closes(spark, data_dir))
    missing = run_sql_to_pandas(
        data_dir, "FROM {{fill_missing_sessions}} WHERE is_filled"
    )
    matched = result.merge(missing, on=BAR_KEY, validate="one_to_one")
    assert len(matched) == len(result) == len(missing)
    assert (matched.last_close == matched.close).all()
    assert (np.isfinite(result.estimated_close) & (result.estimated_close > 0)).all()

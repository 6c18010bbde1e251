"""Test that approximate queries stay within their stated error bounds of the exact results."""

from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from marketbars.analytics import queries
from marketbars.analytics.peers import find_nearest_peers
from marketbars.analytics.sketches import PERCENTILES
from marketbars.marts.listings import listing_returns
from marketbars.sources.inputs import Inputs
from tests.comparison import run_sql_to_pandas


def exact_cosine_similarities(data_dir):
    """Return the cosine similarity of each ordered pair of distinct eligible listings per market."""
    similarities = {}
    for market, returns in run_sql_to_pandas(
        data_dir, "FROM {{listing_returns}}"
    ).groupby("market"):
        matrix = returns.pivot(index="symbol", columns="date", values="daily_return")
        matrix = matrix[
            (matrix.count(axis=1) >= 60) & (matrix.abs().sum(axis=1) > 0)
        ].fillna(0)
        unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
        for symbol, row in (unit_vectors @ unit_vectors.T).iterrows():
            similarities[market, symbol] = row.drop(symbol)
    return similarities


def test_quantiles_are_within_rank_error(spark, data_dir):
    returns = (
        run_sql_to_pandas(
            data_dir,
            "SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period FROM {{listing_returns}}",
        )
        .groupby(["market", "period"])
        .daily_return
    )
    result = queries.approx_return_quantiles(spark, data_dir).collect()
    assert len(result) == returns.ngroups
    for row in result:
        values = np.sort(returns.get_group((row.market, row.period)))
        assert row.return_count == len(values)
        for column, quantile in PERCENTILES.items():
            ranks = np.flatnonzero(values == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_active_symbol_counts_are_within_five_percent(spark, data_dir):
    active_bars = run_sql_to_pandas(data_dir, "FROM raw_ohlcv WHERE volume > 0")
    symbols_by_day = active_bars.groupby(["source", "date"]).symbol.agg(list)
    result = queries.approx_active_symbols(spark, data_dir).collect()
    assert len(result) == len(symbols_by_day)
    for row in result:
        assert row.active_rows == len(symbols_by_day[row.source, row.date])
        for column, days in {
            "symbols_1d": 1,
            "symbols_30d": 30,
            "symbols_to_date": 9999,
        }.items():
            window = symbols_by_day[row.source].loc[
                row.date - timedelta(days - 1) : row.date
            ]
            exact_count = len(set().union(*window))
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_heavy_hitters_have_exact_counts(spark, data_dir):
    rows = run_sql_to_pandas(data_dir, "FROM {{checked_rows}} WHERE symbol IS NOT NULL")
    totals = Counter(rows.source)
    counts = Counter(zip(rows.source, rows.symbol))
    expected = {
        (*key, n, totals[key[0]])
        for key, n in counts.items()
        if 200 * n >= totals[key[0]]
    }
    assert (
        set(map(tuple, queries.approx_heavy_symbols(spark, data_dir).collect()))
        == expected
    )


def assert_close_peer_recall(rows, exact_similarities, least_pairs):
    expected = {
        (*listing, peer)
        for listing, peer_similarities in exact_similarities.items()
        for peer, similarity in peer_similarities.nlargest(5).items()
        if similarity >= 0.7
    }
    actual = {tuple(row[:3]) for row in rows}
    assert len(expected) > least_pairs and len(expected & actual) >= 0.9 * len(expected)


def test_peers_are_ranked_by_exact_similarity(spark, data_dir):
    exact_similarities = exact_cosine_similarities(data_dir)
    rows = (
        queries.approx_nearest_peers(spark, data_dir)
        .sort("market", "symbol", "place")
        .collect()
    )
    assert_close_peer_recall(rows, exact_similarities, least_pairs=0)
    for listing, peers in groupby(rows, key=lambda row: row[:2]):
        _, _, peer_symbols, ranks, similarities = zip(*peers)
        assert ranks == (1, 2, 3, 4, 5)[: len(set(peer_symbols))]
        assert similarities == pytest.approx(
            list(exact_similarities[listing][list(peer_symbols)]), abs=1e-12
        )
        assert list(similarities) == sorted(similarities, reverse=True)


@pytest.mark.parametrize("options", [{}, {"bucket_size": 16}])
def test_lsh_search_recall_is_at_least_ninety_percent(spark, data_root, options):
    data_dir = str(data_root / "sf0.1")
    peers_df = find_nearest_peers(
        listing_returns(Inputs(spark, data_dir).closes()), **options
    )
    assert_close_peer_recall(
        peers_df.collect(), exact_cosine_similarities(data_dir), least_pairs=100
    )

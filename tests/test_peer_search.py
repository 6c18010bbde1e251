"""Tests that peer search does not replicate each series per hash table, using synthetic returns."""

import numpy as np

from marketbars.analytics import peers
from marketbars.runtime import create_literal_df
from tests.builders import collect_tuples, make_weekdays
from tests.work import shuffle_totals

RETURN_SCHEMA = {
    "market": "string",
    "symbol": "string",
    "date": "date",
    "daily_return": "double",
}


def test_block_search_matches_bucket_search_with_less_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(5)
    days = make_weekdays(200)
    factors = rng.standard_normal((15, len(days)))
    rows = [
        dict(zip(RETURN_SCHEMA, (market, f"S{i}", day, value)))
        for market, num_symbols in {"VN": 90, "INTL": 7}.items()
        for i in range(num_symbols)
        for day, value in zip(
            days[i:], factors[i % 15] + rng.standard_normal(len(days))
        )
    ]
    returns_df = create_literal_df(spark, rows, RETURN_SCHEMA)

    def run_search(**options):
        with shuffle_totals(spark) as metrics:
            peers_df = peers.find_nearest_peers(
                returns_df, bucket_size=4, design_similarity=0.5, **options
            )
            return [
                (*row[:-1], round(row[-1], 9)) for row in collect_tuples(peers_df, "*")
            ], metrics

    block_peers, block_metrics = run_search()
    assert run_search(min_similarity=0.15)[0] == [
        row for row in block_peers if row[-1] >= 0.15
    ]
    monkeypatch.setattr(peers.Hashing, "is_dense", False)
    bucket_peers, bucket_metrics = run_search()
    assert len(block_peers) > 400 and block_peers == bucket_peers
    assert block_metrics["bytes"] < bucket_metrics["bytes"] / 2

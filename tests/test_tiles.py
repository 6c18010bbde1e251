"""Tests that all-pairs shuffle volume does not grow with tile count, using synthetic series."""

import random

import pytest

from marketbars.analytics.correlation import comovement_groups, correlated_pairs
from marketbars.marts.staging import stage_closes
from marketbars.runtime import create_literal_df
from marketbars.schemas import RAW_SCHEMA
from tests.builders import series, collect_tuples
from tests.work import shuffle_totals


@pytest.mark.parametrize("analysis", [correlated_pairs, comovement_groups])
def test_shuffle_does_not_grow_with_the_number_of_blocks(spark, analysis):
    rng, rows = random.Random(3), []
    for i in range(20):
        closes = [rng.uniform(9, 11) for _ in range(200 + i)]
        rows += series(f"A{i}", closes) + series(f"B{i}", closes[:-30])
    bars_df = stage_closes(create_literal_df(spark, rows, RAW_SCHEMA))
    results = []
    shuffle_bytes = []
    for block_size in (40, 2):
        with shuffle_totals(spark) as shuffle_metrics:
            results.append(
                collect_tuples(
                    analysis(bars_df, block_size=block_size).drop("correlation"), "*"
                )
            )
        shuffle_bytes.append(shuffle_metrics["bytes"])
    assert len(results[0]) >= 20 and results[0] == results[1]
    assert shuffle_bytes[1] < 1.5 * shuffle_bytes[0]


def test_comovement_groups_stages_bars_only_once(spark):
    rng = random.Random(4)
    closes = [rng.uniform(9, 11) for _ in range(100)]
    rows = [row for i in range(40) for row in series(f"A{i:02}", closes)]
    rows += series("FLAT", [5] * 100) + series("NEW", [5]) + series("UNPRICED", [0, -1])
    bars_df = stage_closes(create_literal_df(spark, rows, RAW_SCHEMA))
    with shuffle_totals(spark) as shuffle_metrics:
        groups = collect_tuples(
            comovement_groups(bars_df), "symbol", "group_symbol", "group_size", "links"
        )
    expected_correlated = [(f"A{i:02}", "A00", 40, 39) for i in range(40)]
    assert groups == [
        *expected_correlated,
        ("FLAT", "FLAT", 1, 0),
        ("NEW", "NEW", 1, 0),
    ]
    assert shuffle_metrics["rows"] < 2.5 * len(rows)

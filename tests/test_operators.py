"""Tests that compare generic operators with plain Python, on groups spanning many partitions."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.analytics.correlation import (
    LinkRule,
    comovement_groups,
    correlated_pairs,
    assign_blocks_by_angle,
)
from marketbars.equivalent_sql import load_statement
from marketbars.marts.staging import stage_closes
from marketbars.operators import ordering
from marketbars.operators.asof import with_next_match
from marketbars.operators.components import find_connected_components
from marketbars.runtime import create_literal_df
from marketbars.schemas import RAW_SCHEMA
from marketbars.sources.inputs import Inputs
from marketbars.sources.queries import bar_revision_history
from tests.builders import series, collect_tuples
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def groups():
    """Return sorted values per group. One skewed group has most of the rows and many ties."""
    rng = random.Random(3)
    sizes = {"hot": 500, "even": 4, "odd": 5, "single": 1}
    return {
        name: sorted(rng.choice([0.0, rng.random()]) for _ in range(size))
        for name, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        {"name": n, "value": v, "id": i}
        for n in groups
        for i, v in enumerate(groups[n])
    ]
    random.Random(4).shuffle(records)
    return create_literal_df(
        spark, records, {"name": "string", "value": "double", "id": "int"}
    )


def test_positions_and_medians(rows, groups):
    ranked_df = ordering.with_position(rows, ["name"], ["value", "id"])
    for row in ranked_df.collect():
        assert (row.position, row.group_size) == (row.id + 1, len(groups[row.name]))
    medians_df = ranked_df.groupBy("name").agg(ordering.median_by_position("value"))
    assert dict(medians_df.collect()) == {
        name: statistics.median(groups[name]) for name in groups
    }


def test_skewed_group_is_split_and_lag_lead_cross_slice_boundaries(rows, groups):
    sliced_df = ordering.sort_into_slices(rows, ["name"], ["id"])
    assert (
        max(
            count
            for _, count in sliced_df.groupBy(ordering.SLICE_COLUMN).count().collect()
        )
        < 150
    )
    for row in ordering.with_lag_and_lead(
        sliced_df, ["name"], ["id"], F.col("id")
    ).collect():
        ids = [None, *range(len(groups[row.name])), None]
        assert (row.previous, row.following) == (ids[row.id], ids[row.id + 2])
        assert (row.position, row.group_size) == (row.id + 1, len(groups[row.name]))


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 150)), (200, 200)]
    schema = {"graph": "int", "a": "int", "b": "int"}
    edges_df = create_literal_df(
        spark, ({"graph": 1, "a": a, "b": b} for a, b in edges), schema
    )
    roots = dict(
        collect_tuples(find_connected_components(edges_df, ["graph"]), "node", "root")
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(101, 151), 100
    )


def test_next_match(spark):
    rng = random.Random(6)
    times = [
        datetime(2024, 3, 10, 2) + timedelta(milliseconds=250 * n) for n in range(60)
    ]
    events = {
        (rng.choice("aaab"), rng.choice(times), rng.random() < 0.3) for _ in range(150)
    }
    schema = {"key": "string", "at": "timestamp_ntz", "hit": "boolean"}
    events_df = create_literal_df(
        spark, (dict(zip(schema, event)) for event in events), schema
    )
    matched = with_next_match(events_df, ["key"], "at", F.col("hit"), "next").collect()
    assert len(matched) == len(events)
    for row in matched:
        candidate_times = [
            ts
            for key, ts, is_match in events
            if is_match and key == row.key and ts >= row.at
        ]
        assert row.next == min(candidate_times, default=None)


@pytest.mark.parametrize("search", [correlated_pairs, comovement_groups])
def test_small_block_size_finds_all_pairs(spark, data_dir, search):
    actual_df = search(Inputs(spark, data_dir).closes(), block_size=4)
    assert_same_rows(actual_df, run_sql(data_dir, load_statement(search.__name__)))


def test_pruning_distant_blocks_finds_all_pairs(spark):
    rng, rows = np.random.default_rng(8), []
    market_returns = rng.normal(0, 0.01, 90)
    for i, beta in enumerate(rng.choice([4, 4, 2, 0, -4], 70)):
        bars = series(
            f"S{i:02}", np.cumprod(1 + beta * market_returns + rng.normal(0, 0.01, 90))
        )
        rows += [row for row in bars if i < 60 or rng.random() > 0.05]
    closes_df = stage_closes(create_literal_df(spark, rows, RAW_SCHEMA))
    partners_by_block = dict(
        collect_tuples(
            assign_blocks_by_angle(closes_df, LinkRule(), 5), "block", "partners"
        )
    )
    assert (
        sum(map(len, partners_by_block.values())) < 0.85 * len(partners_by_block) ** 2
    )

    bars_pdf = pd.DataFrame(rows)
    bars_pdf["move"] = bars_pdf.groupby("symbol").close.pct_change()
    corr_matrix = bars_pdf.pivot(index="date", columns="symbol", values="move").corr(
        min_periods=60
    )
    expected_pairs = [
        (a, b)
        for a in corr_matrix
        for b in corr_matrix
        if a < b and corr_matrix[a][b] >= 0.8
    ]
    assert (
        collect_tuples(
            correlated_pairs(closes_df, block_size=5), "symbol_a", "symbol_b"
        )
        == expected_pairs
    )


def test_revision_history_is_independent_of_partitioning(spark, awkward_dir):
    expected = run_sql(awkward_dir, load_statement("bar_revision_history"))
    assert_same_rows(bar_revision_history(spark, awkward_dir), expected)

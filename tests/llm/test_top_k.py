"""Test the bit-sliced top-k search against a brute-force ranking by inner product."""

import math

import pytest

from marketbars.llm.top_k import build_index, quantise, search
from marketbars.runtime import create_literal_df
from tests.builders import collect_tuples
from tests.llm.builders import add_dirty_data

INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan],
    [math.inf, 1.0],
    [-math.inf],
    [1e30],
]


def make_quantised_vectors(spark, embeddings):
    rows = [
        {"vec_id": i - 5, "embedding": vector} for i, vector in enumerate(embeddings)
    ]
    df = create_literal_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )
    return quantise(add_dirty_data(df))


@pytest.mark.parametrize(
    ("values", "block_rows"),
    [([-0.001, 0.0, 0.001], 8192), ([-900.5, -0.3, -1e-9, 0.25, 0.7, 5000.0], 40)],
)
def test_search_matches_brute_force(spark, rng, values, block_rows):
    embeddings = [
        rng.choices(values, k=rng.choice([9, 9, 9, 4, 12])) for _ in range(200)
    ]
    embeddings += [[], [0.0] * 9, *embeddings[:15]]
    vectors_df = make_quantised_vectors(spark, embeddings + INVALID_EMBEDDINGS)
    result_df = search(
        build_index(vectors_df, block_rows), vectors_df, k=7, block_rows=50
    )

    quantised = {
        i - 5: [math.floor(1024 * x) for x in row] for i, row in enumerate(embeddings)
    }
    expected = []
    for query_id, query_vector in quantised.items():
        scores = {
            vec_id: sum(map(math.prod, zip(query_vector, row)))
            for vec_id, row in quantised.items()
        }
        top_ids = sorted(
            quantised.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(collect_tuples(result_df, "*")) == expected


def test_search_with_fewer_than_k_candidates(spark):
    vectors_df = make_quantised_vectors(spark, [[1.0], [-1.0], None])
    result_df = search(build_index(vectors_df), vectors_df)
    assert sorted(collect_tuples(result_df, "*")) == [
        (-5, 1, -4, -(2**20)),
        (-4, 1, -5, -(2**20)),
    ]

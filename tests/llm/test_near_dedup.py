"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import queries
from marketbars.llm.near_dedup import _Forest, find_near_duplicates
from marketbars.llm.shingles import SimilarityConfig, ParitySketches
from tests.llm.brute_force import near_duplicate_components, shingle_set
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    add_dirty_data,
    generate_text,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.random()}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def assert_matches_brute_force(result_df, texts, threshold_pct):
    expected = near_duplicate_components(texts, threshold_pct)
    assert collect_by_id(result_df, "n_shingles", "component_id", "kept") == {
        doc_id: (n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in enumerate(expected)
    }


@pytest.mark.parametrize(("region_docs", "tile_docs"), [(64, 1024), (2, 16)])
def test_dense_cluster_near_threshold_matches_brute_force(
    spark, rng, region_docs, tile_docs
):
    base_text = generate_text(rng, 200)
    chain = [generate_text(rng, 200)]
    long_text = generate_text(rng, 60_000)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(150)
    ]
    short_texts = [
        "Ab Cd",
        "ab\ncd",
        "É x",
        "é x",
        "a a a a",
        "a a a a a",
        "a a a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *variants,
        *variants[:5],
        *short_texts,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        add_dirty_data(make_documents_df(spark, texts)),
        SimilarityConfig(0.85),
        region_docs,
        tile_docs,
    )
    assert_matches_brute_force(result_df, texts, 85)


def test_dense_cluster_is_merged_before_tiled_comparison(spark, rng, monkeypatch):
    base_text = generate_text(rng, 400)
    original_method = _Forest._strangers
    candidate_counts = []

    def record_candidate_count(*args):
        candidates_df = original_method(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    # Synthetic pairs: each text is most similar to its counterpart, but also matches all others.
    variants = [apply_random_edits(rng, base_text, 1) for _ in range(150)]
    texts = [*variants, *(f"{text} end" for text in variants)]
    monkeypatch.setattr(_Forest, "_strangers", record_candidate_count)
    assert_matches_brute_force(
        find_near_duplicates(make_documents_df(spark, texts), SimilarityConfig(0.85)),
        texts,
        85,
    )
    assert sum(candidate_counts) < len(texts)


def test_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
        make_numbered_words(200, 304),
        make_numbered_words(200, 288),
    ]
    actual = collect_by_id(
        find_near_duplicates(make_documents_df(spark, texts), SimilarityConfig(0.85)),
        "component_id",
    )
    assert actual == {0: 0, 1: 0, 2: 2, 3: 3}


def test_sketches_give_lower_bound_on_symmetric_difference(rng):
    base_text = generate_text(rng, 600)
    texts = [
        apply_random_edits(rng, base_text[: rng.randint(100, len(base_text))], 3)
        for _ in range(30)
    ]
    batch = pa.record_batch(
        {"doc_id": range(30), "data": [text.encode() for text in texts]}
    )
    left, right = np.triu_indices(30)
    lower_bounds = ParitySketches(
        pa.array(SimilarityConfig().sign(batch)["sketch"])
    ).least_difference(left, right)
    shingle_sets = list(map(shingle_set, texts))
    exact_differences = np.array(
        [len(shingle_sets[i] ^ shingle_sets[j]) for i, j in zip(left, right)]
    )
    assert (
        lower_bounds <= exact_differences
    ).all() and lower_bounds.sum() > 0.5 * exact_differences.sum()


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    assert_matches_brute_force(
        queries.near_duplicate_groups(spark, sample_dir), sample_texts, 85
    )

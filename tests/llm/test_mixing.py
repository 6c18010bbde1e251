"""Tests for source mixing: hand-computed token quotas and the seeded sampling that fills them."""

from dataclasses import replace
from itertools import accumulate

import pytest

from marketbars.llm.mixing import (
    Mixture,
    compute_leaf_quotas,
    mix_sources,
    count_document_tokens,
)
from tests.builders import collect_tuples
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents_df, add_dirty_data

AVAILABLE_TOKENS = {
    ("en", "a"): 10,
    ("en", "b"): 1000,
    ("de", "a"): 40,
    ("en", "shelf"): 1000,
}
NESTED_MIXTURE = Mixture(
    weights={("web",): 3, ("web", "en"): 2},
    domains={"shelf": "books"},
    max_epochs=1,
    tokens=0,
)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"tokens": 40}, [10, 10, 10, 10]),
        # An exhausted source's shortfall is reallocated only to its sibling.
        ({"tokens": 120}, [10, 50, 30, 30]),
        # An exhausted language's shortfall is reallocated within its domain, so books stay at 25%.
        ({"tokens": 400}, [10, 250, 40, 100]),
        ({"tokens": 1600}, [10, 1000, 40, 550]),
        ({"tokens": 9999}, [10, 1000, 40, 1000]),
        ({"tokens": 400, "max_epochs": 2}, [20, 200, 80, 100]),
        (
            {"tokens": 7, "weights": {("books",): 0, ("web", "de", "a"): 0}},
            [4, 3, None, None],
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, changes, expected):
    rows = [
        {"text": "w " * n, "lang": leaf[0], "source": leaf[1]}
        for leaf, n in AVAILABLE_TOKENS.items()
    ]
    mixture = replace(NESTED_MIXTURE, **changes)
    quotas = compute_leaf_quotas(
        count_document_tokens(make_documents_df(spark, rows), mixture), mixture
    ).collect()
    actual = {(row.lang, row.source): row.quota for row in quotas}
    assert [actual.get(leaf) for leaf in AVAILABLE_TOKENS] == expected


def test_each_leaf_samples_shortest_seeded_prefix_that_meets_quota(spark, rng):
    sources = rng.choices(["hot", "rare", None], [20, 2, 5], k=300)
    rows = [{"text": "w " * rng.randint(1, 50), "source": source} for source in sources]
    docs_df = make_documents_df(
        spark, [*rows, *EDGE_CASE_TEXTS, {"text": "w " * 200_000, "source": "long"}]
    )
    mixture = Mixture(tokens=8000, max_epochs=5, seed=3)
    sort_columns = ["source", "epoch", "draw", "doc_id"]
    sampled_rows = (
        mix_sources(add_dirty_data(docs_df), mixture, bucket_docs=8)
        .orderBy(sort_columns)
        .collect()
    )
    all_epoch_rows = (
        mix_sources(docs_df, replace(mixture, tokens=10**9))
        .orderBy(sort_columns)
        .collect()
    )
    assert len(all_epoch_rows) == 5 * 304

    quotas = {row.source: row.quota for row in sampled_rows}
    assert (
        set(quotas) == {"hot", "rare", "unknown", "long"}
        and sum(quotas.values()) == 8000
    )
    for source, quota in quotas.items():
        source_rows = [row for row in all_epoch_rows if row.source == source]
        token_offsets = accumulate((row.n_tokens for row in source_rows), initial=0)
        prefix = [
            row[:2] for row, offset in zip(source_rows, token_offsets) if offset < quota
        ]
        assert [row[:2] for row in sampled_rows if row.source == source] == prefix

    reseeded_df = mix_sources(docs_df, replace(mixture, seed=4))
    assert set(collect_tuples(reseeded_df, "doc_id", "epoch")) != {
        row[:2] for row in sampled_rows
    }


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        Mixture(weights={("web",): -1})

"""Tests for CRF language identification: inference, held-out accuracy and edge cases."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbars.llm import queries, recipes
from marketbars.llm.language_id import (
    fit_language_model,
    forward_backward,
    identify_languages,
)
from tests.llm.builders import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    add_dirty_data,
    generate_text,
)


def make_labelled_documents(spark, rng):
    rows = [
        {"text": generate_text(rng, 80, lang), "lang": lang}
        for lang in [*SYLLABLES] * 12
    ]
    return make_documents_df(
        spark, [*rows, {"lang": "no text"}, {"text": "1 2", "lang": "digits"}, "none"]
    )


def test_forward_backward_matches_brute_force_enumeration():
    np_rng = np.random.default_rng(2)
    emissions = np_rng.normal(size=(10, 3))
    transitions = np_rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 1, 6, 10])
    expected_marginals = np.zeros((10, 3))
    expected_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(offsets)):
        positions = np.arange(start, end)
        paths = np.array([*product(range(3), repeat=end - start)])
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(emissions[positions, paths].sum(axis=1) + transition_scores)
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[positions, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    marginals, transition_counts = forward_backward(emissions, offsets, transitions)
    assert marginals == pytest.approx(
        expected_marginals
    ) and transition_counts == pytest.approx(expected_counts)


def test_detects_code_switching_and_marks_texts_without_letters_undetermined(
    spark, rng
):
    model = fit_language_model(add_dirty_data(make_labelled_documents(spark, rng)))
    assert model.languages == tuple(SYLLABLES)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()

    mixed_text = f"{generate_text(rng, 30, 'aa')} {generate_text(rng, 60, 'bb')} {generate_text(rng, 10, 'cc')}"
    long_text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 60_000, 'cc')}"
    texts = [mixed_text, long_text, None, "", "12 + 😀", "漢", "1 2 3 4 KEIT"]
    result_df = identify_languages(
        add_dirty_data(make_documents_df(spark, texts)), model
    )
    actual = collect_by_id(result_df, "lang_pred", "score", "spans")
    assert actual[0][:2] == ("bb", pytest.approx(0.6, abs=0.01))
    assert actual[0][2] == [(0, 30, "aa"), (30, 60, "bb"), (90, 10, "cc")]
    assert actual[1][:2] == ("cc", pytest.approx(0.75, abs=0.01))
    assert [actual[doc_id] for doc_id in (2, 3, 4)] == [("und", 0, [])] * 3
    assert actual[5][0] in SYLLABLES and actual[6][0] == "bb"


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_model_with_zero_or_one_language(spark, lang, expected):
    docs_df = make_documents_df(spark, [{"text": "some words", "lang": lang}])
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert collect_by_id(result_df, "lang_pred", "score") == {0: expected}


def test_held_out_documents_do_not_leak_into_training(spark, rng):
    docs_df = make_labelled_documents(spark, rng)
    corrupted_df = docs_df.withColumns(
        {
            name: F.when(recipes.held_out(), "zz").otherwise(F.col(name))
            for name in ("text", "lang")
        }
    )
    baseline_model, corrupted_model = map(
        recipes.language_model, (docs_df, corrupted_df)
    )
    assert np.array_equal(baseline_model.weights, corrupted_model.weights)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .lang
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )

"""Tests for byte- and word-level substring deduplication and the underlying data structures."""

import hashlib
import os
from itertools import groupby

import numpy as np
import pytest

from marketbars.llm import queries
from marketbars.llm.collection_bwt import CollectionIndex
from marketbars.llm.files import scratch_folder
from marketbars.llm.repeats import split_into_segments
from marketbars.llm.substring_dedup import (
    interior_anchors,
    recompress,
    remove_repeated_words,
)
from marketbars.llm.suffix_dedup import remove_repeated_bytes
from marketbars.llm.texts import mix64
from tests.llm.brute_force import repeated_window_masks
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    add_dirty_data,
    generate_text,
)


def generate_repetitive_texts(rng):
    """Generate duplicates, shared passages of varying length, periodic text and small-alphabet text."""
    passage = generate_text(rng, 150)
    long_text = generate_text(rng, 40_000)
    spans = (sorted(rng.sample(range(len(passage)), 2)) for _ in range(40))
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 20)} {passage[begin:end]}{generate_text(rng, 20)}"
            for begin, end in spans
        ),
        *[generate_text(rng, 90, "cc")] * 7,
        *(" ".join(rng.choices("ab", [9, 1], k=400)) for _ in range(4)),
        passage.replace(" ", "\n "),
        f"{long_text} {long_text[100_000:101_000]}",
        "x" + "a " * 900 + "y",
        "p q r " * 300,
        "\x00" * 399 + "z" + "\x00" * 400,
    ]


def expected_dedup_results(texts, window):
    encoded = [(text or "").encode() for text in texts]
    for data, mask in zip(encoded, repeated_window_masks(encoded, window)):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        yield len(data), sum(is_removed for is_removed, _ in groupby(mask)), kept_bytes


@pytest.mark.parametrize("block_entries", [1, 7, 1000])
def test_collection_index_matches_naive_suffix_sort(tmp_path, block_entries):
    strings = np.random.default_rng(3).choice(
        np.uint8([0, 200]), (12, 56), p=[0.9, 0.1]
    )
    symbols = strings.view(">u8").astype(np.uint64)
    with scratch_folder(str(tmp_path)) as scratch_dir:
        blocks = CollectionIndex(symbols, scratch_dir, block_entries).scan()
        bwt, lcp, suffix_array = map(np.concatenate, zip(*blocks))
    suffix_ids = (suffix_id for suffix_id in range(symbols.size) if suffix_id % 7)
    suffixes, expected_order = zip(
        *sorted((bytes(strings[n // 7, n % 7 * 8 :]), n) for n in suffix_ids)
    )
    assert tuple(suffix_array) == expected_order
    assert list(bwt) == list(symbols.ravel()[suffix_array - 1])
    assert list(lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("window", "crowd"), [(400, 1024), (400, 3), (19, 20)])
def test_repeated_bytes_match_brute_force(spark, rng, window, crowd):
    texts = generate_repetitive_texts(rng)
    result_df = remove_repeated_bytes(
        add_dirty_data(make_documents_df(spark, texts)), window, crowd
    )
    actual = collect_by_id(
        result_df.selectExpr("*", "size(removed) AS spans"), "n_bytes", "spans", "kept"
    )
    assert actual == dict(enumerate(expected_dedup_results(texts, window)))


def test_match_requires_full_window_within_one_document(spark, rng):
    short, exact, split = (generate_text(rng, 200)[:size] for size in (399, 400, 400))
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"é{exact}5",
        f"è{exact}6",
        split[:99],
        split[99:],
        split,
    ]
    actual = collect_by_id(
        remove_repeated_bytes(
            make_documents_df(spark, texts).coalesce(1).sort("doc_id")
        ),
        "kept",
    )
    assert [actual[doc_id].decode() for doc_id in range(7)] == [
        *texts[:2],
        "é5",
        "è6",
        *texts[4:],
    ]


def test_repeated_bytes_on_sample_data(spark, sample_dir, sample_texts):
    result_df = queries.repeated_bytes(spark, sample_dir)
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, span_count, kept_bytes) in enumerate(
            expected_dedup_results(sample_texts, 400)
        )
    }


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_identical_windows_share_anchor_regardless_of_context(alphabet):
    np_rng = np.random.default_rng(5)
    passage = np_rng.integers(alphabet, size=80)
    parts = [
        (np_rng.integers(alphabet + 1, size=n), passage[n % 9 :]) for n in range(300)
    ]
    words = mix64(np.concatenate([*map(np.concatenate, parts)]).astype(np.uint64) + 1)
    segments = split_into_segments(
        words, np.array([0, len(words)]), 35, interior_anchors
    )
    anchor_by_window = {}
    for begin, end, anchor in zip(segments.begins, segments.ends, segments.anchors):
        for start in range(begin, end - 34):
            assert (
                anchor_by_window.setdefault(words[start : start + 35].tobytes(), anchor)
                == anchor
            )
    assert sum(segments.ends - segments.begins - 34) == len(words) - 34


def test_symbols_with_same_id_expand_to_same_words():
    words = mix64(np.random.default_rng(6).integers(1, 4, size=3000).astype(np.uint64))
    expansions = {}
    for symbols in recompress(words, rounds=6):
        for symbol_id, start, size in zip(symbols.names, symbols.places, symbols.sizes):
            expansion = tuple(words[start : start + size])
            assert expansions.setdefault(symbol_id, expansion) == expansion
    assert max(map(len, expansions.values())) > 10


@pytest.mark.parametrize(("window", "crowd"), [(35, 1024), (35, 3), (2, 20)])
def test_repeated_words_match_brute_force(spark, rng, window, crowd):
    texts = generate_repetitive_texts(rng)
    result_df = remove_repeated_words(
        add_dirty_data(make_documents_df(spark, texts)), window, crowd
    )
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    expected = [
        (
            len(words),
            sum(mask),
            b" ".join(
                w for w, is_removed in zip(words, mask) if not is_removed
            ).decode(),
        )
        for words, mask in zip(tokenized, repeated_window_masks(tokenized, window))
    ]
    assert collect_by_id(result_df, "n_words", "n_removed", "kept") == dict(
        enumerate(expected)
    )

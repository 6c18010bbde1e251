"""Tests for exact deduplication based on content-defined chunking."""

import hashlib

import pytest

from marketbars.llm.corpus import deduplicate_by_key
from marketbars.llm.exact_dedup import find_exact_duplicates
from tests.llm.builders import (
    collect_by_id,
    make_documents_df,
    add_dirty_data,
    generate_text,
)


def test_keeps_longest_duplicate_and_ignores_only_ascii_whitespace(spark):
    texts = [
        "a b",
        "a\t\nb",
        "\x0ba\x0cb",
        "a\xa0b",
        "A b",
        None,
        "",
        " ",
        "😀 x",
        "😀x  ",
    ]
    result_df = find_exact_duplicates(add_dirty_data(make_documents_df(spark, texts)))
    actual = collect_by_id(result_df, "keep_id", "group_size", "kept", "text_sha256")
    assert [actual[doc_id][0] for doc_id in range(10)] == [1, 1, 1, 3, 4, 7, 7, 7, 9, 9]
    assert actual[1] == (1, 3, True, hashlib.sha256(b"ab").hexdigest())
    assert actual[5] == (7, 3, False, hashlib.sha256(b"").hexdigest())


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_fingerprint_collisions_do_not_merge_distinct_texts(
    spark, rng, fingerprint_bits
):
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(40)]
    texts += [text.replace(" ", "") for text in texts[:10]] + ["a.b.", "b.a."]
    actual = collect_by_id(
        find_exact_duplicates(make_documents_df(spark, texts), 1, fingerprint_bits),
        "keep_id",
    )
    normalized_texts = [text.replace(" ", "") for text in texts]
    assert actual == {
        doc_id: normalized_texts.index(text)
        for doc_id, text in enumerate(normalized_texts)
    }


def test_edit_in_long_text_changes_only_local_chunks(spark, rng):
    text = generate_text(rng, 150_000)
    texts = [
        text,
        "new start " + text,
        text + "z",
        text,
        "a" * 10**6,
        "a" * 10**6 + "a",
    ]
    texts.append(".".join(map(str, range(400_000))))
    actual = collect_by_id(
        find_exact_duplicates(make_documents_df(spark, texts)), "keep_id", "recipe"
    )
    assert [actual[doc_id][0] for doc_id in range(7)] == [0, 1, 2, 0, 4, 5, 6]
    assert len(actual[0][1]) > 100 and len(set(actual[1][1]) - set(actual[0][1])) <= 2
    assert len(actual[4][1]) > 1


def test_deduplicate_by_key_keeps_max_row(spark):
    rows = [{"doc_id": 1, "text": text} for text in ("a", None, "b")] + [{"doc_id": 2}]
    assert collect_by_id(
        deduplicate_by_key(make_documents_df(spark, rows), "doc_id", "text"), "text"
    ) == {1: "b", 2: None}

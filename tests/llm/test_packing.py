"""Tests for sequence packing: token preservation, packing efficiency and optimality bounds."""

import pickle
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import batched, permutations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from marketbars.llm import queries, tokens
from marketbars.llm.batches import broadcast_with_cloudpickle
from marketbars.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_documents,
    pack_items,
)
from marketbars.llm.recipes import CHAT_VOCABULARY, PACKING_VOCABULARY
from marketbars.llm.tokens import TextEncoder, CachedWordEncoder, get_tokenizer_path
from marketbars.runtime import create_literal_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_dirty_data,
    generate_text,
)

TRICKY = ["e ́ é ΟΔΟΣ İ it's\x1c\x85x", "a<|endoftext|> <|startoftext|>b", "\xa0 　"]


def encode_texts(texts, vocabulary):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def optimal_bin_count(lengths, capacity):
    def next_fit(order):
        bins = remaining = 0
        for length in order:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(next_fit, permutations(lengths)))


@pytest.mark.parametrize(
    ("encoder", "vocabulary"),
    [(CachedWordEncoder, PACKING_VOCABULARY), (TextEncoder, CHAT_VOCABULARY)],
)
def test_documents_round_trip_through_packed_sequences(spark, rng, encoder, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 30_000),
    ]
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(50)]
    docs_df = add_dirty_data(make_documents_df(spark, texts))
    pieces_df = pack_documents(
        docs_df, encoder(get_tokenizer_path(vocabulary)), capacity=64
    )
    rows = pieces_df.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert count_sequences(rows, 64) == len(sequences)
    reconstructed = defaultdict(list)
    for row in rows:
        assert row.start == 64 * row.piece == len(reconstructed[row.doc_id])
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(reconstructed.values()) == [
        [*ids, 0] for ids in encode_texts(texts, vocabulary)
    ]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, CHAT_VOCABULARY])
def test_cached_encoder_matches_tokenizer_under_cache_pressure(
    rng, monkeypatch, vocabulary
):
    monkeypatch.setattr(tokens, "_CACHE_BITS", 6)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 500)
    encoder = CachedWordEncoder(get_tokenizer_path(vocabulary))
    fragments = [
        *"aAJIs.,'  \n\xa0\x001é\u030c\u0307Σ",
        "<|endoftext|>",
        "<|EndOfText|>",
        "long" * 5,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    for batch in batched(texts, 3):
        ids, offsets = encoder.encode(pa.array([text.encode() for text in batch]))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encoder.tokenizer.encode(text).ids for text in batch]


def test_cached_encoder_rejects_vocabulary_with_multiword_tokens(tmp_path):
    Tokenizer(WordLevel({"?": 0}, unk_token="?")).save(
        path := str(tmp_path / "whole_texts.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        CachedWordEncoder(path)


def test_broadcast_encoder_works_without_package_installed(tmp_path):
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    serialized = broadcast_with_cloudpickle(
        session, CachedWordEncoder(get_tokenizer_path(PACKING_VOCABULARY))
    )
    script = (
        "import pickle, sys, pyarrow;"
        "print(pickle.load(sys.stdin.buffer).encode(pyarrow.array([b'Two words']))[0].tolist())"
    )
    output = subprocess.check_output(
        [sys.executable, "-EBc", script], input=serialized, cwd=tmp_path
    )
    assert output.decode().strip() == str(
        *encode_texts(["Two words"], PACKING_VOCABULARY)
    )


def test_best_fit_assigns_each_item_to_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 8, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_lower_bound_is_between_volume_bound_and_optimum(rng):
    for _ in range(150):
        capacity = rng.randint(1, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(6)])
        bound = bin_count_lower_bound(lengths, capacity)
        assert (
            sum(lengths) / capacity
            <= bound
            <= optimal_bin_count(lengths.tolist(), capacity)
        )
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert bin_count_lower_bound(np.array([60] * 4 + [45] * 4), 100) == 6


def test_cross_shard_exchanges_reduce_sequence_count(spark, rng):
    rows = [{"item": item, "length": rng.randint(15, 60)} for item in range(1200)]
    items_df = create_literal_df(spark, rows, {"item": "bigint", "length": "bigint"})
    baseline, exchanged = (
        pack_items(items_df, 100, 40, limit).collect() for limit in (0, 3)
    )
    assert sorted(row.item for row in exchanged) == list(range(1200))
    assert count_sequences(exchanged, 100) < count_sequences(baseline, 100)
    assert sum(row.certified for row in exchanged) > sum(
        row.certified for row in baseline
    )


def test_packed_sequences_on_sample_data(spark, sample_dir, sample_texts):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    documents = [
        np.array([*ids, 0], "<u4")
        for ids in encode_texts(sample_texts, PACKING_VOCABULARY)
    ]
    assert sorted((row.doc_id, row.start, row.ids_crc32) for row in rows) == [
        (doc_id, start, zlib.crc32(ids[start : start + 2048]))
        for doc_id, ids in enumerate(documents)
        for start in range(0, len(ids), 2048)
    ]
    assert count_sequences(rows, 2048) <= 1.005 * sum(map(len, documents)) / 2048 + 1

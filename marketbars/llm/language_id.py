"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word gets a language label, so code-switched text is labelled span by span. Emission scores
come from hashed affix, n-gram and lexicon features. Learned transition weights link adjacent words,
and the forward-backward algorithm computes each word's marginal probabilities (Lafferty, McCallum
and Pereira, "Conditional Random Fields", 2001).

Corpus labels are per document, so training splices runs of words from documents in different
languages into synthetic code-switched sequences with known word-level labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import (
    Columns,
    broadcast_with_cloudpickle,
    expand_ranges,
    build_struct_lists,
    map_batch_slices,
    counts_to_offsets,
    find_run_starts,
)
from marketbars.llm.corpus import deduplicate_by_key
from marketbars.llm.texts import Texts, WordSpans, hash_pairs
from marketbars.operators.joins import broadcast_if_small
from marketbars.operators.ordering import top_n_per_group
from marketbars.runtime import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " spans array<struct<first_word: long, n_words: long, lang: string>>"
)
_NGRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (4, 5, 6)
_LEXICON_WORDS = 200
_MAX_BUCKETS = 1 << 18
_MAX_WEIGHTS = 1 << 24
_SEQUENCE_WORDS = 32
_SEQUENCES_PER_STEP = 128
_MEAN_RUN_WORDS = 16
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF, capped at 2**24 feature weights (64 MB) regardless of corpus size.

    ``lexicon`` holds the most frequent words of each language. ``listings`` holds, per lexicon
    word, a hash of the set of languages that list it, plus a final entry for out-of-lexicon words.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, forms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active ``weights`` row indices and per-form offsets for each template."""
        padded = Texts.of(pc.binary_join_element_wise("^", forms, "$", ""))
        spans = WordSpans(
            padded.offsets[:-1], padded.offsets[1:], np.arange(len(forms) + 1)
        )
        lengths = np.diff(padded.offsets)
        positions = np.arange(padded.offsets[-1])
        remaining = np.repeat(spans.ends, lengths) - positions

        def iter_templates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for size in _NGRAM_BYTES:
                yield padded.load(
                    positions, np.minimum(remaining, size)
                ), padded.offsets
            for size in _AFFIX_BYTES:
                affix_lengths = np.minimum(lengths, size)
                yield padded.load(spans.begins, affix_lengths), spans.offsets
                yield padded.load(
                    spans.ends - affix_lengths, affix_lengths
                ), spans.offsets
            yield padded.hashes(spans), spans.offsets
            lexicon_indices = pc.index_in(forms, self.lexicon).fill_null(-1).to_numpy()
            yield self.listings[lexicon_indices], spans.offsets

        for template_id, (values, offsets) in enumerate(iter_templates()):
            hashes = hash_pairs(values, np.uint64(template_id)) >> 32
            yield (hashes * len(self.weights) >> 32).view(np.int64), offsets

    def emissions(self, forms: pa.Array) -> np.ndarray:
        """Return emission scores per word form and language. Forms without letters score zero."""
        scores = sum(
            np.add.reduceat(self.weights.take(feature_ids, axis=0), offsets[:-1])
            for feature_ids, offsets in self.features(forms)
        )
        return scores * _has_letters(forms)[:, None]


def fit_language_model(
    labelled: DataFrame,
    docs_per_language: int = 500,
    max_docs: int = 20_000,
    excerpt_chars: int = 2000,
    steps: int = 120,
    seed: int = 0,
) -> LanguageModel:
    """Fit the CRF on the ``text`` and ``lang`` columns of a bounded, seeded sample.

    The sample has at most ``docs_per_language`` documents per language and ``max_docs`` in total.
    Long texts are cropped to ``excerpt_chars`` characters at a seeded offset. Rows with a null
    language or no letters are ignored. If no rows remain, the model has no languages.
    """
    valid_docs = _sanitize_text(deduplicate_by_key(labelled, "doc_id", "text", "lang"))
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    sampled_ids = _sample_per_language(
        valid_docs.select("doc_id", "lang", sample_key.alias("draw")), docs_per_language
    )
    sampled_ids = sampled_ids.orderBy("place", "lang").limit(max_docs).select("doc_id")
    start = 1 + F.pmod(
        sample_key, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    sample = valid_docs.join(F.broadcast(sampled_ids), "doc_id").withColumn(
        "text", F.substring("text", start.cast("int"), excerpt_chars)
    )
    return _train(
        sample.toArrow().sort_by("doc_id"), steps, np.random.default_rng(seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word and the dominant language of each document.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``. The score is the predicted
    language's expected share of the words that contain a letter; ties go to the language that sorts
    first. Spans are runs of words with the same most likely language. Texts that are null or have
    no letters get ``und``, score 0 and no spans, as do all texts if the model has no languages. IDs
    are deduplicated with ``deduplicate_by_key``. Empty input returns an empty result.
    """
    model_bc = broadcast_with_cloudpickle(docs.sparkSession, model)
    texts = _sanitize_text(deduplicate_by_key(docs, "doc_id", "text"))
    slice_bytes = (24 << 20) // max(len(model.languages), 4)
    return map_batch_slices(
        texts,
        lambda batch: _predict(batch, model_bc.value),
        _PREDICTION_SCHEMA,
        slice_bytes,
    )


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word marginal label probabilities and expected transition counts.

    The computation is vectorized across sequences. They are packed in time-major order, longest
    first, so the sequences still active at each step always form a prefix.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step, rank = expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
    packed_order = offsets[longest_first][rank] + step
    step_offsets = counts_to_offsets(batch_sizes).data

    def iter_step_slices(steps: range) -> Iterator[tuple[slice, slice]]:
        for t in steps:
            prev_start, start, stop = step_offsets[t - 1 : t + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        packed_order
    ]
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(exp_transitions), 1), exp_transitions.dtype)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    for prev, curr in iter_step_slices(range(1, len(batch_sizes))):
        unscaled = (forward[prev] @ exp_transitions) * exp_emissions[curr]
        scale = unscaled @ ones
        forward[curr] = unscaled / scale
        exp_emissions[curr] /= scale
    pairwise_sums = np.zeros_like(exp_transitions)
    for prev, curr in iter_step_slices(range(len(batch_sizes) - 1, 0, -1)):
        weighted_backward = backward[curr] * exp_emissions[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        pairwise_sums += forward[prev].T @ weighted_backward

    forward *= backward
    marginals = np.empty_like(forward)
    marginals[packed_order] = forward / (forward @ ones)
    return marginals, pairwise_sums * exp_transitions


def _sample_per_language(docs: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` rows per language with the lowest ``draw``.

    A pre-filter means that only about twice that many rows are ranked.
    """
    docs = materialize(docs)
    lang_counts = broadcast_if_small(materialize(docs.groupBy("lang").count()))
    expected_rank = F.col("draw") / float(2**63) * F.col("count")
    candidates = docs.join(lang_counts, "lang").filter(expected_rank <= 2 * count + 50)
    return top_n_per_group(candidates, ["lang"], ["draw", "doc_id"], count)


def _sanitize_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.make_valid_utf8(F.coalesce("text", F.lit(""))))


def _extract_word_forms(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct forms (lowercased letters), per-word form indices and per-text offsets."""
    texts = Texts.of(column)
    words = texts.words()
    vocabulary, codes = texts.vocabulary(words.begins, words.ends)
    letters = pc.replace_substring_regex(vocabulary.cast(pa.string()), r"\P{L}+", "")
    forms = pc.utf8_lower(letters).dictionary_encode()
    return forms.dictionary, forms.indices.to_numpy()[codes], words.offsets


def _has_letters(forms: pa.Array) -> np.ndarray:
    return pc.binary_length(forms).to_numpy() > 0


def _predict(batch: pa.RecordBatch, model: LanguageModel) -> Columns:
    forms, codes, offsets = _extract_word_forms(batch["text"])
    row_ids = np.repeat(np.arange(len(batch)), np.diff(offsets))
    languages = pa.array([UNDETERMINED, *model.languages])
    scores = np.zeros((len(batch), len(languages)))
    labels = np.zeros(len(codes), np.int64)
    if model.languages and len(codes):
        marginals, _ = forward_backward(
            model.emissions(forms)[codes], offsets, model.transitions
        )
        labels = 1 + marginals.argmax(axis=1)
        has_letters = _has_letters(forms)[codes]
        for label, probabilities in enumerate(marginals.T, start=1):
            scores[:, label] = np.bincount(
                row_ids, probabilities * has_letters, len(batch)
            )

    doc_labels = scores.argmax(axis=1)
    starts = find_run_starts(row_ids, labels)
    sizes = np.diff(starts, append=len(row_ids))
    starts, sizes = (
        values[doc_labels[row_ids[starts]] > 0] for values in (starts, sizes)
    )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": languages.take(doc_labels),
        "score": scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1),
        "spans": build_struct_lists(
            row_ids[starts],
            len(batch),
            first_word=starts - offsets[row_ids[starts]],
            n_words=sizes,
            lang=languages.take(labels[starts]),
        ),
    }


def _train(sample: pa.Table, steps: int, rng: np.random.Generator) -> LanguageModel:
    """Maximize the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
    forms, codes, offsets = _extract_word_forms(sample["text"].combine_chunks())
    languages, doc_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    word_labels = np.where(
        _has_letters(forms)[codes], np.repeat(doc_labels, np.diff(offsets)), -1
    )
    word_streams = {
        lang: codes[word_labels == label] for label, lang in enumerate(languages)
    }
    word_streams = {
        lang: stream for lang, stream in word_streams.items() if len(stream)
    }
    model = _initialize_model(forms, word_streams)

    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(steps if len(word_streams) > 1 else 0):
        words, labels = _generate_code_switched_batch(list(word_streams.values()), rng)
        gradients = _compute_gradients(model, forms.take(words), labels)
        for param, accumulator, gradient in zip(parameters, accumulators, gradients):
            accumulator += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _initialize_model(
    forms: pa.Array, word_streams: dict[str, np.ndarray]
) -> LanguageModel:
    lang_set_hashes = np.zeros(len(forms), np.uint64)
    for label, stream in enumerate(word_streams.values(), start=1):
        form_ids, counts = np.unique(stream, return_counts=True)
        most_frequent = form_ids[np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]]
        lang_set_hashes[most_frequent] = hash_pairs(
            lang_set_hashes[most_frequent], np.uint64(label)
        )
    lexicon_ids = np.flatnonzero(lang_set_hashes)
    n_langs = len(word_streams)
    return LanguageModel(
        languages=tuple(word_streams),
        lexicon=forms.take(lexicon_ids),
        listings=np.append(lang_set_hashes[lexicon_ids], np.uint64(0)),
        weights=np.zeros(
            (min(_MAX_BUCKETS, _MAX_WEIGHTS // max(n_langs, 1)), n_langs), np.float32
        ),
        transitions=np.zeros((n_langs, n_langs), np.float32),
    )


def _generate_code_switched_batch(
    word_streams: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words of one code-switched training batch and their labels by sequence."""
    n_words = _SEQUENCES_PER_STEP * _SEQUENCE_WORDS
    words, labels = np.empty((2, n_words), np.int64)
    boundaries = [
        0,
        *np.flatnonzero(rng.random(n_words) < 1 / _MEAN_RUN_WORDS),
        n_words,
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        label = labels[start:stop] = rng.integers(len(word_streams))
        positions = rng.integers(len(word_streams[label])) + np.arange(stop - start)
        words[start:stop] = word_streams[label].take(positions, mode="wrap")
    return words, labels.reshape(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)


def _compute_gradients(
    model: LanguageModel, forms: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihood gradients: observed minus expected feature and transition counts."""
    offsets = np.arange(0, labels.size + 1, labels.shape[1])
    marginals, expected_counts = forward_backward(
        model.emissions(forms), offsets, model.transitions
    )
    residuals = (
        np.eye(len(expected_counts), dtype=np.float32)[labels.ravel()] - marginals
    )
    weight_grad = np.zeros_like(model.weights)
    transition_grad = -expected_counts
    for feature_ids, form_offsets in model.features(forms):
        for column, values in zip(weight_grad.T, residuals.T):
            np.add.at(column, feature_ids, np.repeat(values, np.diff(form_offsets)))
    np.add.at(transition_grad, (labels[:, :-1], labels[:, 1:]), 1)
    return weight_grad, transition_grad

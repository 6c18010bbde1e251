"""Word-level substring deduplication using recompression (Jeż, "Recompression", 2016).

Each round replaces every run of one symbol with a new symbol, then partitions the alphabet into
left and right symbols and replaces every left-right pair. A symbol's hash and side are derived from
its content, so all tasks agree on them without a shared dictionary, and all rounds run in one scan.

Identical passages compress identically except near their boundaries. Each symbol therefore tracks
its *context*, the range of words that determined it. Symbols whose context lies inside a window are
the same in every occurrence of that window, and the longest one is the window's anchor. Spark finds
anchors that occur more than once in the corpus, and their windows are verified word by word.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import (
    Columns,
    expand_ranges,
    build_struct_lists,
    map_batch_slices,
    find_run_starts,
)
from marketbars.llm.corpus import to_document_bytes
from marketbars.llm.repeats import (
    AnchorRule,
    Anchors,
    RepeatSearch,
    Segments,
    Spans,
    split_into_segments,
    minimizers,
    remove_repeats,
)
from marketbars.llm.texts import Texts, reduce_sliding_windows, hash_pairs

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<begin: int, end: int>>, kept binary"
)
_INDEX_BITS = 24
_INDEX_MASK = (1 << _INDEX_BITS) - 1


class Symbols(NamedTuple):
    """Symbols spanning ``sizes`` words from ``places``, with contexts ``[lows, highs)``."""

    names: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def remove_repeated_words(
    docs: DataFrame, window: int = 35, max_anchor_segments: int = 1024
) -> DataFrame:
    """Remove every word covered by a duplicated sequence of ``window`` consecutive words.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those that overlap or are in the same document. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the byte ranges ``removed`` from the UTF-8 text, and the ``kept``
    words joined by single spaces. A null text has no words. Ids are deduplicated with
    ``deduplicate_by_key``, so a duplicate row does not match itself. Empty input gives an empty
    result. ``max_anchor_segments`` limits the segments per anchor in a task and does not affect the
    result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    rules = [interior_anchors, partial(minimizers, choices=1)]
    search = RepeatSearch(
        cutters=[partial(_segment_texts, window=window, rule=rule) for rule in rules],
        confirm=partial(_find_repeated_windows, window=window),
        crowd=max_anchor_segments,
    )
    cleaned = map_batch_slices(
        search.with_repeats(to_document_bytes(docs)),
        _remove_batch_repeats,
        _RESULT_SCHEMA,
    )
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def recompress(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Recompress a sequence of word hashes, yielding the symbols created at each step."""
    positions = np.arange(len(words))
    symbols = Symbols(
        words, positions, np.ones_like(positions), positions, positions + 1
    )
    for round_index in range(rounds):
        # Block compression: a run's boundaries depend on both of its neighbours.
        group_starts = find_run_starts(symbols.names)
        run_lengths = np.diff(group_starts, append=len(symbols.names)).view(np.uint64)
        symbols, new_symbols = _replace(
            symbols, group_starts, hash_pairs(run_lengths, run_lengths), 1, 1
        )
        yield new_symbols

        # Pair compression: an unpaired symbol depends on the neighbour it could have paired with.
        is_left = hash_pairs(symbols.names, np.uint64(round_index)) >> 63 == 0
        group_starts = np.flatnonzero(np.append(True, ~is_left[:-1] | is_left[1:]))
        last_indices = np.append(group_starts[1:], len(is_left)) - 1
        symbols, new_symbols = _replace(
            symbols,
            group_starts,
            symbols.names[last_indices],
            ~is_left[group_starts],
            is_left[last_indices],
        )
        yield new_symbols


def interior_anchors(words: np.ndarray, window: int) -> Anchors:
    """Anchor each window at its longest interior symbol, hashed together with its context.

    A window with no interior symbol, such as a run of one repeated word, is its own anchor.
    """
    starts = np.arange(len(words) - window + 1)
    fallbacks = Symbols(
        words[starts], starts, np.zeros_like(starts), starts, starts + window
    )
    symbols = Symbols(
        *map(
            np.concatenate,
            zip(fallbacks, *recompress(words, _num_recompression_rounds(window))),
        )
    )

    tie_break = (symbols.names >> 48).view(np.int64)
    priorities = (symbols.sizes << 16 | tie_break) << _INDEX_BITS | np.arange(
        len(tie_break)
    )
    first_window = np.maximum(symbols.highs - window, 0)
    last_window = np.minimum(symbols.lows, starts[-1])
    symbol_indices, window_indices = expand_ranges(
        first_window, np.maximum(last_window - first_window + 1, 0)
    )
    max_priorities = np.zeros_like(starts)
    np.maximum.at(max_priorities, window_indices, priorities[symbol_indices])

    run_starts = find_run_starts(max_priorities)
    selected = Symbols(
        *(values[max_priorities[run_starts] & _INDEX_MASK] for values in symbols)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    context_hashes = prefix_sums[selected.highs] - prefix_sums[selected.lows]
    return Anchors(
        run_starts, selected.places, hash_pairs(selected.names, context_hashes)
    )


def _num_recompression_rounds(window: int) -> int:
    """Return the number of rounds after which contexts cover about 2/5 of a window.

    A context spans roughly 9 * (4/3)**rounds - 8 words.
    """
    return max(int(math.log((0.4 * window + 8) / 9, 4 / 3)), 1)


def _replace(
    symbols: Symbols,
    group_starts: np.ndarray,
    operands: np.ndarray,
    look_back: np.ndarray | int,
    look_ahead: np.ndarray | int,
) -> tuple[Symbols, Symbols]:
    """Merge each group into one symbol, and return the full sequence and the new symbols."""
    group_ends = np.append(group_starts[1:], len(symbols.names))
    is_new = group_ends - group_starts > 1
    n_words = symbols.places[-1] + symbols.sizes[-1]
    # Symbols that depend on an out-of-bounds neighbour get a context that fits in no window.
    context_starts = np.append(-1, symbols.lows)
    context_ends = np.append(symbols.highs, n_words + 1)
    hashes = symbols.names[group_starts]
    positions = symbols.places[group_starts]
    replaced = Symbols(
        np.where(is_new, hash_pairs(hashes, operands), hashes),
        positions,
        np.diff(positions, append=n_words),
        context_starts[group_starts + 1 - look_back],
        context_ends[group_ends - 1 + look_ahead],
    )
    return replaced, Symbols(*(values[is_new] for values in replaced))


def _segment_texts(texts: Texts, window: int, rule: AnchorRule) -> Segments:
    words = texts.words()
    segments = split_into_segments(texts.hashes(words), words.offsets, window, rule)
    return segments._replace(
        begins=words.begins[segments.begins], ends=words.ends[segments.ends - 1]
    )


def _find_repeated_windows(
    segments: Texts, _: np.ndarray, copies: np.ndarray, window: int
) -> Spans:
    """Find exact duplicate windows by prefix doubling.

    Words, then pairs of codes, are dictionary-encoded until a single code covers a whole window.
    """

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left.astype(np.int64) << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
        )

    words = segments.words()
    rows, window_starts = expand_ranges(
        words.offsets[:-1], np.diff(words.offsets) - window + 1
    )
    _, word_codes = segments.vocabulary(words.begins, words.ends)
    window_codes = reduce_sliding_windows(word_codes, window, encode_pairs)[
        window_starts
    ]
    is_repeated = np.bincount(window_codes, copies[rows])[window_codes] > 1
    rows = rows[is_repeated]
    window_starts = window_starts[is_repeated]
    base_offsets = segments.offsets[rows]
    return Spans(
        rows,
        words.begins[window_starts] - base_offsets,
        words.ends[window_starts + window - 1] - base_offsets,
    )


def _remove_batch_repeats(batch: pa.RecordBatch) -> Columns:
    removed, remaining_texts = remove_repeats(batch)
    n_words = np.diff(Texts.of(batch["data"]).words().offsets)
    remaining_words = [text.split() for text in remaining_texts]
    return {
        "doc_id": batch["doc_id"],
        "n_words": n_words,
        "n_removed": n_words - [len(words) for words in remaining_words],
        "removed": build_struct_lists(
            removed.rows, len(batch), begin=removed.begins, end=removed.ends
        ),
        "kept": [b" ".join(words) for words in remaining_words],
    }

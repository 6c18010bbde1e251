"""Byte-level substring deduplication using suffix arrays built column by column.

Column-wise construction suits many short strings rather than a few long ones. The corpus is
therefore split at minimizers into overlapping segments, which routes identical windows to the same
collection. Each collection gets its own ``CollectionIndex``, where identical windows are adjacent.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketbars.llm.batches import (
    Columns,
    expand_ranges,
    build_struct_lists,
    map_batch_slices,
    find_run_bounds,
)
from marketbars.llm.collection_bwt import SYMBOL_BYTES, CollectionIndex
from marketbars.llm.corpus import to_document_bytes
from marketbars.llm.files import scratch_folder
from marketbars.llm.repeats import (
    RepeatSearch,
    Segments,
    Spans,
    split_into_segments,
    minimizers,
    remove_repeats,
)
from marketbars.llm.texts import LOW_BYTE_MASKS, Texts
from marketbars.runtime import new_work_dir

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<begin: int, end: int>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, max_anchor_segments: int = 1024
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of ``window`` bytes.

    All occurrences are removed, including those that overlap or are in the same document. Matches
    never cross document boundaries. Returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal
    ``removed`` ranges and the ``kept`` bytes, which may contain partial characters. A null text is
    treated as empty. Ids are deduplicated with ``deduplicate_by_key``, so a duplicate row does not
    match itself. Empty input gives an empty result. ``max_anchor_segments`` limits the segments per
    anchor in a task and does not affect the result.
    """
    if window < SYMBOL_BYTES:
        raise ValueError(f"a window needs at least {SYMBOL_BYTES} bytes")
    choices = sorted({2 * window // 3, window // 24 + 1, 1}, reverse=True)
    folder = new_work_dir(docs.sparkSession, "transforms")
    search = RepeatSearch(
        cutters=[
            partial(_segment_texts, window=window, choices=count) for count in choices
        ],
        confirm=partial(_find_repeated_windows, window=window, folder=folder),
        crowd=max_anchor_segments,
    )
    return map_batch_slices(
        search.with_repeats(to_document_bytes(docs)),
        _remove_batch_repeats,
        _RESULT_SCHEMA,
    )


def _segment_texts(texts: Texts, window: int, choices: int) -> Segments:
    content = texts.data[: texts.offsets[-1]]
    return split_into_segments(
        content, texts.offsets, window, partial(minimizers, choices=choices)
    )


def _find_repeated_windows(
    segments: Texts, shifts: np.ndarray, copies: np.ndarray, window: int, folder: str
) -> Spans:
    """Index a collection of segments and scan the index for duplicate windows.

    Symbols are aligned to the anchors, so identical windows split into symbols the same way: a few
    leading bytes, which are the last bytes of the BWT symbol, followed by the start of a suffix.
    """
    lengths = np.diff(segments.offsets)
    left_padding = SYMBOL_BYTES - shifts % SYMBOL_BYTES
    symbols = _build_symbol_matrix(segments, left_padding)
    with scratch_folder(folder) as scratch_dir:
        blocks = CollectionIndex(symbols, scratch_dir).scan()
        bwt, lcp, suffix_array = map(np.concatenate, zip(*blocks))
    rows, columns = np.divmod(suffix_array, symbols.shape[1])
    starts = columns * SYMBOL_BYTES - left_padding[rows]
    max_starts = lengths[rows] - window

    spans = []
    for n_leading in range(SYMBOL_BYTES):
        candidates = np.flatnonzero(
            (starts >= n_leading) & (starts - n_leading <= max_starts)
        )
        interval_ids = np.cumsum(lcp < window - n_leading)[candidates]
        leading_bytes = bwt[candidates] & LOW_BYTE_MASKS[n_leading]
        order = np.lexsort((leading_bytes, interval_ids))
        run_starts, run_ends = find_run_bounds(
            interval_ids[order], leading_bytes[order]
        )
        candidates = candidates[order]
        repeated = candidates[
            (run_ends - run_starts > 1) | (copies[rows[candidates]] > 1)
        ]
        spans.append(
            (
                rows[repeated],
                starts[repeated] - n_leading,
                starts[repeated] - n_leading + window,
            )
        )
    return Spans(*map(np.concatenate, zip(*spans)))


def _build_symbol_matrix(segments: Texts, left_padding: np.ndarray) -> np.ndarray:
    """Build one zero-padded row of symbols per segment. No full window overlaps the padding."""
    lengths = np.diff(segments.offsets)
    width = -(-(left_padding + lengths).max() // SYMBOL_BYTES) * SYMBOL_BYTES
    matrix = np.zeros((len(lengths), width), np.uint8)
    matrix[expand_ranges(left_padding, lengths)] = segments.data[: segments.offsets[-1]]
    return matrix.view(">u8").astype(np.uint64)


def _remove_batch_repeats(batch: pa.RecordBatch) -> Columns:
    removed, remaining_texts = remove_repeats(batch)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["data"]),
        "removed": build_struct_lists(
            removed.rows, len(batch), begin=removed.begins, end=removed.ends
        ),
        "kept": remaining_texts,
    }

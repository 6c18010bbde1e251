"""Distributed search for repeated windows, with pluggable anchoring and verification.

Every window gets an *anchor* that depends only on its content, so identical windows have identical
anchors. Consecutive windows with the same anchor form a *segment*. Spark counts the anchors over
the whole corpus, and only segments with a repeated anchor are extracted from their texts. These are
grouped by anchor and checked for exact repeats.

A hot anchor may have too many segments for one task. Its segments are then deduplicated and
searched recursively as separate texts with longer anchors. The longest anchor is the window itself,
so the skew is always resolved without dropping data. A salted join maps the repeats found in each
distinct segment back to all its copies.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import (
    Columns,
    expand_ranges,
    map_groups,
    map_batch_slices,
    find_run_starts,
)
from marketbars.llm.corpus import stored
from marketbars.llm.texts import Texts, reduce_sliding_windows
from marketbars.operators.joins import broadcast_if_small, salted_join, allow_skew_split
from marketbars.runtime import materialize

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Spans(NamedTuple):
    """Half-open ranges ``[begins, ends)`` in the texts indexed by ``rows``."""

    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent ranges, and return them in sorted order."""
        base = self.rows.astype(np.int64) << 32
        begins = np.sort(base + self.begins)
        ends = np.sort(base + self.ends)
        is_run_start = np.ones(len(begins), bool)
        is_run_start[1:] = begins[1:] > ends[:-1]
        begins = begins[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        return Spans(begins >> 32, begins & 0xFFFFFFFF, ends & 0xFFFFFFFF)


class Segments(NamedTuple):
    """Segments of a batch's bytes or words, each with its anchor and anchor offset (``shifts``)."""

    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    shifts: np.ndarray


class Anchors(NamedTuple):
    """Each segment's first window, anchor position (``places``) and anchor key (``names``)."""

    firsts: np.ndarray
    places: np.ndarray
    names: np.ndarray


AnchorRule = Callable[[np.ndarray, int], Anchors]
Segmenter = Callable[[Texts], Segments]


@dataclass(frozen=True)
class RepeatSearch:
    """A repeated-window search, configured with a segmentation and verification strategy.

    ``cutters`` produce byte-range segments with increasingly long anchors, the last being the whole
    window. ``confirm`` takes distinct segments with their anchor offsets and copy counts, and
    returns the byte ranges of the windows that occur more than once among them. ``crowd`` is the
    skew threshold: no task receives more segments than this for one anchor.
    """

    cutters: Sequence[Segmenter]
    confirm: Callable[[Texts, np.ndarray, np.ndarray], Spans]
    crowd: int

    def with_repeats(self, texts: DataFrame) -> DataFrame:
        """Add ``repeats``, each merged span's begin and end, to rows of ``doc_id`` and ``data``."""
        search_input = texts.select(
            F.col("doc_id").alias("id"), "data", F.lit(1).alias("copies")
        )
        spans = self._search(search_input, self.cutters).groupBy("id")
        span_lists = spans.agg(
            *(F.collect_list(name).alias(name) for name in ("begin", "end"))
        )
        repeats = map_batch_slices(
            span_lists, _merge_into_runs, "doc_id long, repeats array<int>"
        )
        return texts.join(broadcast_if_small(materialize(repeats)), "doc_id", "left")

    def _search(self, texts: DataFrame, segmenters: Sequence[Segmenter]) -> DataFrame:
        """Return the ranges of repeated windows, by ``id``, in texts with a ``copies`` count."""
        if not segmenters:
            return self._confirm(
                texts.withColumns({"begin": F.lit(0), "stretch": F.lit(0)})
            )
        segments = stored(
            self._shared_segments(texts, segmenters[0]), "shared_segments"
        )
        spans = self._confirm(segments.filter("NOT crowded"))
        skewed = segments.filter("crowded")
        if skewed.isEmpty():
            return spans

        digest = F.unhex(F.sha2("data", 256))
        deduplicated = skewed.groupBy("anchor", "shift", "data").agg(
            F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
        )
        inner_spans = self._search(
            stored(deduplicated.withColumn("id", digest), "crowds"), segmenters[1:]
        )
        occurrences = skewed.select("id", "begin", "stretch", digest.alias("segment"))
        ranges = inner_spans.toDF("segment", "inner_begin", "inner_end")
        joined = salted_join(occurrences, ranges, "segment", spread_by=["id", "begin"])
        return spans.union(
            joined.selectExpr(
                "id", "begin + inner_begin", "begin + inner_end + stretch"
            )
        )

    def _shared_segments(self, texts: DataFrame, cutter: Segmenter) -> DataFrame:
        base_schema = f"{_id_field_ddl(texts)}, anchor long, begin int, stretch int, shift int, copies int"
        kernel = partial(_describe_segments, cutter=cutter)
        segments = stored(
            map_batch_slices(texts, kernel, f"{base_schema}, length int"), "segments"
        )
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("copies").alias("uses"))
            .filter("uses > 1")
        )
        segment_struct = F.struct(
            *segments.columns[1:], (F.col("uses") > self.crowd).alias("crowded")
        )
        segments_by_id = segments.join(
            allow_skew_split(repeated_anchors), "anchor"
        ).groupBy("id")
        texts_with_segments = texts.select("id", "data").join(
            segments_by_id.agg(F.collect_list(segment_struct).alias("segments")), "id"
        )
        return map_batch_slices(
            texts_with_segments,
            _extract_segments,
            f"{base_schema}, crowded boolean, data binary",
        )

    def _confirm(self, segments: DataFrame) -> DataFrame:
        kernel = partial(_verify_segments, confirm=self.confirm)
        return map_groups(
            segments, "anchor", kernel, f"{_id_field_ddl(segments)}, begin int, end int"
        )


def minimizers(units: np.ndarray, window: int, choices: int) -> Anchors:
    """Anchor each window at the minimum hash among its ``choices`` equal-length substrings."""
    hashes = reduce_sliding_windows(units.astype(np.uint64), window - choices + 1)
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = reduce_sliding_windows(sort_keys, choices, np.minimum)
    segment_starts = find_run_starts(min_keys)
    positions = (min_keys[segment_starts] & _POSITION_MASK).view(np.int64)
    return Anchors(segment_starts, positions, hashes[positions])


def split_into_segments(
    units: np.ndarray, offsets: np.ndarray, window: int, rule: AnchorRule
) -> Segments:
    """Assign every window within a text to one segment. Text ``i`` starts at unit ``offsets[i]``.

    Anchors depend only on a window's content, so the rule can run across text boundaries in
    fixed-size chunks. Windows that cross a boundary are filtered out afterwards.
    """
    anchor_chunks = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for start in range(0, offsets[-1] - window + 1, _WINDOWS_PER_CHUNK):
        segment_starts, positions, keys = rule(
            units[start : start + _WINDOWS_PER_CHUNK + window - 1], window
        )
        anchor_chunks.append((segment_starts + start, positions + start, keys))
    anchors = Anchors(*map(np.concatenate, zip(*anchor_chunks)))

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([anchors.firsts, offsets, start_limits]))
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    begins = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + window - 1
    anchor_idx = np.searchsorted(anchors.firsts, begins, "right") - 1
    return Segments(
        rows[in_bounds],
        begins,
        ends,
        anchors.names[anchor_idx],
        anchors.places[anchor_idx] - begins,
    )


def remove_repeats(batch: pa.RecordBatch) -> tuple[Spans, list[bytes]]:
    """Return the removed spans and remaining texts for rows of ``RepeatSearch.with_repeats``."""
    ranges = batch["repeats"].flatten().to_numpy().reshape(-1, 2)
    counts = batch["repeats"].value_lengths().fill_null(0).to_numpy() // 2
    removed = Spans(np.repeat(np.arange(len(batch)), counts), *ranges.T)
    texts = batch["data"].to_pylist()
    parts = [[] for _ in texts]
    cursors = [0] * len(texts)
    for row, begin, end in zip(*(values.tolist() for values in removed)):
        parts[row].append(texts[row][cursors[row] : begin])
        cursors[row] = end
    return removed, [
        b"".join([*row_parts, text[pos:]])
        for row_parts, text, pos in zip(parts, texts, cursors)
    ]


def _merge_into_runs(batch: pa.RecordBatch) -> Columns:
    rows = np.repeat(np.arange(len(batch)), batch["begin"].value_lengths())
    runs = Spans(
        rows, *(batch[name].flatten().to_numpy() for name in ("begin", "end"))
    ).merged()
    offsets = 2 * np.searchsorted(runs.rows, np.arange(len(batch) + 1)).astype(np.int32)
    endpoints = np.column_stack([runs.begins, runs.ends]).ravel()
    return {
        "doc_id": batch["id"],
        "repeats": pa.ListArray.from_arrays(offsets, endpoints),
    }


def _id_field_ddl(df: DataFrame) -> str:
    return f"id {df.schema['id'].dataType.simpleString()}"


def _describe_segments(batch: pa.RecordBatch, cutter: Segmenter) -> Columns:
    """Return segment metadata, collapsing consecutive duplicates into one row with a ``stretch``.

    Periodic text would otherwise emit the same segment many times.
    """
    texts = Texts.of(batch["data"])
    rows, begins, ends, anchors, shifts = cutter(texts)
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[find_run_starts(rows, anchors, ends - begins)] = False
    data = texts.data.tobytes()
    for i in np.flatnonzero(is_duplicate):
        is_duplicate[i] = data[begins[i] : ends[i]] == data[begins[i - 1] : ends[i - 1]]
    is_first = ~is_duplicate
    is_last = np.roll(~is_duplicate, -1)
    stretches = begins[is_last] - begins[is_first]
    return {
        "id": batch["id"].take(rows[is_first]),
        "anchor": anchors[is_first].view(np.int64),
        "begin": (begins - texts.offsets[rows])[is_first],
        "length": (ends - begins)[is_first],
        "stretch": stretches,
        "shift": shifts[is_first],
        "copies": np.where(
            stretches > 0, 2, batch["copies"].to_numpy()[rows[is_first]]
        ),
    }


def _extract_segments(batch: pa.RecordBatch) -> Columns:
    segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
    rows = np.repeat(np.arange(len(batch)), batch["segments"].value_lengths())
    # Adjacent segments overlap, so sorting by position improves compression.
    segments = segments.take(np.lexsort((segments["begin"].to_numpy(), rows)))
    texts = batch["data"].to_pylist()
    ranges = zip(
        rows.tolist(), segments["begin"].to_pylist(), segments["length"].to_pylist()
    )
    return dict(zip(segments.column_names, segments.columns)) | {
        "id": batch["id"].take(rows),
        "data": [texts[row][begin : begin + length] for row, begin, length in ranges],
    }


def _verify_segments(batch: pa.RecordBatch, confirm: Callable[..., Spans]) -> Columns:
    encoded = batch["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    shifts = np.empty(len(encoded.dictionary), np.int64)
    shifts[codes] = batch["shift"].to_numpy()
    copies = np.bincount(codes, batch["copies"].to_numpy())
    spans = confirm(Texts.of(encoded.dictionary), shifts, copies).merged()

    span_offsets = np.searchsorted(spans.rows, np.arange(len(shifts) + 1))
    rows, span_idx = expand_ranges(span_offsets[codes], np.diff(span_offsets)[codes])
    begins = batch["begin"].to_numpy()[rows]
    return {
        "id": batch["id"].take(rows),
        "begin": begins + spans.begins[span_idx],
        "end": begins + spans.ends[span_idx] + batch["stretch"].to_numpy()[rows],
    }

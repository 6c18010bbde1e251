"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the column-wise algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP
Construction for Next-Generation Sequencing Datasets", 2012). Each pass prepends one symbol to every
string's most recent suffix and inserts the extended suffixes in sorted order. The BWT, LCP array
and suffix array are stored in files that are only read and written sequentially. Memory usage is
one block per file plus a few integers per string.

Each symbol packs eight bytes, big-endian, which reduces both the pass count and the row count by a
factor of eight. LCP lengths are still exact to the byte.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
from pyarrow import fs

from marketbars.llm.texts import LOW_BYTE_MASKS

SYMBOL_BYTES = 8

_INDEX_FILES = ("transform", "prefixes", "suffixes")
_ENTRY_DTYPE = np.dtype(np.int32)
_NONE_BEFORE = -1
_NONE_AFTER = np.iinfo(np.int64).max
_POSITION_MASK = (1 << 32) - 1


class CollectionIndex:
    """Sorted index of the row suffixes of a symbol matrix, starting at column 1.

    Column 0 only supplies preceding symbols. A suffix's ID is its flat index in the matrix.
    """

    def __init__(
        self, symbols: np.ndarray, folder: fs.FileSystem, block_entries: int = 1 << 17
    ):
        self._folder = folder
        self._block_entries = block_entries
        self._generation = 0
        self._alphabet, codes = np.unique(symbols, return_inverse=True)
        self._count, width = symbols.shape

        # Empty suffixes sort first, ordered by string ID.
        string_ids = positions = np.arange(self._count)
        self._write(
            [(codes[:, -1], np.zeros_like(positions), np.full_like(positions, -1))]
        )
        for column in range(width - 1, 0, -1):
            keys = codes[string_ids, column] << 32 | positions
            order = np.argsort(keys)
            string_ids = string_ids[order]
            positions = self._insert(
                keys[order], codes[string_ids, column - 1], string_ids * width + column
            )

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of (preceding symbol, LCP in bytes with the previous suffix, suffix ID)."""
        for bwt, lcps, suffix_ids in zip(*map(self._read, _INDEX_FILES)):
            non_empty = suffix_ids >= 0
            yield self._alphabet[bwt[non_empty]], lcps[non_empty], suffix_ids[non_empty]

    def _insert(
        self, keys: np.ndarray, preceding: np.ndarray, suffix_ids: np.ndarray
    ) -> np.ndarray:
        """Insert suffixes by sorted key. A key packs the first symbol and the tail's position."""
        ranks, predecessors, successors = self._rank(keys)
        lcps = self._common_prefixes(
            np.append(predecessors, keys), np.append(keys, successors)
        )
        positions = self._count + ranks
        new_rows = (preceding, lcps[: len(keys)], suffix_ids)
        self._write(self._merged(positions, new_rows, lcps[len(keys) :]))
        return positions

    def _rank(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's rank in the BWT (the LF mapping), predecessor and successor."""
        ranks, start = np.zeros_like(keys), 0
        predecessors = np.full_like(keys, _NONE_BEFORE)
        successors = np.full_like(keys, _NONE_AFTER)
        for block in self._read("transform"):
            block_keys = np.sort(
                block.astype(np.int64) << 32 | np.arange(start, start + len(block))
            )
            block_keys = np.concatenate([[_NONE_BEFORE], block_keys, [_NONE_AFTER]])
            idx = np.searchsorted(block_keys, keys)
            ranks += idx - 1
            np.maximum(predecessors, block_keys[idx - 1], out=predecessors)
            np.minimum(
                successors, block_keys[idx + (block_keys[idx] == keys)], out=successors
            )
            start += len(block)
        return ranks, predecessors, successors

    def _common_prefixes(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffix keys."""
        lcps = np.zeros_like(lower)
        valid = np.flatnonzero((lower != _NONE_BEFORE) & (upper != _NONE_AFTER))
        diff_bits = (
            self._alphabet[lower[valid] >> 32] ^ self._alphabet[upper[valid] >> 32]
        )
        lcps[valid] = SYMBOL_BYTES - np.searchsorted(LOW_BYTE_MASKS, diff_bits)
        matched = valid[diff_bits == 0]
        if len(matched):
            begins = (lower[matched] & _POSITION_MASK) + 1
            ends = (upper[matched] & _POSITION_MASK) + 1
            lcps[matched] += self._least_prefixes(begins, ends)
        return lcps

    def _least_prefixes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each range's minimum LCP. One scan reduces the segments between endpoints."""
        bounds, indexes = np.unique(
            np.concatenate([begins, ends, [0]]), return_inverse=True
        )
        minima = np.full(len(bounds), np.iinfo(_ENTRY_DTYPE).max, _ENTRY_DTYPE)
        start = 0
        for block in self._read("prefixes"):
            overlapping = slice(
                *np.searchsorted(bounds, [start + 1, start + len(block)]) - [1, 0]
            )
            block_minima = np.minimum.reduceat(
                block, np.maximum(bounds[overlapping] - start, 0)
            )
            minima[overlapping] = np.minimum(minima[overlapping], block_minima)
            start += len(block)
        return _query_range_minima(minima, *indexes[:-1].reshape(2, -1))

    def _merged(
        self,
        positions: np.ndarray,
        new_rows: tuple[np.ndarray, ...],
        next_lcps: np.ndarray,
    ) -> Iterator[list[np.ndarray]]:
        """Yield stored blocks with rows inserted at ``positions`` and successor LCPs updated."""
        insertion_points = positions - np.arange(len(positions))
        start = first = 0
        for blocks in zip(*map(self._read, _INDEX_FILES)):
            stop = start + len(blocks[0])
            last = np.searchsorted(insertion_points, stop, "right")
            begin, end = start + first, stop + last
            is_existing = np.ones(end - begin, bool)
            is_existing[positions[first:last] - begin] = False
            merged = [np.empty(end - begin, _ENTRY_DTYPE) for _ in _INDEX_FILES]
            for target, block, new_values in zip(merged, blocks, new_rows):
                target[is_existing], target[positions[first:last] - begin] = (
                    block,
                    new_values[first:last],
                )
            lcp_updates = slice(*np.searchsorted(positions, [begin - 1, end - 1]))
            merged[_INDEX_FILES.index("prefixes")][
                positions[lcp_updates] + 1 - begin
            ] = next_lcps[lcp_updates]
            yield merged
            start, first = stop, last

    def _read(self, name: str) -> Iterator[np.ndarray]:
        with self._folder.open_input_stream(f"{name}-{self._generation}") as stream:
            while block := stream.read_buffer(
                self._block_entries * _ENTRY_DTYPE.itemsize
            ):
                yield np.frombuffer(block, _ENTRY_DTYPE)

    def _write(self, blocks: Iterable[Iterable[np.ndarray]]) -> None:
        """Write the next generation of index files and delete this index's previous generation."""
        with ExitStack() as stack:
            paths = [f"{name}-{self._generation + 1}" for name in _INDEX_FILES]
            streams = [
                stack.enter_context(self._folder.open_output_stream(p)) for p in paths
            ]
            for columns in blocks:
                for stream, column in zip(streams, columns):
                    stream.write(np.ascontiguousarray(column, _ENTRY_DTYPE))
        for name in _INDEX_FILES if self._generation else ():
            self._folder.delete_file(f"{name}-{self._generation}")
        self._generation += 1


def _query_range_minima(
    values: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range using a sparse table, built level by level."""
    minima = np.empty(len(begins), values.dtype)
    levels = np.frexp(ends - begins)[1] - 1
    for level in range(levels.max() + 1):
        queries = np.flatnonzero(levels == level)
        size = 1 << level
        minima[queries] = np.minimum(
            values[begins[queries]], values[ends[queries] - size]
        )
        values = np.minimum(values[:-size], values[size:])
    return minima

"""Text batches stored as one byte array, with vectorised word splitting and 64-bit hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketbars.llm.batches import expand_ranges, counts_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. The words of text ``i`` start at ``offsets[i]``."""

    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer, padded with eight trailing spaces.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary column that has no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            np.concatenate([content, np.full(8, 0x20, np.uint8)]), offsets - offsets[0]
        )

    def words(self) -> WordSpans:
        """Split the texts on ASCII whitespace and return the word spans."""
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_continuation = np.concatenate(
            [[False], is_word_byte[1:] & is_word_byte[:-1]]
        )
        is_continuation[self.offsets] = False
        begins = np.flatnonzero(is_word_byte & ~is_continuation)
        ends = np.flatnonzero(is_word_byte[:-1] & ~is_continuation[1:]) + 1
        return WordSpans(begins, ends, np.searchsorted(begins, self.offsets))

    def vocabulary(
        self, begins: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words in ascending byte ranges, returning dictionary and codes."""
        boundaries = np.append(np.column_stack([begins, ends]), len(self.data))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def load(self, positions: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(byte_counts, 8)]

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = words.ends - words.begins
        lane_counts = (lengths + 7) >> 3
        word_indices, lane_indices = expand_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        remaining_bytes = lengths[word_indices] - 8 * lane_indices
        lanes = self.load(
            words.ends[word_indices] - remaining_bytes, remaining_bytes
        ) + mix64(remaining_bytes.view(np.uint64))
        return np.add.reduceat(mix64(lanes), counts_to_offsets(lane_counts)[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit integers."""
    mixed = left * _GOLDEN_GAMMA
    mixed += right
    mixed ^= mixed >> 29
    mixed *= _FIRST_MULTIPLIER
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine=hash_pairs
) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling. The final two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values

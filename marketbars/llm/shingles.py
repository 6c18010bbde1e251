"""MinHash signatures, parity sketches and exact Jaccard similarity for sets of word shingles."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from marketbars.llm.batches import Columns, counts_to_offsets, find_run_starts
from marketbars.llm.texts import Texts, reduce_sliding_windows, hash_pairs, mix64

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, sketch binary,"
    " leaves array<struct<root: long, path: int>>"
)

# Each tree hashes ROOT_DEPTH MinHash values into its root (the LSH bucket key), then takes one byte
# from each of PATH_DEPTH further values for its path.
ROOT_DEPTH, PATH_DEPTH = 5, 3

_SKETCH_BITS_PER_SHINGLE = 4
_MIN_SKETCH_BITS = 1 << 6
_MAX_SKETCH_BITS = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match at a shingle Jaccard index of at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words has one shingle, and a text without words has none. The forest has
    enough trees that a pair at the threshold shares no bucket with probability at most
    ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, and shingles need a word"
            )

    @property
    def trees(self) -> int:
        """The number of LSH trees needed to meet ``miss_rate``."""
        tree_miss_rate = 1 - self.threshold**ROOT_DEPTH
        return (
            math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    def allows(self, diff_sizes: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check whether sets with these symmetric difference sizes and summed sizes match."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        return diff_sizes * (denominator + numerator) <= size_sums * (
            denominator - numerator
        )

    def sign(self, batch: pa.RecordBatch) -> Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns for a batch of texts."""
        shingle_sets = self._hashed_sets(Texts.of(batch["data"]))
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "digest": [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets],
            "sketch": [_build_parity_sketch(hashes) for hashes in shingle_sets],
            "leaves": self._leaves(shingle_sets),
        }

    def confirm(self, pairs: pa.RecordBatch) -> Columns:
        """Verify whether texts ``a`` and ``b`` match (``linked``), using unhashed shingles."""
        linked = []
        for text_pair in zip(pairs["a_data"].to_pylist(), pairs["b_data"].to_pylist()):
            left, right = map(self._shingles, text_pair)
            size_sum = len(left) + len(right)
            linked.append(self.allows(size_sum - 2 * len(left & right), size_sum))
        return {"a": pairs["a"], "b": pairs["b"], "linked": linked}

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_sets(self, texts: Texts) -> list[np.ndarray]:
        is_upper = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
        texts = Texts(texts.data | (is_upper.view(np.uint8) << 5), texts.offsets)
        words = texts.words()
        word_hashes = texts.hashes(words)
        shingle_hashes = mix64(reduce_sliding_windows(word_hashes, self.shingle_words))
        shingle_sets = []
        for begin, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - begin < self.shingle_words:
                text_hash = reduce_sliding_windows(word_hashes[begin:end], end - begin)
                shingle_sets.append(mix64(text_hash + np.uint64(end - begin)))
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[begin : end - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        return shingle_sets

    def _leaves(self, shingle_sets: list[np.ndarray]) -> pa.ListArray:
        """Compute each set's root and path in every tree. Empty sets get no leaves."""
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32) | 1
        shape = (self.trees, ROOT_DEPTH + PATH_DEPTH)
        seeds = np.arange(1, math.prod(shape) + 1, dtype=np.uint64)
        factors = mix64(seeds).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, f, permuted), starts)
            for f in factors
        ]
        levels = (
            np.array(minhashes, np.uint64)
            .reshape(*shape, len(starts))
            .transpose(1, 2, 0)
        )

        roots = np.arange(self.trees, dtype=np.uint64)
        paths = 0
        for level in levels[:ROOT_DEPTH]:
            roots = hash_pairs(level, roots)
        for level in levels[ROOT_DEPTH:]:
            paths = paths << 8 | mix64(level) >> 56
        leaves = pa.StructArray.from_arrays(
            [roots.ravel().view(np.int64), paths.ravel().astype(np.int32)],
            ["root", "path"],
        )
        offsets = counts_to_offsets((sizes > 0) * self.trees)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), leaves)


def _build_parity_sketch(hashes: np.ndarray) -> bytes:
    """Build a bitmap where bit ``i`` is set if an odd number of hashes have residue ``i``."""
    n_bits = 1 << (_SKETCH_BITS_PER_SHINGLE * len(hashes)).bit_length()
    n_bits = min(max(n_bits, _MIN_SKETCH_BITS), _MAX_SKETCH_BITS)
    counts = np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


class ParitySketches:
    """The parity sketches of a batch, used to prune candidate pairs.

    Each bit in which two sketches differ implies an element that is in only one of the sets, so
    pruning has no false negatives (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    XOR-folding a sketch in half gives the same set's sketch at half the width.
    """

    def __init__(self, column: pa.Array):
        sketches = Texts.of(column)
        self.widths = np.diff(sketches.offsets) // 8
        self._lanes = sketches.data.view(np.uint64)
        self._starts = sketches.offsets[:-1] // 8

    def least_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size for each pair of rows."""
        common_widths = np.minimum(self.widths[left], self.widths[right])
        hamming_distances = np.empty(len(left), np.int64)
        for width in np.flatnonzero(np.bincount(common_widths)):
            pairs = np.flatnonzero(common_widths == width)
            is_used = np.zeros(len(self.widths), bool)
            is_used[left[pairs]] = is_used[right[pairs]] = True
            folded = self._folded(np.flatnonzero(is_used), width)
            folded_idx = np.cumsum(is_used) - 1
            diff_bits = (
                folded[folded_idx[left[pairs]]] ^ folded[folded_idx[right[pairs]]]
            )
            hamming_distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return hamming_distances

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        folded = np.empty((len(rows), width), np.uint64)
        for source_width in np.unique(self.widths[rows]):
            mask = self.widths[rows] == source_width
            lane_idx = (
                np.arange(source_width).reshape(-1, width)
                + self._starts[rows[mask], None, None]
            )
            folded[mask] = np.bitwise_xor.reduce(self._lanes[lane_idx], axis=1)
        return folded

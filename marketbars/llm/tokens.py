"""Encode batches of texts as token ids using a vocabulary from the ``tokenizers`` library.

Operators broadcast the encoder, so executors do not need a copy of the vocabulary file, and each
Python worker reuses one encoder and its cache across tasks.
"""

import copy
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketbars.llm.batches import counts_to_offsets, concat_ranges
from marketbars.llm.texts import Texts, WordSpans, hash_pairs

_CACHE_BITS = 21
_CACHED_IDS = 1 << 23
_LONGEST_CACHED_WORD = 23
_WORDS_PER_CALL = 512


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encoder that tokenizes whole texts and supports any vocabulary."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._is_literal = False

    def __getstate__(self) -> dict:
        cached_attrs = ("tokenizer", "_cache")
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }

    def literal(self) -> "TextEncoder":
        """Return a copy that treats special token strings as ordinary text."""
        encoder = copy.copy(self)
        encoder._is_literal = True
        return encoder

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._is_literal
        return tokenizer

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a column of UTF-8 texts, and each text's offset."""
        encoded = [
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in column.to_pylist()
        ]
        return np.fromiter(chain(*encoded), np.uint32), counts_to_offsets(
            list(map(len, encoded))
        )


class CachedWordEncoder(TextEncoder):
    """Encoder that produces the same token ids several times faster by caching them per word.

    Two kinds of vocabulary are supported and detected with a probe text: uncased ones that drop
    whitespace and split letters from punctuation, and byte-level ones with space-prefixed words.
    """

    def __init__(self, path: str):
        super().__init__(path)
        probe = pa.array([b"One word,  then\nMore words."])
        for splitter in (_split_normalized_words, _split_space_prefixed_words):
            self._split = splitter
            if np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
                return
        raise ValueError(f"{path} does not encode word by word; use TextEncoder")

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache(self.tokenizer)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a column of UTF-8 texts, and each text's offset."""
        texts, words = self._split(Texts.of(column))
        starts, counts = self._cache.look_up(texts, words)
        return (
            self._cache.ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[words.offsets],
        )


class _WordCache:
    """A direct-mapped cache of about 100 MB that maps a word's bytes to its range in ``ids``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._entries = np.zeros((1 << _CACHE_BITS, 4), np.uint64)
        self.ids = np.empty(_CACHED_IDS, np.uint32)
        self._used = 0

    def look_up(self, texts: Texts, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset in ``ids`` and token count, valid until the next call."""
        if self._used > _CACHED_IDS:
            self._entries[:], self._used = 0, 0
        lengths = words.ends - words.begins
        positions = [
            np.minimum(words.begins + lane_offset, words.ends)
            for lane_offset in (0, 8, 16)
        ]
        key = [texts.load(position, words.ends - position) for position in positions]
        key[2] |= lengths.view(np.uint64) << 56
        slots = (hash_pairs(hash_pairs(*key[:2]), key[2]) >> 64 - _CACHE_BITS).view(
            np.int64
        )

        *cached_key, ranges = self._entries.take(slots, axis=0).T
        starts = (ranges >> 32).view(np.int64)
        counts = (ranges & 0xFFFFFFFF).view(np.int64)
        is_cacheable = lengths <= _LONGEST_CACHED_WORD
        misses = np.flatnonzero(
            ~np.logical_and.reduce([is_cacheable, *map(np.equal, cached_key, key)])
        )
        distinct_words, codes = texts.vocabulary(
            words.begins[misses], words.ends[misses]
        )
        offsets = self._encode(
            [word.decode(errors="replace") for word in distinct_words.to_numpy(False)]
        )
        starts[misses], counts[misses] = offsets[codes], np.diff(offsets)[codes]

        to_cache = misses[is_cacheable[misses]]
        ranges = (starts[to_cache] << 32 | counts[to_cache]).view(np.uint64)
        self._entries[slots[to_cache]] = np.column_stack(
            [*(lane[to_cache] for lane in key), ranges]
        )
        return starts, counts

    def _encode(self, words: list[str]) -> np.ndarray:
        """Tokenize the words, append their token ids to ``ids`` and return their offsets."""
        base_offset = self._used
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            np.add.at(counts, np.array(encoded.word_ids, np.int64) + start, 1)
            end = self._used + len(encoded)
            if end > len(self.ids):
                self.ids = np.resize(self.ids, end + end // 4)
            self.ids[self._used : end], self._used = encoded.ids, end
        return base_offset + counts_to_offsets(counts)


def _split_normalized_words(texts: Texts) -> tuple[Texts, WordSpans]:
    """Split into words, separating trailing commas and full stops and lowercasing first letters.

    Both steps improve the cache hit rate. They apply only next to an ASCII letter, where Unicode
    normalisation cannot interfere.
    """

    def is_letter(positions: np.ndarray) -> np.ndarray:
        return (texts.data[positions] | 0x20) - np.uint8(ord("a")) < 26

    words = texts.words()
    begins, ends = words.begins, words.ends
    has_multiple_bytes = ends - begins > 1
    texts.data[
        begins[has_multiple_bytes & is_letter(begins) & is_letter(begins + 1)]
    ] |= 0x20
    ends_with_punct = np.isin(texts.data[ends - 1], list(b".,"))
    to_split = np.flatnonzero(
        has_multiple_bytes & ends_with_punct & is_letter(ends - 2)
    )
    punct_positions = ends[to_split] - 1
    begins = np.insert(begins, to_split + 1, punct_positions)
    ends = np.insert(ends, to_split, punct_positions)
    return texts, WordSpans(
        begins, ends, words.offsets + np.searchsorted(to_split, words.offsets)
    )


def _split_space_prefixed_words(texts: Texts) -> tuple[Texts, WordSpans]:
    """Split before each space that has a visible ASCII character on at least one side."""
    spaces = np.flatnonzero(texts.data[: texts.offsets[-1]] == ord(" "))
    neighbours = texts.data[[spaces - 1, spaces + 1]]
    is_boundary = ((neighbours >= ord("!")) & (neighbours <= ord("~"))).any(axis=0)
    boundaries = np.union1d(spaces[is_boundary], texts.offsets)
    return texts, WordSpans(
        boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
    )

"""Brute-force reference implementations of the deduplication operators."""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations


def repeated_window_masks(texts: Sequence[Sequence], window: int) -> list[list[bool]]:
    """Return a mask per text marking elements covered by a window that occurs more than once."""

    def sliding_windows(text: Sequence) -> list[Sequence]:
        return [text[start : start + window] for start in range(len(text) - window + 1)]

    counts = Counter(ngram for text in texts for ngram in sliding_windows(text))
    masks = [[False] * len(text) for text in texts]
    for text, mask in zip(texts, masks):
        for start, ngram in enumerate(sliding_windows(text)):
            if counts[ngram] > 1:
                mask[start : start + window] = [True] * window
    return masks


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    """Return the set of five-word shingles. A text of one to four words forms a single shingle."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def near_duplicate_components(
    texts: Sequence[str | None], threshold_pct: int
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the smallest index in its connected component."""
    shingle_sets = list(map(shingle_set, texts))
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = sorted([len(left), len(right)])
        if labels[i] != labels[j] and 100 * sizes[0] >= threshold_pct * sizes[1] > 0:
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return list(zip(map(len, shingle_sets), labels))

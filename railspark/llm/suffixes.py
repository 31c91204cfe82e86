"""Array routines for passage deduplication: minimiser selection and sorted suffix comparison.

A *window* is any `min_words` consecutive words. Its *minimiser* is the position of the n-gram with
the smallest hash, so identical windows always have their minimisers at the same relative offset. A
*context* spans all consecutive windows that share a minimiser: the suffix from the minimiser to the
end of the last window, plus the `lead` words before it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Minimisers(NamedTuple):
    """The n-gram hash, position, and first and last window start of each minimiser in a text."""

    grams: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def compute_minimisers(
    words: Sequence[bytes], min_words: int, ngram_size: int
) -> Minimisers:
    """Compute the minimisers of at least `min_words` words, breaking ties by leftmost position."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.convolve(
        hashes, np.cumprod(np.full(ngram_size, _HASH_MULTIPLIER)), "valid"
    )
    ngram_hashes = (ngram_hashes ^ ngram_hashes >> 32) * _HASH_MULTIPLIER
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    width = 1
    target_width = min_words - ngram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima & 0xFFFFFFFF).astype(np.int64)
    run_ends = np.flatnonzero(positions[1:] != positions[:-1])
    first = np.append(0, run_ends + 1)
    last = np.append(run_ends, len(positions) - 1)
    return Minimisers(
        ngram_hashes[positions[first]].view(np.int64), positions[first], first, last
    )


class WindowMatches(NamedTuple):
    """Shared windows: context index (`rows`), offset (`starts`) and lowest document (`owners`)."""

    rows: np.ndarray
    starts: np.ndarray
    owners: np.ndarray


def find_shared_windows(
    contexts: pa.Array,
    leads: np.ndarray,
    min_docs: np.ndarray,
    max_docs: np.ndarray,
    min_words: int,
) -> WindowMatches:
    """Find the windows that occur in more than one document.

    `min_docs` and `max_docs` hold the lowest and highest document containing each context.

    Suffixes are sorted and compared with their neighbours to extend matches to the right. The
    reversed prefixes are sorted and compared in the same way to extend matches to the left. Two
    windows that start k words before their minimisers are equal if and only if they match on k
    words to the left and on the remaining words to the right.
    """
    words = pc.split_pattern(contexts, " ")
    ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    bounds = words.offsets.to_numpy()
    anchors = bounds[:-1] + leads
    offsets = np.arange(min_words)
    suffix_lens = bounds[1:] - anchors
    right = _SortedSequences(
        ids.take(anchors[:, None] + offsets, mode="clip")
        * (offsets < suffix_lens[:, None])
    )
    left = _SortedSequences(
        ids.take(anchors[:, None] - offsets - 1, mode="clip")
        * (offsets < leads[:, None])
    )

    matches = []
    for n_left in range(leads.max() + 1):
        rows = np.flatnonzero((leads >= n_left) & (suffix_lens >= min_words - n_left))
        keys = (
            left.classes(n_left)[rows] * len(leads)
            + right.classes(min_words - n_left)[rows]
        )
        _, first_indices, window_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        first_doc = min_docs[rows[first_indices]]
        last_doc = max_docs[rows[first_indices]]
        np.minimum.at(first_doc, window_ids, min_docs[rows])
        np.maximum.at(last_doc, window_ids, max_docs[rows])
        is_shared = (first_doc < last_doc)[window_ids]
        shared_rows = rows[is_shared]
        matches.append(
            (shared_rows, leads[shared_rows] - n_left, first_doc[window_ids[is_shared]])
        )
    rows, starts, owners = map(np.concatenate, zip(*matches))
    order = np.lexsort((starts, rows))
    return WindowMatches(rows[order], starts[order], owners[order])


class _SortedSequences:
    """Sorted rows of word ids, with the longest common prefix (LCP) length of adjacent rows."""

    def __init__(self, word_ids: np.ndarray):
        as_bytes = word_ids.astype(">u4").view(f"V{4 * word_ids.shape[1]}").ravel()
        self._order = np.argsort(as_bytes)
        sorted_rows = word_ids[self._order]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), word_ids.shape[1]
        )

    def classes(self, length: int) -> np.ndarray:
        """Return each row's equivalence class id, based on its first `length` words."""
        class_ids = np.zeros(len(self._order), np.int64)
        class_ids[self._order[1:]] = np.cumsum(self._common < length)
        return class_ids

"""A MinHash index, partitioned by item size, for finding short items inside long texts.

A short item has almost no Jaccard similarity with a long text that contains it. So, as in LSH
Ensemble (Zhu et al., 2016), items are partitioned by size: partition ``w`` holds those with more
than w/2 and up to w distinct shingles, and a text is split into windows of w shingles to query it.

Suppose a text contains a fraction t of an item's q shingles, at any positions. For each hash
function, the item's MinHash then equals some window's MinHash with probability at least
t * q / (q + w), which exceeds t / 3. The number of hash functions is derived from that bound.
Candidates are verified against the actual words, so there are no false positives.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedlens.llm import strings

# The Unicode categories of word characters: letters, marks and numbers.
_WORD_CATEGORIES = "LMN"

# Number of hash functions that must match the text's windows for an item to be a candidate.
_MIN_HASH_MATCHES = 2

# MinHashes of wider windows are derived from windows of this width.
_BASE_WIDTH = 16

# Number of shingles per batch when verifying a long text.
_VERIFY_BATCH_SIZE = 5_000


def required_hash_count(threshold: float, miss_rate: float) -> int:
    """Return the minimum hash count for a false-negative rate <= ``miss_rate`` at the threshold."""
    match_prob = threshold / 3

    def miss_probability(n: int) -> float:
        match_counts = range(_MIN_HASH_MATCHES)
        return sum(
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in match_counts
        )

    return next(n for n in count(_MIN_HASH_MATCHES) if miss_probability(n) <= miss_rate)


class ContainmentIndex:
    """An in-memory index of MinHash signatures and words for a bounded number of items."""

    def __init__(
        self, items: pa.Array, shingle_words: int, threshold: float, miss_rate: float
    ):
        self._shingle_words = shingle_words
        self._threshold = threshold
        factors = np.random.default_rng(0).integers(
            2**32, size=required_hash_count(threshold, miss_rate)
        )
        self._factors = factors.astype(np.uint32) | 1
        self._words = _words(items)
        shingles, sizes = self._shingle_hashes(self._words)
        item_indices = np.flatnonzero(sizes)
        starts = strings.sizes_to_offsets(sizes)[:-1][sizes > 0]
        distinct_counts = [
            len(set(part.tolist())) for part in np.split(shingles, starts)[1:]
        ]
        widths = np.array(
            [1 << (size - 1).bit_length() for size in distinct_counts], np.int64
        )
        signatures = np.array(
            [np.minimum.reduceat(shingles * f, starts) for f in self._factors]
        )

        # Store sorted MinHashes and their item indices for each partition and hash function.
        self._partitions = {}
        for width in np.unique(widths).tolist():
            minhashes = signatures[:, widths == width]
            self._partitions[width] = (
                np.sort(minhashes),
                item_indices[widths == width][np.argsort(minhashes)],
            )
        # Prefilter on the low bits of all MinHashes to skip the binary search for most windows.
        self._low_bits = (1 << (16 * signatures.size).bit_length()) - 1
        self._sieve = np.zeros(self._low_bits + 1, bool)
        self._sieve[signatures & self._low_bits] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """Return the index and exact containment score of every item found in each text."""
        words = _words(texts)
        matches = [[] for _ in range(len(texts))]
        for row, items in self._candidates(words):
            item_shingles = {
                n: set(self._shingles(self._words[n].values)) for n in items.tolist()
            }
            overlap = (
                set()
                .union(*item_shingles.values())
                .intersection(self._shingles(words[row].values))
            )
            scores = [
                (item, len(shingles & overlap) / len(shingles))
                for item, shingles in item_shingles.items()
            ]
            matches[row] = [
                (item, score) for item, score in scores if score >= self._threshold
            ]
        return matches

    def _candidates(self, words: pa.LargeListArray) -> Iterator[tuple[int, np.ndarray]]:
        shingles, sizes = self._shingle_hashes(words)
        base_width = min([_BASE_WIDTH, *self._partitions])
        rows, starts = _windows(sizes, base_width)
        last_indices = np.cumsum(sizes)[rows] - 1
        window_shingles = shingles.take(
            np.minimum(starts + np.arange(base_width)[:, None], last_indices)
        )
        windows = {
            width: _windows(-(-sizes // base_width), width // base_width)
            for width in self._partitions
        }
        hits_by_row = defaultdict(set)
        for hash_index, factor in enumerate(self._factors):
            base_minhashes = (window_shingles * factor).min(axis=0)
            for width, (rows, starts) in windows.items():
                minhashes = (
                    base_minhashes
                    if width == base_width
                    else np.minimum.reduceat(base_minhashes, starts)
                )
                candidate_windows = np.flatnonzero(
                    self._sieve.take(minhashes & self._low_bits)
                )
                item_minhashes = self._partitions[width][0][hash_index]
                lows = np.searchsorted(
                    item_minhashes, minhashes[candidate_windows], "left"
                )
                highs = np.searchsorted(
                    item_minhashes, minhashes[candidate_windows], "right"
                )
                hits = np.column_stack([rows[candidate_windows], lows, highs])[
                    lows < highs
                ]
                for row, low, high in hits.tolist():
                    hits_by_row[row].add((width, hash_index, low, high))
        for row, hits in hits_by_row.items():
            matched_items = [
                self._partitions[width][1][hash_index, low:high]
                for width, hash_index, low, high in hits
            ]
            items, match_counts = np.unique(
                np.concatenate(matched_items), return_counts=True
            )
            if match_counts.max() >= _MIN_HASH_MATCHES:
                yield row, items[match_counts >= _MIN_HASH_MATCHES]

    def _shingle_hashes(
        self, words: pa.LargeListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 32-bit shingle hashes and the shingle count of each text."""
        offsets = words.offsets.to_numpy()
        word_hashes = strings.hash_words(words.values)
        lengths = np.diff(offsets)
        sizes = np.maximum(lengths - self._shingle_words + 1, lengths > 0)
        starts = np.repeat(offsets[:-1], sizes) + strings.sizes_to_positions(sizes)
        last_indices = np.repeat(offsets[1:] - 1, sizes)
        hashes = np.zeros(len(starts), np.uint64)
        for shift in range(self._shingle_words):
            hashes = (
                hashes + word_hashes.take(np.minimum(starts + shift, last_indices))
            ) * strings.HASH_MULTIPLIER
        return (hashes >> 32).astype(np.uint32), sizes

    def _shingles(self, words: pa.Array) -> Iterator[tuple[str, ...]]:
        size = min(self._shingle_words, len(words))
        for start in range(0, len(words), _VERIFY_BATCH_SIZE):
            batch = words.slice(start, _VERIFY_BATCH_SIZE + size - 1).to_pylist()
            yield from zip(*(batch[shift:] for shift in range(size)))


def _words(texts: pa.Array) -> pa.LargeListArray:
    data, offsets = strings.buffers(pc.utf8_lower(texts))
    starts, ends = strings.find_runs(
        strings.unicode_category_mask(data, _WORD_CATEGORIES), offsets
    )
    return strings.build_word_lists(data, offsets, starts, ends)


def _windows(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and start offset, given the shingle count of each text."""
    counts = -(-sizes // width)
    rows = strings.sizes_to_group_ids(counts)
    return rows, strings.sizes_to_offsets(sizes)[
        rows
    ] + width * strings.sizes_to_positions(counts)

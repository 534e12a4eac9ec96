"""Tests that the segment cache returns correct token IDs without re-encoding cached segments."""

import numpy as np
import pyarrow as pa

from deedlens.llm import segment_memo
from deedlens.llm.segment_memo import ID_LISTS, SegmentCache

BATCHES = [
    ["b", "a", "b", "über"],
    ["a", "c" * 40, "über", "d"],
    ["d", "b"],
    ["c" * 41, "a"],
]


def encoded_segments() -> list[str]:
    """Verify lookups for each batch, using UTF-8 bytes as token IDs, and return cache misses."""
    cache, cache_misses = SegmentCache(), []

    def encode(segments):
        cache_misses.extend(segments.to_pylist())
        yield pa.array([list(text.encode()) for text in segments.to_pylist()], ID_LISTS)

    for batch in BATCHES:
        indices = cache.find(pa.array(batch, pa.large_string()), encode)
        assert cache.ids.take(indices).to_pylist() == [
            list(text.encode()) for text in batch
        ]
        assert cache.sizes(indices).tolist() == [len(text.encode()) for text in batch]
    return cache_misses


def test_each_segment_is_encoded_once():
    assert encoded_segments() == ["b", "a", "über", "c" * 40, "d", "c" * 41]


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        segment_memo, "hash_words", lambda words: np.zeros(len(words), np.uint64)
    )
    assert set(encoded_segments()) == set().union(*BATCHES)

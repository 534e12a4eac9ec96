"""Cache the token ids of text segments to avoid re-encoding them."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedlens.llm.strings import hash_words

ID_LISTS = pa.list_(pa.uint32())


class SegmentCache:
    """Cache of token ``ids`` for previously seen segments.

    Lookups binary-search a sorted hash array, so their working memory depends only on batch size.
    Matches are verified byte for byte: a hash collision causes a re-encode, never a wrong id.
    """

    def __init__(self) -> None:
        # Store the empty segment as a sentinel with the maximum hash to keep searches in bounds.
        self.ids = pa.array([[]], ID_LISTS)
        self._segments = pa.array([""], pa.large_string())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            arr.nbytes for arr in (self.ids, self._segments, self._hashes, self._places)
        )

    def find(
        self, segments: pa.Array, encode: Callable[[pa.Array], Iterable[pa.ListArray]]
    ) -> np.ndarray:
        """Return each segment's index in ``ids``, encoding and inserting any cache misses."""
        dict_array = pc.dictionary_encode(segments)
        unique = dict_array.dictionary
        hashes = hash_words(dict_array.dictionary)
        slots = np.searchsorted(self._hashes, hashes)
        indices = self._places.take(slots)

        misses = pc.indices_nonzero(
            pc.not_equal(self._segments.take(indices), unique)
        ).to_numpy()
        indices[misses] = len(self.ids) + np.arange(len(misses))
        new_segments = unique.take(misses)
        self.ids = pa.concat_arrays([self.ids, *encode(new_segments)])
        self._segments = pa.concat_arrays([self._segments, new_segments])

        sorted_misses = misses[np.argsort(hashes[misses])]
        self._hashes = np.insert(
            self._hashes, slots[sorted_misses], hashes[sorted_misses]
        )
        self._places = np.insert(
            self._places, slots[sorted_misses], indices[sorted_misses]
        )
        return indices.take(dict_array.indices.to_numpy())

    def sizes(self, indices: np.ndarray) -> np.ndarray:
        """Return the token count of each cache entry in ``indices``."""
        offsets = self.ids.offsets.to_numpy()
        return (offsets.take(indices + 1) - offsets.take(indices)).astype(np.int64)

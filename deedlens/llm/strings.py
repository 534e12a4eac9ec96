"""Split Arrow string arrays into words and batches without creating a Python object per word."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate bytes of text per batch, which bounds the size of a task's intermediate arrays.
BATCH_BYTES = 2 * 2**20

WHITESPACE = b" \t\n\v\f\r"

# Hash mixing constant: the odd integer closest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_WHITESPACE = ~build_byte_mask(WHITESPACE)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``batch_bytes`` bytes, without splitting any text."""
    batch_ids = buffers(texts)[1][:-1] // batch_bytes
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield texts[start:end]


def release_memory() -> None:
    """Release unused pool memory to the OS, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract each ``data[start:end]`` as a string. Ranges must be sorted and non-overlapping."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    with_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return with_gaps.take(np.arange(1, len(offsets), 2))


def unicode_category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a UTF-8 byte mask for characters in the given major Unicode categories, e.g. 'LM'."""

    def in_categories(codes: np.ndarray) -> np.ndarray:
        return np.array(
            [unicodedata.category(chr(code))[0] in categories for code in codes], bool
        )

    mask = in_categories(np.arange(256)).take(data)
    non_ascii = data >= 0x80
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    unique, inverse = np.unique(codes, return_inverse=True)
    mask[non_ascii] = np.repeat(
        in_categories(unique)[inverse], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return mask


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of true runs in ``mask``, split at text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def build_word_lists(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeListArray:
    """Build one list of words per text from the given byte ranges."""
    return pa.LargeListArray.from_arrays(
        np.searchsorted(starts, offsets), extract_substrings(data, starts, ends)
    )


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into words on ASCII whitespace."""
    data, offsets = buffers(texts)
    return build_word_lists(
        data, offsets, *find_runs(NOT_WHITESPACE.take(data), offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty word by summing the hashes of its 8-byte chunks."""
    data, offsets = buffers(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (np.diff(offsets) + 7) >> 3
    bounds = sizes_to_offsets(chunk_counts)
    word_ids = sizes_to_group_ids(chunk_counts)
    starts = (offsets - 8 * bounds).take(word_ids) + 8 * np.arange(len(word_ids))
    remaining = offsets[1:].take(word_ids) - starts
    mixed = uint64_view[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    for salt in (remaining.view(np.uint64), 1):
        mixed *= HASH_MULTIPLIER
        mixed ^= mixed >> 32
        mixed += salt
    return (
        np.diff(np.cumulative_sum(mixed, include_initial=True).take(bounds))
        * HASH_MULTIPLIER
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sizes_to_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given consecutive group sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)

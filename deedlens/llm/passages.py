"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from deedlens.llm import strings

# Classes for the byte histogram. Unlisted bytes fall into an additional catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
)
_CLASS_OF_BYTE = sum(
    class_id * strings.build_byte_mask(members)
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)
_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_LENGTHS = 12
_WORD_BUCKETS = 64

NUM_FEATURES = _CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + 5


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``NUM_FEATURES`` features per passage, and the passage count per text.

    Each text is split evenly into passages of at most ``passage_words`` words; a text with no words
    yields one passage. Features are the square roots of the relative frequencies of each byte
    class, word length and word hash bucket, of punctuation, consecutive duplicate words, repeated
    words and repeated bigrams, and of the passage length relative to ``passage_words``.
    """
    data, offsets = strings.buffers(texts)
    starts, ends = strings.find_runs(strings.NOT_WHITESPACE.take(data), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    words_per_text = np.diff(word_offsets)
    counts = np.maximum(-(-words_per_text // passage_words), 1)
    text_ids = strings.sizes_to_group_ids(counts)
    positions = strings.sizes_to_positions(counts)
    first_word = (
        word_offsets[text_ids]
        + positions * words_per_text[text_ids] // counts[text_ids]
    )
    first_byte = offsets[text_ids]
    first_byte[positions > 0] = starts[first_word[positions > 0]]
    n_words = np.diff(first_word, append=len(starts))
    n_bytes = np.diff(first_byte, append=len(data))

    def compute_freqs(
        bin_ids: np.ndarray, n_bins: int, sizes: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + bin_ids
        histogram = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
            -1, n_bins
        )
        return histogram / np.maximum(sizes, 1)[:, None]

    hashes = (
        strings.hash_words(strings.extract_substrings(data, starts, ends)) >> 33
    ).astype(np.int64)
    passage_ids = strings.sizes_to_group_ids(n_words)
    prev_hashes = np.where(
        strings.sizes_to_positions(n_words) > 0, np.roll(hashes, 1), 0
    )
    words, bigrams = (
        passage_ids << 32 | key for key in (hashes, (hashes + 31 * prev_hashes) % 2**32)
    )

    def compute_repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return compute_freqs(np.diff(keys, prepend=-1) == 0, 2, n_words)[:, 1]

    byte_freqs = compute_freqs(_CLASS_OF_BYTE.take(data), _CLASSES, n_bytes)
    features = [
        byte_freqs,
        compute_freqs(
            np.minimum(ends - starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS, n_words
        ),
        compute_freqs(hashes % _WORD_BUCKETS, _WORD_BUCKETS, n_words) / 16,
        byte_freqs[:, -len(string.punctuation) :].sum(axis=1),
        compute_repeat_ratio(words),
        compute_repeat_ratio(np.sort(words)),
        compute_repeat_ratio(np.sort(bigrams)),
        n_words / passage_words,
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32), counts

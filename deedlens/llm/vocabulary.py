"""Tokenizer files, and encoding with them in batches of equal bytes.

A boundary in a text is *safe* if encoding the two sides apart gives the ids of the whole. Texts are
cut at every safe boundary, so a long text spreads over many batches, and a segment that a worker
has met before isn't encoded again. Which boundaries are safe is read from the tokenizer's settings;
with settings that aren't recognised, texts are encoded uncut.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from deedlens.llm.segment_memo import ID_LISTS, SegmentCache
from deedlens.llm.strings import (
    WHITESPACE,
    buffers,
    build_byte_mask,
    release_memory,
    extract_substrings,
)

# An encoder forgets the segments it has encoded once they take this much memory.
MEMO_BYTES = 32 * 2**20

_SEGMENTS_PER_CALL = 2048

# The split pattern of word-end BPE vocabularies: letter runs, single digits and symbol runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that never look across white space or an ASCII punctuation mark.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class _Tokenizer:
    encode: Callable[[list[str]], pa.ListArray]
    size: int
    # Entry [a, b] tells whether the boundary between the bytes a and b is safe.
    safe: np.ndarray
    # Whether it puts a space before each text, so that the space after a cut must be left out.
    adds_space: bool = False


class Vocabulary:
    """A ``tokenizers`` file (.json) or a SentencePiece file (.model).

    A bare file name is looked up in the folder that ``TOKENIZER_DIR`` names. The content travels
    with the tasks, so executors don't need the file. No begin, end or padding ids are added and
    nothing is truncated; special strings inside a text get the library's default treatment.
    """

    def __init__(self, file: str, batch_bytes: int = 2**20):
        path = (
            Path(file)
            if os.path.dirname(file)
            else Path(os.environ["TOKENIZER_DIR"], file)
        )
        loaders = {".json": _load_json, ".model": _load_sentencepiece}
        if path.suffix not in loaders:
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer file")
        self._load = loaders[path.suffix]
        self._content = path.read_bytes()
        self.batch_bytes = batch_bytes

    def load(self) -> _Tokenizer:
        """Build the library's tokenizer."""
        return self._load(self._content)


class Encoder:
    """Encodes batches of texts. The tokenizer is built when the first batch arrives."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._memo = SegmentCache()

    @cached_property
    def tokenizer(self) -> _Tokenizer:
        return self._vocabulary.load()

    def lengths(self, texts: pa.Array) -> pa.Array:
        """The number of ids of each text. The ids of whole texts are never put together."""
        totals = np.zeros(len(texts), np.int64)
        for rows, known in self._encoded_batches(texts):
            np.add.at(totals, rows, self._memo.sizes(known))
        return pa.array(totals)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many belong to each text."""
        parts = [np.zeros(0, np.uint32)]
        totals = np.zeros(len(texts), np.int64)
        for rows, known in self._encoded_batches(texts):
            np.add.at(totals, rows, self._memo.sizes(known))
            parts.append(self._memo.ids.take(known).flatten().to_numpy())
        return np.concatenate(parts), totals

    def segment_batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Batches of about equal bytes: the segments, and the row that each was cut from."""
        data, offsets = buffers(texts)
        start = 0
        step = len(data) // (len(data) // self._vocabulary.batch_bytes + 1) + 1
        for low in range(0, len(data), step):
            ends = self._boundaries(data, offsets, low, min(low + step, len(data)))
            if len(ends):
                starts = np.concatenate([[start], ends[:-1]])
                start = ends[-1]
                rows = np.searchsorted(offsets, starts, "right") - 1
                if self.tokenizer.adds_space:
                    starts += starts > offsets[rows]
                yield rows, extract_substrings(data, starts, ends)

    def _boundaries(
        self, data: np.ndarray, offsets: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """The safe boundaries and the ends of texts after ``low``, up to ``high``."""
        window = data[low : high + 1]
        cut = np.zeros(high - low + 2, bool)
        cut[1 : len(window)] = self.tokenizer.safe[window[:-1], window[1:]]
        text_ends = offsets[(offsets > low) & (offsets <= high + 1)] - low
        # A last space stays with its word: cut off and left out, it would be an empty text.
        cut[text_ends - 1] = False
        cut[text_ends] = True
        return low + 1 + np.flatnonzero(cut[1:-1])

    def _encoded_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each batch, the row of every segment and its place among the remembered ones."""
        for rows, segments in self.segment_batches(texts):
            if self._memo.nbytes > MEMO_BYTES:
                self._memo = SegmentCache()
            yield rows, self._memo.find(segments, self._encode)
            release_memory()

    def _encode(self, segments: pa.Array) -> Iterator[pa.Array]:
        for first in range(0, len(segments), _SEGMENTS_PER_CALL):
            part = segments.slice(first, _SEGMENTS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            yield self.tokenizer.encode(part.tolist())


def make_encoder_provider(vocabulary: Vocabulary) -> Callable[[], Encoder]:
    """A function that gives a task the encoder of its Python worker.

    A worker keeps a broadcast value for as long as its tasks use it, so they can share the encoder
    there. One for each task would be slower, and a dropped tokenizer doesn't free its word cache.
    """
    shared = SparkSession.active().sparkContext.broadcast({})
    return lambda: shared.value.setdefault("encoder", Encoder(vocabulary))


def _build_boundary_mask(before: bytes, after: bytes) -> np.ndarray:
    return np.outer(build_byte_mask(before), build_byte_mask(after))


def _load_sentencepiece(content: bytes) -> _Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    keeps_text = model.normalize(" a  \u00a0ﬁ\n ") == "▁▁a▁▁\u00a0ﬁ\n▁"
    spans_words = any(map(re.compile("[^▁]▁").search, pieces))
    safe = _build_boundary_mask(b"", b"")
    if keeps_text and not spans_words:
        # Runs of spaces merge, and the model's own sign for a space counts as one.
        safe = _build_boundary_mask(
            bytes(set(range(256)) - {ord(" "), "▁".encode()[-1]}), b" "
        )

    def encode(texts: list[str]) -> pa.ListArray:
        return pa.array(model.encode(texts, num_threads=1), ID_LISTS)

    return _Tokenizer(encode, len(pieces), safe, adds_space=True)


def _load_json(content: bytes) -> _Tokenizer:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()

    settings = json.loads(content)
    splitting = _detect_pre_tokenizer(settings)
    suffix = settings["model"].get("end_of_word_suffix")
    encode = partial(_encode_each, model)
    safe = _build_boundary_mask(b"", b"")
    if splitting == "words":
        safe = _build_boundary_mask(bytes(range(256)), WHITESPACE)
        safe |= _build_boundary_mask(string.ascii_letters.encode(), b"!#$%&*,.:;?")
    elif splitting == "spaced words":
        safe = _build_boundary_mask(bytes(range(0x21, 0x7F)), b" ")
    for token in settings["added_tokens"]:
        spelled = np.frombuffer(token["content"].encode(), np.uint8)
        safe[spelled[:-1], spelled[1:]] = False
    if splitting == "words" and suffix:
        tokens = map(model.id_to_token, range(model.get_vocab_size()))
        encode = partial(
            _encode_joined, model, np.array([t.endswith(suffix) for t in tokens])
        )
    return _Tokenizer(encode, model.get_vocab_size(), safe)


def _encode_each(model: tokenizers.Tokenizer, texts: list[str]) -> pa.ListArray:
    encoded = model.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([found.ids for found in encoded], ID_LISTS)


def _encode_joined(
    model: tokenizers.Tokenizer, ends_word: np.ndarray, texts: list[str]
) -> pa.ListArray:
    """Encode single words many to a line, which is much faster, and part their ids again."""
    is_word = np.array([text.lstrip().isalpha() for text in texts])
    lines = list(map(" ".join, batched(compress(texts, is_word), 64)))
    ids = _encode_each(model, lines).flatten()
    ends = np.flatnonzero(ends_word.take(ids.to_numpy())) + 1
    # Normalization turns a few letters into a letter and a mark, and so a word into several.
    if len(ends) != is_word.sum():
        return _encode_each(model, texts)
    words = pa.ListArray.from_arrays(np.concatenate([[0], ends]), ids)
    others = _encode_each(model, list(compress(texts, ~is_word)))
    return pa.concat_arrays([others, words]).take(
        np.argsort(np.argsort(is_word, kind="stable"))
    )


def _detect_pre_tokenizer(settings: dict) -> str | None:
    """How a tokenizer splits text before merging, if its settings are recognised."""

    def steps(name: str, plural: str) -> list[dict]:
        return settings[name].get(plural, [settings[name]]) if settings[name] else []

    def splits_like(*wanted: dict) -> bool:
        found = steps("pre_tokenizer", "pretokenizers")
        same = (part.items() <= step.items() for part, step in zip(wanted, found))
        return len(found) == len(wanted) and all(same)

    added = settings["added_tokens"]
    is_local = all(
        step in _LOCAL_NORMALIZERS for step in steps("normalizer", "normalizers")
    )
    options = ("lstrip", "rstrip", "single_word", "normalized")
    is_local &= not any(token[option] for token in added for option in options)
    to_bytes = {"type": "ByteLevel", "add_prefix_space": False}
    to_words = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    if is_local and splits_like(to_words, to_bytes):
        return "words"
    return (
        "spaced words"
        if is_local and splits_like(to_bytes | {"use_regex": True})
        else None
    )

"""Tests for token counts and token files against reference tokenizers run on unsplit text."""

import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import zstandard

from deedlens.llm import vocabulary
from deedlens.llm.plane_file import PlaneReader, PlaneWriter
from deedlens.llm.token_counts import count_tokens
from deedlens.llm.token_planes import read_token_planes, write_token_planes
from deedlens.llm.vocabulary import Encoder, Vocabulary
from tests.compare import assert_rows, plan_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows, generate_text

PIECES, WORDS, BYTES = FILES = (
    "piece_bpe_32k.model",
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
)


@cache
def library_encoder(file):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("batch_bytes", [61, 2**20])
@pytest.mark.parametrize("file", FILES)
def test_splitting_at_safe_boundaries_preserves_token_ids(
    monkeypatch, file, batch_bytes
):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 2000)
    rng = random.Random(0)
    parts = [
        *"  \n\t\rabsT'.,!#1é▁с\u0301\u00a0",
        "'ll",
        "<|endoftext|>",
        "<s>",
        " the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2500)]
    texts += [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    expected = list(map(library_encoder(file), texts))
    encoder = Encoder(Vocabulary(file, batch_bytes))
    ids, lengths = encoder.ids(pa.array(texts))
    assert [
        chunk.tolist() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected
    assert (
        encoder.lengths(pa.array(["skipped", *texts])[1:]).to_pylist()
        == lengths.tolist()
    )


@pytest.mark.parametrize("file", FILES)
def test_batch_sizes_are_balanced_for_skewed_text_lengths(file):
    texts = pa.array(["short"] * 3000 + [generate_text(random.Random(0), 20_000)])
    batch_sizes = []
    for row_indices, segments in Encoder(Vocabulary(file, 10_000)).segment_batches(
        texts
    ):
        implied_spaces = (row_indices == 3000).sum() if file == PIECES else 0
        batch_sizes.append(len("".join(segments.to_pylist())) + implied_spaces)
    assert len(batch_sizes) > 10 and max(batch_sizes) - 30 < min(batch_sizes) < 10_000


def test_unrecognized_tokenizer_config_disables_splitting(tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTES).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (tmp_path / "own.json").write_text(json.dumps(config))
    ids, _ = Encoder(Vocabulary(str(tmp_path / "own.json"), 2)).ids(
        pa.array(["a b a b"])
    )
    assert ids.tolist() == library_encoder(BYTES)("c c")


def test_counts_tokens_in_edge_case_rows_without_shuffle(documents):
    counts_df = count_tokens(
        documents(make_edge_case_rows()), Vocabulary(PIECES, 4096), limit=10
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n_tokens := len(library_encoder(PIECES)(text or "")),
        )
        + (n_tokens > 10,)
        for doc_id, text in make_edge_case_rows()
    ]
    assert (7, 19, 10, False) in expected
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert "Exchange" not in plan_of(counts_df)
    assert count_tokens(documents([]), Vocabulary(PIECES)).collect() == []


def encode_bit_planes(ids, id_bits, plane_bits):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, id_bits, 100, plane_bits)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("size", [0, 1, 100, 1234])
@pytest.mark.parametrize(
    ("id_bits", "plane_bits"), [(16, 8), (17, 8), (32, 8), (13, 1)]
)
def test_plane_reader_supports_range_reads(size, id_bits, plane_bits):
    ids = np.random.default_rng(0).integers(2**id_bits, size=size).astype(np.uint32)
    reader = PlaneReader(pa.BufferReader(encode_bit_planes(ids, id_bits, plane_bits)))
    for start, count in [
        (0, size),
        (size // 2, size // 3),
        (size // 9, size // 2),
        (size, 0),
    ]:
        assert reader.read(start, count).tolist() == ids[start : start + count].tolist()
    with pytest.raises(IndexError):
        reader.read(size, 1)


def test_plane_reader_raises_on_corrupt_or_truncated_file():
    content = bytearray(encode_bit_planes(np.arange(500, dtype=np.uint32), 16, 8))
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(bytes(content[:-3])))
    content[40] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.read(400, 2).tolist() == [400, 401]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, documents, tmp_path, plane_bits
):
    output_dir = tmp_path / "token ids"
    write_token_planes(
        documents(make_edge_case_rows()),
        str(output_dir),
        Vocabulary(WORDS),
        1,
        1000,
        plane_bits,
    )
    (output_dir / "shards" / "0000000-lost.planes").write_bytes(
        b"left by a lost executor"
    )
    actual = read_token_planes(spark, str(output_dir)).orderBy("start").collect()

    def encode_to_bytes(text):
        return np.array([*library_encoder(WORDS)(text or ""), 1], "<u4").tobytes()

    expected = [
        (doc_id, encode_to_bytes(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.n_tokens for row in actual] == [len(row.ids) // 4 for row in actual]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_empty_input_round_trips_and_existing_output_raises(spark, documents, tmp_path):
    write_token_planes(documents([]), str(tmp_path), Vocabulary(WORDS), 1)
    assert read_token_planes(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_planes(documents([]), str(tmp_path), Vocabulary(WORDS), 1)

"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import random
import unicodedata

import pyarrow as pa
import pytest

from deedlens.llm import decontamination
from deedlens.llm.containment import ContainmentIndex
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text):
    lowercased = (text or "").lower()
    words = "".join(
        c if unicodedata.category(c)[0] in "LMN" else " " for c in lowercased
    ).split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_matches(text, items, threshold=0.8):
    doc_ngrams = shingles(text)
    scores = [
        (n, len(ngrams & doc_ngrams) / len(ngrams))
        for n, item in items
        if (ngrams := shingles(item))
    ]
    return [(item_id, score) for item_id, score in scores if score >= threshold]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_full_partial_and_fragmented_items_of_varying_length(threshold):
    rng = random.Random(5)
    items = [
        generate_text(rng, size)
        for size in [1, 4, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300] * 3
    ]
    texts = list(items)
    for _ in range(300):
        words = rng.choice(items).split()
        words = words[: round(len(words) * rng.choice([0.5, 0.8, 0.85, 1, 1]))]
        split_at = rng.choice([0, 0, len(words) // 2])
        filler = [generate_text(rng, rng.choice([0, 3, 600]), "bb") for _ in range(3)]
        texts.append(
            " ".join(
                [
                    filler[0],
                    *words[split_at:],
                    filler[1],
                    *words[: split_at + 4],
                    filler[2],
                ]
            )
        )
    expected = [
        brute_force_matches(text, enumerate(items), threshold) for text in texts
    ]
    assert 100 < sum(map(bool, expected)) < len(texts)
    assert (
        ContainmentIndex(pa.array(items), 5, threshold, 1e-6).search(pa.array(texts))
        == expected
    )


def test_search_ignores_case_and_unicode_punctuation():
    item = "What's the name of the well-known café that stands by Kalomi's bridge?"
    typeset = "“What’s the name of the well–known CAFÉ that stands by Kalomi’s bridge…”"
    non_match = "What's the name of the well-known cafè that stands by Kalomi's bridge?"
    index = ContainmentIndex(pa.array([item]), 5, 0.8, 1e-6)
    assert index.search(pa.array([f"Quiz—{typeset}—go on", non_match])) == [
        [(0, 1.0)],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_flags_and_drops_contaminated_edge_case_rows(
    documents, table, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    question = "Which of these rivers runs through the made-up town of Kalomi?"
    long_doc_excerpt = " ".join(make_edge_case_rows()[15][1].split()[64_990:65_010])
    items = [
        (1, question),
        (2, long_doc_excerpt),
        (3, None),
        (4, "?!"),
        (5, "One"),
        (6, question.upper()),
    ]
    rows = [
        *make_edge_case_rows(),
        (77, f"Quiz:{question.replace(' ', '  ')}!! It is the Nuta."),
    ]
    benchmark = table(ITEMS_SCHEMA, items + items[:1])

    flagged = decontamination.flag_contaminated(documents(rows), benchmark).collect()
    expected = [
        (doc_id, matches := brute_force_matches(text, items), bool(matches))
        for doc_id, text in rows
    ]
    assert {row[0] for row in expected if row[2]} == {4, 15, 77, None}
    actual = [
        (row.doc_id, list(map(tuple, row.matches)), row.contaminated) for row in flagged
    ]
    assert_rows(actual, expected)
    decontaminated = decontamination.drop_contaminated(documents(rows), benchmark)
    expected_clean = [
        (doc_id, "mine") for doc_id, matches, _ in expected if not matches
    ]
    assert decontaminated.columns == documents(rows).columns
    assert_rows(decontaminated.select("doc_id", "matches"), expected_clean)


@pytest.mark.parametrize(
    "items", [[], [(None, None)], [(None, "some words to look for")]]
)
def test_empty_tables_and_texts_match_nothing(documents, table, items):
    for rows in ([], [(1, None), (2, "")]):
        decontaminated = decontamination.drop_contaminated(
            documents(rows), table(ITEMS_SCHEMA, items)
        )
        assert_rows(decontaminated.select("doc_id", "text"), rows)

"""Tests for language identification against a reference word and n-gram frequency model."""

import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from deedlens.llm import lexicon
from deedlens.llm.language_id import identify_languages
from tests.compare import assert_rows
from tests.llm.corpus import SYLLABLES, make_edge_case_rows, generate_text

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def reference_language_predictions(rows):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())

    def extract_features(word):
        """Yield features in backoff order: the word, then character n-grams of length 4 to 1."""
        padded = f" {word} "
        yield [word]
        for n in (4, 3, 2, 1):
            yield [
                ngram
                for i in range(len(padded) - n + 1)
                if (ngram := padded[i : i + n]) != " "
            ]

    doc_counts = Counter(lang for *_, lang in rows if lang)
    languages = sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
    counts = [defaultdict(Counter) for _ in range(5)]
    totals = [Counter() for _ in range(5)]
    for word, lang in (
        (word, lang) for _, text, lang in rows if lang for word in tokenize(text)
    ):
        for level, features in enumerate(extract_features(word)):
            totals[level][lang] += len(features)
            for feature in features:
                counts[level][feature][lang] += 1

    def score_word(word, lang):
        for vocab, total, features in zip(counts, totals, extract_features(word)):
            if freqs := [
                vocab[feature][lang] / total[lang]
                for feature in features
                if feature in vocab
            ]:
                return sum(
                    math.log10(freq or 0.5 / total.total()) for freq in freqs
                ) / len(freqs)
        return 0

    for doc_id, text, _ in rows:
        scores = [
            round(sum(score_word(word, lang) for word in tokenize(text)), 7)
            for lang in languages
        ]
        probability = 1 / sum(10 ** (score - max(scores)) for score in scores)
        predicted_lang = languages[scores.index(max(scores))]
        yield (
            (doc_id, predicted_lang, probability)
            if tokenize(text)
            else (doc_id, "und", 0.0)
        )


def make_training_rows():
    rng = random.Random(8)
    return [
        (n, generate_text(rng, 30, lang := rng.choice(list(SYLLABLES))), lang)
        for n in range(100, 160)
    ]


@pytest.mark.parametrize("frequent_bytes", [0, 2000, 2**20])
def test_scores_match_reference_for_any_lexicon_split(
    documents, monkeypatch, frequent_bytes
):
    monkeypatch.setattr(lexicon, "FREQUENT_BYTES", frequent_bytes)
    unseen = ["kalokalokalo", "qungq", "qpfq", "qжq", "qqq", "ΩΩ"]
    unseen += ["KA, sch!", "qaq quq", "12", None]
    rows = make_training_rows() + [(n, text, None) for n, text in enumerate(unseen)]
    actual_df = identify_languages(documents(rows, LABELLED_DOCS_SCHEMA), F.col("lang"))
    assert_rows(actual_df, reference_language_predictions(rows), 1e-6)


def test_returns_one_prediction_per_unseen_or_edge_case_row(documents):
    rng = random.Random(9)
    labels = {n: rng.choice(list(SYLLABLES)) for n in range(200, 260)}
    rows = [
        (n, generate_text(rng, 4, lang), None) for n, lang in labels.items()
    ] + make_training_rows()
    rows += [(*row, None) for row in make_edge_case_rows()] + [(300, None, "dd")]
    actual = identify_languages(
        documents(rows, LABELLED_DOCS_SCHEMA), F.col("lang")
    ).collect()
    assert_rows([row[:1] for row in actual], [row[:1] for row in rows])
    assert {
        row.doc_id: row.lang_pred for row in actual if row.doc_id in labels
    } == labels
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        0,
        1,
        2,
        3,
        13,
        300,
    }
    assert all(0 <= row.score <= 1 for row in actual)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "words", None)], [(1, "und", 0.0)]),
        ([(1, None, "aa"), (2, "words", None)], [(1, "und", 0.0), (2, "aa", 1.0)]),
    ],
)
def test_handles_empty_training_data(documents, rows, expected):
    assert_rows(
        identify_languages(documents(rows, LABELLED_DOCS_SCHEMA), F.col("lang")),
        expected,
    )

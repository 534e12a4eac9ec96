"""Numerical checks for the GRU, and tests for document scores against a unigram reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedlens.llm import language_model, lexicon
from deedlens.llm.gru import END, RecurrentNetwork
from deedlens.llm.language_model import ModelSettings, score_documents
from tests.compare import assert_rows, plan_of
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words

UNITS = 9


@pytest.fixture
def network():
    gru = RecurrentNetwork(
        np.array([3.0, 9, 1, 4, 4, 20, 1, 2, 7]), hidden=3, classes=3
    )
    gru.weights = np.random.default_rng(0).normal(size=len(gru.weights))
    return gru


def compute_log_likelihoods(network, sequences, window_size):
    lengths = np.array(list(map(len, sequences)))
    return network.log_likelihoods(np.concatenate(sequences), lengths, window_size)


def test_next_unit_probabilities_sum_to_one(network):
    prefix = [4, 2, 7]
    prefix_log_prob, *extended_log_probs = (
        compute_log_likelihoods(network, [prefix + suffix], 2)[0]
        for suffix in [[], *([n] for n in range(UNITS))]
    )
    assert np.exp(
        np.array(extended_log_probs) - prefix_log_prob
    ).sum() == pytest.approx(1)


def test_hidden_state_carries_across_windows_and_resets_between_documents(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, UNITS, length), END] for length in (0, 40, 3, 0, 17, 5, 9)
    ]
    unbatched = [
        compute_log_likelihoods(network, [sequence], 1000)[0] for sequence in sequences
    ]
    assert compute_log_likelihoods(network, sequences, 4) == pytest.approx(unbatched)


def test_gradient_matches_finite_differences(network):
    sequences = [[5, 1, 8, 8, 2, 3, END], [6, END], [7, 4, END]]
    windows = network._windows(np.concatenate(sequences), np.array([7, 2, 3]), 2, 50)
    ((inputs, targets, doc_indices),) = windows
    gradient, _ = network.gradient(inputs, targets, doc_indices >= 0, None)
    base_weights = network.weights.copy()

    def loss(weights):
        network.weights[:] = weights
        return -compute_log_likelihoods(network, sequences, 50).sum() / inputs.size

    steps = 1e-6 * np.eye(len(base_weights))
    expected = [
        (loss(base_weights + step) - loss(base_weights - step)) / 2e-6 for step in steps
    ]
    assert gradient == pytest.approx(expected, abs=1e-7)


def reference_unigram_scores(rows, training_rows):
    def tokenize(text):
        return [*split_words(text), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((freq + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for freq in freqs
        )
        yield doc_id, len(freqs), sum(map(bool, freqs)), total, base_score


@pytest.mark.parametrize("learns", [True, False])
def test_edge_case_rows_match_unigram_reference(documents, monkeypatch, learns):
    monkeypatch.setattr(lexicon, "FREQUENT_BYTES", 3000)
    rng = random.Random(3)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, 80)) for n in range(100, 200)
    ]
    training_rows = [
        row for row in rows if learns and row[0] is not None and row[0] % 2 == 0
    ]
    scored = score_documents(
        documents(rows), F.expr(f"{learns} AND doc_id % 2 = 0")
    ).collect()
    assert_rows(
        [row[:-1] for row in scored], reference_unigram_scores(rows, training_rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_long_hot_keys_are_hashed_and_match_unigram_reference(documents, monkeypatch):
    monkeypatch.setattr(lexicon, "HOT_KEYS", 1)
    hot_key = "語" * 700
    repeated = "w" * 2000
    singleton = "s" * 2000
    rows = [(n, hot_key) for n in range(40)] + [
        (40, f"{hot_key} {repeated} a {repeated} {singleton}"),
        (41, repeated),
    ]
    scored_df = score_documents(
        documents(rows), F.col("doc_id") < 41, ModelSettings(epochs=0)
    )
    assert "sha2" in plan_of(scored_df)
    assert_rows(scored_df.drop("score"), reference_unigram_scores(rows, rows[:41]))


def test_model_learns_word_order_with_averaging_across_shards(documents, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 15_000)
    rng = random.Random(4)
    ordered = [[f"w{(n + step) % 30}" for step in range(200)] for n in range(620)]
    shuffled = [rng.sample(words, len(words)) for words in ordered[600:]]
    docs = documents(list(enumerate(map(" ".join, ordered + shuffled))))
    scored = score_documents(docs, F.col("doc_id") < 600).orderBy("doc_id").collect()
    for ordered_row, shuffled_row in zip(scored[600:620], scored[620:], strict=True):
        assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
        assert shuffled_row.score < ordered_row.base_score < 5 * ordered_row.score


def test_shards_cover_all_rows_without_skew_from_duplicates(documents, monkeypatch):
    sizes = []

    def record_shard_sizes(network, shards, window, rate):
        sizes.extend(
            size for _, size in shards.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(language_model, "SHARD_TOKENS", 400)
    monkeypatch.setattr(language_model, "_train_round", record_shard_sizes)
    score_documents(
        documents([(min(n, 600), "a b c") for n in range(1200)]), F.lit(True)
    )
    assert sum(sizes) == 1200 and max(sizes) < 150


def test_untrained_model_matches_unigram_baseline(documents):
    rows = [(1, "a a a b b c d"), (2, "a c new")]
    settings = ModelSettings(endings=1, epochs=0)
    for row in score_documents(
        documents(rows), F.col("doc_id") == 1, settings
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_empty_input_returns_no_scores(documents):
    assert score_documents(documents([]), F.lit(True)).collect() == []

"""Tests for the attention network gradient and the quality classifier on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from deedlens.llm.attention import AttentionNetwork
from deedlens.llm.passages import extract_passage_features
from deedlens.llm.quality import fit_quality_model
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(5, hidden=4, gate=3)
    network.weights[:] = base_weights = rng.normal(size=len(network.weights))
    features = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 0.5])

    def loss(weights):
        network.weights[:] = weights
        score = network.forward(features, sizes).score
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    gradient = network.gradient(features, sizes, labels)
    steps = 1e-6 * np.eye(len(base_weights))
    expected = [
        (loss(base_weights + step) - loss(base_weights - step)) / 2e-6 for step in steps
    ]
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batched, passage_counts = extract_passage_features(pa.array(texts), 64)
    assert passage_counts.tolist() == [1] * (len(texts) - 1) + [1094]
    unbatched = [extract_passage_features(pa.array([text]), 64)[0] for text in texts]
    assert np.array_equal(batched, np.vstack(unbatched))


def make_corrupted_corpus():
    """Yield synthetic eight-passage documents, corrupting one passage when doc_id is odd."""
    rng = random.Random(7)
    for doc_id in range(400):
        passages = [generate_text(rng, 64) for _ in range(8)]
        if doc_id % 2:
            passages[doc_id // 2 % 8] = (
                generate_text(rng, 64).upper().replace(" ", "!!! ")
            )
        yield doc_id, " ".join(passages)


@pytest.fixture(scope="module")
def model(documents, table):
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    rows = list(make_corrupted_corpus())
    return fit_quality_model(documents(rows + rows[:5]), table(LABELS_SCHEMA, labels))


def test_attention_identifies_corrupted_passage_in_held_out_documents(documents, model):
    for row in model.score(documents(list(make_corrupted_corpus())[300:])).collect():
        assert row.predicted == 1 - row.doc_id % 2
        assert row.predicted or np.argmax(row.attention) == row.doc_id // 2 % 8


def test_edge_case_rows_are_scored_and_filtered_consistently(documents, model):
    scored = model.score(documents(make_edge_case_rows())).collect()
    score_by_text = {row.text or "": row.score for row in scored}
    assert len(scored) == len(make_edge_case_rows())
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert (row.score, sum(row.attention)) == pytest.approx(
            (score_by_text[row.text or ""], 1)
        )
    filtered_df = model.keep_good(documents(make_edge_case_rows())).select(
        "doc_id", "score"
    )
    assert_rows(filtered_df, [(row.doc_id, "mine") for row in scored if row.predicted])
    assert model.score(documents([])).collect() == []


@pytest.mark.parametrize(
    ("bounds", "bags"), [({"max_documents": 20}, 20), ({"max_passages": 85}, 10)]
)
def test_training_sample_is_bounded_and_independent_of_partitioning(
    documents, table, monkeypatch, bounds, bags
):
    samples = []
    monkeypatch.setattr(
        AttentionNetwork, "fit", lambda self, rows, *args: samples.append(rows)
    )
    docs = documents(list(make_corrupted_corpus()))
    labels = table(LABELS_SCHEMA, [(n, 1) for n in range(400)])
    for num_partitions in (1, 4):
        fit_quality_model(docs.repartition(num_partitions), labels, **bounds)
    assert len(samples[0]) == 8 * bags and np.array_equal(*samples)


def test_model_without_labels_keeps_all_documents(documents, table):
    docs = documents(make_edge_case_rows())
    assert fit_quality_model(docs, table(LABELS_SCHEMA, [])).keep_good(
        docs
    ).count() == len(make_edge_case_rows())

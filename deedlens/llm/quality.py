"""A document quality classifier that uses attention to learn which passages determine the label."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.llm.attention import AttentionNetwork
from deedlens.llm.columns import map_texts, with_struct_fields
from deedlens.llm.passages import NUM_FEATURES, extract_passage_features
from deedlens.llm.strings import sizes_to_offsets
from deedlens.scratch import materialize, stage

THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. If ``network`` is None (untrained), every text scores 1."""

    network: AttentionNetwork | None
    passage_words: int

    def assess(self, text_col: str = "text") -> Column:
        """Return a struct of the text's ``score`` and its per-passage ``attention`` weights."""
        network = self.network
        passage_words = self.passage_words

        def score_batch(texts: pa.Array) -> pa.Array:
            features, sizes = extract_passage_features(texts, passage_words)
            score = np.ones(len(sizes))
            attention = np.repeat(1 / sizes, sizes)
            if network:
                output = network.forward(features, sizes)
                score, attention = output.score, output.attention
            weights = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), attention)
            return pa.StructArray.from_arrays([score, weights], ["score", "attention"])

        return map_texts(score_batch, "score double, attention array<double>", text_col)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, ``attention`` and ``predicted`` (1 if score >= ``threshold``) to each row.

        The score is the probability of label 1 and depends only on the text. A null or empty text
        is scored as one empty passage.
        """
        scored = with_struct_fields(docs, self.assess())
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving the schema."""
        return docs.filter(self.assess()["score"] >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    passage_words: int = 64,
    max_documents: int = 10_000,
    max_passages: int = 150_000,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    A document is a bag of passages (see ``passages`` and ``attention``). The network is fitted on a
    seeded sample of whole documents, capped by ``max_documents`` and ``max_passages``.

    Null ids and other label values are ignored. Multiple labels for the same id are averaged, and
    duplicate rows count as one example.
    """
    raw_labels = labels.select("doc_id", F.col(label).cast("double").alias("label"))
    means = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = means.join(docs.select("doc_id").distinct(), "doc_id")
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(sort_key, "doc_id").limit(max_documents)
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        features, sizes = extract_passage_features(texts, passage_words)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes) * NUM_FEATURES, features.ravel()
        )

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled.select(
        F.xxhash64(sort_key, "text").alias("key"),
        "label",
        map_texts(featurize_batch, "array<float>").alias("features"),
    )
    sample = _bounded_sample(stage(examples), max_documents, max_passages)
    if not sample.num_rows:
        return QualityModel(None, passage_words)
    bags = sample["features"].combine_chunks()
    features = bags.flatten().to_numpy()
    sizes = bags.value_lengths().to_numpy() // NUM_FEATURES
    network = AttentionNetwork(NUM_FEATURES, seed=seed)
    network.fit(
        features.reshape(-1, NUM_FEATURES),
        sizes,
        sample["label"].to_numpy(),
        steps,
        seed,
    )
    return QualityModel(network, passage_words)


def _bounded_sample(
    examples: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    """Collect deduplicated examples in key order, up to the document and passage limits."""
    with_counts = examples.withColumn("passages", F.size("features") / NUM_FEATURES)
    eligible = with_counts.filter(F.col("passages") <= max_passages)
    candidates = (
        eligible.select("key", "passages")
        .distinct()
        .orderBy("key")
        .limit(max_documents)
    )
    sizes = candidates.toArrow()
    keys = sizes["key"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) <= max_passages
    ]
    sampled = eligible.filter(F.col("key") <= int(keys[-1])) if len(keys) else eligible
    return sampled.dropDuplicates(["key"]).toArrow().sort_by("key")

"""Document scoring with a recurrent language model trained on the same corpus.

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. The network (see
``gru``) predicts each token's *unit*, or vocabulary ID. The most frequent words have dedicated
units, and the rest are hashed by suffix into shared units. Within a unit, word probabilities are
proportional to counts over the full training corpus, so every word has its own probability:

    P(word | history) = P(class | history) * P(unit | class, history) * P(word | unit)

Counts use additive smoothing of 0.5, and each shared unit reserves 0.5 for an unseen word.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.functions.sql import with_sql_columns, double, summarize
from deedlens.llm import lexicon, strings
from deedlens.llm.columns import map_batches, map_texts, sanitize_text
from deedlens.llm.gru import END, RecurrentNetwork
from deedlens.operators.joins import lookup_join
from deedlens.scratch import stage

# Approximate number of tokens each task trains on between weight averaging steps.
SHARD_TOKENS = 3_000_000

# Cumulative fractions that split the training documents into rounds. Early rounds are short, so
# the tasks' weights are averaged before they diverge.
_ROUND_BOUNDS = (0, 1 / 16, 1 / 4, 1 / 2, 1)

_SMOOTHING = 0.5
_ENDING_BYTES = 3
_LONGEST_OWN_WORD = 256


@dataclass(frozen=True)
class ModelSettings:
    """Network dimensions and training hyperparameters.

    ``own_words`` is the number of dedicated word units and ``endings`` the number of shared suffix
    units. Backpropagation is truncated to ``window`` tokens. Each epoch is one full pass over the
    training documents.
    """

    hidden: int = 16
    own_words: int = 1023
    endings: int = 1024
    classes: int = 40
    window: int = 24
    epochs: int = 1
    rate: float = 0.02
    seed: int = 0


def score_documents(
    docs: DataFrame, train_filter: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and return one scored row per input row.

    Output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under the smoothed unigram baseline) and
    ``score`` (the model's log10 probability of the full document).

    Null or empty text is encoded as just the end token. Duplicate rows are each trained on and
    scored. With no training rows, all tokens are unknown and all units are equally likely.
    """
    if not 0 < settings.own_words + settings.endings < 2**16 or settings.endings < 1:
        raise ValueError(
            "a model needs a shared unit, and can have 65,535 units at most"
        )
    group = F.when(train_filter, 0).otherwise(-1).alias("group")
    rows = docs.select("doc_id", sanitize_text().alias("text"), group)
    counts = lexicon.count_words(rows, _tokenize, 1).selectExpr(
        "word", "uses", "counts[0] AS seen"
    )
    num_train_docs = rows.filter("group = 0").count()

    units = _UnitVocabulary(
        _collect_top_words(counts, settings.own_words), settings.endings
    )
    token_counts, distinct_counts = _count_units(counts, units)
    token_counts[END], distinct_counts[END] = num_train_docs, min(num_train_docs, 1)
    pseudocounts = np.where(
        np.arange(units.size) < units.first_shared, 1, distinct_counts + 1
    )
    smoothed_counts = token_counts / _SMOOTHING + pseudocounts

    # Smoothed counts are scaled so that an unseen word has count 1 and a log count of exactly 0.
    weights_sql = (
        f"array(double(seen > 0), log10(seen / {double(_SMOOTHING)} + 1)) AS weights"
    )
    entries = counts.selectExpr("word", "uses", weights_sql)
    encoded = _encode(rows, entries, units)
    network = RecurrentNetwork(
        smoothed_counts, settings.hidden, settings.classes, settings.seed
    )
    _train(network, encoded.filter("group = 0"), int(token_counts.sum()), settings)
    unit_log_probs = _sum_unit_log_probs(network, smoothed_counts, settings.window)
    scored_df = stage(encoded.withColumn("lift", unit_log_probs).drop("units", "group"))

    log_counts = f"sums[1] + {double(math.log10(num_train_docs / _SMOOTHING + 1))}"
    log_total = double(
        math.log10(token_counts.sum() / _SMOOTHING + distinct_counts.sum() + 1)
    )
    return lexicon.add_rare_word_weights(scored_df, entries, 2).selectExpr(
        "doc_id",
        "n_tokens",
        f"bigint(sums[0]) + {min(num_train_docs, 1)} AS n_known",
        f"{token_counts.sum()}L AS train_tokens",
        f"{log_counts} - n_tokens * {log_total} AS base_score",
        f"{log_counts} + lift AS score",
    )


class _UnitVocabulary:
    """Assigns unit IDs in order: the end token, dedicated word units, then shared suffix units."""

    def __init__(self, top_words: pa.Array, endings: int):
        self._own_words = top_words.cast(pa.large_string())
        self._endings = endings
        self.first_shared = len(top_words) + 1
        self.size = self.first_shared + endings

    def of(self, words: pa.Array) -> pa.Array:
        data, offsets = strings.buffers(words)
        suffixes = np.zeros(len(words), np.uint32)
        for i in range(1, _ENDING_BYTES + 1):
            suffixes = suffixes << 8 | data.take(
                np.maximum(offsets[1:] - i, offsets[:-1])
            )
        # Knuth's multiplicative hash.
        shared_ids = (
            self.first_shared
            + (suffixes * np.uint32(2_654_435_761) >> 16) % self._endings
        )
        indices = pc.index_in(words.cast(pa.large_string()), self._own_words)
        dedicated_ids = indices.fill_null(-1).to_numpy() + 1
        return pa.array(
            np.where(dedicated_ids > 0, dedicated_ids, shared_ids).astype(np.int32)
        )


def _tokenize(texts: pa.Array) -> pa.LargeListArray:
    return strings.split_words(pc.ascii_lower(texts))


def _collect_top_words(counts: DataFrame, limit: int) -> pa.Array:
    eligible_df = counts.filter(
        f"seen > 1 AND octet_length(word) <= {_LONGEST_OWN_WORD}"
    )
    top_words_df = eligible_df.orderBy(F.desc("seen"), "word").limit(limit)
    return pa.array([row.word for row in top_words_df.collect()], pa.string())


def _count_units(counts: DataFrame, units: _UnitVocabulary) -> np.ndarray:
    """Return a two-row array of token counts and distinct word counts per unit in training."""
    known_df = counts.filter("seen > 0").withColumn(
        "unit", map_batches(units.of, "int", F.col("word"))
    )
    totals = np.zeros((2, units.size), np.int64)
    for unit, *sums in summarize(
        known_df, ["unit"], seen="sum(seen)", words="count(*)"
    ).collect():
        totals[:, unit] = sums
    return totals


def _encode(rows: DataFrame, entries: DataFrame, units: _UnitVocabulary) -> DataFrame:
    """Encode each text as uint16 unit IDs and materialize it with its frequent-word weight sums."""
    frequent_words = lexicon.collect_frequent_words(entries, 2)

    def encode_batch(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        offsets = words.offsets.to_numpy()
        unit_ids = np.insert(
            units.of(words.values).to_numpy(), offsets[1:], END
        ).astype("<u2")
        lengths = np.diff(offsets) + 1
        packed = [
            sequence.tobytes()
            for sequence in np.split(unit_ids, np.cumsum(lengths)[:-1])
        ]
        fields = {"n_tokens": lengths, "units": packed, **frequent_words.add_up(words)}
        return pa.record_batch(fields).to_struct_array()

    record = map_texts(
        encode_batch, f"n_tokens bigint, units binary, {lexicon.PARTIAL_SUMS}"
    )
    encoded = rows.select("doc_id", "group", record.alias("record"))
    return lexicon.materialize_partial_sums(
        encoded.select("doc_id", "group", "record.*")
    )


def _unpack_sequences(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated unit IDs and the sequence length of each document."""
    lengths = pc.binary_length(packed).to_numpy() // 2
    return np.frombuffer(b"".join(packed.to_pylist()), "<u2"), lengths


def _train(
    network: RecurrentNetwork, encoded: DataFrame, tokens: int, settings: ModelSettings
) -> None:
    """Run data-parallel training, averaging the per-shard weights after each round.

    Rows are sharded by content hash, so the model is independent of the input partitioning. Only
    IDs duplicated often enough to skew a shard are salted with the row ID.
    """
    id_counts = summarize(
        encoded, ["doc_id"], copies="count(*)", tokens="sum(n_tokens)"
    )
    skewed_ids = stage(
        id_counts.filter(f"copies > 1 AND tokens > {SHARD_TOKENS // 10}")
    )
    salted_df = with_sql_columns(
        lookup_join(encoded, skewed_ids, ["doc_id"]), salt="IF(copies > 1, row, NULL)"
    )
    for epoch in range(settings.epochs):
        shuffle_key = F.xxhash64(
            F.lit(settings.seed), F.lit(epoch), "doc_id", "units", "salt"
        )
        keyed_df = salted_df.select("units", shuffle_key.alias("order"))
        hash_fraction = F.shiftrightunsigned("order", 32) / 2**32
        for low, high in zip(_ROUND_BOUNDS, _ROUND_BOUNDS[1:]):
            num_shards = max(1, math.ceil(tokens * (high - low) / SHARD_TOKENS))
            shard_id = F.pmod("order", F.lit(num_shards)).cast("int")
            sharded_df = keyed_df.filter(
                (hash_fraction >= low) & (hash_fraction < high)
            ).repartitionById(num_shards, shard_id)
            rate = settings.rate * (1 - (epoch + (low + high) / 2) / settings.epochs)
            _train_round(
                network, sharded_df.sortWithinPartitions("order"), settings.window, rate
            )


def _train_round(
    network: RecurrentNetwork, sharded_df: DataFrame, window: int, rate: float
) -> None:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, tokens = copy.deepcopy(network), 0
        for batch in batches:
            units, lengths = _unpack_sequences(batch["units"])
            replica.train(units, lengths, window, rate)
            tokens += len(units)
        if tokens:
            indices = np.arange(len(replica.weights))
            columns = [
                indices,
                replica.weights.astype(float),
                np.full(len(indices), tokens),
            ]
            yield pa.record_batch(columns, ["slot", "weight", "tokens"])

    weights_df = sharded_df.mapInArrow(
        train_shard, "slot bigint, weight double, tokens bigint"
    )
    avg_weights = summarize(
        weights_df, ["slot"], weight="sum(weight * tokens) / sum(tokens)"
    ).toArrow()
    network.weights[avg_weights["slot"].to_numpy()] = avg_weights["weight"].to_numpy()


def _sum_unit_log_probs(
    network: RecurrentNetwork, smoothed_counts: np.ndarray, window: int
) -> Column:
    """Sum log10(P(unit | history) / smoothed_counts[unit]) over each document's ``units``."""
    log_counts = np.log10(smoothed_counts)

    def score_batch(packed: pa.Array) -> pa.Array:
        units, lengths = _unpack_sequences(packed)
        log_probs = network.log_likelihoods(units, lengths, window) / math.log(10)
        start_offsets = strings.sizes_to_offsets(lengths)[:-1]
        return pa.array(log_probs - np.add.reduceat(log_counts[units], start_offsets))

    return map_batches(score_batch, "double", F.col("units"))

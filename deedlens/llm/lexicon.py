"""Corpus word counts and per-document sums of word weights.

The full vocabulary is too large to broadcast, and joining on frequent words causes skew. The most
frequent words are therefore broadcast, up to a byte budget, and summed map-side. Only the remaining
words go through a join. These are not hot keys unless they were too long to broadcast, in which
case they are looked up by digest. The sums do not depend on the broadcast cutoff.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlens.functions.sql import array, summarize
from deedlens.llm.strings import batch_by_bytes, sizes_to_group_ids
from deedlens.operators.joins import HOT_KEYS, lookup_join
from deedlens.scratch import materialize, stage

FREQUENT_BYTES = 12 * 2**20

# Longer words are never broadcast, so a single word can't exhaust the byte budget.
_LONGEST_FREQUENT = 1024

# Output schema of ``FrequentWords.add_up``.
PARTIAL_SUMS = "sums array<double>, rare array<string>"


def count_words(
    rows: DataFrame, tokenize: Callable[[pa.Array], pa.LargeListArray], num_groups: int
) -> DataFrame:
    """Return each distinct ``word`` with its total count (``uses``) and per-group ``counts``.

    ``rows`` must have a non-null ``text`` and a zero-based ``group`` (-1 for ungrouped rows).
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in pc.unique(batch["group"]):
                for texts in batch_by_bytes(
                    batch["text"].filter(pc.equal(batch["group"], group))
                ):
                    words, counts = pc.value_counts(tokenize(texts).values).flatten()
                    columns = [
                        words.cast(pa.string()),
                        pa.repeat(group, len(words)),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["word", "group", "n"])

    partial_counts_df = rows.select("text", "group").mapInArrow(
        count_batches, "word string, group int, n bigint"
    )
    counts_sql = array(f"sum(IF(group = {group}, n, 0))" for group in range(num_groups))
    return stage(
        summarize(partial_counts_df, ["word"], uses="sum(n)", counts=counts_sql)
    )


def aggregate_elementwise(agg_func: str, column: str, length: int) -> str:
    """Build SQL that applies an aggregate function element-wise to an array column."""
    return array(f"{agg_func}({column}[{i}])" for i in range(length))


class FrequentWords:
    """Weight lookup for frequent words, which Spark broadcasts with any closure that uses it."""

    def __init__(self, entries: pa.Table, num_weights: int):
        self._words = entries["word"].combine_chunks().cast(pa.large_string())
        weights = (
            entries["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_weights)
        )
        self._weights = np.vstack([weights, np.zeros(num_weights)]).T.copy()

    def add_up(self, words: pa.LargeListArray) -> dict[str, pa.Array]:
        """Return each word list's frequent-word weight ``sums`` and its remaining ``rare`` words."""
        offsets = words.offsets.to_numpy()
        missing_index = len(self._words)
        # Look up the lexicon's words in the batch so the hash table is built on the smaller side.
        encoded = pc.dictionary_encode(words.values)
        matches = pc.index_in(self._words, encoded.dictionary)
        code_to_index = np.full(len(encoded.dictionary), missing_index)
        code_to_index[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        word_indices = code_to_index.take(encoded.indices.to_numpy())
        row_ids = sizes_to_group_ids(np.diff(offsets))
        rare_positions = np.flatnonzero(word_indices == missing_index)
        sums = [
            np.bincount(row_ids, weights.take(word_indices), len(words))
            for weights in self._weights
        ]
        flat_sums = np.column_stack(sums).astype(float).ravel()
        return {
            "sums": pa.FixedSizeListArray.from_arrays(flat_sums, len(sums)),
            "rare": pa.LargeListArray.from_arrays(
                np.searchsorted(rare_positions, offsets),
                words.values.take(rare_positions),
            ),
        }


def collect_frequent_words(lexicon: DataFrame, num_weights: int) -> FrequentWords:
    """Collect the most frequent words that fit within the broadcast budget.

    ``lexicon`` is a materialized table of ``word``, ``uses`` and a ``weights`` array of length
    ``num_weights``.
    """
    eligible_df = lexicon.filter(F.octet_length("word") <= _LONGEST_FREQUENT)
    binned_df = eligible_df.withColumn("band", F.floor(8 * F.log2("uses")))
    bin_sizes = summarize(
        binned_df, ["band"], size=f"sum(octet_length(word) + {8 + 8 * num_weights})"
    ).collect()
    remaining_bytes = FREQUENT_BYTES
    min_bin = float("inf")
    for bin_id, size in sorted(bin_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            min_bin = bin_id
    entries = (
        binned_df.filter(F.col("band") >= min_bin).select("word", "weights").toArrow()
    )
    return FrequentWords(entries, num_weights)


def materialize_partial_sums(rows: DataFrame) -> DataFrame:
    """Materialize rows with the ``PARTIAL_SUMS`` columns, adding IDs for ``add_rare_word_weights``."""
    return stage(rows.withColumn("row", F.monotonically_increasing_id()))


def add_rare_word_weights(
    staged_df: DataFrame, lexicon: DataFrame, num_weights: int
) -> DataFrame:
    """Add the weights of each materialized row's ``rare`` words to its partial ``sums``."""
    uses = staged_df.select("row", F.explode("rare").alias("word"))
    rare_sums_df = summarize(
        _join_rare_word_weights(uses, lexicon),
        ["row"],
        rest=aggregate_elementwise("sum", "weights", num_weights),
    )
    sums_sql = array(f"sums[{i}] + coalesce(rest[{i}], 0)" for i in range(num_weights))
    joined_df = staged_df.drop("rare").join(rare_sums_df, "row", "left")
    return joined_df.withColumn("sums", F.expr(sums_sql)).drop("row", "rest")


def _join_rare_word_weights(uses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``row`` and ``weights`` for each occurrence of a word that was not broadcast.

    A heavily duplicated text without spaces becomes a single long hot key. The most frequent long
    words are therefore joined map-side on their SHA-256, which keeps them out of the shuffle.
    """

    def join_on_word(rows: DataFrame) -> DataFrame:
        return rows.join(lexicon.select("word", "weights"), "word").select(
            "row", "weights"
        )

    is_long = F.octet_length("word") > _LONGEST_FREQUENT
    digest = F.when(is_long, F.unhex(F.sha2("word", 256))).alias("digest")
    repeated_df = lexicon.filter(is_long & (F.col("uses") > 1)).select(
        digest, "weights", "uses"
    )
    hot_keys_df = materialize(
        repeated_df.orderBy(F.desc("uses"), "digest").limit(HOT_KEYS).drop("uses")
    )
    if hot_keys_df.isEmpty():
        return join_on_word(uses)
    keyed_df = uses.select("row", "word", digest)
    hot_matches_df = lookup_join(keyed_df, hot_keys_df, ["digest"], "inner").select(
        "row", "weights"
    )
    return hot_matches_df.union(
        join_on_word(lookup_join(keyed_df, hot_keys_df, ["digest"], "left_anti"))
    )

"""Language identification by word frequencies, backing off to character n-grams.

Implements the HeLI method (Jauhiainen et al., 2016). Words seen in training are scored by their
log relative frequency in each language. Out-of-vocabulary words use the mean score of their known
character n-grams, at the largest n with a match. If a known word or n-gram is missing from a
language, it gets a penalty score equivalent to a count of 0.5 across all languages combined.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.functions.sql import array, with_sql_columns, double, summarize
from deedlens.llm import lexicon, strings
from deedlens.llm.columns import map_texts, sanitize_text
from deedlens.operators.joins import lookup_join
from deedlens.scratch import stage

UNDETERMINED = "und"

# Reject label columns with more distinct values than this, as they can't plausibly be languages.
MAX_LANGUAGES = 1000

# Longer runs of letters (e.g. in scripts without spaces) are split into multiple words.
_WORD_BYTES = 96


def identify_languages(
    docs: DataFrame, label: Column, max_ngram_size: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability (``score``) for each input row.

    Frequencies are computed from all rows with a non-null ``label``, and predictions use only each
    row's text. Words are lowercased runs of letters and combining marks.

    Texts that are null or contain no letters get 'und' with score 0, as do all texts if no row is
    labelled. Ties (e.g. for text in an unknown script) go to the language with the most labelled
    rows, then to the first by name.
    """
    input_df = docs.select(
        "doc_id", sanitize_text().alias("text"), label.cast("string").alias("label")
    )
    languages = _collect_languages(input_df)
    if not languages:
        return input_df.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    language_array = F.lit(languages)
    num_languages = len(languages)
    label_index = (
        F.coalesce(F.array_position(language_array, F.col("label")), F.lit(0)).cast(
            "int"
        )
        - 1
    )
    word_counts = lexicon.count_words(
        input_df.withColumn("group", label_index), letter_words, num_languages
    )
    word_scores = _score_words(word_counts, num_languages, max_ngram_size)
    frequent_words = lexicon.collect_frequent_words(word_scores, num_languages)

    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        return pa.record_batch(
            frequent_words.add_up(letter_words(texts))
        ).to_struct_array()

    partial_sums_df = input_df.select(
        "doc_id",
        F.col("text").rlike(r"\p{L}").alias("has_letter"),
        map_texts(compute_partial_sums, lexicon.PARTIAL_SUMS).alias("partial"),
    )
    staged_df = lexicon.materialize_partial_sums(
        partial_sums_df.select("doc_id", "has_letter", "partial.*")
    )
    totals_df = lexicon.add_rare_word_weights(staged_df, word_scores, num_languages)
    # Round so that floating-point summation order does not affect tie-breaking.
    totals_df = with_sql_columns(
        totals_df, sums="transform(sums, total -> round(total, 7))"
    )
    totals_df = with_sql_columns(totals_df, best="array_max(sums)")
    prediction = F.element_at(language_array, F.expr("int(array_position(sums, best))"))
    probability = F.expr(
        "1 / aggregate(sums, 0D, (odds, total) -> odds + pow(10, total - best))"
    )
    return totals_df.select(
        "doc_id",
        F.when(F.col("has_letter"), prediction)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), probability).otherwise(0.0).alias("score"),
    )


def letter_words(texts: pa.Array) -> pa.LargeListArray:
    """Tokenize each text into lowercased runs of letters and combining marks."""
    data, offsets = strings.buffers(pc.utf8_lower(texts))
    starts, ends = strings.find_runs(strings.unicode_category_mask(data, "LM"), offsets)

    num_splits = (ends - starts - 1) // _WORD_BYTES
    if num_splits.any():
        split_offsets = np.repeat(starts, num_splits) + _WORD_BYTES * (
            strings.sizes_to_positions(num_splits) + 1
        )
        while (is_continuation_byte := data[split_offsets] & 0xC0 == 0x80).any():
            split_offsets -= is_continuation_byte
        starts = np.union1d(starts, split_offsets)
        ends = np.union1d(ends, split_offsets)
    return strings.build_word_lists(data, offsets, starts, ends)


def _collect_languages(df: DataFrame) -> list[str]:
    label_counts = df.filter("label IS NOT NULL").groupBy("label").count()
    label_rows = label_counts.orderBy(F.desc("count"), "label").take(MAX_LANGUAGES + 1)
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different language labels"
        )
    return [row.label for row in label_rows]


def _score_words(
    word_counts: DataFrame, num_languages: int, max_ngram_size: int
) -> DataFrame:
    """Return each corpus ``word`` with its count (``uses``) and per-language scores (``weights``)."""
    sum_counts_sql = lexicon.aggregate_elementwise("sum", "counts", num_languages)
    known_df = word_counts.filter("array_max(counts) > 0")
    word_scores_sql = _log_frequencies(
        summarize(known_df, totals=sum_counts_sql).first().totals
    )
    scored_dfs = [known_df.selectExpr("word", "uses", f"{word_scores_sql} AS weights")]

    # Shorter n-grams are prefixes of the longest one at each position, so reuse its total counts.
    longest_ngrams_df = summarize(
        _extract_char_ngrams(known_df, max_ngram_size), ["gram"], counts=sum_counts_sql
    )
    prefixes_sql = "explode(transform(sequence(1, length(gram)), size -> left(gram, size))) AS gram"
    ngram_counts = summarize(
        longest_ngrams_df.selectExpr(prefixes_sql, "counts"),
        ["gram"],
        counts=sum_counts_sql,
    )
    ngram_counts = stage(
        with_sql_columns(ngram_counts.filter("gram != ' '"), size="length(gram)")
    )
    totals_by_size = dict(
        summarize(ngram_counts, ["size"], totals=sum_counts_sql).collect()
    )

    unscored_df = word_counts.filter("array_max(counts) = 0").select("word", "uses")
    for size in sorted(totals_by_size, reverse=True):
        if unscored_df.isEmpty():
            break
        ngram_scores_sql = f"{_log_frequencies(totals_by_size[size])} AS weights"
        ngram_scores = ngram_counts.filter(F.col("size") == size).selectExpr(
            "gram", ngram_scores_sql
        )
        joined_df = lookup_join(
            _extract_char_ngrams(unscored_df, size), ngram_scores, ["gram"]
        )
        avg_weights_sql = lexicon.aggregate_elementwise("avg", "weights", num_languages)
        backoff_df = stage(
            summarize(joined_df, ["word", "uses"], weights=avg_weights_sql)
        )
        scored_dfs.append(backoff_df.filter("weights[0] IS NOT NULL"))
        unscored_df = backoff_df.filter("weights[0] IS NULL").drop("weights")
    scored_dfs.append(
        with_sql_columns(unscored_df, weights=f"array_repeat(0D, {num_languages})")
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def _extract_char_ngrams(words_df: DataFrame, size: int) -> DataFrame:
    """Explode each space-padded word into one n-gram per position, up to ``size`` characters."""
    padded_df = with_sql_columns(words_df, padded="concat(' ', word, ' ')")
    exploded_df = with_sql_columns(
        padded_df, place="explode(sequence(1, length(padded) - 1))"
    )
    return with_sql_columns(exploded_df, gram=f"substr(padded, place, {size})").drop(
        "padded", "place"
    )


def _log_frequencies(totals: Sequence[int | None]) -> str:
    """Build SQL for the log10 relative frequencies of ``counts``, given per-language totals."""
    totals = [total or 1 for total in totals]
    penalty = double(0.5 / sum(totals))
    return array(
        f"log10(greatest(counts[{i}] / {total}, {penalty}))"
        for i, total in enumerate(totals)
    )

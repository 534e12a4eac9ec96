"""Benchmark decontamination: flag or drop documents that contain benchmark items."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.llm.columns import map_texts, temp_column_name, sanitize_text
from deedlens.llm.containment import ContainmentIndex
from deedlens.operators.ordering import with_running_total
from deedlens.scratch import materialize, stage

# Bytes of benchmark items per broadcast index. Larger benchmarks are searched block by block.
BLOCK_BYTES = 32 * 2**20

# Per-item signature overhead in the index, in addition to the item's text.
_SIGNATURE_BYTES = 512


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add a ``contaminated`` flag and the benchmark ``matches``. See ``with_matches``."""
    matched = with_matches(docs, benchmark, "matches", **options)
    return matched.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving the schema. See ``with_matches``."""
    temp_col = temp_column_name()
    return (
        with_matches(docs, benchmark, temp_col, **options)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Add ``output_col``, a sorted array of (``item_id``, ``containment``) matches for each row.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item's containment is the fraction of
    its distinct word shingles that occur in the document, ignoring case, spacing and punctuation.
    Scores are exact and reported if at least ``threshold``. MinHash (see ``containment``) misses an
    item at the threshold with probability below ``miss_rate``. The documents are never shuffled.

    A text shorter than ``shingle_words`` is a single shingle, so such an item matches only a
    document with exactly those words. Null texts and texts without words match nothing. Benchmark
    rows are deduplicated, and an empty benchmark produces no matches.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and miss_rate must be shares, and shingle_words positive"
        )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = f"array<struct<item_id: {id_type}, containment: double>>"

    def build_match_column(block: pa.Table) -> Column:
        items = block["text"].combine_chunks()
        index = ContainmentIndex(items, shingle_words, threshold, miss_rate)
        ids = block["item_id"].to_pylist()
        fields = {"item_id": block["item_id"].type, "containment": pa.float64()}

        def find_matches(texts: pa.Array) -> pa.Array:
            matches = [
                [(ids[item], score) for item, score in row]
                for row in index.search(texts)
            ]
            return pa.array(matches, pa.list_(pa.struct(fields)))

        return map_texts(find_matches, match_type)

    result = docs.withColumn(output_col, F.array().cast(match_type))
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark)):
        # Stage the rows between blocks so each executor holds only one index in memory.
        result = (stage(result) if block_index else result).withColumn(
            output_col, F.concat(output_col, build_match_column(block))
        )
    return result.withColumn(output_col, F.sort_array(output_col))


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield deduplicated benchmark items in blocks of ``BLOCK_BYTES`` plus at most one item."""
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    item_bytes = F.octet_length("text").cast("bigint") + _SIGNATURE_BYTES
    sized_items = items.withColumns(
        {"row": F.monotonically_increasing_id(), "bytes": item_bytes}
    )
    totals = with_running_total(sized_items, [], "row", "bytes")
    blocks = materialize(
        totals.withColumn("block", F.expr(f"weight_before DIV {BLOCK_BYTES}"))
    )
    max_block_index = blocks.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]
    for block_index in range(max_block_index + 1):
        block = (
            blocks.filter(F.col("block") == block_index).select(items.columns).toArrow()
        )
        if block.num_rows:
            yield block

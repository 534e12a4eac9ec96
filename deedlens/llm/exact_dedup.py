"""Exact deduplication by content hash, verified by byte-for-byte comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.llm.columns import doc_id_sort_key
from deedlens.operators.joins import lookup_join
from deedlens.scratch import stage

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized(text_col: str = "text") -> Column:
    """Collapse each run of ASCII whitespace into a single space, without trimming."""
    return F.regexp_replace(
        F.coalesce(text_col, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def duplicate_groups(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` for each input row.

    Rows are duplicates if their ``normalized`` texts match. They are grouped by the first
    ``hash_bytes`` of the normalized text's SHA-256 (128 bits by default). Only rows that share a
    hash are re-read and compared byte for byte, so a collision never merges distinct texts.

    Exactly one row per group is kept, even among identical rows: the one with the smallest
    ``doc_id``, with nulls ordered last. Null and empty texts belong to the same group.
    """
    hash_index, candidate_ids = _build_hash_index(docs, hash_bytes)
    unique_df = lookup_join(
        hash_index, candidate_ids, ["doc_id"], "left_anti"
    ).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "sha256"
    )
    candidates_df = lookup_join(
        docs.select("doc_id", "text"), candidate_ids, ["doc_id"], "left_semi"
    )
    return unique_df.union(
        _resolve_hash_collisions(candidates_df, hash_bytes).select(unique_df.columns)
    )


def drop_exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Keep one row per duplicate group (see ``duplicate_groups``), preserving all columns.

    If several rows in a group share the smallest ID, an arbitrary one is kept.
    """
    _, candidate_ids = _build_hash_index(docs, hash_bytes)
    nested_df = docs.select("doc_id", F.struct("*").alias("original"))
    unique_df = lookup_join(nested_df, candidate_ids, ["doc_id"], "left_anti").select(
        "original.*"
    )
    candidates_df = lookup_join(
        nested_df, candidate_ids, ["doc_id"], "left_semi"
    ).select("*", "original.text")
    return unique_df.union(
        _resolve_hash_collisions(candidates_df, hash_bytes)
        .filter("kept")
        .select("original.*")
    )


def _with_hashes(df: DataFrame, hash_bytes: int) -> DataFrame:
    normalized_df = df.withColumn("text", normalized())
    hashed_df = normalized_df.withColumn("sha256", F.unhex(F.sha2("text", 256)))
    return hashed_df.withColumn("hash", F.substring("sha256", 1, hash_bytes))


def _build_hash_index(docs: DataFrame, hash_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return an index of each row's ID and hashes, and the IDs of rows with a non-unique hash."""
    hash_index = stage(
        _with_hashes(docs.select("doc_id", "text"), hash_bytes).drop("text")
    )
    duplicate_hashes = stage(
        hash_index.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return hash_index, stage(
        lookup_join(hash_index, duplicate_hashes, ["hash"], "left_semi")
        .select("doc_id")
        .distinct()
    )


def _resolve_hash_collisions(df: DataFrame, hash_bytes: int) -> DataFrame:
    """Split each hash group by distinct text and assign each row to the matching group.

    Map-side aggregation combines duplicates first, so even a large group shuffles one text per task.
    """
    hashed_df = stage(
        _with_hashes(df, hash_bytes).withColumn("row", F.monotonically_increasing_id())
    )
    variants_df = hashed_df.groupBy("hash", "text").agg(
        F.min(doc_id_sort_key("row")).alias("first"), F.count("*").alias("size")
    )
    variants_by_hash = variants_df.groupBy("hash").agg(
        F.collect_list(F.struct("text", "first", "size")).alias("variants")
    )
    # The text is only needed to identify a row's group when there is a hash collision.
    drop_text_sql = (
        "transform(variants, v -> struct(string(NULL) AS text, v.first, v.size))"
    )
    groups_df = stage(
        variants_by_hash.selectExpr(
            "hash", f"IF(size(variants) > 1, variants, {drop_text_sql}) AS found"
        )
    )
    matching_variant = F.expr("filter(found, v -> v.text IS NULL OR v.text = text)[0]")
    matched_df = lookup_join(hashed_df, groups_df, ["hash"], "inner").withColumn(
        "own", matching_variant
    )
    return matched_df.selectExpr(
        "*",
        "own.first.doc_id AS keep_id",
        "own.size AS group_size",
        "own.first.row = row AS kept",
    )

"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.llm.columns import map_texts, doc_id_sort_key
from deedlens.llm.components import connected_components
from deedlens.llm.vantage import spanning_links
from deedlens.operators.joins import lookup_join
from deedlens.scratch import stage

_SEED = 42

# Shingles per bit-counting batch, sized so that the 16-bit counters can't overflow.
_COUNT_BATCH_SIZE = 2**16 - 1


def fingerprint(shingle_words: int = 3, text_col: str = "text") -> Column:
    """Compute each text's 64-bit SimHash as a bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates; ties give 0. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _COUNT_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _COUNT_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(np.frombuffer(b"".join(map(hash_text, contents)), np.int64))

    return map_texts(hash_batch, "bigint", text_col)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``leads`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest ``doc_id`` in the row's connected component, and is null only if all of its ids are.
    ``leads`` flags the canonical rows: those with that id, with ties broken by lowest fingerprint.

    Fingerprints are deduplicated before the search (see ``vantage``), which preserves connectivity.
    Null texts and texts with no words have fingerprint 0 and are linked like any other.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 63")
    hashed = stage(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    roots = connected_components(spanning_links(hashed, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = lookup_join(hashed, roots, ["fingerprint"])
    with_roots = stage(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    key = doc_id_sort_key("fingerprint")
    groups = with_roots.groupBy("root").agg(
        F.min(key).alias("first"), F.count("*").alias("size")
    )
    grouped = lookup_join(
        with_roots, stage(groups.filter("size > 1").drop("size")), ["root"]
    )
    canonical_key = F.coalesce("first", key)
    return grouped.select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key.eqNullSafe(key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving the schema.

    The group's canonical row is kept. If that row is duplicated, an arbitrary copy is chosen.
    """
    groups = stage(near_duplicate_groups(docs, shingle_words, max_distance))
    stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("uses"), F.max("leads").alias("leads")
    )
    dup_ids = stage(stats.filter("uses > 1 OR NOT leads"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique = lookup_join(
        rows, dup_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")

    # When several rows share a doc_id, use the fingerprint to identify the canonical row.
    shared_ids = dup_ids.filter("leads").select("doc_id")
    if shared_ids.isEmpty():
        return unique
    keys = ["doc_id", "fingerprint"]
    canonical = (
        lookup_join(groups.filter("leads"), shared_ids, ["doc_id"], "left_semi")
        .select(keys)
        .distinct()
    )
    candidates = lookup_join(rows, shared_ids, ["doc_id"], "left_semi")
    candidates = stage(
        candidates.withColumn("fingerprint", fingerprint(shingle_words, "row.text"))
    )
    deduplicated = lookup_join(
        candidates, stage(canonical), keys, "left_semi"
    ).dropDuplicates(keys)
    return unique.union(deduplicated.select("row.*"))

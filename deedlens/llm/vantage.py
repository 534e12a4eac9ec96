"""Exact radius search over 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node splits its fingerprints by Hamming distance to one of them, the vantage point. By the
triangle inequality, two fingerprints within ``radius`` of each other differ by at most ``radius``
in that distance. Spark builds the top levels of the tree and overlaps the two sides of each split
by ``radius``, so every matching pair is co-located in at least one shard. A task then builds the
subtree for each shard and prunes the branches that the bound rules out.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from deedlens.concurrency import get_shuffle_partitions
from deedlens.functions.kernels import label_components
from deedlens.functions.sql import with_sql_columns, over, summarize
from deedlens.operators.joins import lookup_join
from deedlens.scratch import materialize, stage

# Size bounds when splitting towards one shard per core. They affect performance only.
MIN_SHARD_POINTS = 4096
MAX_SHARD_POINTS = 1_000_000

LEAF_POINTS = 128

# Number of queries compared with a leaf at once, and approximate number of pairs buffered per task.
_QUERY_BLOCK = 4096
_HELD_PAIRS = 2_000_000

# Stop splitting after this many consecutive levels that barely shrink the largest shard.
_PATIENCE = 4

_EDGE_SCHEMA = "left bigint, right bigint"


def close_pairs(points: DataFrame, radius: int) -> DataFrame:
    """Return all distinct ``fingerprint`` pairs within ``radius`` bits, as ``left`` < ``right``."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprints = np.concatenate(
            [batch["fingerprint"].to_numpy() for batch in batches]
        )
        for pairs in search_vp_tree(fingerprints, radius):
            yield pa.record_batch(
                {"left": pairs.min(axis=0), "right": pairs.max(axis=0)}
            )

    return (
        _group_by_shard(points, radius)
        .applyInArrow(search_shard, _EDGE_SCHEMA)
        .distinct()
    )


def spanning_links(points: DataFrame, radius: int) -> DataFrame:
    """Return edges with the connectivity of ``close_pairs``, at most one per point per shard."""

    def link_shard(shard: pa.Table) -> pa.Table:
        buffer = [np.zeros((2, 0), np.int64)]
        num_buffered = 0
        for pairs in search_vp_tree(shard["fingerprint"].to_numpy(), radius):
            buffer.append(pairs)
            if (num_buffered := num_buffered + pairs.shape[1]) > _HELD_PAIRS:
                buffer = [np.array(label_components(*np.hstack(buffer)))]
                num_buffered = 0
        nodes, roots = label_components(*np.hstack(buffer))
        return pa.table({"left": roots, "right": nodes})

    return (
        _group_by_shard(points, radius)
        .applyInArrow(link_shard, _EDGE_SCHEMA)
        .filter("left != right")
    )


def search_vp_tree(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield each pair of distinct points within ``radius`` once, in arrays of shape (2, n).

    Each node tracks its own members and its queries: points from other branches that may still be
    within ``radius`` of a member.
    """
    rng = np.random.default_rng(0)
    stack = [(np.unique(points), points[:0])]
    while stack:
        members, queries = stack.pop()
        if len(members) <= LEAF_POINTS:
            yield from _search_leaf(members, queries, radius)
            continue
        vantage = members[rng.integers(len(members))]
        dist = _hamming_distance(members, vantage)
        query_dist = _hamming_distance(queries, vantage)
        bound = min(int(np.median(dist)), int(dist.max()) - 1)
        boundary_points = members[(dist <= bound) & (dist > bound - radius)]
        far_queries = np.concatenate(
            [boundary_points, queries[query_dist > bound - radius]]
        )
        stack.append((members[dist <= bound], queries[query_dist <= bound + radius]))
        stack.append((members[dist > bound], far_queries))


def assign_overlapping_shards(points: DataFrame, radius: int) -> DataFrame:
    """Return one row for each distinct ``fingerprint`` and each ``shard`` it is assigned to."""
    points = stage(
        with_sql_columns(points.select("fingerprint").distinct(), shard="0L")
    )
    vantage_expr = "coalesce(min_by(fingerprint, xxhash64(fingerprint)), 0)"
    total, vantage = summarize(points, total="count(*)", vantage=vantage_expr).first()
    points_per_core = total // points.sparkSession.sparkContext.defaultParallelism
    limit = min(max(points_per_core, MIN_SHARD_POINTS), MAX_SHARD_POINTS)
    points = with_sql_columns(points, vantage=f"bigint('{vantage}')")

    max_size, stalled_levels = total, 0
    for level in count():
        if max_size <= limit or stalled_levels == _PATIENCE:
            return points.select("shard", "fingerprint")
        distances = with_sql_columns(
            points, distance="bit_count(fingerprint ^ vantage)"
        )
        splits = materialize(_find_best_splits(distances, radius, limit, level))
        points = stage(_apply_splits(lookup_join(distances, splits, ["shard"]), radius))
        prev_max_size = max_size
        max_size = splits.selectExpr(
            "coalesce(max(greatest(near_size, far_size)), 0)"
        ).first()[0]
        stalled_levels = stalled_levels + 1 if max_size > 0.95 * prev_max_size else 0


def _group_by_shard(points: DataFrame, radius: int) -> GroupedData:
    # Shards are small in bytes but CPU-intensive, so Spark must not coalesce the partitions.
    num_tasks = get_shuffle_partitions(points.sparkSession)
    return (
        assign_overlapping_shards(points, radius)
        .repartition(num_tasks, "shard")
        .groupBy("shard")
    )


def _find_best_splits(
    points: DataFrame, radius: int, limit: int, level: int
) -> DataFrame:
    """Find the ``bound`` that minimizes candidate pairs for each shard larger than ``limit``.

    The bound is chosen from the shard's distance histogram, which also provides each side's size
    and a pseudorandom member to use as its next vantage point.
    """
    vantage_expr = f"min_by(fingerprint, xxhash64(fingerprint, {level}))"
    histogram = summarize(
        points, ["shard", "distance"], size="count(*)", fingerprint=vantage_expr
    )
    near = over(
        ["shard"],
        "distance",
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {radius} FOLLOWING",
    )
    far = over(
        ["shard"], "distance", "RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    )
    side_exprs = {
        "near_size": f"sum(size) {near}",
        "far_size": f"coalesce(sum(size) {far}, 0)",
        "near_vantage": f"{vantage_expr} {near}",
        "far_vantage": f"{vantage_expr} {far}",
    }
    candidates = with_sql_columns(
        histogram, total=f"sum(size) {over(['shard'])}", **side_exprs
    ).filter(f"total > {limit}")
    cost = "struct(hypot(near_size, far_size), distance)"
    best_split = f"min_by(struct(distance AS bound, {', '.join(side_exprs)}), {cost})"
    return summarize(candidates, ["shard"], best=best_split).select("shard", "best.*")


def _apply_splits(points: DataFrame, radius: int) -> DataFrame:
    """Assign each point to the near side of its shard's split, the far side, or both."""
    targets = {
        "bound IS NULL": ("shard", "vantage"),
        f"distance <= bound + {radius}": ("xxhash64(shard, 0)", "near_vantage"),
        "distance > bound": ("xxhash64(shard, 1)", "far_vantage"),
    }
    assignments = [
        F.expr(f"IF({condition}, struct({shard} AS shard, {vantage} AS vantage), NULL)")
        for condition, (shard, vantage) in targets.items()
    ]
    return points.select(
        "fingerprint", F.inline(F.array_compact(F.array(*assignments)))
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def _search_leaf(
    members: np.ndarray, candidates: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    queries = np.concatenate([members, candidates])
    for offset in range(0, len(queries), _QUERY_BLOCK):
        matches = (
            _hamming_distance(queries[offset : offset + _QUERY_BLOCK, None], members)
            <= radius
        )
        rows, columns = np.divmod(np.flatnonzero(matches), len(members))
        dedup_mask = offset + rows > columns
        if dedup_mask.any():
            yield np.array(
                [queries[offset + rows[dedup_mask]], members[columns[dedup_mask]]]
            )

"""Test exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from deedlens.llm import components, vantage
from deedlens.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from deedlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from deedlens.operators import joins
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=id_order)
        digest = hashlib.sha256(text.encode()).digest()
        yield from (
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    ("hash_bytes", "broadcast_bytes"), [(16, 2**20), (0, 2**20), (1, 0)]
)
def test_exact_duplicate_groups_handle_hash_collisions(
    documents, monkeypatch, hash_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    rows = (
        make_edge_case_rows()
        + [(100 + n, f"text {n % 70}") for n in range(100)]
        + [(50, "hot")] * 60
    )
    assert_rows(
        duplicate_groups(documents(rows), hash_bytes), reference_exact_duplicates(rows)
    )


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_exact_dedup_keeps_one_unmodified_row_per_group(documents, hash_bytes):
    docs = documents(make_edge_case_rows())
    deduplicated = drop_exact_duplicates(docs, hash_bytes)
    assert deduplicated.dtypes == docs.dtypes
    rows = deduplicated.collect()
    assert set(rows) <= set(docs.collect())
    expected = [
        (n, n, 1, True, sha)
        for n, _, _, is_kept, sha in reference_exact_duplicates(make_edge_case_rows())
        if is_kept
    ]
    assert_rows(reference_exact_duplicates(row[:2] for row in rows), expected)


def simhash(text):
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    fingerprint = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return fingerprint - 2**64 * (fingerprint >> 63)


def brute_force_pairs(points, radius):
    points = np.unique(points)
    within_radius = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius
    )
    return [
        (int(points[i]), int(points[j]))
        for i, j in np.argwhere(np.triu(within_radius, 1))
    ]


def brute_force_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[left] | component_by_node[right], merged
            )
    return component_by_node


def make_clustered_points():
    """Generate random 64-bit points, bit-flip random walks from some of them, and a dense hypercube."""
    rng = np.random.default_rng(0)
    points = list(rng.integers(2**64, size=500, dtype=np.uint64))
    for _ in range(900):
        flip_mask = np.bitwise_xor.reduce(
            np.uint64(1) << rng.integers(64, size=3, dtype=np.uint64)[1:]
        )
        points.append(points[rng.integers(len(points))] ^ flip_mask)
    return np.array(points + [points[0] ^ np.uint64(n) for n in range(256)]).view(
        np.int64
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_vp_tree_finds_each_pair_within_radius_once(monkeypatch, radius):
    monkeypatch.setattr(vantage, "LEAF_POINTS", 4)
    actual = [
        pair
        for chunk in vantage.search_vp_tree(make_clustered_points(), radius)
        for pair in chunk.T
    ]
    expected = brute_force_pairs(make_clustered_points(), radius)
    assert sorted((int(min(pair)), int(max(pair))) for pair in actual) == expected


def test_overlapping_shards_preserve_all_pairs(table, monkeypatch):
    monkeypatch.setattr(vantage, "MAX_SHARD_POINTS", 500)
    points = table(
        "fingerprint bigint", [(int(point),) for point in make_clustered_points()]
    )
    shard_sizes = dict(
        vantage.assign_overlapping_shards(points, 2).groupBy("shard").count().collect()
    )
    assert len(shard_sizes) > 3 and max(shard_sizes.values()) <= 500
    assert_rows(
        vantage.close_pairs(points, 2), brute_force_pairs(make_clustered_points(), 2)
    )


def test_connected_components_contracts_graph_exceeding_task_limit(table, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 30)
    edges = (
        [(n, n + 1) for n in range(100)] + [(-1, -n) for n in range(2, 200)] + [(7, 7)]
    )
    edges += [*combinations(range(500, 510), 2), (1000, 1001), (1001, 1000)]
    actual = defaultdict(set)
    graph = table("left long, right long", edges)
    for node, root in components.connected_components(graph).collect():
        actual[root].add(node)
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_near_dedup_matches_brute_force_and_keeps_one_row_per_group(documents):
    rng = random.Random(2)
    rows = make_edge_case_rows()
    for cluster in range(8):
        words = generate_text(rng, 900).split()
        for step in range(8):
            words[rng.randrange(900)] = "Changed"
            rows.append((100 + 10 * step + cluster, " ".join(words)))
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    groups = brute_force_components(fingerprints, brute_force_pairs(fingerprints, 2))
    assert max(map(len, groups.values())) > 2

    def get_canonical_doc(fingerprint):
        members = [row for row in doc_fingerprints if row[1] in groups[fingerprint]]
        return min(members, key=lambda row: (id_order(row[0]), row[1]))

    expected = [
        (*row, get_canonical_doc(row[1])[0], row == get_canonical_doc(row[1]))
        for row in doc_fingerprints
    ]
    assert_rows(near_duplicate_groups(documents(rows)), expected)
    deduplicated = drop_near_duplicates(documents(rows))
    assert deduplicated.columns == documents(rows).columns
    actual = [
        (row.doc_id, simhash(row.text), row.fingerprint)
        for row in deduplicated.collect()
    ]
    assert_rows(
        actual,
        {(*get_canonical_doc(fingerprint), "mine") for fingerprint in fingerprints},
    )


@pytest.mark.parametrize(
    "operator", [duplicate_groups, drop_exact_duplicates, drop_near_duplicates]
)
def test_empty_input_returns_no_rows(documents, operator):
    assert operator(documents([])).collect() == []

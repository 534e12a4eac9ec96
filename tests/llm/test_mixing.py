"""Tests for mixture budgets and document selection against hand-computed and reference results."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from deedlens.llm import mixing
from deedlens.llm.mixing import MixtureLevel, map_column_values, plan_mixture
from deedlens.operators import ordering
from tests.compare import assert_rows

SIZED_DOCS_SCHEMA = "doc_id bigint, domain string, lang string, source string, n bigint"


def levels():
    return [
        MixtureLevel(
            "domain",
            map_column_values("domain", {"web": 3.0, "books": 1.0, "spam": 0.0}, 1.0),
        ),
        MixtureLevel("lang", map_column_values("lang", {"en": 2.0, "xx": 0.0}, 1.0)),
        MixtureLevel("source"),
    ]


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (0, [0, 0, 0, 0, 0]),
        # No source reaches capacity: web gets 3/4 of the budget, and English gets 2/3 of that.
        (120, [30, 30, 30, 20, 10]),
        # Source a reaches capacity; the shortfall is reallocated only to its sibling b.
        (1200, [100, 500, 300, 200, 100]),
        # English web text reaches capacity; the shortfall is reallocated only to German web text.
        (2400, [100, 600, 1100, 400, 200]),
        # The whole web domain reaches capacity; the shortfall is reallocated to books.
        (6000, [100, 600, 2000, 2200, 1100]),
        (10**12, [100, 600, 2000, 10_000, 10_000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    documents, total, budgets
):
    rows = [
        (1, "web", "en", "a", 50),
        (2, "web", "en", "b", 300),
        (3, "web", "de", "c", 1000),
        (4, "books", "en", "d", 5000),
        (5, "books", None, "e", 5000),
        (6, "spam", "en", "f", 9000),
        (7, "web", "xx", "g", 9000),
    ]
    leaves = plan_mixture(
        documents(rows, SIZED_DOCS_SCHEMA), levels(), F.col("n"), total
    ).leaves
    assert_rows(
        leaves.select("path.source", "budget"), zip("abcdefg", [*budgets, 0, 0])
    )


def reference_allocation(total, capacities, weights):
    """Allocate the budget by weighted water-filling, then round by largest remainder."""
    shares, uncapped = {}, set(capacities)
    while True:
        level = Fraction(
            total - sum(shares.values()), sum(weights[name] for name in uncapped)
        )
        if not (
            capped := {
                name for name in uncapped if capacities[name] < level * weights[name]
            }
        ):
            break
        shares, uncapped = (
            shares | {name: capacities[name] for name in capped},
            uncapped - capped,
        )
    shares |= {name: level * weights[name] for name in uncapped}
    by_remainder = sorted(shares, key=lambda name: (-(shares[name] % 1), name))
    rounded_up = by_remainder[: total - sum(map(int, shares.values()))]
    return {name: int(share) + (name in rounded_up) for name, share in shares.items()}


@pytest.mark.parametrize("task_rows", [20, 1000])
def test_sibling_budgets_match_reference_for_any_task_size(
    table, monkeypatch, task_rows
):
    monkeypatch.setattr(ordering, "TASK_ROWS", task_rows)
    rng = random.Random(3)
    sizes = {source: rng.choice([1, 5, 40, 300, 2000]) for source in range(400)}
    docs = table(
        "doc_id bigint, source bigint, n bigint", [(s, s, n) for s, n in sizes.items()]
    )
    level = MixtureLevel("source", F.col("source") % 7 + 1)
    leaves = plan_mixture(docs, [level], F.col("n"), 50_001, max_epochs=1).leaves
    expected = reference_allocation(
        50_001, sizes, {source: source % 7 + 1 for source in sizes}
    )
    assert 100 < sum(expected[source] == size for source, size in sizes.items()) < 350
    assert_rows(leaves.select("path.source", "budget"), expected.items())


def test_each_leaf_selects_shortest_shuffled_prefix_that_meets_budget(
    documents, monkeypatch
):
    monkeypatch.setattr(mixing, "RANGE_DOCUMENTS", 8)
    rng = random.Random(6)
    choices = (
        ["web", "books", "books", None],
        ["en", "de", None],
        ["hot"] * 5 + ["a", "b", None],
    )
    sizes = [None, 0, -4, 1, 7, 30, 55, 900]
    rows = [(n, *map(rng.choice, choices), rng.choice(sizes)) for n in range(900)]
    rows += rows[:40] + [(None, "web", "en", "hot", 5)] * 3
    docs = documents(rows, SIZED_DOCS_SCHEMA)
    mixture = plan_mixture(docs, levels(), F.col("n"), 100_003, max_epochs=3, seed=9)
    budgets = {tuple(leaf.path): leaf.budget for leaf in mixture.leaves.collect()}
    assert sum(budgets.values()) == 100_003

    hashes = F.array(
        *(F.xxhash64(F.lit(9), F.lit(n).cast("bigint"), "doc_id") for n in range(3))
    )
    streams = defaultdict(lambda: defaultdict(list))
    for doc_id, *path, size, sort_keys in docs.select(
        *docs.columns[:5], hashes
    ).collect():
        for epoch, sort_key in enumerate(sort_keys):
            streams[tuple(path)][epoch, sort_key].append((doc_id, max(size or 0, 0)))
    expected = []
    for path, stream in streams.items():
        remaining_budget = budgets[path]
        for (epoch, _), tied_docs in sorted(stream.items()):
            if remaining_budget > 0:
                expected += [
                    (doc_id, epoch, budgets[path]) for doc_id, size in tied_docs if size
                ]
                remaining_budget -= sum(size for _, size in tied_docs)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}

    detailed_df = mixture.select(docs.repartition(5), details=True).filter("n > 0")
    assert_rows(detailed_df.select("doc_id", "epoch", "leaf_budget"), expected)
    selected_df = mixture.select(docs).filter("n > 0")
    assert selected_df.columns == docs.columns
    assert_rows(
        selected_df.select("doc_id", "epoch"), [(row[0], "mine") for row in expected]
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_input_without_tokens_returns_empty_mixture(documents, rows):
    docs = documents(rows, SIZED_DOCS_SCHEMA)
    assert plan_mixture(docs, levels(), F.col("n")).select(docs).collect() == []

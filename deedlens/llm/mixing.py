"""Mix data sources to target weights using hierarchical token budgets.

Each level of the tree (e.g. domain, language, source) weights its nodes relative to their siblings.
A node's budget is split among its children by weight. Budget that exceeds a child's capacity is
redistributed to its siblings first, and to the parent's siblings only once those are exhausted.

Each leaf then iterates over its documents with a different seeded shuffle per epoch, and selects
the shortest prefix of that sequence that meets its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.functions.sql import with_sql_columns, over, quote, summarize
from deedlens.llm.columns import temp_column_name
from deedlens.operators.joins import lookup_join
from deedlens.operators.ordering import groups_fit_one_task, with_running_total
from deedlens.scratch import materialize, stage

# Approximate number of documents per sort key range. Only one range per leaf needs sorting.
RANGE_DOCUMENTS = 4096


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree.

    ``value`` assigns each document to a node and defaults to the column ``name``. ``weight`` is the
    node's weight relative to its siblings; it may reference this level and its ancestors by name.
    """

    name: str
    weight: Column | float = 1.0
    value: Column | None = None


def map_column_values(
    column: str, mapping: Mapping[object, object], default: object
) -> Column:
    """Map column values through a small dict, using ``default`` for null or unmapped values."""
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.coalesce(
        F.try_element_at(F.create_map(*literals), F.col(column)), F.lit(default)
    )


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. ``leaves`` has one row per leaf of the tree.

    Its columns are ``path`` (a struct with one field per level), the ``documents`` and ``tokens``
    counts, ``budget``, ``full_epochs``, ``last_place`` (the sort key of the last document selected
    in the partial epoch) and ``last_tokens`` (the budget remaining for that document).
    """

    levels: Sequence[MixtureLevel]
    seed: int
    leaves: DataFrame

    def select(self, docs: DataFrame, details: bool = False) -> DataFrame:
        """Return each row of the plan's input table once per epoch in which it is selected.

        With ``details``, add the level columns, ``epoch`` (zero-based), ``leaf_budget`` and
        ``cut_at``: the token offset where the budget ends in a leaf's last document, null for all
        other rows. Rows are filtered and replicated without a shuffle, unless the tree is too
        large to broadcast.
        """
        rows = docs.select(
            F.struct("*").alias("row"), "doc_id", _build_leaf_path(self.levels)
        )
        joined = lookup_join(rows, self.leaves, ["path"], "inner")
        sort_key = _place(self.seed)
        in_prefix = F.coalesce(sort_key <= F.col("last_place"), F.lit(False))
        num_copies = (F.col("full_epochs") + in_prefix.cast("int")).cast("int")
        sampled = joined.filter(num_copies > 0).withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), num_copies - 1))
        )
        if not details:
            return sampled.select("row.*")
        temp_col = temp_column_name()
        is_last = (F.col("epoch") == F.col("full_epochs")) & (
            sort_key == F.col("last_place")
        )
        cut_at = F.when(is_last, F.col("last_tokens")).alias("cut_at")
        metadata = F.struct(
            "path.*", "epoch", F.col("budget").alias("leaf_budget"), cut_at
        )
        enriched = sampled.select("row.*", metadata.alias(temp_col))
        names = enriched.schema[temp_col].dataType.names
        return enriched.withColumns(
            {name: F.col(temp_col)[name] for name in names}
        ).drop(temp_col)


def plan_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mixture:
    """Allocate ``total_tokens`` (default: the table's token count) and find each leaf's cutoff.

    ``tokens`` is the per-document token count and is evaluated once. A document is selected at most
    ``max_epochs`` times. Leaf budgets are integers that sum to the total, capped at the tree's
    capacity. Documents are not split, so a leaf may exceed its budget by less than the size of its
    last document. Ties between siblings for a leftover token are broken by node value.

    Null is a valid node value. Nodes with a null or non-positive weight get no budget. Null or
    negative token counts are treated as 0. Rows with the same ``doc_id``, including null, share a
    sort key and are selected or skipped together as one document.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a total that isn't negative"
        )
    size = F.greatest(tokens.cast("bigint"), F.lit(0)).alias("size")
    doc_sizes = stage(docs.select("doc_id", _build_leaf_path(levels), size))
    leaves = materialize(
        summarize(doc_sizes, ["path"], documents="count(*)", tokens="sum(size)")
    )
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = _allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs)
    budgeted = lookup_join(leaves, budgets, ["path"]).fillna(0, "budget")
    budgeted = materialize(
        with_sql_columns(budgeted, full_epochs="budget DIV greatest(tokens, 1)")
    )
    cutoffs = _find_prefix_cutoffs(doc_sizes, budgeted, seed)
    return Mixture(levels, seed, materialize(lookup_join(budgeted, cutoffs, ["path"])))


def _build_leaf_path(levels: Sequence[MixtureLevel]) -> Column:
    def get_level_column(level: MixtureLevel) -> Column:
        return (F.col(quote(level.name)) if level.value is None else level.value).alias(
            level.name
        )

    return F.struct(*map(get_level_column, levels)).alias("path")


def _place(seed: int) -> Column:
    """Return the seeded sort key that orders documents within a leaf's partial epoch."""
    return F.xxhash64(F.lit(seed), "full_epochs", "doc_id")


def _allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], total: int, max_epochs: int
) -> DataFrame:
    """Return the ``path`` and ``budget`` of every leaf that can supply tokens."""
    capacity_col = temp_column_name()
    weight_col = temp_column_name()
    eligible = leaves.filter("tokens > 0").select(
        "path.*", (F.col("tokens") * max_epochs).alias(capacity_col)
    )
    for level in levels:
        eligible = eligible.filter(
            F.nanvl(F.lit(level.weight).cast("double"), F.lit(0.0)) > 0
        )

    cols = [quote(level.name) for level in levels]
    budgets = None
    is_large = not groups_fit_one_task(leaves, [])
    for depth, level in enumerate(levels):
        subtrees = eligible.groupBy(*cols[: depth + 1]).agg(
            F.sum(capacity_col).alias(capacity_col)
        )
        nodes = subtrees.withColumn(
            weight_col, F.lit(level.weight).cast("double")
        ).select(
            F.struct(*cols[: depth + 1]).alias("path"),
            (F.struct(*cols[:depth]) if depth else F.lit("root")).alias("parent"),
            F.col(capacity_col).alias("capacity"),
            F.col(weight_col).alias("weight"),
        )
        if depth:
            nodes = lookup_join(nodes, budgets.toDF("parent", "shared"), ["parent"])
        else:
            nodes = nodes.withColumn("shared", F.lit(total).cast("bigint"))
        budgets = materialize(_allocate_sibling_budgets(nodes, is_large))
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame, is_large: bool) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at capacity.

    Sorting by capacity per weight puts exhausted nodes first. The rest split the remaining budget,
    rounded down, and leftover tokens are assigned by the largest remainder method.
    """
    ordered = with_sql_columns(nodes, place="struct(capacity / weight, path)")
    cumulative = _with_sibling_sums(ordered, is_large, used="capacity", claim="weight")
    remaining_weight = "greatest(claim_total - claim_before - weight, 0)"
    required_budget = f"used_before + capacity + capacity / weight * {remaining_weight}"
    flagged = with_sql_columns(cumulative, exhausted=f"{required_budget} <= shared")
    totals = _with_sibling_sums(
        flagged,
        is_large,
        spent="IF(exhausted, capacity, 0)",
        open="IF(exhausted, 0, weight)",
    )
    # Round to three decimals so that summation order can't break ties between remainders.
    quota = "least(capacity, (shared - spent_total) * try_divide(weight, open_total))"
    shares = with_sql_columns(
        totals, share=f"IF(exhausted, capacity, CAST({quota} AS DECIMAL(22, 3)))"
    )
    floored = with_sql_columns(
        shares, whole="bigint(floor(share))", place="struct(-(share % 1), path)"
    )
    ranked = _with_sibling_sums(
        floored, is_large, whole="whole", room="bigint(share < capacity)"
    )
    gets_extra_token = "share < capacity AND room_before < shared - whole_total"
    return ranked.selectExpr("path", f"whole + bigint({gets_extra_token}) AS budget")


def _with_sibling_sums(nodes: DataFrame, is_large: bool, **exprs: str) -> DataFrame:
    """Add each expression's exclusive running sum (``_before``) and ``_total`` over siblings.

    Siblings are ordered by ``place``. If ``is_large``, there may be too many to sort in one task,
    so the sums are computed in ranges.
    """
    siblings = over(["parent"])
    running = over(["parent"], "place", "ROWS UNBOUNDED PRECEDING")
    for name, expr in exprs.items():
        before, total = f"{name}_before", f"{name}_total"
        nodes = with_sql_columns(nodes, amount=expr)
        if is_large:
            nodes = with_running_total(nodes, ["parent"], "place", "amount")
            nodes = nodes.withColumnsRenamed(
                {"weight_before": before, "weight_total": total}
            )
        else:
            sums = {
                before: f"sum(amount) {running} - amount",
                total: f"sum(amount) {siblings}",
            }
            nodes = with_sql_columns(nodes, **sums)
    return nodes


def _find_prefix_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Return ``last_place`` and ``last_tokens`` for every leaf whose budget ends mid-epoch.

    Token totals per sort key range locate the range containing the cutoff, and only that range's
    documents are sorted. This avoids shuffling an entire large leaf into a single task.
    """
    partial_epochs = leaves.selectExpr(
        "path",
        "full_epochs",
        "budget - full_epochs * tokens AS wanted",
        f"63 - int(ceil(log2(greatest(documents / {RANGE_DOCUMENTS}, 1)))) AS shift",
    ).filter("wanted > 0")
    keyed = lookup_join(doc_sizes, partial_epochs, ["path"], "inner").withColumn(
        "place", _place(seed)
    )
    keyed = with_sql_columns(keyed, range="shiftright(place, shift)")

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = summarize(df, ["path", "wanted", order_col], size="sum(size)")
        offset = f"sum(size) {over(['path'], quote(order_col), 'ROWS UNBOUNDED PRECEDING')} - size"
        remaining = with_sql_columns(totals, wanted=f"wanted - ({offset})")
        return materialize(remaining.filter("wanted BETWEEN 1 AND size").drop("size"))

    cutoff_ranges = find_cutoff(keyed, "range")
    candidates = lookup_join(
        keyed.drop("wanted"), cutoff_ranges, ["path", "range"], "inner"
    )
    cutoffs = find_cutoff(candidates, "place")
    return cutoffs.selectExpr("path", "place AS last_place", "wanted AS last_tokens")

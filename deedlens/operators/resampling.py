"""Bootstrap resampling without replicating the table for each resample."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedlens.functions.kernels import bootstrap_sums
from deedlens.functions.sql import with_sql_columns, quote, summarize
from deedlens.operators.quantiles import value_counts
from deedlens.scratch import materialize

# A task samples from about BLOCK_VALUES distinct values at a time, or allocates draws across
# up to FAN_OUT blocks.
BLOCK_VALUES = 4_000
FAN_OUT = 1_024

_BLOCK = ["group", "block"]


def bootstrap_means(
    df: DataFrame,
    group: str,
    groups: Sequence[int],
    value: str,
    num_resamples: int,
    seed: int = 0,
) -> DataFrame:
    """Return the ``mean`` per listed group and ``resample``; resample 0 is the original data.

    Each resample is drawn with replacement and has exactly the group's size. Distinct values are
    hashed into blocks, draw counts are allocated top-down through a tree of blocks, and each block
    samples its allocation. Blocks and their seeds depend only on the values, so draws are
    deterministic across repartitioning and task retries.
    """
    observations = df.selectExpr(
        f"int({quote(group)}) AS group", f"double({quote(value)}) AS value"
    )
    counts = materialize(
        value_counts(
            observations.filter(observations.group.isin(*groups)), "value", ["group"]
        )
    )
    block_count = counts.count() // BLOCK_VALUES + 1
    blocks = with_sql_columns(counts, block=f"pmod(xxhash64(value), {block_count})")
    block_sizes = summarize(blocks, _BLOCK, weight="sum(weight)")
    allocations = _allocate_draws(block_sizes, block_count, num_resamples, seed)

    def resample_block(block: pa.Table, allocation_table: pa.Table) -> pa.Table:
        (allocation,) = allocation_table.to_pylist()
        values = block["value"].to_numpy()
        weights = block["weight"].to_numpy()
        block_seed = [seed, allocation["group"] % 2**32, allocation["block"], 0]
        sums = bootstrap_sums(
            values, weights, np.array(allocation["draws"]), block_seed
        )
        return pa.table(
            {
                "group": np.full(num_resamples + 1, allocation["group"], dtype="int32"),
                "resample": np.arange(num_resamples + 1, dtype="int32"),
                "total": [(values * weights).sum(), *sums],
                "size": [weights.sum(), *allocation["draws"]],
            }
        )

    schema = "group int, resample int, total double, size bigint"
    block_sums = (
        blocks.groupBy(_BLOCK)
        .cogroup(allocations.groupBy(_BLOCK))
        .applyInArrow(resample_block, schema)
    )
    means = summarize(block_sums, ["group", "resample"], mean="sum(total) / sum(size)")
    return means.withColumnRenamed("group", group)


def _allocate_draws(
    block_sizes: DataFrame, block_count: int, num_resamples: int, seed: int
) -> DataFrame:
    """Return each block's ``draws`` count per resample, from a multinomial split of its parent's."""
    if block_count == 1:
        return materialize(
            block_sizes.selectExpr(
                *_BLOCK, f"array_repeat(weight, {num_resamples}) AS draws"
            )
        )
    children = with_sql_columns(
        block_sizes, child="block", block=f"block DIV {FAN_OUT}"
    )
    parents = summarize(children, _BLOCK, weight="sum(weight)")
    parent_allocations = _allocate_draws(
        parents, -(-block_count // FAN_OUT), num_resamples, seed
    )

    def split_parent_draws(siblings: pa.Table, allocation_table: pa.Table) -> pa.Table:
        (parent,), siblings = allocation_table.to_pylist(), siblings.sort_by("child")
        weights = siblings["weight"].to_numpy()
        parent_seed = [seed, parent["group"] % 2**32, parent["block"], block_count]
        rng = np.random.default_rng(parent_seed)
        draws = rng.multinomial(parent["draws"], weights / weights.sum()).T.tolist()
        return pa.table(
            {"group": siblings["group"], "block": siblings["child"], "draws": draws}
        )

    cogrouped = children.groupBy(_BLOCK).cogroup(parent_allocations.groupBy(_BLOCK))
    return materialize(
        cogrouped.applyInArrow(
            split_parent_draws, "group int, block bigint, draws array<bigint>"
        )
    )

"""Distributed connected components for graphs of any size."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlens.functions.kernels import label_components
from deedlens.functions.sql import summarize
from deedlens.operators.joins import lookup_join
from deedlens.scratch import stage

# Maximum number of edges to process in a single task.
TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each non-isolated ``node`` with the ``root`` of its component, ignoring self-loops.

    ``edges`` has the bigint columns ``left`` and ``right``. Until the edges fit in one task, every
    node is contracted into the neighbour with the lowest random rank, which shrinks any graph by a
    constant factor (Bögeholz, Brand and Todor, 2020). A high-degree node costs only an aggregation
    and a lookup join.
    """
    ordered = edges.filter("left != right").selectExpr(
        "least(left, right)", "greatest(left, right)"
    )
    edges = stage(ordered.toDF("left", "right").distinct())
    if edges.count() <= TASK_EDGES:
        single_group = edges.groupBy(F.lit(True))
        return stage(
            single_group.applyInArrow(
                _find_local_components, "node bigint, root bigint"
            )
        )

    adjacency = edges.selectExpr("stack(2, left, right, right, left) AS (node, other)")
    lower_ranked = f"IF(xxhash64(other, {seed}) < xxhash64(node, {seed}), other, node)"
    merge_targets = stage(
        summarize(
            adjacency,
            ["node"],
            target=f"min_by({lower_ranked}, xxhash64({lower_ranked}, {seed}))",
        )
    )
    for side in ("left", "right"):
        joined = lookup_join(
            edges, merge_targets.toDF(side, "target"), [side], costly_rows=True
        )
        edges = joined.drop(side).withColumnRenamed("target", side)
    roots = connected_components(edges, seed + 1).toDF("target", "root")
    node_roots = lookup_join(merge_targets, roots, ["target"])
    return stage(node_roots.selectExpr("node", "coalesce(root, target) AS root"))


def _find_local_components(edges: pa.Table) -> pa.Table:
    nodes, roots = label_components(edges["left"].to_numpy(), edges["right"].to_numpy())
    return pa.table({"node": nodes, "root": roots})

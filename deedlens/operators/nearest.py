"""Exact k-nearest-neighbour join within groups, for points on an integer grid.

A spatial index avoids cross joining each query with its whole group. Points are sorted along a
Z-order curve and packed into a tree of bounding boxes. Each query traverses the tree top-down and
visits only boxes within its search radius (``_reach``), which is known to contain ``k`` points.
Tree depth is logarithmic in the largest group's size, regardless of density or query location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedlens.concurrency import get_shuffle_partitions
from deedlens.functions.geo import z_order
from deedlens.functions.sql import with_sql_columns, over, quote, summarize
from deedlens.operators.joins import lookup_join
from deedlens.operators.ordering import ascending, number_rows
from deedlens.scratch import materialize

# Each tree node holds up to 2^FANOUT_BITS points or child nodes.
FANOUT_BITS = 4

_BOX = "struct(_id, _size, _top, _bottom, _left, _right)"


def nearest_points(
    queries_df: DataFrame,
    points_df: DataFrame,
    query_id: str,
    keys: Sequence[str],
    payload: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the ``payload`` and ``rank`` of the ``k`` nearest points in each query's group.

    Both inputs must have bigint columns ``y`` and ``x``. Ties are broken by ascending payload.
    """
    eligible_df = _limit_points_per_position(points_df, keys, payload, k)
    leaves_df = _build_leaves(queries_df, eligible_df, query_id, keys, payload)
    root_df, *lower_levels = _build_tree_levels(leaves_df, keys)

    # Seed the search radius from the points in the query's leaf; this is usually a tight bound.
    leaf_distances = f"sort_array(transform(_contents, p -> {_squared_norm('p.y - _y', 'p.x - _x')}))"
    seeded_df = leaves_df.selectExpr(*map(quote, keys), "_contents", "inline(_queries)")
    seeded_df = with_sql_columns(
        seeded_df, _reach=f"get({leaf_distances}, {k - 1})"
    ).drop("_contents")

    partitioned_df = seeded_df.repartition(
        get_shuffle_partitions(seeded_df.sparkSession), "_query"
    )
    frontier_df = lookup_join(partitioned_df, root_df, keys, "inner")
    for level_df in lower_levels:
        frontier_df = lookup_join(
            _prune_boxes(frontier_df, k), level_df, ["_id"], "inner", costly_rows=True
        )

    candidates_df = _filter_within_radius(
        frontier_df, _squared_norm("y - _y", "x - _x")
    )
    order_sql = ", ".join(["_near", *map(quote, payload)])
    ranked_df = with_sql_columns(
        candidates_df, rank=f"row_number() {over(['_query'], order_sql)}"
    ).filter(f"rank <= {k}")
    return ranked_df.selectExpr(
        f"_query AS {quote(query_id)}", *map(quote, payload), "rank"
    )


def _limit_points_per_position(
    points_df: DataFrame, keys: Sequence[str], payload: Sequence[str], k: int
) -> DataFrame:
    """Keep the ``k`` points with the lowest payload at each position; no others can be nearest.

    Spark applies the limit in each task before the shuffle, so duplicate positions cause no skew.
    """
    rank_sql = f"row_number() {over([*keys, 'y', 'x'], ', '.join(map(quote, payload)))}"
    return (
        with_sql_columns(points_df, _place=rank_sql)
        .filter(f"_place <= {k}")
        .drop("_place")
    )


def _build_leaves(
    queries_df: DataFrame,
    points_df: DataFrame,
    query_id: str,
    keys: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """Sort points and queries together in Z-order and group consecutive rows into leaf nodes."""
    key_exprs = [*map(quote, keys), f"{z_order('y', 'x')} AS _curve"]
    point_struct = f"struct({', '.join(map(quote, payload))}, y, x) AS _point"
    query_struct = f"struct({quote(query_id)} AS _query, y AS _y, x AS _x) AS _asked"
    combined_df = points_df.selectExpr(*key_exprs, point_struct).unionByName(
        queries_df.selectExpr(*key_exprs, query_struct), allowMissingColumns=True
    )
    numbered_df = number_rows(combined_df, ascending(*keys, "_curve", "_point"), "_id")
    leaves_df = summarize(
        with_sql_columns(numbered_df, _run=f"shiftright(_id, {FANOUT_BITS})"),
        [*keys, "_run"],
        _contents="collect_list(_point)",
        _queries="collect_list(_asked)",
        _id="min(_id)",
        _size="count(_point)",
        _top="min(_point.y)",
        _bottom="max(_point.y)",
        _left="min(_point.x)",
        _right="max(_point.x)",
    )
    return materialize(leaves_df)


def _build_tree_levels(leaves_df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Return each level's ``_contents``, top-down: roots keyed by group, other nodes by ``_id``."""
    max_leaves = (
        summarize(summarize(leaves_df, keys, boxes="count(*)"), most="max(boxes)")
        .first()
        .most
    )
    boxes_df = leaves_df.filter("_size > 0")
    levels = [leaves_df.select("_id", "_contents")]
    while (max_leaves or 0) > 2 ** (FANOUT_BITS * len(levels)):
        boxes_df = summarize(
            with_sql_columns(boxes_df, _run=f"shiftright(_run, {FANOUT_BITS})"),
            [*keys, "_run"],
            _contents=f"collect_list({_BOX})",
            _id="min(_id)",
            _size="sum(_size)",
            _top="min(_top)",
            _bottom="max(_bottom)",
            _left="min(_left)",
            _right="max(_right)",
        )
        boxes_df = materialize(boxes_df)
        levels.insert(0, boxes_df.select("_id", "_contents"))
    return [
        materialize(summarize(boxes_df, keys, _contents=f"collect_list({_BOX})")),
        *levels,
    ]


def _prune_boxes(frontier_df: DataFrame, k: int) -> DataFrame:
    """Tighten each query's search radius using the child boxes, then prune those outside it."""
    min_dist_sq = _squared_norm(
        "greatest(_top - _y, _y - _bottom, 0)", "greatest(_left - _x, _x - _right, 0)"
    )
    max_dist_sq = _squared_norm(
        "greatest(_y - _top, _bottom - _y)", "greatest(_x - _left, _right - _x)"
    )
    radius_sq = (
        f"least(_reach, min(IF(_size >= {k}, {max_dist_sq}, NULL)) {over(['_query'])})"
    )
    boxes_df = with_sql_columns(
        _filter_within_radius(frontier_df, min_dist_sq), _reach=radius_sq
    )
    return boxes_df.filter("(_near > _reach) IS NOT TRUE").select(
        "_query", "_y", "_x", "_reach", "_id"
    )


def _filter_within_radius(frontier_df: DataFrame, squared_distance: str) -> DataFrame:
    children_df = frontier_df.selectExpr(
        "_query", "_y", "_x", "_reach", "inline(_contents)"
    )
    return with_sql_columns(children_df, _near=squared_distance).filter(
        "(_near > _reach) IS NOT TRUE"
    )


def _squared_norm(dy: str, dx: str) -> str:
    return f"({dy}) * ({dy}) + ({dx}) * ({dx})"

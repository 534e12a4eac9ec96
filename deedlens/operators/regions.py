"""Connected-component labelling of grid cells."""

import pyarrow as pa
from pyspark.sql import DataFrame

from deedlens.functions.kernels import label_components
from deedlens.functions.sql import array, with_sql_columns, quote, summarize
from deedlens.operators.joins import lookup_join
from deedlens.scratch import materialize

# Tiles start 2^TILE_BITS cells wide and grow by a factor of 2^GROWTH_BITS at each level.
TILE_BITS = 9
GROWTH_BITS = 4

# Cell IDs are row * _ROW_STRIDE + column, so they sort in row-major order.
_ROW_STRIDE = 2**31


def label_regions(cells: DataFrame, y: str, x: str) -> DataFrame:
    """Label each cell with its region's first cell (``region_y``, ``region_x``) and ``region_size``.

    ``cells`` has one row per integer (y, x). Cells sharing an edge or a corner are connected.

    Each square tile is labelled in one task. Tiles are then merged hierarchically, using only the
    edges that cross the previous level's tile boundaries. The number of passes therefore depends
    on the grid extent rather than region length, and no task has to hold an entire region.
    """
    cells = materialize(cells)
    bound_exprs = [
        f"coalesce({agg}({quote(axis)}), 0)"
        for axis in (y, x)
        for agg in ("min", "max")
    ]
    min_y, max_y, min_x, max_x = cells.selectExpr(*bound_exprs).first()
    extent = max(max_y - min_y, max_x - min_x)
    if extent >= _ROW_STRIDE - 1:
        raise ValueError(f"the grid may span at most {_ROW_STRIDE - 1} cells")

    cell_id = (
        f"(bigint({quote(y)}) - ({min_y})) * {_ROW_STRIDE} + {quote(x)} - ({min_x})"
    )
    labelled = with_sql_columns(cells, _cell=cell_id, _region=cell_id)
    inner_bits, bits = 0, TILE_BITS
    while extent >> inner_bits:
        region_roots = _merge_within_tiles(
            labelled.select("_cell", "_region"), inner_bits, bits
        )
        relabelled = with_sql_columns(
            lookup_join(labelled, region_roots, ["_region"]),
            _region="nvl(_root, _region)",
        )
        labelled = materialize(relabelled.drop("_root"))
        inner_bits, bits = bits, bits + GROWTH_BITS

    region_sizes = materialize(summarize(labelled, ["_region"], region_size="count(*)"))
    return with_sql_columns(
        lookup_join(labelled, region_sizes, ["_region"]),
        region_y=f"int(_region DIV {_ROW_STRIDE} + ({min_y}))",
        region_x=f"int(_region % {_ROW_STRIDE} + ({min_x}))",
    ).drop("_cell", "_region")


def _merge_within_tiles(labels: DataFrame, inner_bits: int, bits: int) -> DataFrame:
    """Return the ``_root`` of each ``_region`` adjacent to another across an inner tile boundary."""

    def tile_id(cell: str, width_bits: int) -> str:
        return f"({cell} & {~((2**width_bits - 1) * (_ROW_STRIDE + 1))})"

    forward_offsets = array([1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1])
    neighbours = labels.selectExpr(
        "_cell AS origin", "_region AS a", f"explode({forward_offsets}) AS step"
    )
    boundary_neighbours = with_sql_columns(neighbours, _cell="origin + step").filter(
        f"{tile_id('origin', bits)} = {tile_id('_cell', bits)}"
        f" AND {tile_id('origin', inner_bits)} != {tile_id('_cell', inner_bits)}"
    )
    boundary_edges = boundary_neighbours.join(labels, "_cell").selectExpr(
        f"{tile_id('_cell', bits)} AS tile", "a", "_region AS b"
    )

    def find_roots(edges: pa.Table) -> pa.Table:
        regions, roots = label_components(edges["a"].to_numpy(), edges["b"].to_numpy())
        return pa.table({"_region": regions, "_root": roots})

    return materialize(
        boundary_edges.groupBy("tile").applyInArrow(
            find_roots, "_region bigint, _root bigint"
        )
    )

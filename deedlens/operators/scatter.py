"""Compute sufficient statistics for linear models: row count, means and scatter matrix."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from deedlens.functions.sql import array, double, quote, summarize
from deedlens.functions.statistics import mean
from deedlens.operators.joins import lookup_join
from deedlens.sources.tables import from_rows

# ``scatter_by_key`` collects one matrix per group to the driver, so the group count is limited.
MAX_GROUPS = 10_000

# A predictor is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Scatter:
    """Column statistics; ``products[i, j]`` sums the centred cross products of columns i and j."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return (self.low < self.high) & (np.diag(self.products) > 0)

    def merge(self, other: "Scatter") -> "Scatter":
        """Return the combined statistics of both sets of rows."""
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / count
        )
        return Scatter(
            self.columns,
            count,
            self.mean + mean_delta * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.products + other.products + between_scatter,
        )


def recentre(
    df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
    preferably: str = "true",
) -> DataFrame:
    """Mean-centre the columns as ``_d0``, ``_d1`` and so on, at the cost of one scan.

    Raw sums of squares lose precision when values are far from zero. Centred sums are numerically
    stable and much cheaper than Spark's running moments. Means are computed over the rows matching
    the SQL predicate ``preferably``, falling back to all rows if none match.
    """
    means = _collect_group_means(
        df.filter(preferably), columns, []
    ) or _collect_group_means(df, columns, [])
    return _offsets(
        df,
        columns,
        map(double, means.get((), [0.0] * len(columns))),
        passthrough_columns,
    )


def scatter(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Scatter | None:
    """Compute the ``Scatter`` of columns that have no nulls or NaN; return None for empty input.

    ``weight`` optionally names a column of frequency weights.
    """
    return _compute_scatter_matrices(df, columns, [], weight).get(())


def scatter_by_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> dict[object, Scatter]:
    """Compute a ``Scatter`` for each value of a low-cardinality key, such as year."""
    return {
        group: stats
        for (group,), stats in _compute_scatter_matrices(
            df, columns, [key], None
        ).items()
    }


def _compute_scatter_matrices(
    df: DataFrame, columns: Sequence[str], keys: list[str], weight: str | None
) -> dict[tuple, Scatter]:
    num_columns = len(columns)
    row_indices, col_indices = np.triu_indices(num_columns)
    if not (origins := _collect_group_means(df, columns, keys)):
        return {}
    if keys:
        schema = df.selectExpr(*map(quote, keys), "array(0D) AS _origin").schema
        origins_df = from_rows(
            df.sparkSession, [(*key, means) for key, means in origins.items()], schema
        )
        df = lookup_join(df, origins_df, keys)
        origin_exprs = [f"_origin[{i}]" for i in range(num_columns)]
    else:
        origin_exprs = map(double, origins[()])
    centred = _offsets(df, columns, origin_exprs, [*keys, weight] if weight else keys)
    weight_prefix = f"{quote(weight)} * " if weight else ""
    aggregates = [
        f"sum({weight_prefix}1D)",
        *(f"sum({weight_prefix}_d{i})" for i in range(num_columns)),
        *(f"{agg}(_d{i})" for agg in ("min", "max") for i in range(num_columns)),
        *(
            f"sum({weight_prefix}_d{i} * _d{j})"
            for i, j in zip(row_indices, col_indices)
        ),
    ]
    scatters = {}
    for group, (count, *values) in _collect_aggregates(
        centred, keys, aggregates
    ).items():
        sums, mins, maxs, upper_triangle = np.split(
            np.array(values), [num_columns, 2 * num_columns, 3 * num_columns]
        )
        origin = np.array(origins[group])
        raw_products = np.empty((num_columns, num_columns))
        raw_products[row_indices, col_indices] = raw_products[
            col_indices, row_indices
        ] = upper_triangle
        corrected_mean = origin + sums / count
        products = raw_products - np.outer(sums, sums) / count
        scatters[group] = Scatter(
            tuple(columns),
            int(count),
            corrected_mean,
            origin + mins,
            origin + maxs,
            products,
        )
    return scatters


def _collect_group_means(
    df: DataFrame, columns: Sequence[str], keys: list[str]
) -> dict[tuple, list[float]]:
    """Collect the column means of each non-empty group."""
    group_means = _collect_aggregates(
        df, keys, [mean(quote(column)) for column in columns]
    )
    return {group: means for group, means in group_means.items() if None not in means}


def _offsets(
    df: DataFrame,
    columns: Sequence[str],
    origin_exprs: Iterable[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    pairs = enumerate(zip(map(quote, columns), origin_exprs))
    offset_exprs = [f"{column} - {origin} AS _d{i}" for i, (column, origin) in pairs]
    return df.selectExpr(*map(quote, passthrough_columns), *offset_exprs)


def _collect_aggregates(
    df: DataFrame, keys: list[str], aggregates: list[str]
) -> dict[tuple, list[float]]:
    """Collect per-group aggregates in batches that fit whole-stage codegen, one scan per batch.

    An aggregation wider than ``spark.sql.codegen.maxFields`` runs several times slower than two
    narrower ones combined. Raising that setting does not help: Spark then also generates code for
    the wide price matrix, producing methods that take the JVM minutes to compile.
    """
    batch_size = int(df.sparkSession.conf.get("spark.sql.codegen.maxFields")) - len(
        keys
    )
    values_by_group: dict[tuple, list[float]] = {}
    for start in range(0, len(aggregates), batch_size):
        aggregated = summarize(
            df, keys, _values=array(aggregates[start : start + batch_size])
        )
        rows = aggregated.take(MAX_GROUPS + 1)
        if len(rows) > MAX_GROUPS:
            raise ValueError(f"{keys} has more than {MAX_GROUPS} groups")
        for *group, batch_values in rows:
            values_by_group.setdefault(tuple(group), []).extend(batch_values)
    return values_by_group

"""Per-group least-squares regression using only Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedlens.functions.sql import with_sql_columns, quote, summarize
from deedlens.operators.scatter import COLLINEARITY_TOLERANCE


def regress_by_group(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    predictors: Sequence[str],
    min_rows: int = 0,
) -> DataFrame:
    """Return each group's ``row_count``, ``<predictor>_effect`` coefficients and ``r_squared``.

    The columns must have no missing values. Coefficients and R-squared are null for groups with
    too few rows, a constant target or no unique solution. Groups are aggregated to covariances
    before the shuffle, then the normal equations are solved per row by Gauss-Jordan elimination.
    """
    columns = [*map(quote, predictors), quote(target)]
    target_index = len(predictors)
    indices = range(target_index + 1)
    covariances = {
        f"_c{i}_{j}": f"covar_pop({columns[min(i, j)]}, {columns[max(i, j)]})"
        for i in indices
        for j in indices
    }
    non_constant_checks = [f"min({column}) < max({column})" for column in columns]
    equations = summarize(
        df,
        keys,
        row_count="count(*)",
        _solvable=" AND ".join([f"count(*) >= {min_rows}", *non_constant_checks]),
        **{f"_variance{i}": covariances[f"_c{i}_{i}"] for i in indices},
        **covariances,
    )
    for k in range(target_index):
        updates = {
            "_solvable": f"_solvable AND _c{k}_{k} > {COLLINEARITY_TOLERANCE} * _variance{k}"
        }
        for j in range(k + 1, target_index + 1):
            ratio = f"try_divide(_c{k}_{j}, _c{k}_{k})"
            for i in indices:
                updates[f"_c{i}_{j}"] = (
                    ratio if i == k else f"_c{i}_{j} - _c{i}_{k} * {ratio}"
                )
        equations = with_sql_columns(equations, **updates)

    results = {
        f"{name}_effect": f"_c{i}_{target_index}" for i, name in enumerate(predictors)
    }
    results["r_squared"] = (
        f"least(1 - try_divide(_c{target_index}_{target_index}, _variance{target_index}), 1D)"
    )
    output_exprs = [
        f"IF(_solvable, {sql}, NULL) AS {quote(name)}" for name, sql in results.items()
    ]
    return equations.selectExpr(*map(quote, keys), "row_count", *output_exprs)

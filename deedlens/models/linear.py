"""Least-squares regression on a ``Scatter`` whose first column is the target.

Spark has already aggregated the rows, so only linear algebra on a small square matrix remains.
"""

from dataclasses import dataclass

import numpy as np

from deedlens.functions.sql import double, quote
from deedlens.operators.scatter import COLLINEARITY_TOLERANCE, Scatter


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model that predicts ``intercept`` plus each predictor times its slope."""

    intercept: float
    slopes: dict[str, float]

    def sql(self) -> str:
        """Return the prediction as an SQL expression over the predictor columns."""
        terms = (
            f"{double(slope)} * {quote(name)}" for name, slope in self.slopes.items()
        )
        return f"({' + '.join([double(self.intercept), *terms])})"

    def squared_error(self, stats: Scatter) -> float:
        """Return the sum of squared errors for any ``Scatter`` with the same columns."""
        weights = np.array([1.0, *(-slope for slope in self.slopes.values())])
        bias = weights @ stats.mean - self.intercept
        return float(
            max(weights @ stats.products @ weights, 0.0) + stats.count * bias * bias
        )


def fit_least_squares(stats: Scatter | None) -> LinearFit | None:
    """Return the ordinary least-squares fit, or None if there is no unique solution."""
    if (
        stats is None
        or np.linalg.eigvalsh(_correlation_matrix(stats)[1:, 1:]).min()
        < COLLINEARITY_TOLERANCE
    ):
        return None
    return fit_ridge(stats, 0.0)


def fit_ridge(stats: Scatter, penalty: float) -> LinearFit:
    """Minimise the mean squared error plus ``penalty`` times the squared standardised slopes.

    Constant predictors get slope 0.
    """
    correlations = _correlation_matrix(stats)
    scale = _scale_factors(stats)
    system = correlations[1:, 1:] + penalty * np.eye(len(scale) - 1)
    slopes = np.linalg.solve(system, correlations[1:, 0]) * scale[0] / scale[1:]
    intercept = float(stats.mean[0] - slopes @ stats.mean[1:])
    return LinearFit(intercept, dict(zip(stats.columns[1:], slopes.tolist())))


def standard_errors(stats: Scatter, fit: LinearFit) -> list[float]:
    """Return the classical standard errors of a least-squares fit's intercept and slopes."""
    residual_variance = fit.squared_error(stats) / (stats.count - len(stats.columns))
    scale = _scale_factors(stats)[1:]
    means = stats.mean[1:]
    inverse = np.linalg.inv(_correlation_matrix(stats)[1:, 1:]) / np.outer(scale, scale)
    variance_factors = np.array(
        [1 / stats.count + means @ inverse @ means, *np.diag(inverse)]
    )
    return np.sqrt(residual_variance * variance_factors).tolist()


def forward_selection(stats: Scatter, max_features: int) -> list[tuple[str, float]]:
    """Greedily select predictors by R-squared gain and return (name, cumulative R-squared) pairs.

    R-squared is compared to nine decimal places, and ties are broken alphabetically.
    """
    residual_cov = _correlation_matrix(stats)
    candidates = list(range(1, len(stats.columns)))
    selected = []

    def partial_out(index: int) -> np.ndarray:
        pivot_row = residual_cov[index]
        if pivot_row[index] <= COLLINEARITY_TOLERANCE:
            return residual_cov
        return residual_cov - np.outer(pivot_row, pivot_row) / pivot_row[index]

    def sort_key(index: int) -> tuple[float, str]:
        return (
            -round(float(1 - partial_out(index)[0, 0]), 9),
            stats.columns[index].lower(),
        )

    while candidates and len(selected) < max_features:
        best_index = min(candidates, key=sort_key)
        candidates.remove(best_index)
        residual_cov = partial_out(best_index)
        selected.append(
            (stats.columns[best_index], min(float(1 - residual_cov[0, 0]), 1.0))
        )
    return selected


def _scale_factors(stats: Scatter) -> np.ndarray:
    return np.sqrt(np.where(stats.varies, np.diag(stats.products), 1.0))


def _correlation_matrix(stats: Scatter) -> np.ndarray:
    """Return the correlation matrix, with all entries for constant columns set to zero."""
    factors = stats.varies / _scale_factors(stats)
    return stats.products * np.outer(factors, factors)

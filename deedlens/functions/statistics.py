"""Statistical SQL expressions that handle constant and degenerate groups.

Spark's running moments accumulate rounding error on a constant column, and ``corr`` fails on one
in ANSI mode. Comparing the minimum and maximum detects constant columns exactly.
"""

from fractions import Fraction


def mean(value: str) -> str:
    """Return the mean, which is exact when all values are equal."""
    return (
        f"IF(min({value}) = max({value}), CAST(min({value}) AS DOUBLE), avg({value}))"
    )


def sample_variance(value: str) -> str:
    """Return the sample variance: null for one value and exactly 0 for multiple equal values."""
    return (
        f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, var_samp({value}))"
    )


def sample_std_dev(value: str) -> str:
    """Return the square root of ``sample_variance``."""
    return f"sqrt({sample_variance(value)})"


def clamp_correlation(value: str) -> str:
    """Clamp a correlation to [-1, 1] to correct for rounding error, preserving nulls."""
    return f"CASE WHEN abs({value}) > 1 THEN signum({value}) ELSE {value} END"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation of two non-null columns; null if either is constant."""
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {clamp_correlation(ratio)}, NULL)"


def quantile_rank(quantile: float, count: str) -> str:
    """Return ``ceil(quantile * count)``, with a minimum of 1.

    Uses integer arithmetic to avoid rounding error, so that 0.07 of 100 is rank 7.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile must lie from 0 to 1, not at {quantile}")
    numerator, denominator = (
        Fraction(quantile).limit_denominator(10**6).as_integer_ratio()
    )
    return f"greatest(1, ({count} * {numerator} + {denominator - 1}) DIV {denominator})"


def tail_label(value: str, low: str, high: str) -> str:
    """Return 'low', 'high' or 'both' for a value at or beyond the bounds, otherwise null."""
    return f"""CASE WHEN {value} <= {low} AND {value} >= {high} THEN 'both'
                    WHEN {value} <= {low} THEN 'low'
                    WHEN {value} >= {high} THEN 'high' END"""

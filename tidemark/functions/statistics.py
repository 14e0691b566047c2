"""Statistical expressions that return null when undefined, instead of raising an error or returning NaN."""

from __future__ import annotations


def stddev_from_sums(count: str, total: str, sum_squares: str) -> str:
    """Compute the sample standard deviation of integers from their count, sum and sum of squares.

    Integer sums are exact and mergeable, so the result does not depend on how rows were split into partitions
    or batches. Centring on the integer nearest the mean keeps every step before the division exact too.
    """
    rounded_mean = f"rint(try_divide({total}, {count}))"
    centred_sum = f"({total} - {count} * {rounded_mean})"
    centred_sum_squares = (
        f"({sum_squares} - {rounded_mean} * ({total} + {centred_sum}))"
    )
    variance_numerator = (
        f"greatest({count} * {centred_sum_squares} - {centred_sum} * {centred_sum}, 0D)"
    )
    return f"IF({count} > 1, sqrt({variance_numerator} / ({count} * ({count} - 1D))), NULL)"


def z_score(value: str, mean: str, stddev: str) -> str:
    """Return the signed z-score, or null if the standard deviation is zero or null."""
    return f"try_divide({value} - {mean}, {stddev})"


def _correlation(sxy: str, sxx: str, syy: str, is_defined: str) -> str:
    ratio = f"try_divide({sxy}, sqrt({sxx} * {syy}))"
    return f"IF({is_defined}, greatest(-1D, least(1D, {ratio})), NULL)"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null if either column is constant over them.

    On a constant column, the built-in ``corr`` raises in ANSI mode or returns floating-point noise.
    """

    def has_variance(column: str, other_column: str) -> str:
        paired_value = f"IF({other_column} IS NULL, NULL, {column})"
        return f"min({paired_value}) < max({paired_value})"

    is_defined = f"{has_variance(x, y)} AND {has_variance(y, x)}"
    return _correlation(
        f"regr_sxy({y}, {x})", f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", is_defined
    )


def pearson_from_sums(
    count: str, sum_x: str, sum_y: str, sum_xx: str, sum_yy: str, sum_xy: str
) -> str:
    """Compute the Pearson correlation of integers from their count, sums, sums of squares and sum of products."""
    scaled_sxx = f"({count} * {sum_xx} - {sum_x} * {sum_x})"
    scaled_syy = f"({count} * {sum_yy} - {sum_y} * {sum_y})"
    is_defined = f"{scaled_sxx} > 0 AND {scaled_syy} > 0"
    return _correlation(
        f"({count} * {sum_xy} - {sum_x} * {sum_y})", scaled_sxx, scaled_syy, is_defined
    )


def gaussian_log_likelihood(count: str, variance: str) -> str:
    """Return the Gaussian log-likelihood of ``count`` residuals with mean square ``variance``; null if it is zero."""
    return f"(-0.5D * ({count}) * (ln(2 * pi() * nullif({variance}, 0D)) + 1))"

"""Rounding, binning, weighted moments and Student's t-distribution p-values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint

from landfall.functions.columns import Expression, as_column

_SIMPSON_STEPS = 2000


def round_half_even(value: Expression, digits: int = 0) -> Column:
    """Round as NumPy does: scale the double, round half to even, scale back.

    Spark's ``round`` and ``bround`` use the decimal representation of a double and break ties differently.
    Adding zero normalizes negative zero.
    """
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale + 0.0


def whole_days(days: str) -> Column:
    """Round a number of days half to even and cast it to int for date arithmetic."""
    return expr(f"try_cast(rint({days}) AS int)")


def over_clause(keys: Sequence[str]) -> str:
    """Return a SQL window clause partitioned by ``keys``, or an empty string if there are none."""
    return f"OVER (PARTITION BY {', '.join(keys)})" if keys else ""


def weighted_mean(value: str, weight: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the weighted mean of non-null values, as an aggregate or over a ``partition_by`` window."""
    window = over_clause(partition_by)
    return expr(
        f"try_divide(sum({weight} * {value}) {window}, sum(nvl2({value}, {weight}, 0)) {window})"
    )


def weighted_std(value: str, weight: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the frequency-weighted sample standard deviation of integers, or null for fewer than two values.

    Like :func:`weighted_mean`, this is an aggregate unless ``partition_by`` is given.

    The sums are exact, so constant values give exactly zero and the result does not depend on how rows
    are partitioned. The variance is scaled by 400 before the square root: a standard deviation halfway between
    two tenths is then the root of a perfect square, which preserves the exact tie for later rounding.
    """
    window = over_clause(partition_by)
    n = f"cast(sum(nvl2({value}, {weight}, 0)) {window} AS decimal(19, 0))"
    total = f"cast(sum({weight} * {value}) {window} AS decimal(19, 0))"
    sum_squares = f"sum(cast({weight} * {value} AS decimal(19, 0)) * {value}) {window}"
    numerator = f"double({n} * {sum_squares} - {total} * {total})"
    denominator = f"double({n} * ({n} - 1))"
    return expr(f"sqrt(try_divide(400 * {numerator}, {denominator})) / 20")


def whole_number_bin(value: str, low: str, high: str, bins: int) -> Column:
    """Return the 1-based equal-width bin index of an integer, using exact arithmetic."""
    return expr(
        f"int(if({high} = {low}, 1, least({bins} * ({value} - {low}) DIV ({high} - {low}) + 1, {bins})))"
    )


def real_number_bin(value: str, low: str, high: str, bins: int) -> Column:
    """Return the 1-based equal-width bin index of a double. Values on an interior edge go to the upper bin."""
    bin_index = f"floor({bins} * ({value} - {low}) / ({high} - {low}) + 1e-9)"
    return expr(f"int(if({high} = {low}, 1, least({bin_index} + 1, {bins})))")


def student_two_sided_p(t: str, dof: str) -> Column:
    """Return the two-sided p-value of the t-statistic ``t`` with ``dof`` degrees of freedom.

    With ``t = sqrt(dof) * tan(a)`` the density is proportional to ``cos(a) ** (dof - 1)``, so the
    p-value is a ratio of two smooth integrals over short intervals. Simpson's rule gives about nine digits.
    """
    end = f"least(pi() / 2, 12 / sqrt({dof}))"

    def integrate_from(start: str) -> str:
        angle = f"{start} + ({end} - {start}) * step / {_SIMPSON_STEPS}"
        density = f"exp((1 - {dof}) / 2 * log1p(pow(tan({angle}), 2)))"
        weight = f"if(step IN (0, {_SIMPSON_STEPS}), 1, 2 + step % 2 * 2)"
        weighted_sum = f"aggregate(sequence(0, {_SIMPSON_STEPS}), 0D, (total, step) -> total + {weight} * {density})"
        return f"({end} - {start}) * {weighted_sum}"

    tail = integrate_from(f"least(atan(abs({t}) / sqrt({dof})), {end})")
    return expr(
        f"if({t} IS NOT NULL AND {dof} >= 1, ({tail}) / ({integrate_from('0D')}), NULL)"
    )

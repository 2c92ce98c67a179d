"""Summary statistics, histograms and densities, computed from value counts.

Durations are whole days, so their cardinality is low regardless of group size. Counting values first is a
simple partial aggregation, and all downstream statistics, including exact medians, use those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from landfall.functions.columns import Expression, aliased_columns
from landfall.functions.numeric import (
    real_number_bin,
    weighted_std,
    whole_number_bin,
    over_clause,
)

NEGLIGIBLE_DENSITY = 1e-12


def value_counts(df: DataFrame, *columns: Expression) -> DataFrame:
    """Return the row count ``n`` for each combination of ``columns``, treating null as a regular value."""
    return df.groupBy(*columns).agg(*aliased_columns(n="count(*)"))


def quantile_from_counts(value_column: str, probability: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile over :func:`value_counts` of whole days."""
    return expr(f"percentile({value_column}, {probability}, n)")


def histogram(
    counts: DataFrame, value_column: str, group_by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Sum value counts into equal-width bins between each group's minimum and maximum."""
    window = over_clause(group_by)
    bin_func = (
        whole_number_bin
        if isinstance(counts.schema[value_column].dataType, IntegralType)
        else real_number_bin
    )
    bin_edges = aliased_columns(
        bin_low=f"low + (bin - 1) * (high - low) / {bins}",
        bin_high=f"low + bin * (high - low) / {bins}",
    )
    return (
        counts.selectExpr(
            *group_by,
            value_column,
            "n",
            f"min({value_column}) {window} AS low",
            f"max({value_column}) {window} AS high",
        )
        .withColumn("bin", bin_func(value_column, "low", "high", bins))
        .groupBy(*group_by, "bin", "low", "high")
        .agg(*aliased_columns(n="sum(n)"))
        .select(*group_by, "bin", *bin_edges, "n")
    )


def kernel_density(
    counts: DataFrame, value_column: str, group_by: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on an evenly spaced grid, using Scott's rule for the bandwidth.

    The grid extends three bandwidths beyond the data. Groups with a single distinct value produce no rows.
    """
    window = over_clause(group_by)
    group_stats = aliased_columns(
        total=f"sum(n) {window}",
        low=f"min({value_column}) {window}",
        high=f"max({value_column}) {window}",
        std=weighted_std(value_column, "n", group_by),
    )
    x = f"low - 3 * bandwidth + (point - 1) * (high - low + 6 * bandwidth) / {num_points - 1}"
    kernel = f"exp(-pow((x - {value_column}) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    return (
        counts.select("*", *group_stats)
        .where("high > low")
        .selectExpr(
            "*",
            "std * pow(total, -0.2D) AS bandwidth",
            f"explode(sequence(1, {num_points})) AS point",
        )
        .withColumn("x", expr(x))
        .groupBy(*group_by, "point", "x", "bandwidth")
        .agg(*aliased_columns(density=f"sum(n / total * {kernel})"))
        .selectExpr(
            *group_by,
            "point",
            "x",
            f"if(density < {NEGLIGIBLE_DENSITY}, 0D, density) AS density",
            "bandwidth",
        )
    )

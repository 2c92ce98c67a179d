"""Distributed ranks, cumulative sums and quantiles for groups too large for one task, plus pagination."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from landfall.functions.columns import aliased_columns
from landfall.operators.joins import join_lookup
from landfall.sources.scratch import materialize

# Maximum rows collected into a single partition when paginating. Does not affect results.
MAX_SINGLE_PARTITION_ROWS = 10_000


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add the zero-based ``rank`` within each group, and the group size ``n``.

    A window would sort each group in a single task. Instead, range partitioning produces sorted, evenly sized
    partitions regardless of skew, and a row's rank is its index within its group and partition plus the group's
    row count in earlier partitions. The window only runs over the counts, one row per group and partition.

    Args:
        df: Rows to rank.
        keys: Non-null grouping columns. If empty, the whole table is ranked.
        order_by: Ascending sort columns. End with a unique column so that ties cannot skew a partition.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    partition_offsets = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(*aliased_columns(size="count(*)", first_place="min(_place)"))
        .selectExpr(
            *keys,
            "_slice",
            f"sum(size) OVER ({partition_clause} ORDER BY _slice) - size - first_place AS _shift",
            f"sum(size) OVER ({partition_clause}) AS n",
        )
    )
    return join_lookup(
        sorted_df, partition_offsets, [*keys, "_slice"], "inner"
    ).selectExpr(*df.columns, "_place + _shift AS rank", "n")


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` over all preceding rows in ``order_by``, excluding the current row.

    Rows are range-partitioned evenly and each partition is summed independently, so only the partition totals
    are shuffled to a single task. End ``order_by`` with a high-cardinality column to minimize ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_amount": amount}
        )
    )
    partition_totals = partitioned_df.groupBy("_slice").agg(
        F.sum("_amount").alias("_amount")
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_amount")

    partition_offsets = partition_totals.select(
        "_slice", sum_preceding(Window.orderBy("_slice")).alias("_shift")
    )
    local_cumsum_df = partitioned_df.withColumn(
        "_within", sum_preceding(Window.partitionBy("_slice").orderBy(*order_by))
    )
    # Safe to broadcast: there is only one offset row per shuffle partition.
    return local_cumsum_df.join(broadcast(partition_offsets), "_slice").select(
        *df.columns, expr("_shift + _within").alias(output_col)
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    tie_breaker: str,
) -> DataFrame:
    """Compute each group's size ``n`` and the exact, linearly interpolated quantiles of a continuous column.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This uses a distributed
    ranking instead and keeps only the two rows adjacent to each quantile.

    Args:
        df: Rows with non-null keys and values.
        keys: Grouping columns.
        value_col: The column to compute quantiles of.
        quantiles: Mapping of output column name to probability.
        tie_breaker: A column that is unique among rows with equal values.
    """
    positions = {
        name: f"({probability}D * (n - 1))" for name, probability in quantiles.items()
    }

    def interpolate(position: str) -> str:
        lower, upper = (
            f"max({value_col}) FILTER (WHERE rank = {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    return (
        with_rank(
            df.select(*keys, value_col, tie_breaker), keys, [value_col, tie_breaker]
        )
        .where(
            " OR ".join(
                f"rank IN (floor({position}), ceil({position}))"
                for position in positions.values()
            )
        )
        .groupBy(*keys, "n")
        .agg(
            *aliased_columns(
                **{name: interpolate(position) for name, position in positions.items()}
            )
        )
    )


def compute_quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles like :func:`compute_exact_quantiles`, from value counts with frequencies in ``n``."""
    cumulative_counts = materialize(
        with_exclusive_cumsum(
            counts.select(*keys, value_col, "n"), [*keys, value_col], col("n"), "before"
        )
    )
    group_offsets = cumulative_counts.groupBy(*keys).agg(
        *aliased_columns(first="min(before)", total="sum(n)")
    )

    def interpolate(position: str) -> str:
        rank_conditions = (
            f"first + {round_fn}({position}) BETWEEN before AND before + n - 1"
            for round_fn in ("floor", "ceil")
        )
        lower, upper = (
            f"max({value_col}) FILTER (WHERE {condition})"
            for condition in rank_conditions
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    quantile_exprs = {
        name: interpolate(f"({probability}D * (total - 1))")
        for name, probability in quantiles.items()
    }
    return (
        join_lookup(cumulative_counts, group_offsets, keys, "inner")
        .groupBy(*keys, "total")
        .agg(*aliased_columns(**quantile_exprs))
        .drop("total")
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate :func:`compute_exact_quantiles` to within ``rank_error * n`` ranks, using one mergeable sketch per group."""
    probabilities = ", ".join(map(str, quantiles.values()))
    percentile_expr = f"percentile_approx({value_col}, array({probabilities}), {round(1 / rank_error)})"
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(n="count(*)", estimates=percentile_expr))
        .selectExpr(
            *keys,
            "n",
            *(
                f"double(estimates[{index}]) AS {name}"
                for index, name in enumerate(quantiles)
            ),
        )
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], offset: int, page_size: int
) -> DataFrame:
    """Return rows ``offset + 1`` to ``offset + page_size`` of a total ordering, each with its ``position``.

    For early pages, each task keeps only its top ``offset + page_size`` rows, which avoids a global sort.
    Deep or very large pages use distributed row numbering instead.
    """
    if offset < 0 or page_size < 0:
        raise ValueError("offset and size must not be negative")
    if offset + page_size > MAX_SINGLE_PARTITION_ROWS:
        numbered_df = with_exclusive_cumsum(df, order_by, lit(1), "_before")
        page_df = numbered_df.where(
            col("_before").between(offset, offset + page_size - 1)
        )
        return page_df.select(*aliased_columns(position="_before + 1"), *df.columns)
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint") + offset
    return (
        df.orderBy(*order_by)
        .offset(offset)
        .limit(page_size)
        .select(*aliased_columns(position=position), "*")
    )

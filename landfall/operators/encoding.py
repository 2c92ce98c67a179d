"""Feature scaling and one-hot encoding for neural networks and linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col

from landfall.functions.columns import aliased_columns
from landfall.operators.joins import Lookup, join_lookups
from landfall.operators.ranking import with_rank

# Maps each column name to the mean and standard deviation used to standardise it.
Scaling = Mapping[str, Sequence[float]]


def fit_scaling(train: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return column means and population standard deviations; empty if there are no rows. Constant columns are only centred."""
    moments = {
        name: f"if(min({name}) = max({name}), array(double(min({name})), 1D), array(avg({name}), stddev_pop({name})))"
        for name in columns
    }
    return {
        name: stats
        for name, stats in train.agg(*aliased_columns(**moments))
        .first()
        .asDict()
        .items()
        if stats[0] is not None
    }


def standardise_columns(scaling: Scaling) -> dict[str, Column]:
    """Return expressions that centre and scale each column, for use with ``withColumns``."""
    return {name: (col(name) - mean) / std for name, (mean, std) in scaling.items()}


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a zero-based index to the columns' distinct non-null values, ordered by column and then by code point.

    The levels are ranked as a distributed DataFrame because the cardinality of free-text categories grows with the data.
    Returns ``column`` (an index into ``columns``), ``level`` and ``position``.
    """
    distinct_values = (
        df.selectExpr(f"posexplode(array({', '.join(columns)})) AS (column, level)")
        .dropna()
        .distinct()
    )
    return with_rank(distinct_values, [], ["column", "level"]).selectExpr(
        "column", "level", "int(rank) AS position"
    )


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Add a sparse one-hot vector, stored as its non-zero indices (``ones``) and its size (``width``).

    Nulls and values missing from :func:`category_levels` set no index.
    """
    position_columns = [f"_position_{index}" for index in range(len(columns))]

    def build_level_lookup(index: int, column: str) -> Lookup:
        renamed = aliased_columns(
            **{column: "level", position_columns[index]: "position"}
        )
        return Lookup(levels.where(f"column = {index}").select(*renamed), [column])

    indexed = join_lookups(
        df, [build_level_lookup(index, column) for index, column in enumerate(columns)]
    )
    vector_columns = {
        "ones": array_compact(array(*position_columns)),
        "width": levels.selectExpr("int(count(*))").scalar(),
    }
    return indexed.withColumns(vector_columns).drop(*position_columns)

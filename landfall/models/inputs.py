"""Feature specifications for models, and training data preparation for the tree learners."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, expr, lit, nanvl, transform

from landfall.functions.columns import aliased_columns
from landfall.operators.encoding import Scaling, standardise_columns
from landfall.sources.scratch import checkpoint, release_materialized, materialize

# Tree learners shuffle one histogram per node and shard, so each shard needs enough rows to amortise that cost.
TREE_SHARD_ROWS = 50_000


class NoTrainingRows(ValueError):
    """Raised when the training data is empty or too small to fit a model."""


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns that a model reads.

    Attributes:
        numeric: Numeric feature columns.
        scaling: Mean and standard deviation for the numeric columns that are standardised first.
        indicators: The width of the sparse one-hot vector in ``ones``, as added by ``one_hot_encode``; 0 for none.
        categories: The maximum number of active indicators per row.
    """

    numeric: Sequence[str]
    scaling: Scaling = field(default_factory=dict)
    indicators: int = 0
    categories: int = 1

    @property
    def columns(self) -> list[str]:
        """The required input columns."""
        return [*self.numeric, "ones"] if self.indicators else list(self.numeric)

    @property
    def size(self) -> int:
        """The number of features, counting each indicator separately."""
        return len(self.numeric) + self.indicators

    @property
    def names(self) -> list[str]:
        """The name of each feature."""
        return [
            *self.numeric,
            *(f"indicator_{index}" for index in range(self.indicators)),
        ]

    def numbers(self) -> Column:
        """Return the numeric features as one array of doubles."""
        scaled = standardise_columns(self.scaling)
        return array(*(scaled.get(name, name) for name in self.numeric)).cast(
            "array<double>"
        )

    def filled_numbers(self) -> Column:
        """Like :meth:`numbers`, but with null replaced by 0 and NaN by infinity for comparison in tree splits."""
        scaled = standardise_columns(self.scaling)
        filled_cols = (
            coalesce(scaled.get(name, F.col(name)).cast("double"), lit(0.0))
            for name in self.numeric
        )
        return array(*(nanvl(col, lit(math.inf)) for col in filled_cols)).cast(
            "array<double>"
        )

    def tree_row(self) -> Column:
        """Return the forest input array: numeric features, then the active indicator index (``indicators`` if none)."""
        if not self.indicators:
            return self.filled_numbers()
        if self.categories != 1:
            raise ValueError("Forests take the indicators of a single category")
        return concat(
            self.filled_numbers(),
            expr(f"array(double(coalesce(get(ones, 0), {self.indicators})))"),
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column for MLlib. Indicators stay sparse, and null numeric values become 0."""
        numeric_vector = array_to_vector(
            transform(self.numbers(), lambda value: coalesce(value, lit(0.0)))
        )
        vector_metadata = {"ml_attr": {"num_attrs": len(self.numeric)}}
        if not self.indicators:
            return df.select(
                "*", numeric_vector.alias("features", metadata=vector_metadata)
            )
        if self.categories != 1:
            raise ValueError("MLlib's models take the indicators of a single category")
        # OneHotEncoder drops the last level, which here represents rows with no active indicator.
        level_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": self.indicators + 1}
        }
        level = expr(f"double(coalesce(get(ones, 0), {self.indicators}))").alias(
            "_level", metadata=level_metadata
        )
        indexed_df = df.select(
            "*", numeric_vector.alias("_numbers", metadata=vector_metadata), level
        )
        encoded_df = (
            OneHotEncoder(inputCol="_level", outputCol="_indicators")
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_indicators"], outputCol="features"
        )
        return assembler.transform(encoded_df).select(*df.columns, "features")


class ShardedTrainingRows(NamedTuple):
    """Sharded ``features`` and ``y``, with the number of original training rows they represent."""

    rows: DataFrame
    total: int

    def can_split(self, min_rows: int) -> bool:
        """Return whether there are enough rows for two leaves."""
        return self.total >= 2 * min_rows

    def usable_depth(self, depth: int, min_rows: int) -> int:
        """Return ``depth``, or 0 if no split is possible."""
        return depth if self.can_split(min_rows) else 0

    def leaf_share(self, min_rows: int) -> float:
        """Return the minimum weight fraction that makes MLlib keep at least ``min_rows`` in every leaf."""
        return min(min_rows / self.total, 0.5) * (1 - 1e-9)


class UnweightedRows(NamedTuple):
    """The features and ``y`` of every training row, with the row count and the target distinct rows per shard."""

    rows: DataFrame
    inputs: FeatureSpec
    total: int
    shard_rows: int


def expand_training_rows(
    train_df: DataFrame, feature_spec: FeatureSpec, shard_rows: int, weight: str = "1"
) -> UnweightedRows:
    """Replicate each training row ``weight`` times, so that bootstrap sampling draws each copy independently."""
    explode_expr = f"explode(sequence(1, int({weight}))) AS copy"
    expanded_df = (
        train_df.where(f"{weight} > 0")
        .selectExpr(*feature_spec.columns, "y", explode_expr)
        .drop("copy")
    )
    num_rows, num_labelled = expanded_df.selectExpr(
        "count(*)", "count_if(abs(double(y)) < double('inf'))"
    ).first()
    if not num_rows:
        raise NoTrainingRows("There are no rows to fit on")
    if num_labelled < num_rows:
        raise ValueError("Every training row needs a finite label")
    return UnweightedRows(expanded_df, feature_spec, num_rows, shard_rows)


def aggregate_training_rows(
    train_df: DataFrame, feature_spec: FeatureSpec
) -> ShardedTrainingRows:
    """Aggregate training rows with identical features into one row with their count ``n`` and mean label.

    A squared-error split depends only on counts and means, so this is exact for learners that do not sample rows.
    """
    aggregated_df = materialize(
        train_df.groupBy(*feature_spec.columns).agg(
            *aliased_columns(y="avg(y)", n="count(*)")
        )
    )
    num_distinct, num_rows = aggregated_df.selectExpr("count(*)", "sum(n)").first()
    sharded_df = _shard_rows(
        aggregated_df, num_distinct, TREE_SHARD_ROWS, feature_spec, ["y", "n"]
    )
    release_materialized(aggregated_df)
    return ShardedTrainingRows(sharded_df, num_rows)


def _shard_rows(
    df: DataFrame,
    num_rows: int,
    shard_rows: int,
    feature_spec: FeatureSpec,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Partition and sort rows by value, so that a given seed produces the same model on any cluster."""
    if not num_rows:
        raise NoTrainingRows("There are no rows to fit on")
    partitioned_df = df.repartition(
        math.ceil(num_rows / shard_rows), *df.columns
    ).sortWithinPartitions(*df.columns)
    return checkpoint(
        feature_spec.with_vector(partitioned_df).select("features", *keep_cols)
    )

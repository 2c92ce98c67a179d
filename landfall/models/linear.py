"""Ordinary least squares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from landfall.functions.columns import aliased_columns
from landfall.models.inputs import FeatureSpec, NoTrainingRows
from landfall.operators.joins import join_lookup
from landfall.sources.scratch import materialize


class LinearModel(Transformer):
    """A fitted linear model: coefficients (days per unit of each feature), intercept and training row count."""

    def __init__(self, coefficients: Mapping[str, float], intercept: float, rows: int):
        super().__init__()
        self.coefficients = dict(coefficients)
        self.intercept = intercept
        self.rows = rows

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{self.intercept!r}D",
            *(f"{coef!r}D * {name}" for name, coef in self.coefficients.items()),
        ]
        return dataset.withColumn("y_hat", expr(" + ".join(terms)))


@dataclass(frozen=True)
class LeastSquares:
    """Estimator for unregularised linear regression with an intercept."""

    features: Sequence[str]

    def fit(self, train: DataFrame) -> LinearModel:
        """Solve the normal equations. Constant features would make them singular, so they get a coefficient of 0."""
        non_constant_exprs = {
            name: f"min({name}) < max({name})" for name in self.features
        }
        summary = train.agg(
            *aliased_columns(rows="count(*)", mean="avg(y)", **non_constant_exprs)
        ).first()
        if not summary.rows:
            raise NoTrainingRows("There are no rows to fit on")
        coefficients = dict.fromkeys(self.features, 0.0)
        varying_features = [name for name in self.features if summary[name]]
        if not varying_features:
            return LinearModel(coefficients, summary.mean, summary.rows)
        # maxIter and tol only matter for collinear features, where MLlib falls back to L-BFGS.
        estimator = LinearRegression(
            labelCol="y", solver="normal", regParam=0.0, maxIter=1000, tol=1e-14
        )
        model = estimator.fit(
            FeatureSpec(varying_features).with_vector(train).select("features", "y")
        )
        coefficients.update(
            zip(varying_features, model.coefficients.toArray().tolist(), strict=True)
        )
        return LinearModel(coefficients, model.intercept, summary.rows)


class GroupedLinearModel(Transformer):
    """A linear model with a per-group intercept offset. Unseen groups get the average intercept."""

    def __init__(self, base_model: LinearModel, group: str, offsets_df: DataFrame):
        super().__init__()
        self.line = base_model
        self.group = group
        self.shifts = offsets_df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = join_lookup(self.line.transform(dataset), self.shifts, [self.group])
        return joined_df.withColumn("y_hat", expr("y_hat + coalesce(_shift, 0)")).drop(
            "_shift"
        )


@dataclass(frozen=True)
class GroupedLeastSquares:
    """Least squares with a fixed effect for each value of ``group``, which may have any cardinality.

    The slopes are estimated on data demeaned within each group (the Frisch-Waugh-Lovell theorem).
    The fixed effects are then recovered from the group means and kept in a DataFrame.
    """

    features: Sequence[str]
    group: str

    def fit(self, train: DataFrame) -> GroupedLinearModel:
        """Fit on a DataFrame with the feature columns, the group column and the label ``y``."""
        columns = (*self.features, "y")
        mean_exprs = {
            name: f"if(min({name}) = max({name}), min({name}), avg({name}))"
            for name in columns
        }
        means_df = materialize(
            train.groupBy(self.group).agg(*aliased_columns(n="count(*)", **mean_exprs))
        )
        lookup_df = means_df.select(self.group, struct(*columns).alias("_mean"))
        joined_df = join_lookup(train, lookup_df, [self.group], "inner")
        within_model = LeastSquares(self.features).fit(
            joined_df.selectExpr(*(f"{c} - _mean.{c} AS {c}" for c in columns))
        )
        residuals_df = within_model.transform(means_df).selectExpr(
            self.group, "n", "y - y_hat AS gap"
        )
        mean_residual = residuals_df.selectExpr("sum(n * gap) / sum(n)").first()[0]
        base_model = LinearModel(
            within_model.coefficients,
            within_model.intercept + mean_residual,
            within_model.rows,
        )
        return GroupedLinearModel(
            base_model,
            self.group,
            residuals_df.selectExpr(self.group, f"gap - {mean_residual!r}D AS _shift"),
        )

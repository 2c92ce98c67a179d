"""Compare model families and hyperparameters for a milestone, training on earlier years and testing on the latest."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.columns import aliased_columns
from landfall.milestones import (
    GATE_IN,
    LANE_COLUMNS,
    Milestone,
    get_milestone,
    select_milestones,
)
from landfall.models.forest import FINAL_NUM_TREES, RandomForest
from landfall.models.inputs import FeatureSpec
from landfall.models.linear import LeastSquares
from landfall.models.network import EPOCH_SCHEMA, Network, NeuralRegressor
from landfall.models.trees import NODE_SCHEMA, BoostedTrees, RegressionTree
from landfall.models.tuning import forest_grid
from landfall.operators.baseline import lane_means
from landfall.operators.encoding import fit_scaling
from landfall.operators.features import filter_by_milestone
from landfall.operators.joins import join_lookup, union_batches
from landfall.operators.metrics import regression_metrics
from landfall.operators.splits import IS_TEST, IS_TRAIN
from landfall.plans.dataset import Dataset
from landfall.plans.results import (
    return_empty_if_untrainable,
    map_trainable_milestones,
    resolve_output_path,
    create_small_table,
)
from landfall.session import run_concurrently
from landfall.sources.scratch import materialize, materialized, scratch_scope
from landfall.sources.tables import append_results, write_table_set
from landfall.sources.versions import VersionedFolder

EPOCHS = 200
SECOND_LAYER_UNITS = 50

_PREDICTIONS_SCHEMA = "record_id bigint, y int, y_hat double"
_COEFFICIENTS_SCHEMA = (
    "milestone string, term string, coefficient double, n_train bigint"
)
_IMPORTANCES_SCHEMA = "feature string, importance double, position int"


def _load_holdout(
    spark: SparkSession, data_dir: str, name: str, keep: Sequence[str] = ()
) -> tuple[Milestone, DataFrame]:
    milestone = get_milestone(name)
    return milestone, Dataset(spark, data_dir).holdout([milestone], keep).rows


def _fit_network(train: DataFrame, milestone: Milestone, epochs: int) -> Network:
    feature_spec = FeatureSpec(
        milestone.features, scaling=fit_scaling(train, milestone.features)
    )
    return NeuralRegressor(
        feature_spec,
        hidden=(len(milestone.features), SECOND_LAYER_UNITS),
        epochs=epochs,
    ).fit(train)


@return_empty_if_untrainable(
    "model string, part string, n bigint, mae double, mape double, rmse double, r2 double"
)
@scratch_scope()
def compare_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    milestone: str = GATE_IN.name,
    trees: int = FINAL_NUM_TREES,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Fit every model family on the same time-based split and append train and test metrics to a results table."""
    selected_milestone, split_df = _load_holdout(
        spark, data_dir, milestone, keep=LANE_COLUMNS
    )
    train_df = split_df.where(IS_TRAIN)
    model_families: dict[str, Callable[[], DataFrame]] = {
        "forest": lambda: RandomForest.for_milestone(selected_milestone, trees)
        .fit(train_df)
        .transform(split_df),
        "network": lambda: _fit_network(train_df, selected_milestone, epochs).transform(
            split_df
        ),
        "tree": lambda: RegressionTree(selected_milestone.features)
        .fit(train_df)
        .transform(split_df),
        "linear": lambda: LeastSquares(selected_milestone.features)
        .fit(train_df)
        .transform(split_df),
        "baseline": lambda: join_lookup(split_df, lane_means(split_df), LANE_COLUMNS),
    }

    def fit_and_predict(family: str) -> DataFrame:
        return model_families[family]().selectExpr(
            f"'{family}' AS model", "part", "y", "y_hat"
        )

    metrics = regression_metrics(
        union_batches(run_concurrently(spark, fit_and_predict, model_families)),
        ["model", "part"],
    )
    return append_results(
        metrics, resolve_output_path(spark, output), milestone=selected_milestone.name
    )


@return_empty_if_untrainable(_COEFFICIENTS_SCHEMA)
@scratch_scope()
def linear_coefficients(
    spark: SparkSession, data_dir: str, milestone: str | None = None
) -> DataFrame:
    """Return least-squares coefficients, in days per unit of each feature, for one milestone or all of them."""
    milestones = select_milestones(milestone)
    train_df = Dataset(spark, data_dir).holdout(milestones).rows.where(IS_TRAIN)

    def fit_coefficients(selected_milestone: Milestone) -> list[tuple]:
        model = LeastSquares(selected_milestone.features).fit(
            filter_by_milestone(train_df, selected_milestone)
        )
        coefficients = {**model.coefficients, "intercept": model.intercept}
        return [
            (selected_milestone.name, term, coefficient, model.rows)
            for term, coefficient in coefficients.items()
        ]

    rows = [
        row
        for milestone_rows in map_trainable_milestones(
            spark, milestones, fit_coefficients
        )
        for row in milestone_rows
    ]
    return create_small_table(spark, rows, _COEFFICIENTS_SCHEMA)


@return_empty_if_untrainable(NODE_SCHEMA)
@scratch_scope()
def regression_tree_nodes(
    spark: SparkSession, data_dir: str, milestone: str = GATE_IN.name
) -> DataFrame:
    """Fit a small regression tree and return its nodes, to help explain forecasts to planners."""
    selected_milestone, split_df = _load_holdout(spark, data_dir, milestone)
    return create_small_table(
        spark,
        RegressionTree(selected_milestone.features)
        .fit(split_df.where(IS_TRAIN))
        .nodes.values(),
        NODE_SCHEMA,
    )


@return_empty_if_untrainable(_PREDICTIONS_SCHEMA)
@materialized
def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    milestone: str = GATE_IN.name,
    depth: int = 5,
    trees: int = 100,
) -> DataFrame:
    """Predict days to unload for the holdout year using gradient-boosted trees."""
    selected_milestone, split_df = _load_holdout(spark, data_dir, milestone)
    model = BoostedTrees(FeatureSpec(selected_milestone.features), depth, trees).fit(
        split_df.where(IS_TRAIN)
    )
    return model.transform(split_df.where(IS_TEST)).select("record_id", "y", "y_hat")


@return_empty_if_untrainable(_PREDICTIONS_SCHEMA)
@materialized
def neural_regressor(
    spark: SparkSession,
    data_dir: str,
    milestone: str = GATE_IN.name,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Predict days to unload for the holdout year using a small neural network."""
    selected_milestone, split_df = _load_holdout(spark, data_dir, milestone)
    network = _fit_network(split_df.where(IS_TRAIN), selected_milestone, epochs)
    return network.transform(split_df.where(IS_TEST)).select("record_id", "y", "y_hat")


@return_empty_if_untrainable(EPOCH_SCHEMA)
@scratch_scope()
def neural_loss_history(
    spark: SparkSession,
    data_dir: str,
    milestone: str = GATE_IN.name,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Return the network's training and validation loss per epoch, to check for convergence and overfitting."""
    selected_milestone, split_df = _load_holdout(spark, data_dir, milestone)
    return create_small_table(
        spark,
        _fit_network(split_df.where(IS_TRAIN), selected_milestone, epochs).history,
        EPOCH_SCHEMA,
    )


@return_empty_if_untrainable(
    "depth int, trees int, n_train bigint, n_test bigint,"
    " train_mae double, train_mape double, test_mae double, test_mape double, position int"
)
@materialized
def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    milestone: str = GATE_IN.name,
    depths: Sequence[int] = (5, 7, 9),
    trees: Sequence[int] = (10, 100, 500),
) -> DataFrame:
    """Rank combinations of depth and tree count by holdout error, and write the ``train`` and ``test`` metrics."""
    selected_milestone, split_df = _load_holdout(spark, data_dir, milestone)
    metrics = materialize(
        forest_grid(
            split_df, RandomForest.for_milestone(selected_milestone), depths, trees
        )
    )
    split_filters = {"train": IS_TRAIN, "test": IS_TEST}
    with VersionedFolder(
        spark, resolve_output_path(spark, output)
    ).publish() as version_dir:
        write_table_set(
            spark,
            {
                part: metrics.where(condition).drop("part")
                for part, condition in split_filters.items()
            },
            version_dir,
        )

    count_exprs = {
        f"n_{part}": f"max(n) FILTER (WHERE {condition})"
        for part, condition in split_filters.items()
    }
    metric_exprs = {
        f"{part}_{metric}": f"max({metric}) FILTER (WHERE {condition})"
        for part, condition in split_filters.items()
        for metric in ("mae", "mape")
    }
    rank = expr("row_number() OVER (ORDER BY test_mape, test_mae, trees, depth)")
    return (
        metrics.groupBy("depth", "trees")
        .agg(*aliased_columns(**count_exprs, **metric_exprs))
        .withColumn("position", rank)
    )


@return_empty_if_untrainable(_IMPORTANCES_SCHEMA)
@scratch_scope()
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    milestone: str = GATE_IN.name,
    trees: int = FINAL_NUM_TREES,
) -> DataFrame:
    """Rank features by their importance in a random forest fitted on the training split."""
    selected_milestone, split_df = _load_holdout(spark, data_dir, milestone)
    importances = (
        RandomForest.for_milestone(selected_milestone, trees)
        .fit(split_df.where(IS_TRAIN))
        .importances()
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    return create_small_table(
        spark,
        [
            (name, importances[name], rank)
            for rank, name in enumerate(ranked_features, 1)
        ],
        _IMPORTANCES_SCHEMA,
    )

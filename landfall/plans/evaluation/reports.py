"""Accuracy reports for the baseline and logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.milestones import MILESTONES
from landfall.operators import baseline, evaluation
from landfall.operators.baseline import LABEL_INPUTS
from landfall.operators.evaluation import DEFAULT_LEVEL
from landfall.operators.forecasts import with_arrival_window
from landfall.operators.joins import union_batches
from landfall.operators.splits import IS_TEST, IS_TRAIN, time_split
from landfall.plans.dataset import Dataset
from landfall.plans.results import resolve_output_path
from landfall.sources.scratch import materialize, scratch_scope
from landfall.sources.tables import append_results, read_predictions, write_table


@scratch_scope()
def lane_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the lane-mean baseline on the latest year and append the metrics to a results table."""
    split_df = baseline.split_labels(
        Dataset(spark, data_dir).shipments(*LABEL_INPUTS, reread=True)
    )
    return append_results(
        baseline.baseline_accuracy(split_df),
        resolve_output_path(spark, output),
        model="baseline",
    )


def rolling_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the lane-mean baseline quarter by quarter to check that its accuracy is stable over time."""
    return baseline.rolling_backtest(Dataset(spark, data_dir).shipments(*LABEL_INPUTS))


@scratch_scope()
def scored_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join logged predictions to shipments, compute the errors, and write the result partitioned by milestone."""
    return write_table(
        Dataset(spark, data_dir).scored(),
        resolve_output_path(spark, output),
        partition_by=["milestone"],
    )


@scratch_scope()
def regression_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute regression metrics for each model run and append them to a results table."""
    return append_results(
        evaluation.run_metrics(Dataset(spark, data_dir).scored()),
        resolve_output_path(spark, output),
    )


def error_bounds(
    spark: SparkSession,
    data_dir: str,
    scored: str | None = None,
    level: float | None = None,
) -> DataFrame:
    """Compute the exact 10% and 90% error quantiles of the in-service models per milestone and lane.

    ``scored`` is the path to stored backtest predictions for all milestones, used instead of the forecast log.
    Set ``level`` (e.g. 0.9) to return the quantiles that cover that fraction of the errors instead.
    """
    if scored:
        errors = union_batches(
            read_predictions(spark, scored, m.name) for m in MILESTONES
        )
    else:
        errors = Dataset(spark, data_dir).scored("in_service")
    return evaluation.error_bounds(errors, level=level)


def approx_error_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the error bounds in a single pass with bounded memory and no sort."""
    return evaluation.error_bounds(
        Dataset(spark, data_dir).scored("in_service"), exact=False
    )


def arrival_windows(
    spark: SparkSession,
    data_dir: str,
    add_bounds: bool = False,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Return the estimated, earliest, latest and actual unload dates for each in-service prediction."""
    scored = materialize(Dataset(spark, data_dir).scored("in_service"))
    windows = with_arrival_window(
        scored, evaluation.error_bounds(scored, level=level), add_bounds
    )
    return windows.select(
        "record_id",
        "run_id",
        "milestone",
        "earliest",
        "estimated_unload",
        "latest",
        "unload",
    )


def band_coverage(
    spark: SparkSession,
    data_dir: str,
    add_bounds: bool = False,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Compute monthly prediction interval coverage: the share of containers unloaded within their window."""
    return evaluation.interval_coverage(
        arrival_windows(spark, data_dir, add_bounds, level)
    )


def forward_band_coverage(
    spark: SparkSession, data_dir: str, days: int = 90, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute interval coverage over each milestone's last ``days``, using bounds from shipments unloaded earlier.

    ``band_coverage`` evaluates the bounds in-sample, which overstates coverage on low-volume lanes. This
    out-of-sample coverage is what customers would have seen.
    """
    split_df = time_split(
        materialize(Dataset(spark, data_dir).scored("in_service")),
        days=days,
        per_milestone=True,
    )
    bounds = evaluation.error_bounds(split_df.where(IS_TRAIN), level=level)
    return evaluation.interval_coverage(
        with_arrival_window(split_df.where(IS_TEST), bounds)
    )


def best_configs(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the best-performing random forest hyperparameters for each milestone."""
    dataset = Dataset(spark, data_dir)
    metrics = evaluation.run_metrics(dataset.scored("family = 'forest'"))
    return evaluation.best_configs(metrics, dataset.input("model_runs"), top)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each milestone's runs by explained variance on the shipments scored by all of them."""
    dataset = Dataset(spark, data_dir)
    scored = materialize(
        dataset.scored().select("milestone", "record_id", "run_id", "y", "y_hat")
    )
    return evaluation.leaderboard(scored, dataset.input("model_runs"))


def residual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-service forecasts by actual transit time and residual to show where the models are biased."""
    return evaluation.residual_grid(Dataset(spark, data_dir).scored("in_service"))


def model_gain_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the in-service models with the lane-mean baseline per lane, including each lane's variability."""
    dataset = Dataset(spark, data_dir)
    shipments = dataset.shipments("record_id", *LABEL_INPUTS, reread=True)
    return baseline.gain_over_baseline(
        dataset.scored("in_service", shipments), dataset.lane_means(shipments)
    )

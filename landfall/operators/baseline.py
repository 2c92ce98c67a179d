"""Baseline forecast for benchmarking models: each lane's historical mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc, unix_date

from landfall.functions.columns import aliased_columns
from landfall.functions.numeric import round_half_even, over_clause
from landfall.milestones import ANCHOR_COLUMNS, HAS_LANE, LANE_COLUMNS
from landfall.operators.distributions import value_counts
from landfall.operators.features import explode_by_milestone
from landfall.operators.joins import join_lookup
from landfall.operators.metrics import metric_columns
from landfall.operators.splits import IS_TEST, IS_TRAIN, time_split

MILESTONE_LANE_COLUMNS = ("milestone", *LANE_COLUMNS)
LABEL_INPUTS = (*LANE_COLUMNS, *ANCHOR_COLUMNS, "unload")

# The baseline uses the same label bounds at every milestone.
_IS_PLAUSIBLE_LABEL = "y > 10 AND y < 100"


def split_labels(shipments: DataFrame) -> DataFrame:
    """Filter to plausible labels and apply a time-based train/test split per milestone. Scans ``shipments`` twice."""
    return time_split(
        explode_by_milestone(shipments).where(_IS_PLAUSIBLE_LABEL), per_milestone=True
    )


def lane_means(split_df: DataFrame) -> DataFrame:
    """Return the mean training label per milestone and lane as ``y_hat`` (2 decimals), with the split's ``cutoff``."""
    train_df = split_df.where(f"{IS_TRAIN} AND {HAS_LANE}")
    return train_df.groupBy(*MILESTONE_LANE_COLUMNS, "cutoff").agg(
        *aliased_columns(y_hat=round_half_even("avg(y)", 2))
    )


def baseline_accuracy(split_df: DataFrame) -> DataFrame:
    """Evaluate :func:`lane_means` on each milestone's test year. Lanes without training data are not scored.

    Each lane is pre-aggregated to one count per ``part`` and label (under 200 rows), used for both fitting and scoring.
    """

    def train_window_sum(expr: str) -> str:
        return (
            f"sum(if({IS_TRAIN}, {expr}, NULL)) {over_clause(MILESTONE_LANE_COLUMNS)}"
        )

    y_hat = round_half_even(
        f"if({IS_TEST} AND {HAS_LANE}, {train_window_sum('n * y')} / {train_window_sum('n')}, NULL)",
        2,
    )
    count_conditions = {
        "n_train": IS_TRAIN,
        "n_test": IS_TEST,
        "n_scored": "y_hat IS NOT NULL",
    }
    count_exprs = {
        name: f"sum(if({condition}, n, 0))"
        for name, condition in count_conditions.items()
    }
    return (
        value_counts(split_df, *MILESTONE_LANE_COLUMNS, "cutoff", "part", "y")
        .withColumn("y_hat", y_hat)
        .groupBy("milestone", "cutoff")
        .agg(*aliased_columns(**count_exprs, **metric_columns(count="n")))
    )


def rolling_backtest(shipments: DataFrame) -> DataFrame:
    """Compute the baseline's errors per quarter, training on all shipments unloaded before that quarter.

    A running total over each lane's quarterly counts avoids refitting for every quarter.
    """
    prior_quarters_frame = (
        "ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    window = f"OVER (PARTITION BY {', '.join(MILESTONE_LANE_COLUMNS)} {prior_quarters_frame})"
    scored_count = "sum(nvl2(y_hat, n, 0))"
    metrics = aliased_columns(
        n="sum(n)",
        n_scored=scored_count,
        mae=f"try_divide(sum(n * abs(y_hat - y)), {scored_count})",
        rmse=f"sqrt(try_divide(sum(n * pow(y_hat - y, 2)), {scored_count}))",
    )
    labelled_df = explode_by_milestone(
        shipments.withColumn("quarter_start", trunc("unload", "quarter"))
    ).where(_IS_PLAUSIBLE_LABEL)
    return (
        value_counts(labelled_df, *MILESTONE_LANE_COLUMNS, "quarter_start", "y")
        .withColumn("day", unix_date("quarter_start"))
        .withColumn(
            "y_hat",
            F.expr(f"if({HAS_LANE}, sum(n * y) {window} / sum(n) {window}, NULL)"),
        )
        .groupBy("milestone", "quarter_start")
        .agg(*metrics)
    )


def gain_over_baseline(scored_df: DataFrame, lane_means_df: DataFrame) -> DataFrame:
    """Compute a model's MAE improvement over :func:`lane_means`, in days, per milestone and lane."""
    baseline_df = lane_means_df.withColumnRenamed("y_hat", "lane_mean")
    metrics = aliased_columns(
        n="count(*)",
        y_std="stddev_samp(y)",
        model_mae="avg(abs(error))",
        baseline_mae="avg(abs(y - lane_mean))",
    )
    return (
        join_lookup(scored_df, baseline_df, MILESTONE_LANE_COLUMNS, "inner")
        .where("unload >= cutoff")
        .groupBy(*MILESTONE_LANE_COLUMNS)
        .agg(*metrics)
        .selectExpr("*", "baseline_mae - model_mae AS gain")
    )

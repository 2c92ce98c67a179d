"""Evaluate logged predictions against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from landfall.functions.columns import aliased_columns
from landfall.milestones import LANE_COLUMNS, milestone_case_sql
from landfall.operators.baseline import MILESTONE_LANE_COLUMNS
from landfall.operators.distributions import value_counts
from landfall.operators.features import is_label_in_bounds
from landfall.operators.joins import join_lookup
from landfall.operators.metrics import METRICS, regression_metrics
from landfall.operators.ranking import estimate_quantiles, compute_exact_quantiles

# Default coverage level (the fraction of errors between the bounds) and the matching bound column names.
DEFAULT_LEVEL = 0.8
DEFAULT_BOUNDS = ("q10", "q90")
# Bound column names used when the caller specifies a level.
CHOSEN_BOUNDS = ("q_low", "q_high")


def select_run_predictions(prediction_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the finite predictions of the given runs, with each run's milestone. Supports streaming DataFrames."""
    finite_predictions = prediction_log.where("abs(y_hat) < double('inf')")
    return join_lookup(
        finite_predictions,
        runs.select("run_id", "milestone", "in_service"),
        ["run_id"],
        "inner",
    )


def with_outcomes(predictions: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join predictions to shipments and add ``anchor_date``, ``y`` and ``error`` (predicted minus actual).

    Predictions whose label is out of bounds for their milestone are dropped. Once retried writes are
    deduplicated, a record has at most one prediction per run, so the join has no hot key.
    """
    return (
        predictions.join(shipments, "record_id")
        .withColumn("anchor_date", expr(milestone_case_sql(lambda m: m.anchor)))
        .withColumn("y", datediff("unload", "anchor_date"))
        .where(is_label_in_bounds())
        .withColumn("error", expr("y_hat - y"))
    )


def build_scored_shipments(
    prediction_log: DataFrame, runs: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return the prediction, outcome and error for each record and run, deduplicating retried writes.

    Record ids increase with arrival order, and the log starts long after the shipment history. The smallest
    logged id is pushed down to the shipments scan, which then skips the earlier years.
    """
    predictions = select_run_predictions(
        prediction_log.select("record_id", "run_id", "y_hat"), runs
    ).distinct()
    recent_shipments = shipments.where(
        col("record_id") >= prediction_log.agg(F.min("record_id")).scalar()
    )
    return with_outcomes(predictions, recent_shipments).selectExpr(
        "record_id",
        "run_id",
        "milestone",
        "in_service",
        *LANE_COLUMNS,
        "anchor_date",
        "unload",
        "y",
        "y_hat",
        "error",
    )


def run_metrics(scored: DataFrame) -> DataFrame:
    """Compute the mean error and the standard regression metrics for each run."""
    return regression_metrics(scored, ["run_id", "milestone"], ("me", *METRICS))


def tail_probabilities(level: float) -> tuple[float, float]:
    """Return the lower and upper quantile probabilities of an equal-tailed interval with coverage ``level``."""
    if not 0 < level < 1:
        raise ValueError(
            f"The level must lie strictly between 0 and 1, but it is {level}"
        )
    return round((1 - level) / 2, 15), round((1 + level) / 2, 15)


def error_bounds(
    scored: DataFrame, exact: bool = True, level: float | None = None
) -> DataFrame:
    """Compute exact or approximate error quantiles per milestone and lane.

    Returns ``q10`` and ``q90`` by default, or ``q_low`` and ``q_high`` for the given coverage ``level``.
    """
    bound_columns, level = (
        (DEFAULT_BOUNDS, DEFAULT_LEVEL) if level is None else (CHOSEN_BOUNDS, level)
    )
    errors = scored.dropna(subset=LANE_COLUMNS)
    quantiles = dict(zip(bound_columns, tail_probabilities(level), strict=True))
    if exact:
        return compute_exact_quantiles(
            errors, MILESTONE_LANE_COLUMNS, "error", quantiles, tie_breaker="record_id"
        )
    return estimate_quantiles(errors, MILESTONE_LANE_COLUMNS, "error", quantiles)


def interval_coverage(arrival_windows: DataFrame) -> DataFrame:
    """Count unloads before, within and after their arrival window, per milestone and unload month."""
    covered_count = "count_if(unload BETWEEN earliest AND latest)"
    aggregations = aliased_columns(
        n="count(*)",
        no_band="count_if(earliest IS NULL)",
        too_early="count_if(unload < earliest)",
        too_late="count_if(unload > latest)",
        inside=covered_count,
        coverage=f"try_divide({covered_count}, count(earliest))",
        mean_width="avg(datediff(latest, earliest))",
    )
    return arrival_windows.groupBy(
        "milestone", *aliased_columns(month_start="trunc(unload, 'month')")
    ).agg(*aggregations)


def best_configs(metrics: DataFrame, runs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the hyperparameters of each milestone's ``top_n`` runs, ranked by MAPE and then MAE."""
    return (
        join_lookup(
            metrics, runs.select("run_id", "depth", "trees"), ["run_id"], "inner"
        )
        .withColumn(
            "position",
            expr(
                "row_number() OVER (PARTITION BY milestone ORDER BY mape, mae, run_id)"
            ),
        )
        .where(f"position <= {top_n}")
        .select("milestone", "position", "run_id", "depth", "trees", "n", "mape", "mae")
    )


def leaderboard(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank each milestone's runs by R-squared, best last, using only the records that all of them scored.

    ``scored`` is scanned twice, so materialize it if it is expensive to compute.
    """
    run_counts = scored.groupBy("milestone").agg(
        *aliased_columns(entrants="count(DISTINCT run_id)")
    )
    is_scored_by_all_runs = (
        "count(*) OVER (PARTITION BY milestone, record_id) = entrants"
    )
    comparable = join_lookup(scored, run_counts, ["milestone"]).withColumn(
        "y_hat", expr(f"if({is_scored_by_all_runs}, y_hat, NULL)")
    )
    position = "row_number() OVER (PARTITION BY milestone ORDER BY r2 NULLS LAST, run_id) AS position"
    return (
        regression_metrics(comparable, ["run_id", "milestone"], ("mae", "r2"))
        .transform(join_lookup, runs.select("run_id", "family"), ["run_id"])
        .selectExpr("run_id", "milestone", "family", "n", "mae", "r2", position)
    )


def residual_grid(scored: DataFrame) -> DataFrame:
    """Count predictions by milestone, actual days and floored error, with each count's share of the milestone total."""
    counts = value_counts(
        scored,
        "milestone",
        "y",
        *aliased_columns(error_day="try_cast(floor(error) AS int)"),
    )
    return counts.selectExpr("*", "n / sum(n) OVER (PARTITION BY milestone) AS share")

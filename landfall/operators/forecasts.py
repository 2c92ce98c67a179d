"""Validate forecast requests and convert predicted durations to dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, expr

from landfall.functions.columns import evaluate_once, aliased_columns
from landfall.functions.dates import parse_iso_date
from landfall.functions.numeric import whole_days
from landfall.milestones import BOOKED, DEPART, MILESTONES, milestone_case_sql
from landfall.operators.baseline import MILESTONE_LANE_COLUMNS
from landfall.operators.evaluation import CHOSEN_BOUNDS, DEFAULT_BOUNDS
from landfall.operators.joins import join_lookup
from landfall.sources.schemas import REQUEST_DATE_COLUMNS

IS_VALID = "status = 'ok'"
WINDOW_COLUMNS = (
    "anchor_date",
    "y_hat",
    "q10",
    "q90",
    "earliest",
    "estimated_unload",
    "latest",
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's dates and add its ``anchor_date`` and ``status``. Supports streaming DataFrames.

    Redelivered requests produce duplicate rows. The caller should deduplicate them after selecting
    the columns it needs.
    """
    valid_milestones = ", ".join(f"'{m.name}'" for m in MILESTONES)
    status = f"""CASE
        WHEN milestone IS NULL OR milestone NOT IN ({valid_milestones}) THEN 'unknown_milestone'
        WHEN anchor_date IS NULL THEN 'no_anchor'
        WHEN etd IS NULL AND milestone != '{BOOKED.name}' THEN 'no_etd'
        ELSE 'ok'
    END"""
    typed_columns = {
        name: (
            evaluate_once(parse_iso_date(name))
            if name in REQUEST_DATE_COLUMNS
            else name
        )
        for name in requests.columns
    }
    return (
        requests.select(*aliased_columns(**typed_columns))
        .withColumn("anchor_date", expr(milestone_case_sql(lambda m: m.anchor)))
        .withColumn("status", expr(status))
    )


def with_estimated_unload(predictions: DataFrame) -> DataFrame:
    """Add ``estimated_unload``: the anchor date plus the predicted days, rounded."""
    return predictions.withColumn(
        "estimated_unload", date_add("anchor_date", whole_days("y_hat"))
    )


def with_arrival_window(
    predictions: DataFrame, bounds: DataFrame, add_bounds: bool = False
) -> DataFrame:
    """Add the estimated unload date, the lane's error bounds, and the ``earliest`` and ``latest`` dates.

    Errors are predicted minus actual, so the bounds are subtracted: where the model tends to overpredict,
    the window shifts earlier. ``add_bounds`` returns the mirrored window instead, for comparison
    with tools that add the bounds. The window is null for lanes without bounds.
    """
    bound_columns = [
        name for name in (*DEFAULT_BOUNDS, *CHOSEN_BOUNDS) if name in bounds.columns
    ]
    low, high = map(whole_days, bound_columns)
    earliest_offset, latest_offset = (low, high) if add_bounds else (-high, -low)
    window_columns = {
        "earliest": date_add("estimated_unload", earliest_offset),
        "latest": date_add("estimated_unload", latest_offset),
    }
    predictions_with_bounds = join_lookup(
        predictions,
        bounds.select(*MILESTONE_LANE_COLUMNS, *bound_columns),
        MILESTONE_LANE_COLUMNS,
    )
    return with_estimated_unload(predictions_with_bounds).withColumns(window_columns)


def with_baseline_forecast(
    valid_requests: DataFrame, lane_means: DataFrame
) -> DataFrame:
    """Add ``y_hat`` (the lane mean) and ``estimated_unload``. Both are null for lanes without history."""
    return with_estimated_unload(
        join_lookup(
            valid_requests,
            lane_means.select(*MILESTONE_LANE_COLUMNS, "y_hat"),
            MILESTONE_LANE_COLUMNS,
        )
    )


def compute_baseline_forecasts(requests: DataFrame, lane_means: DataFrame) -> DataFrame:
    """Validate raw requests and forecast the valid ones from lane means."""
    return with_baseline_forecast(
        validate_requests(requests).where(IS_VALID), lane_means
    )


def count_expected_arrivals(forecasts: DataFrame) -> DataFrame:
    """Count expected shipments per customer, port and week, using each shipment's latest forecast."""
    latest_forecast = "max_by(struct(customer, dest_port, milestone, estimated_unload), struct(requested_at, request_id))"
    return (
        forecasts.dropna(subset=["shipment_ref", "estimated_unload"])
        .groupBy("shipment_ref")
        .agg(*aliased_columns(latest=latest_forecast))
        .select("latest.*")
        .groupBy(
            "customer",
            "dest_port",
            *aliased_columns(week_start="trunc(estimated_unload, 'week')"),
        )
        .agg(
            *aliased_columns(
                shipments="count(*)", at_sea=f"count_if(milestone = '{DEPART.name}')"
            )
        )
    )

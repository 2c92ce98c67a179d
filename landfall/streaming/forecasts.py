"""Streaming jobs for forecast requests and logged predictions. Their state holds the distinct rows seen so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from landfall.functions.columns import aliased_columns
from landfall.milestones import LANE_COLUMNS
from landfall.models.bundle import ERROR_BOUNDS, Bundle
from landfall.operators.evaluation import select_run_predictions, with_outcomes
from landfall.operators.features import filter_by_milestone
from landfall.operators.forecasts import (
    IS_VALID,
    WINDOW_COLUMNS,
    validate_requests,
    with_arrival_window,
    with_baseline_forecast,
)
from landfall.operators.joins import prune_by_id_ranges
from landfall.sources.incremental import aggregate_per_key
from landfall.streaming.job import UpdatingJob
from landfall.streaming.repeats import deduplicate_stream


class ForecastJob(UpdatingJob):
    """Scores each valid request for the model bundle's milestone exactly once."""

    source = "transport_requests"
    schema = (
        "request_id bigint, carrier string, origin_port string, dest_port string,"
        " anchor_date date, y_hat double, q10 double, q90 double, earliest date, estimated_unload date, latest date"
    )

    def __init__(self, spark: SparkSession, output: str, bundle: Bundle):
        super().__init__(spark, output)
        self.bundle = bundle

    def transform(self, stream_df: DataFrame) -> DataFrame:
        requests_df = filter_by_milestone(
            stream_df.drop("shipment_ref", "requested_at"), self.bundle.milestone
        )
        return deduplicate_stream(validate_requests(requests_df).where(IS_VALID))

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        forecasts_df = with_arrival_window(
            self.bundle.predict(batch_df), self.bundle.tables[ERROR_BOUNDS]
        )
        return forecasts_df.select("request_id", *LANE_COLUMNS, *WINDOW_COLUMNS)


class LatestForecastJob(UpdatingJob):
    """Maintains the first and latest forecast for each shipment, even when requests arrive out of order."""

    source = "transport_requests"
    _request = "struct<requested_at: timestamp_ntz, request_id: bigint, milestone: string, estimated_unload: date>"
    schema = (
        f"shipment_ref bigint, oldest {_request}, newest {_request}, forecasts bigint"
    )

    def __init__(self, spark: SparkSession, output: str, lane_means: DataFrame):
        super().__init__(
            spark,
            output,
            aggregate_per_key(
                ["shipment_ref"], oldest="min", newest="max", forecasts="sum"
            ),
        )
        self.lane_means = lane_means

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            validate_requests(stream_df)
            .where(f"{IS_VALID} AND shipment_ref IS NOT NULL")
            .select(
                "shipment_ref",
                "request_id",
                "requested_at",
                "milestone",
                *LANE_COLUMNS,
                "anchor_date",
            )
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        request_struct = "struct(requested_at, request_id, milestone, estimated_unload)"
        return (
            with_baseline_forecast(batch_df, self.lane_means)
            .where("estimated_unload IS NOT NULL")
            .groupBy("shipment_ref")
            .agg(
                *aliased_columns(
                    oldest=f"min({request_struct})",
                    newest=f"max({request_struct})",
                    forecasts="count(*)",
                )
            )
        )

    def table(self) -> DataFrame:
        return self.stored.read().selectExpr(
            "shipment_ref",
            "newest.request_id",
            "newest.milestone",
            "newest.estimated_unload",
            "oldest.estimated_unload AS first_estimate",
            "datediff(newest.estimated_unload, oldest.estimated_unload) AS shift_days",
            "forecasts",
        )


class ErrorMonitorJob(UpdatingJob):
    """Tracks the bias and MAE of in-service models over four-week sliding windows that start every Monday.

    Store ``shipments`` sorted by ``record_id`` so that each micro-batch scans only the relevant ID ranges.
    """

    source = "forecast_log"
    schema = "milestone string, window_start date, n bigint, errors double, absolute_errors double"

    def __init__(
        self, spark: SparkSession, output: str, runs: DataFrame, shipments: DataFrame
    ):
        aggregations = dict.fromkeys(("n", "errors", "absolute_errors"), "sum")
        super().__init__(
            spark,
            output,
            aggregate_per_key(["milestone", "window_start"], **aggregations),
        )
        self.runs_in_service = runs.where("in_service")
        self.shipments = shipments

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            select_run_predictions(stream_df, self.runs_in_service).drop("in_service")
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        # Spark aligns windows to the Unix epoch, a Thursday, so offset by four days to start on Mondays.
        sliding_window = window("scored_at", "28 days", "7 days", "4 days")
        return (
            with_outcomes(
                batch_df, prune_by_id_ranges(self.shipments, batch_df, "record_id")
            )
            .groupBy("milestone", sliding_window)
            .agg(
                *aliased_columns(
                    n="count(*)", errors="sum(error)", absolute_errors="sum(abs(error))"
                )
            )
            .selectExpr(
                "milestone",
                "date(window.start) AS window_start",
                "n",
                "errors",
                "absolute_errors",
            )
        )

    def table(self) -> DataFrame:
        metric_exprs = ("errors / n AS bias", "absolute_errors / n AS mae")
        return self.stored.read().selectExpr(
            "milestone", "window_start", "n", *metric_exprs
        )

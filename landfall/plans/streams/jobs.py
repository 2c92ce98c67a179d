"""Streaming jobs that process all available files, stop, and return the table they maintain.

``arrivals`` is the landing directory for new files; if omitted, the input table in the data directory is streamed.
Each micro-batch reads at most ``batch_files`` files. Rerunning a job with the same ``output`` resumes it and
reuses any model and lookup tables computed by the first run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landfall.milestones import DEPART, get_milestone
from landfall.models.bundle import Bundle
from landfall.models.forest import FINAL_NUM_TREES
from landfall.operators.baseline import LABEL_INPUTS
from landfall.plans.dataset import Dataset
from landfall.plans.forecasting.jobs import ready_bundles
from landfall.plans.results import return_empty_if_untrainable, resolve_output_path
from landfall.plans.training.forests import train_bundles
from landfall.sources.scratch import scratch_scope
from landfall.sources.tables import read_table, write_table
from landfall.sources.versions import VersionedFolder
from landfall.streaming.arrivals import FILES_PER_BATCH, read_arrivals, stream_input
from landfall.streaming.forecasts import ErrorMonitorJob, LatestForecastJob, ForecastJob
from landfall.streaming.job import StreamingJob
from landfall.streaming.shipments import (
    CleanShipmentsJob,
    LaneStatisticsJob,
    PortUtilisationJob,
)


def _process_available_files(
    job: StreamingJob, data_dir: str, arrivals: str | None, batch_files: int
) -> DataFrame:
    read_stream, source_dir = (
        (read_arrivals, arrivals) if arrivals else (stream_input, data_dir)
    )
    return job.catch_up(read_stream(job.spark, source_dir, job.source, batch_files))


def _load_or_compute(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    made_from: dict[str, Any] | None = None,
) -> DataFrame:
    """Load the table at ``path``, computing it if it is missing or its provenance differs from ``made_from``."""
    folder = VersionedFolder(spark, path)
    if folder.is_published() and folder.provenance() == (made_from or {}):
        return read_table(spark, path)
    return write_table(compute(), path, provenance=made_from)


@scratch_scope()
def stream_clean_shipments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean incoming extract records and append each to the clean table exactly once."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_path(spark, output)
    profile = _load_or_compute(
        spark, f"{output}/congestion_profile", lambda: dataset.congestion_profile
    )
    holidays = _load_or_compute(spark, f"{output}/holidays", lambda: dataset.holidays)
    return _process_available_files(
        CleanShipmentsJob(spark, output, profile, holidays, dataset.rules),
        data_dir,
        arrivals,
        batch_files,
    )


def stream_port_utilisation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily port volume and utilisation from import records, which may arrive months late."""
    return _process_available_files(
        PortUtilisationJob(spark, resolve_output_path(spark, output)),
        data_dir,
        arrivals,
        batch_files,
    )


def stream_lane_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each lane's transit time and days at sea, without rescanning historical data."""
    job = LaneStatisticsJob(
        spark, resolve_output_path(spark, output), Dataset(spark, data_dir).rules
    )
    return _process_available_files(job, data_dir, arrivals, batch_files)


@return_empty_if_untrainable(ForecastJob.schema)
@scratch_scope()
def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: str | None = None,
    batch_files: int = FILES_PER_BATCH,
    models: str | None = None,
    milestone: str = DEPART.name,
    trees: int = FINAL_NUM_TREES,
) -> DataFrame:
    """Score incoming requests for one milestone, using saved ``models`` or a random forest trained at startup."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_path(spark, output)
    selected_milestone = get_milestone(milestone)
    if models is None:
        models = f"{output}/models"
        if not Bundle.is_saved(spark, models, selected_milestone):
            # The stream only needs the saved bundle, so release the intermediate training tables before it starts.
            with scratch_scope():
                training_dataset = Dataset(spark, data_dir)
                train_bundles(
                    training_dataset,
                    [selected_milestone],
                    models,
                    trees,
                    training_dataset.error_bounds,
                )
    (bundle,) = ready_bundles(dataset, [selected_milestone], models)
    return _process_available_files(
        ForecastJob(spark, output, bundle), data_dir, arrivals, batch_files
    )


@scratch_scope()
def stream_forecast_board(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest lane-mean forecast for each shipment as it reaches each milestone."""
    output = resolve_output_path(spark, output)
    lane_means = _load_or_compute(
        spark, f"{output}/lane_means", Dataset(spark, data_dir).lane_means
    )
    return _process_available_files(
        LatestForecastJob(spark, output, lane_means), data_dir, arrivals, batch_files
    )


@scratch_scope()
def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor the errors of deployed models over four-week sliding windows to detect drift.

    Shipment outcomes are stored sorted by record ID and rewritten when new historical data is added.
    """
    dataset = Dataset(spark, data_dir)
    output = resolve_output_path(spark, output)

    def compute_outcomes() -> DataFrame:
        return dataset.shipments("record_id", *LABEL_INPUTS, reread=True).orderBy(
            "record_id"
        )

    shipments = _load_or_compute(
        spark,
        f"{output}/outcomes",
        compute_outcomes,
        dataset.provenance("clean_shipments"),
    )
    job = ErrorMonitorJob(spark, output, dataset.input("model_runs"), shipments)
    return _process_available_files(job, data_dir, arrivals, batch_files)

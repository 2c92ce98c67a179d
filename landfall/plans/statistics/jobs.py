"""Jobs that build the statistics tables, together or individually."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import statistics
from landfall.plans.dataset import Dataset
from landfall.plans.results import resolve_output_path
from landfall.sources.scratch import scratch_scope
from landfall.sources.tables import read_table_set, write_table_set
from landfall.sources.versions import VersionedFolder


@scratch_scope()
def build_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str | None = None,
) -> DataFrame:
    """Build and write all six statistics tables, then read them back and return them in long format.

    By default the holdout is the year ending at the maximum unload date, even if that date is a typo. Pass
    ``cutoff`` as yyyy-MM-dd to hold out everything on or after that date instead.
    """
    dataset = Dataset(spark, data_dir)
    dataset.cutoff = date.fromisoformat(cutoff) if cutoff else None
    return statistics.unpivot_statistics(
        read_table_set(spark, store_statistics(dataset, output))
    )


def store_statistics(dataset: Dataset, output: str | None) -> str:
    """Compute the six tables, write them with their provenance, and return the output directory."""
    spark = dataset.spark
    provenance = output and dataset.provenance("statistics")
    clean_df = dataset.shipments(*statistics.get_statistic_input_columns(), reread=True)
    with VersionedFolder(spark, resolve_output_path(spark, output)).publish(
        provenance=provenance
    ) as path:
        write_table_set(
            spark, statistics.compute_statistics(clean_df, cutoff=dataset.cutoff), path
        )
    return path


def weighted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid shipments used for statistics: latest year held out, previous year double-weighted."""
    columns = ("record_id", "actual_receipt", "atd", "ata", "unload", "cap")
    return statistics.build_weighted_history(
        Dataset(spark, data_dir).shipments(*columns, reread=True)
    )


def distinct_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated historical sailings with their days at sea and departure weekday."""
    clean_df = Dataset(spark, data_dir).shipments(*statistics.VOYAGE_INPUT_COLUMNS)
    return statistics.deduplicate_voyages(statistics.voyage_history(clean_df))


def _get_statistic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).statistics([name])[name]


def lane_transit_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency-weighted mean days from departure to unload per lane."""
    return _get_statistic(spark, data_dir, "lane_transit_mean")


def lane_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days at sea per lane and departure weekday, requiring at least five sailings."""
    return _get_statistic(spark, data_dir, "lane_schedule")


def lane_route_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days at sea per lane over distinct sailings."""
    return _get_statistic(spark, data_dir, "lane_route_mean")


def discharge_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency-weighted days from arrival to unload per destination port and customer."""
    return _get_statistic(spark, data_dir, "discharge_dwell")


def origin_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency-weighted days from cargo receipt to departure per origin port and shipper."""
    return _get_statistic(spark, data_dir, "origin_dwell")


def quarter_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seasonal index measuring how each quarter's transit times deviate from their lane average."""
    return _get_statistic(spark, data_dir, "quarter_index")

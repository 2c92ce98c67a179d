"""Jobs that derive port volume, utilisation and congestion from import records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import ports
from landfall.plans.dataset import Dataset
from landfall.plans.results import resolve_output_path
from landfall.sources.csv_files import read_port_import_files, read_port_summary
from landfall.sources.tables import write_table


def load_port_import_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    headers: str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Load a directory of numbered import CSV files into one table and return control totals per file.

    For this job, ``data_dir`` is that directory. Columns are matched by header, and a missing column fails the job.
    Set ``multi_line`` if values contain line breaks; each file is then read by a single task.
    """
    header_mapping = Dataset(spark, data_dir).headers(headers).get("port_imports")
    imports = read_port_import_files(
        spark, data_dir, header_mapping, encoding, multi_line
    )
    return ports.compute_control_totals(
        write_table(imports, resolve_output_path(spark, output))
    )


def port_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write each port's daily volume and utilisation, with its city and coast."""
    dataset = Dataset(spark, data_dir)
    provenance = output and dataset.provenance("port_summary")
    summary = ports.port_summary(dataset.input("port_imports"))
    return write_table(
        summary, resolve_output_path(spark, output), provenance=provenance
    )


def congestion_profile(
    spark: SparkSession, data_dir: str, summary_csv: str | None = None
) -> DataFrame:
    """Compute typical utilisation per port city and day of year.

    ``summary_csv`` is the path to a port summary in Latin-1 CSV with day.month.year dates, used instead of
    the import records in the data directory.
    """
    if summary_csv:
        return ports.congestion_profile(read_port_summary(spark, summary_csv))
    return Dataset(spark, data_dir).congestion_profile


def port_strict_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation per named port and day of year, using only complete three-row windows."""
    return ports.compute_strict_congestion_profile(
        Dataset(spark, data_dir).port_summary
    )


def port_trailing_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's trailing mean utilisation over its last three active days."""
    return ports.compute_trailing_utilisation(Dataset(spark, data_dir).port_summary)


def port_monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and mean utilisation by port and month."""
    return ports.compute_monthly_utilisation(Dataset(spark, data_dir).port_summary)


def port_utilisation_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of each port's daily utilisation relative to its yearly peak."""
    return ports.compute_utilisation_histogram(
        Dataset(spark, data_dir).port_summary, bins
    )

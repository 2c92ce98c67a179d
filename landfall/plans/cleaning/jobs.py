"""Jobs that ingest customer deliveries and build the clean shipment table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import cleaning
from landfall.operators.cleaning import DEFAULT_RULES, CleaningRules
from landfall.operators.extract_lines import (
    accepted_records,
    audit_files,
    validate_lines,
    parse_lines,
)
from landfall.operators.joins import join_lookup, prune_by_id_ranges
from landfall.operators.order_lines import (
    ORDER_LINE_KEY,
    merge_lines,
    build_order_lines,
)
from landfall.plans.dataset import Dataset
from landfall.plans.results import resolve_output_path
from landfall.sources.csv_files import read_csv, write_csv
from landfall.sources.incremental import LoadHistory
from landfall.sources.schemas import CLEAN_SHIPMENTS_SCHEMA, TYPED_SHIPMENTS_SCHEMA
from landfall.sources.scratch import materialize, scratch_scope
from landfall.sources.tables import write_table

# Load batches sequentially so that the first stays committed if the second is interrupted.
_ORDERED_BATCH_FILTERS = ("batch != 'recent'", "batch = 'recent'")


@scratch_scope()
def load_extract_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Load the customers' Latin-1 CSV extracts into one table of 42 named fields.

    Each line is validated once. The output table is partitioned by ``outcome``: ``accepted`` holds the valid
    records, which the job returns, and ``quarantine`` holds the malformed lines. Input is read from the CSV
    files in the ``delivery`` directory if given, otherwise from the ``extract_lines`` table.
    """
    parsed = parse_lines(
        validate_lines(Dataset(spark, data_dir).extract_lines(delivery))
    )
    classified = parsed.selectExpr(
        "*", "nvl2(problem, 'quarantine', 'accepted') AS outcome"
    )
    stored = write_table(
        classified, resolve_output_path(spark, output), partition_by=["outcome"]
    )
    return accepted_records(stored.where("outcome = 'accepted'"))


def extract_file_audit(
    spark: SparkSession, data_dir: str, delivery: str | None = None
) -> DataFrame:
    """Audit every line of each delivered file to identify the files a customer should resend."""
    return audit_files(Dataset(spark, data_dir).extract_lines(delivery))


def typed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the US-bound, unloaded records, resolve their actual carrier and add the four transit-time labels."""
    return Dataset(spark, data_dir).shipments(*TYPED_SHIPMENTS_SCHEMA)


@scratch_scope()
def clean_shipments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dest_country: str = DEFAULT_RULES.dest_country,
    origin_countries: Sequence[str] = DEFAULT_RULES.origin_countries,
    carrier_fields: Sequence[str] = DEFAULT_RULES.carrier_fields,
) -> DataFrame:
    """Build and write the clean table: typed shipments enriched with port congestion and a holiday flag."""
    dataset = Dataset(
        spark,
        data_dir,
        CleaningRules(dest_country, tuple(origin_countries), tuple(carrier_fields)),
    )
    provenance = output and dataset.provenance("clean_shipments")
    clean_df = dataset.clean(dataset.input("shipment_extracts"))
    return write_table(
        clean_df, resolve_output_path(spark, output), provenance=provenance
    )


@scratch_scope()
def clean_extract_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Incrementally load newly delivered CSV files into a clean table and return the full table.

    The job is idempotent: previously loaded files are skipped even if they have been moved. To add files to
    the training history, use ``add_delivery``.
    """
    dataset = Dataset(spark, data_dir)
    lines = dataset.extract_lines(delivery)
    table = LoadHistory(spark, resolve_output_path(spark, output))
    columns = [
        "file_id",
        "line_no",
        *(name for name in CLEAN_SHIPMENTS_SCHEMA if name != "record_id"),
    ]
    for batch_filter in _ORDERED_BATCH_FILTERS:
        new_lines = lines.where(batch_filter)
        if (loaded_file_ids := table.logged("ids")) is not None:
            new_lines = join_lookup(
                new_lines, loaded_file_ids, ["file_id"], "left_anti"
            )
        records = accepted_records(parse_lines(validate_lines(new_lines)))
        table.record(
            dataset.clean(records, columns), new_lines.select("file_id").distinct()
        )
    return table.rows()


def merge_resent_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fields: Sequence[str] = ("atd", "ata", "unload"),
) -> DataFrame:
    """Upsert the extracts into a table with one row per order line, keeping the latest values of ``fields``."""
    extracts = Dataset(spark, data_dir).input("shipment_extracts")
    records = extracts.select(
        "record_id", *ORDER_LINE_KEY, "batch", *fields, "exported_at"
    )
    table = LoadHistory(spark, resolve_output_path(spark, output), merge_lines)
    for batch_filter in _ORDERED_BATCH_FILTERS:
        merge_batch(table, records.where(batch_filter))
    return table.rows().drop("exported_at")


@scratch_scope()
def merge_batch(table: LoadHistory, records: DataFrame) -> None:
    """Upsert the order lines affected by new records. For previously merged records, only the IDs are shuffled."""
    ids = records.select("record_id")
    if (merged_ids := table.logged("ids")) is not None:
        ids = materialize(
            ids.join(
                prune_by_id_ranges(merged_ids, ids, "record_id"),
                "record_id",
                "left_anti",
            )
        )
        records = prune_by_id_ranges(records, ids, "record_id").join(
            ids, "record_id", "left_semi"
        )
    table.record(build_order_lines(records), ids)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the records dropped by each cleaning rule per customer and batch, and quarantine them."""
    dataset = Dataset(spark, data_dir)
    extracts = dataset.input("shipment_extracts")
    write_table(
        cleaning.dropped_records(extracts, dataset.rules),
        resolve_output_path(spark, output),
    )
    return cleaning.cleaning_funnel(extracts, dataset.rules)


@scratch_scope()
def clean_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the clean table as CSV and read it back as a consumer would, preserving types and text."""
    export_path = write_csv(
        Dataset(spark, data_dir).shipments(*CLEAN_SHIPMENTS_SCHEMA),
        resolve_output_path(spark, output),
    )
    return read_csv(spark, export_path, CLEAN_SHIPMENTS_SCHEMA)

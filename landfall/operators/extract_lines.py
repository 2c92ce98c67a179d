"""Parse the raw lines of customer CSV files into the 42 source fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, from_csv, inline, length, when

from landfall.functions.columns import evaluate_once, aliased_columns
from landfall.operators.csv_lines import (
    FIELD_PATTERN,
    DECODED_LINE_SQL,
    VALID_LINE_PATTERN,
)
from landfall.operators.joins import join_lookup, union_batches
from landfall.operators.ranking import with_exclusive_cumsum
from landfall.sources.schemas import SOURCE_FIELDS, to_ddl

LINE_ERROR_TYPES = ("empty_line", "wrong_field_count", "misplaced_quote")

# Matches the first header of a file that was exported with its row index.
_INDEX_HEADER_PATTERN = r'^("?)(?:Unnamed: 0)?\1(?:,|\z)'

# The quote is the only escape character. Empty fields, quoted or not, are read as NA and so also become null.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "NA",
    "emptyValue": "NA",
}
_INDEXED_SCHEMA = dict.fromkeys(("row_index", *SOURCE_FIELDS), "string")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines with ``text`` and ``problem``, which is null for valid records.

    Files may or may not have a leading index column. ``text`` is the decoded line, normalized to always
    include one, so that a single schema parses both layouts.
    """
    indexed_files = (
        lines.where("line_no = 1")
        .where(expr(DECODED_LINE_SQL).rlike(_INDEX_HEADER_PATTERN))
        .selectExpr("file_id", "true AS has_index")
    )
    text = col("text")
    error_type = (
        when(
            text.rlike(
                rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(SOURCE_FIELDS)}}}+\z"
            ),
            None,
        )
        .when(length("raw_line") == 0, "empty_line")
        .when(text.rlike(VALID_LINE_PATTERN), "wrong_field_count")
        .otherwise("misplaced_quote")
    )
    return (
        join_lookup(lines.where("line_no > 1"), indexed_files, ["file_id"])
        .withColumn(
            "text",
            evaluate_once(expr(f"concat(if(has_index, '', ','), {DECODED_LINE_SQL})")),
        )
        .withColumn("problem", evaluate_once(error_type))
    )


def parse_lines(validated: DataFrame) -> DataFrame:
    """Parse the output of :func:`validate_lines`: valid lines become named fields, malformed lines keep their raw bytes."""
    fields = inline(
        array(
            from_csv(
                expr("nvl2(problem, NULL, text)"), to_ddl(_INDEXED_SCHEMA), _CSV_OPTIONS
            )
        )
    )
    derived_columns = aliased_columns(
        customer=r"regexp_replace(file_name, r'\.csv\z', '')",
        raw_line="nvl2(problem, raw_line, NULL)",
    )
    return validated.select(
        "file_id", "line_no", "batch", "file_name", "problem", *derived_columns, fields
    ).drop("row_index")


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from :func:`parse_lines`, tagged with the customer that sent them."""
    return parsed.where("problem IS NULL").select(
        "file_id", "line_no", "batch", "customer", *SOURCE_FIELDS
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location and error type."""
    malformed = parsed.where("problem IS NOT NULL")
    return malformed.select(
        "file_id", "file_name", "batch", "line_no", "problem", "raw_line"
    )


def assign_record_ids(records: DataFrame, files: DataFrame, last_id: int) -> DataFrame:
    """Add a unique ``record_id``: ``last_id`` plus the cumulative line number across the given distinct files."""
    offsets = with_exclusive_cumsum(
        files, ["content_id"], col("last_line"), "lines_before"
    )
    records_with_offsets = join_lookup(
        records, offsets.select("file_id", "lines_before"), ["file_id"], "inner"
    )
    return records_with_offsets.withColumn(
        "record_id", expr(f"{last_id}L + lines_before + line_no")
    ).drop("lines_before")


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's non-header lines, accepted lines, and lines with each error type."""
    file_columns = ("file_id", "batch", "file_name")
    headers = lines.where("line_no = 1").select(*file_columns, "line_no")
    aggregations = aliased_columns(
        lines="count_if(line_no > 1)",
        accepted="count_if(line_no > 1 AND problem IS NULL)",
        **{
            error_type: f"count_if(problem = '{error_type}')"
            for error_type in LINE_ERROR_TYPES
        },
        first_bad_line="min(line_no) FILTER (WHERE problem IS NOT NULL)",
    )
    return (
        union_batches([validate_lines(lines), headers])
        .groupBy(*file_columns)
        .agg(*aggregations)
    )

"""Deduplicate Latin-1 CSV files and parse their raw lines into fields by header name.

Fields are comma-separated. A field may be double-quoted, with inner quotes doubled, and never spans lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from landfall.functions.columns import evaluate_once, aliased_columns
from landfall.operators.joins import join_lookup
from landfall.sources.schemas import SOURCE_FILE_SCHEMAS, INPUT_SCHEMAS, LATIN_1
from landfall.sources.scratch import materialize

# A field is either quoted, with inner quotes doubled, or contains no quotes. The quantifiers are possessive,
# so a line of any length is matched in a single pass without backtracking.
FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
DECODED_LINE_SQL = f"decode(raw_line, '{LATIN_1}')"

# Required format for each non-string type. Values that do not match are parsed as null.
_TYPE_PATTERNS = {
    "bigint": r"^\d{1,18}\z",
    "timestamp_ntz": r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}
# A line is quarantined if any of these fields is missing or cannot be parsed.
_NON_NULL_FIELDS = {"transport_requests": ("request_id", "requested_at")}


def distinct_files(lines: DataFrame) -> DataFrame:
    """Return the ``content_id``, smallest ``file_id`` and ``last_line`` of each distinct file.

    ``content_id`` is a hash of every column except ``file_id``: the file name, its batch or folder,
    and each line with its line number. It is deterministic across runs.
    """
    row_hash = xxhash64(
        *sorted(column for column in lines.columns if column != "file_id")
    )
    return (
        lines.groupBy("file_id")
        .agg(*aliased_columns(content_id=bit_xor(row_hash), last_line="max(line_no)"))
        .groupBy("content_id", "last_line")
        .agg(*aliased_columns(file_id="min(file_id)"))
    )


def deduplicate_files(lines: DataFrame) -> DataFrame:
    """Drop the lines of duplicate files and add ``content_id``. ``lines`` is scanned twice."""
    return join_lookup(
        lines,
        materialize(distinct_files(lines).drop("last_line")),
        ["file_id"],
        "inner",
    )


def deduplicate_with_content_ids(lines: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_files` and replace ``file_id`` with the ``content_id``."""
    return (
        deduplicate_files(lines)
        .withColumn("file_id", col("content_id"))
        .select(*lines.columns)
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line's unquoted string values, or null if the line is empty or has misplaced quotes."""
    text = col("_text")

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), text), lit(f",({FIELD_PATTERN})"))
    fields = (
        when(text == "", None)
        .when(~text.contains('"'), split(text, ","))
        .when(text.rlike(VALID_LINE_PATTERN), transform(raw_fields, unquote))
    )
    decoded = lines.withColumn("_text", evaluate_once(expr(DECODED_LINE_SQL)))
    return decoded.withColumn("fields", evaluate_once(fields)).drop("_text")


class ParsedFiles(NamedTuple):
    """The result of parsing a set of input files.

    Attributes:
        records: ``file_id``, ``line_no``, ``file_name`` and the typed fields of each valid line.
        quarantine: The invalid lines of accepted files, as raw bytes, each with its ``problem``.
        refused: The rejected files, each with its missing (``absent``) and duplicate (``doubled``) fields.
    """

    records: DataFrame
    quarantine: DataFrame
    refused: DataFrame


def parse_files(
    lines: DataFrame, table: str, header_mapping: Mapping[str, str]
) -> ParsedFiles:
    """Parse CSV files that have a header row, with columns in any order. Each line is split only once.

    Args:
        lines: Rows of ``csv_lines``.
        table: The input table name. Each field that jobs read, or that ``header_mapping`` maps to, must appear
            in a file exactly once. Empty values and ``NA`` are parsed as null.
        header_mapping: Maps source header names to field names. A field's own name is also a valid header.
    """
    schema = SOURCE_FILE_SCHEMAS[table]
    required_fields = [
        field
        for field in schema
        if field in INPUT_SCHEMAS[table] or field in header_mapping.values()
    ]
    layouts = materialize(
        _resolve_file_layouts(
            lines,
            list(schema),
            required_fields,
            {field: field for field in schema} | dict(header_mapping),
        )
    )
    is_accepted = "size(absent) + size(doubled) = 0"
    accepted_layouts = layouts.where(is_accepted).select("file_id", "width", "places")

    def cast_field(index: int, dtype: str) -> Column:
        value = get("fields", col("places")[index])
        is_parseable = (
            value.rlike(_TYPE_PATTERNS[dtype])
            if dtype in _TYPE_PATTERNS
            else ~value.isin("", "NA")
        )
        return when(is_parseable, value.try_cast(dtype))

    error_type = (
        when(length("raw_line") == 0, "empty_line")
        .when(col("fields").isNull(), "misplaced_quote")
        .when(size("fields") != col("width"), "wrong_field_count")
    )
    for field in _NON_NULL_FIELDS.get(table, ()):
        error_type = error_type.when(col(field).isNull(), f"no_{field}")
    lineage_columns = ("file_id", "line_no", "file_name")
    validated = materialize(
        with_fields(
            join_lookup(
                lines.where("line_no > 1"), accepted_layouts, ["file_id"], "inner"
            )
        )
        .withColumns(
            {
                field: cast_field(index, dtype)
                for index, (field, dtype) in enumerate(schema.items())
            }
        )
        .withColumn("problem", error_type)
        .selectExpr(
            *lineage_columns,
            *schema,
            "problem",
            "nvl2(problem, raw_line, NULL) AS raw_line",
        )
    )
    return ParsedFiles(
        validated.where("problem IS NULL").select(*lineage_columns, *schema),
        validated.where("problem IS NOT NULL").select(
            *lineage_columns, "problem", "raw_line"
        ),
        layouts.where(f"NOT {is_accepted}").select(
            "file_id", "file_name", "absent", "doubled"
        ),
    )


def _resolve_file_layouts(
    lines: DataFrame,
    fields: list[str],
    required_fields: list[str],
    header_mapping: Mapping[str, str],
) -> DataFrame:
    """Return each file's column count (``width``), field indices (``places``), and missing and duplicate fields."""
    header_to_field = map_from_arrays(
        lit(list(header_mapping)), lit(list(header_mapping.values()))
    )
    mapped_headers = transform(
        coalesce("fields", array()),
        lambda header: try_element_at(header_to_field, header),
    )

    def count_occurrences(field: Column) -> Column:
        return size(F.filter("held", lambda name: name == field))

    return (
        with_fields(lines.where("line_no = 1"))
        .withColumn("held", mapped_headers)
        .select(
            "file_id",
            "file_name",
            size("held").alias("width"),
            transform(
                lit(fields), lambda field: array_position("held", field).cast("int") - 1
            ).alias("places"),
            F.filter(
                lit(required_fields), lambda field: count_occurrences(field) == 0
            ).alias("absent"),
            F.filter(lit(fields), lambda field: count_occurrences(field) > 1).alias(
                "doubled"
            ),
        )
    )

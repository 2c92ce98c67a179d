"""CSV ingestion and export."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from landfall.functions.columns import aliased_columns
from landfall.functions.dates import parse_dotted_date, parse_iso_date
from landfall.operators.csv_lines import deduplicate_with_content_ids
from landfall.operators.joins import join_lookup, union_batches
from landfall.sources.filesystem import is_file, escape_glob, qualify_path
from landfall.sources.schemas import (
    SOURCE_FILE_SCHEMAS,
    INPUT_SCHEMAS,
    LATIN_1,
    Schema,
    SchemaError,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from landfall.sources.scratch import materialize
from landfall.sources.tables import resolve_current_path
from landfall.sources.versions import VersionedFolder

# Quotes are escaped by doubling, backslashes and surrounding whitespace are preserved, and values may be multiline.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of rows per exported file.
_ROWS_PER_FILE = 1_000_000
# A null marker that never occurs in the data lets the reader distinguish a quoted empty string from a null.
_UNUSED_NULL_MARKER = "\ufffe"

_CSV_GLOB = "*.{csv,CSV}"

# Maps source header names to schema field names.
HeaderMapping = Mapping[str, str]


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as UTF-8 CSV with headers, replacing any previous export, and return the output directory."""
    with VersionedFolder(df.sparkSession, path).publish() as version_dir:
        writer = df.write.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.partitionBy(*partition_by).csv(version_dir)
    return version_dir


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV written by :func:`write_csv`, failing on any header or value that does not match ``schema``."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": _UNUSED_NULL_MARKER,
    }
    reader = spark.read.options(
        **_CSV_OPTIONS, **strict_options, lineSep="\n", multiLine=True
    )
    return reader.schema(to_ddl(schema)).csv(resolve_current_path(spark, path))


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read any CSV with schema inference, for exploration. Inference requires an extra pass over the files."""
    return spark.read.options(
        **_CSV_OPTIONS, encoding=encoding, inferSchema=True, nullValue="NA"
    ).csv(str(path))


def read_header_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read a header mapping with the columns ``folder``, ``header`` and ``field`` from UTF-8 CSV or Parquet."""
    read = (
        spark.read.options(**_CSV_OPTIONS).csv
        if str(path).endswith(".csv")
        else spark.read.parquet
    )
    return conform_to_schema(read(str(path)), INPUT_SCHEMAS["header_names"], str(path))


def _read_text_lines(
    spark: SparkSession, path: str, pattern: str = _CSV_GLOB
) -> DataFrame:
    """Read the lines of a single file regardless of its name, or of the files in a directory that match ``pattern``."""
    glob_filter = "*" if is_file(spark, path) else pattern
    return spark.read.text(
        str(path), recursiveFileLookup=True, pathGlobFilter=glob_filter
    )


def _read_by_header(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    encoding: str,
    header_mapping: HeaderMapping | None = None,
    **options,
) -> DataFrame:
    """Read a file, or all CSV files in a directory, as string columns, resolving ``fields`` from each file's header.

    Headers not in ``header_mapping`` are normalised to snake_case, so ``Arrival Date`` becomes ``arrival_date``.
    A missing or duplicate field raises an error. Files with the same header are read in one scan, and
    ``file_path`` records the source file of each row.
    """
    files_by_header = (
        _read_text_lines(spark, path)
        .where("_metadata.file_block_start = 0")
        .selectExpr(
            "_metadata.file_path",
            "binary(value) AS line",
            "monotonically_increasing_id() AS place",
        )
        .groupBy("file_path")
        .agg(*aliased_columns(header="min_by(line, place)"))
        .groupBy("header")
        .agg(*aliased_columns(files="collect_list(file_path)"))
    )

    def read_file_group(header: bytes, files: Sequence[str]) -> DataFrame:
        raw_names = next(csv.reader([header.decode(encoding).removeprefix("\ufeff")]))
        names = [
            (header_mapping or {}).get(name, "_".join(name.lower().split()))
            for name in raw_names
        ]
        require_columns(names, fields, unquote(files[0]))
        if duplicate_fields := [field for field in fields if names.count(field) > 1]:
            raise SchemaError(
                f"{unquote(files[0])} holds columns more than once: {', '.join(duplicate_fields)}"
            )
        positional_schema = dict.fromkeys(
            (f"_{index}" for index in range(len(names))), "string"
        )
        reader = spark.read.options(
            **_CSV_OPTIONS, **options, encoding=encoding
        ).schema(to_ddl(positional_schema))
        selected_columns = (
            col(f"_{index}").alias(name)
            for index, name in enumerate(names)
            if names.count(name) == 1
        )
        return reader.csv([escape_glob(unquote(file)) for file in files]).select(
            *selected_columns, "_metadata.file_path"
        )

    empty_df = spark.createDataFrame(
        [], to_ddl(dict.fromkeys([*fields, "file_path"], "string"))
    )
    return union_batches(
        [read_file_group(*group) for group in files_by_header.collect()] or [empty_df]
    )


def read_requests(
    spark: SparkSession,
    path: str,
    header_mapping: HeaderMapping | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read forecast requests, from CSV if ``path`` ends in ``.csv`` and from Parquet otherwise."""
    schema = INPUT_SCHEMAS["transport_requests"]
    if str(path).endswith(".csv"):
        return conform_to_schema(
            _read_by_header(spark, path, list(schema), encoding, header_mapping),
            schema,
            str(path),
        )
    return conform_to_schema(spark.read.parquet(str(path)), schema, str(path))


def read_port_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a port summary for the congestion profile from a Latin-1 CSV with day.month.year dates.

    Requires the columns ``city``, ``arrival_date`` and ``cap``. Ports in the same city are distinguished by
    ``port``, falling back to ``port_name`` if the file does not include the full port text.
    """
    summary = _read_by_header(spark, path, ["city", "arrival_date", "cap"], LATIN_1)
    port_column = next(
        name for name in ("port", "port_name", "city") if name in summary.columns
    )
    typed_columns = aliased_columns(
        port=port_column,
        arrival_date=parse_dotted_date("arrival_date"),
        cap="nanvl(try_cast(cap AS double), NULL)",
    )
    return (
        summary.select("city", *typed_columns)
        .where("arrival_date IS NOT NULL")
        .withColumn("year", year("arrival_date"))
    )


def read_port_import_files(
    spark: SparkSession,
    folder: str,
    header_mapping: HeaderMapping | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Union the numbered import files in a directory by column name and parse their arrival dates.

    ``import_file`` is the last number in the name of the top-level entry that a row came from, either a
    file such as ``imports_12.csv`` or a subdirectory such as ``import_file=12``. Large files are read in
    splits, unless ``multi_line`` is set to allow line breaks in quoted values.
    """
    depth = qualify_path(spark, folder).rstrip("/").count("/") + 2
    entry_name = f"substring_index(substring_index(file_path, '/', {depth}), '/', -1)"
    without_url_escapes = f"regexp_replace({entry_name}, '%..', ' ')"
    file_number = rf"try_cast(regexp_extract({without_url_escapes}, r'((?:(?<==)-)?\d+)\D*$') AS bigint)"
    schema = SOURCE_FILE_SCHEMAS["port_imports"]
    return (
        _read_by_header(
            spark,
            folder,
            list(schema),
            encoding,
            header_mapping,
            multiLine=multi_line,
            mode="FAILFAST",
        )
        .select(
            *aliased_columns(
                import_file=file_number,
                **{
                    name: f"try_cast({name} AS {data_type})"
                    for name, data_type in schema.items()
                },
            )
        )
        .withColumn("arrival_date", parse_iso_date("arrival_date"))
    )


def read_lines(spark: SparkSession, path: str, pattern: str = _CSV_GLOB) -> DataFrame:
    """Read numbered lines from a file, or recursively from the files in a directory that match ``pattern``.

    Large files are read in parallel splits. Each line number is the line's position within its split plus the
    number of lines in the file's preceding splits.

    Returns:
        The ``csv_lines`` columns plus ``path``. ``file_id`` is a hash of the path and ``folder`` is the parent directory name.
    """
    lines = materialize(
        _read_text_lines(spark, path, pattern).selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
            "binary(value) AS raw_line",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS place",
        )
    )
    offset_expr = "sum(size) OVER (PARTITION BY path ORDER BY split_start) - size - first_place + 1 AS shift"
    split_offsets = (
        lines.groupBy("path", "split_start")
        .agg(*aliased_columns(size="count(*)", first_place="min(place)"))
        .selectExpr("path", "split_start", offset_expr)
    )
    return join_lookup(
        lines, split_offsets, ["path", "split_start"], "inner"
    ).selectExpr(
        "xxhash64(path) AS file_id",
        "place + shift AS line_no",
        "split_part(path, '/', -2) AS folder",
        "split_part(path, '/', -1) AS file_name",
        "raw_line",
        "path",
    )


def read_delivered_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input table's source files as ``csv_lines`` rows, deduplicating files by name and content."""
    return deduplicate_with_content_ids(
        read_lines(spark, path).drop("path").withColumn("folder", lit(table))
    )


def read_extract_lines(
    spark: SparkSession, folder: str, customers: Sequence[str] = ()
) -> DataFrame:
    """Read the source files ``.../<batch>/<customer>.csv`` as rows of the ``extract_lines`` table.

    Files are identified by batch, name and content: a moved file keeps its ``file_id``, and a different file at
    the same path gets a new one.

    Args:
        spark: The Spark session.
        folder: The source directory, searched recursively.
        customers: If given, only these customers' files are read.
    """
    customer_glob = f"{{{','.join(customers)}}}" if customers else "*"
    return deduplicate_with_content_ids(
        read_lines(spark, folder, f"{customer_glob}.csv")
        .drop("path")
        .withColumnRenamed("folder", "batch")
    )

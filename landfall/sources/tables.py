"""Read and write Parquet tables, both inputs and the outputs shared between jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from landfall.session import run_concurrently
from landfall.sources.filesystem import (
    exists,
    build_glob_pattern,
    qualify_path,
    read_json,
    write_json,
)
from landfall.sources.schemas import INPUT_SCHEMAS, conform_to_schema, to_ddl
from landfall.sources.versions import VersionedFolder

_SCHEMAS_FILE = "schemas.json"
_BASE_FILE = "_extends.json"


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the folder of an output's current version, or ``path`` itself if it is not versioned.

    If the output has appended versions, return a glob pattern matching all live versions.
    """
    folders = [
        version.path for version in VersionedFolder(spark, path).live_versions()
    ] or [str(path)]
    return folders[0] if len(folders) == 1 else build_glob_pattern(folders)


def extend_folder(spark: SparkSession, base_dir: str, data_dir: str) -> None:
    """Link ``data_dir`` to ``base_dir`` so that it inherits the base inputs without copying them."""
    base_path = qualify_path(spark, base_dir)
    link_path = f"{data_dir}/{_BASE_FILE}"
    if base_path == qualify_path(spark, data_dir):
        return
    if not exists(spark, link_path):
        write_json(spark, link_path, base_path)
    elif (existing_base := read_json(spark, link_path)) != base_path:
        raise ValueError(f"{data_dir} already extends {existing_base}")


def get_imports_path(data_dir: str, name: str) -> str:
    """Return the path of the imports appended to an input table."""
    return f"{data_dir}/imports/{name}"


class InputPart(NamedTuple):
    """A set of files in an input table. Imported parts are immutable and already match the declared schema."""

    path: str
    import_name: str | None = None


def list_input_parts(spark: SparkSession, data_dir: str, name: str) -> list[InputPart]:
    """List an input table's parts, oldest first: the base folder's parts, ``<name>.parquet``, then each import."""
    link_path = f"{data_dir}/{_BASE_FILE}"
    table_path = f"{data_dir}/{name}.parquet"
    imports = VersionedFolder(spark, get_imports_path(data_dir, name)).live_versions()
    return [
        *(
            list_input_parts(spark, read_json(spark, link_path), name)
            if exists(spark, link_path)
            else []
        ),
        *(
            [InputPart(resolve_current_path(spark, table_path))]
            if exists(spark, table_path)
            else []
        ),
        *(
            InputPart(f"{version.path}/rows", version.path.rpartition("/")[2])
            for version in imports
        ),
    ]


def read_input(
    spark: SparkSession, data_dir: str, name: str, skipped_parts: int = 0
) -> DataFrame:
    """Read an input table with its declared schema, raising an error if the table or a column is missing."""
    parts = list_input_parts(spark, data_dir, name)[skipped_parts:]
    schema = INPUT_SCHEMAS[name]
    if not parts:
        raise FileNotFoundError(
            f"The input table {name} is needed, but there is nothing at {data_dir}/{name}.parquet"
        )
    dfs = [
        conform_to_schema(spark.read.parquet(part.path), schema, part.path)
        for part in parts
        if not part.import_name
    ]
    if import_paths := [part.path for part in parts if part.import_name]:
        dfs.append(spark.read.schema(to_ddl(schema)).parquet(*import_paths))
    return reduce(lambda acc, df: acc.union(df), dfs)


def compute_input_signature(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a fingerprint per input part that changes whenever any of its files does. No rows are read."""

    def hash_file_listing(path: str) -> str:
        files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        digest_expr = "bit_xor(xxhash64(substring_index(path, '/', -1), length, modificationTime))"
        return files_df.selectExpr(f"concat_ws(':', count(*), {digest_expr})").first()[
            0
        ]

    return [
        part.import_name or hash_file_listing(part.path)
        for part in list_input_parts(spark, data_dir, name)
    ]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`, or any Parquet file or folder."""
    return spark.read.parquet(resolve_current_path(spark, path))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    provenance: dict[str, Any] | None = None,
) -> DataFrame:
    """Publish ``df`` as the current version of the table at ``path`` and return the written rows."""
    with VersionedFolder(df.sparkSession, path).publish(
        provenance=provenance
    ) as folder:
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return written_df.select(*df.columns) if partition_by else written_df


def write_table_set(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, **options: str
) -> None:
    """Write several named tables concurrently to a new folder, passing ``options`` to the Parquet writer."""
    run_concurrently(
        spark,
        lambda name: tables[name].write.options(**options).parquet(f"{folder}/{name}"),
        tables,
    )
    write_json(
        spark,
        f"{folder}/{_SCHEMAS_FILE}",
        {name: df.schema.jsonValue() for name, df in tables.items()},
    )


def read_table_set(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables written by :func:`write_table_set`."""
    return {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(f"{folder}/{name}")
        for name, schema in read_json(spark, f"{folder}/{_SCHEMAS_FILE}").items()
    }


def read_predictions(spark: SparkSession, path: str, milestone: str) -> DataFrame:
    """Read one milestone's stored predictions without scanning the files of other milestones."""
    milestone_folder = VersionedFolder(spark, f"{path}/{milestone}")
    if milestone_folder.is_published():
        return spark.read.parquet(milestone_folder.current())
    return read_table(spark, path).where(col("milestone") == milestone)


def append_results(results_df: DataFrame, path: str, **tags: str) -> DataFrame:
    """Append rows to a results table and return only the new rows.

    The stored rows also include a column per tag and a ``recorded_at`` timestamp.
    """
    audit_columns = {
        **{name: lit(value) for name, value in tags.items()},
        "recorded_at": current_timestamp(),
    }
    return write_table(results_df.withColumns(audit_columns), path).select(
        *results_df.columns
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by :func:`append_results`, merging schemas. Columns missing from a run are null."""
    versions = VersionedFolder(spark, path).versions()
    if not versions:
        raise FileNotFoundError(f"No results have been recorded at {path}")
    return spark.read.parquet(*(version.path for version in versions), mergeSchema=True)

"""Read input tables as Parquet file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.filesystem import build_glob_pattern, qualify_path
from landfall.sources.schemas import INPUT_SCHEMAS, to_ddl
from landfall.sources.tables import list_input_parts, read_input

# Limits the micro-batch size, and therefore how much is reprocessed after a failure.
FILES_PER_BATCH = 1000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_arrivals(
    spark: SparkSession, folder: str, table: str, batch_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table]))
    return reader.options(
        maxFilesPerTrigger=batch_files, maxFileAge=_MAX_FILE_AGE
    ).parquet(str(folder))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, batch_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream an input table in place. On restart, the stream picks up new files and imports."""
    # Validate the schema with a batch read, since a stream would silently fill missing columns with nulls.
    read_input(spark, data_dir, table)
    paths = [
        qualify_path(spark, part.path)
        for part in list_input_parts(spark, data_dir, table)
    ]
    return read_arrivals(spark, build_glob_pattern(paths), table, batch_files)

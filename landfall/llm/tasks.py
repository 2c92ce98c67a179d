"""Helpers for running NumPy code on executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.arrays import lengths_to_offsets, run_start_mask
from landfall.session import session_settings
from landfall.sources.filesystem import TempFolder, create_file
from landfall.sources.scratch import get_checkpoint_dir

Columns = Sequence[pa.Array | np.ndarray | list]

# Bytes of text processed per chunk. The intermediate arrays are tens of times larger.
CHUNK_BYTES = 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{TempFolder(spark, get_checkpoint_dir(spark)).path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to about ``max_bytes``. The JVM and Python buffer whole batches."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` of ``column``. Only a chunk's last row can cross the limit."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(byte_offsets // max_bytes)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows sized by their ``text`` column. It must return the columns of ``schema``."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, "text", max_bytes)), schema
    )


def filter_texts(
    docs: DataFrame,
    predicate: Callable[[Iterator[pa.Array]], Iterable[np.ndarray]],
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Filter rows by ``predicate``, preserving all columns and avoiding a shuffle.

    ``predicate`` receives a partition's texts in chunks and yields a boolean mask of the rows to keep for each chunk.
    """

    def evaluate_predicate(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        yield from map(
            pa.array,
            predicate(
                chunk["text"] for chunk in split_batches(batches, "text", max_bytes)
            ),
        )

    ship_package(docs.sparkSession)
    return docs.where(
        arrow_udf(evaluate_predicate, "boolean")(col("text").cast("string"))
    )

"""Store a corpus as compressed token ids, with random access to individual documents for training.

Executors write shard files (see :mod:`landfall.llm.seekable`) directly to the output, using unique file names per
task attempt. A Parquet manifest lists only the files from successful attempts, so orphaned files from a lost
executor are never read. The output must be on a file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from landfall.llm.arrays import lengths_to_offsets, run_start_mask, to_list_array
from landfall.llm.seekable import FrameReader, FrameWriter
from landfall.llm.tables import select_utf8_texts
from landfall.llm.tasks import (
    Columns,
    split_batches,
    map_partitions,
    limit_arrow_batch_bytes,
)
from landfall.llm.tokenizing import Encoder, encoder_for
from landfall.sources.filesystem import qualify_path
from landfall.sources.versions import VersionedFolder

_ENCODE_BATCH_BYTES = 2 * 2**20
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    output: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null text is treated as empty and produces only ``end_id``. Rows that share a ``doc_id`` are all written,
    ordered by text hash, and null ids sort first. Any existing result at ``output`` is replaced.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        output: Output directory.
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver.
        end_id: End-of-document token id.
        shard_tokens: Target tokens per shard. A shard is closed after the document that reaches this count.

    Returns:
        The manifest: each file's ``name``, ``first_id``, ``last_id``, ``n_docs``, ``n_tokens`` and ``start``.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id, *Encoder(tokenizer_json).tokenizer.get_vocab().values()) < 2**16
        else 4
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    # Use the input partition id as a tiebreaker so that duplicates of one row can be spread across tasks.
    sorted_docs = (
        select_utf8_texts(docs)
        .withColumns({"variant": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange("doc_id", "variant", "origin")
        .sortWithinPartitions("doc_id", "variant")
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )

    with VersionedFolder(spark, qualify_path(spark, output)).publish() as version_dir:

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            fs, shard_dir = _resolve_file_system(version_dir)
            documents = _encode_documents(
                batches, encoder_for(tokenizer_broadcast.value), end_id
            )
            for shard_index, first_doc in enumerate(documents):
                name = f"shard-{first_doc[0]:07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.zst"
                fs.create_dir(shard_dir)
                with fs.open_output_stream(
                    f"{shard_dir}/{name}", compression=None, buffer_size=2**20
                ) as stream:
                    writer = FrameWriter(stream, id_bytes)
                    for _, doc_id, ids in chain([first_doc], documents):
                        writer.add(doc_id, ids)
                        if writer.n_tokens >= shard_tokens:
                            break
                    writer.finish()
                yield [
                    [name],
                    writer.doc_ids[:1],
                    writer.doc_ids[-1:],
                    [len(writer.doc_ids)],
                    [writer.n_tokens],
                ]

        shards = map_partitions(
            sorted_docs,
            write_shards,
            "name string, first_id long, last_id long, n_docs long, n_tokens long",
        )
        manifest = shards.withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
        )
        with limit_arrow_batch_bytes(spark, _ENCODE_BATCH_BYTES):
            manifest.write.parquet(f"{version_dir}/manifest")
    tokenizer_broadcast.destroy()
    return spark.read.parquet(f"{version_dir}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the documents written by :func:`write_token_files`, verifying each one's checksum.

    If ``doc_ids`` is given, shards are pruned by id range and only the matching frames are decompressed.

    Returns:
        ``doc_id``, ``start`` (the document's token offset in the corpus) and ``ids``.
    """
    return map_token_files(
        spark,
        path,
        lambda batch: batch.columns,
        "doc_id long, start long, ids array<int>",
        doc_ids,
    )


def map_token_files(
    spark: SparkSession,
    path: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    doc_ids: Collection[int] | None = None,
) -> DataFrame:
    """Apply ``func`` to each batch of :func:`read_token_files` rows. It must return the columns of ``schema``.

    ``func`` runs in the Python worker that decompresses the frames. A separate map step would need a second
    Python worker per task and would round-trip all token ids through the JVM.
    """
    version_dir = VersionedFolder(spark, qualify_path(spark, path)).current()
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, shard_dir = _resolve_file_system(version_dir)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain(shard, requested_ids):
                with fs.open_input_file(f"{shard_dir}/{shard['name']}") as file:
                    yield from map(
                        func,
                        _decode_frames(
                            FrameReader(file), shard["start"], requested_ids
                        ),
                    )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = spark.read.parquet(f"{version_dir}/manifest").repartition(n_partitions)
    return map_partitions(manifest, read_shards, schema)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return (
        (LocalFileSystem(), uri.removeprefix("file:"))
        if uri.startswith("file:")
        else FileSystem.from_uri(uri)
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each document's partition id, ``doc_id`` and token ids, terminated by ``end_id``."""
    for batch in split_batches(batches, "text", _ENCODE_BATCH_BYTES):
        offsets, ids = encoder.encode(batch["text"])
        pa.default_memory_pool().release_unused()
        doc_tokens = np.split(
            np.insert(ids, offsets[1:], end_id),
            offsets[1:-1] + np.arange(1, len(batch)),
        )
        yield from zip(
            batch["part"].to_pylist(),
            batch["doc_id"].to_pylist(),
            doc_tokens,
            strict=True,
        )


def _may_contain(shard: dict, requested_ids: np.ndarray) -> bool:
    if shard["last_id"] is None:
        return False
    lower_index = (
        0
        if shard["first_id"] is None
        else np.searchsorted(requested_ids, shard["first_id"])
    )
    return lower_index < np.searchsorted(requested_ids, shard["last_id"], "right")


def _decode_frames(
    reader: FrameReader, shard_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    frames = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        frames = frames[
            pc.is_in(reader.doc_ids, pa.array(requested_ids)).to_numpy(
                zero_copy_only=False
            )
        ]
    for chunk in np.split(
        frames,
        np.flatnonzero(
            run_start_mask(reader.token_offsets[frames] // _TOKENS_PER_BATCH)
        ),
    )[1:]:
        lengths = reader.token_offsets[chunk + 1] - reader.token_offsets[chunk]
        ids = np.concatenate([reader.read(frame) for frame in chunk]).astype(np.int32)
        columns = [
            reader.doc_ids.take(chunk),
            shard_offset + reader.token_offsets[chunk],
            to_list_array(lengths_to_offsets(lengths), ids),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    sequence,
    xxhash64,
)

from landfall.functions.columns import unique_column_name
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import with_exclusive_cumsum
from landfall.session import session_settings
from landfall.sources.scratch import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but replace invalid UTF-8 with U+FFFD for character-level processing."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def row_key() -> Column:
    """Return a non-null row key that also distinguishes texts with a duplicate or null ``doc_id``."""
    return expr(
        "concat_ws(':', bigint(doc_id), hex(xxhash64(coalesce(string(text), ''))))"
    )


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times. Explodes in two stages so that a large count does not build a huge array."""
    chunk_size = 2**16
    index_col = unique_column_name(df, "first_copy")
    return (
        df.where(times > 0)
        .withColumn(index_col, explode(sequence(lit(1), times, lit(chunk_size))))
        .withColumn(
            index_col,
            explode(sequence(index_col, least(times, col(index_col) + chunk_size - 1))),
        )
        .drop(index_col)
    )


def apply_copy_counts(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Drop, keep or replicate the rows of ``docs`` according to ``copy_counts``.

    Only keys whose row count changes are joined, so the documents are not shuffled as long as there are few of them.

    Args:
        docs: The rows that the counts were computed for.
        key: Join key matching ``row_key`` in ``copy_counts``. Rows with the same key are interchangeable.
        copy_counts: One row per ``row_key``, with its input count ``rows`` and its total output count ``copies``.
    """
    key_col = unique_column_name(docs, "row_key")
    copies_col = unique_column_name(docs, "copies")
    keyed_docs = docs.withColumn(key_col, key)
    changes = materialize(copy_counts.where("copies != rows"))
    per_row_counts = changes.selectExpr("row_key", "if(rows = 1, copies, 0)").toDF(
        key_col, copies_col
    )
    duplicate_key_counts = (
        changes.where("rows > 1 AND copies > 0")
        .select("row_key", "copies")
        .toDF(key_col, copies_col)
    )
    docs_with_counts = join_lookup(keyed_docs, per_row_counts, [key_col])
    if duplicate_key_counts.count():
        docs_with_counts = docs_with_counts.union(
            join_lookup(
                keyed_docs, duplicate_key_counts, [key_col], "inner"
            ).dropDuplicates([key_col])
        )
    return repeat_rows(docs_with_counts, coalesce(copies_col, lit(1))).drop(
        key_col, copies_col
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each query's shuffle files when it finishes instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def broadcast_blocks(
    queries: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[Broadcast[pa.Table]]:
    """Broadcast a query set of any size in blocks, collecting each block lazily.

    A block can exceed ``block_bytes`` only by its last row. An empty query set yields one empty block.
    """
    queries_with_offsets = materialize(
        with_exclusive_cumsum(
            queries.withColumn("_order", xxhash64(*queries.columns)),
            ["_order"],
            row_bytes,
            "_before",
        )
    )
    for start in range(
        0, (queries_with_offsets.agg(F.max("_before")).first()[0] or 0) + 1, block_bytes
    ):
        block = (
            queries_with_offsets.where(
                col("_before").between(start, start + block_bytes - 1)
            )
            .select(*queries.columns)
            .toArrow()
        )
        if len(block) or not start:
            yield queries.sparkSession.sparkContext.broadcast(block.combine_chunks())


def search_blocks(
    blocks: Iterable[Broadcast[pa.Table]],
    search: Callable[[Broadcast[pa.Table]], DataFrame],
) -> list[DataFrame]:
    """Run ``search`` on each block, materializing the result and destroying the broadcast before fetching the next."""
    results = []
    for block in blocks:
        results.append(materialize(search(block)))
        block.destroy()
    return results

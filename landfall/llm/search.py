"""Exact top-k inner product search, using one ball tree per shard.

The vectors are never shuffled. Queries are broadcast in bounded blocks, and each task returns at most ``k`` rows
per query. Each query's current kth score is reused as a pruning threshold in two ways: a task carries it across
shards, and a first round over a small sample of the rows initialises it for all tasks in the second round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size, xxhash64

from landfall.llm.arrays import from_list_array, concat_ranges, row_indices
from landfall.llm.ball_tree import BallTree, TopK
from landfall.llm.tables import broadcast_blocks, search_blocks
from landfall.llm.tasks import map_partitions
from landfall.operators.joins import union_batches
from landfall.sources.scratch import materialize, materialized

# The first round samples one in this many rows.
_FIRST_ROUND_SIZE = 8

# Upper bound on component magnitude, to avoid overflowing a double when squaring.
_MAX_COMPONENT = 1e150


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its quantised ``vector``: ``floor(scale * x)`` per component, stored as doubles.

    Rows with a null id, a null ``embedding``, or a null or non-finite component are dropped.
    """
    scaled = f"transform(embedding, x -> {scale} * double(x))"
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform({scaled}, x -> rint(x) - if(rint(x) > x, 1, 0)) AS vector",
    ).where(f"vec_id IS NOT NULL AND forall(vector, x -> abs(x) < {_MAX_COMPONENT})")


@materialized
def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    leaf_rows: int = 128,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return the ``k`` rows with the highest inner product for each query, or all rows if there are fewer.

    Ties are broken by ascending ``vec_id``. Shorter vectors are zero-padded. Duplicate rows are
    separate candidates, and duplicate queries each get their own results.

    Args:
        vectors: The rows to search, as returned by :func:`quantise`.
        queries: The query vectors, with the same schema.
        k: Number of results per query.
        skip_own_id: Whether to exclude rows with the same id as the query.
        shard_rows: Maximum rows per tree.
        leaf_rows: Maximum rows per leaf.
        block_bytes: Size of each broadcast block of queries. Each block requires one pass over the rows.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_first_round = pmod(xxhash64("vec_id"), lit(_FIRST_ROUND_SIZE)) == 0
    rank_window = Window.partitionBy("slot").orderBy(desc("score"), "vec_id")

    def keep_top_k(candidates: DataFrame) -> DataFrame:
        return candidates.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )

    def run_round(
        df: DataFrame,
        block: Broadcast[pa.Table],
        thresholds: list[np.ndarray] | None = None,
    ) -> DataFrame:
        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            query_ids = block.value["vec_id"].to_numpy()
            query_matrix = _to_padded_matrix(block.value["vector"].combine_chunks())
            top_hits = TopK(len(query_matrix), k)
            if thresholds:
                top_hits.raise_bar(*thresholds)
            for batch in batches:
                for shard in (
                    batch.slice(start, shard_rows)
                    for start in range(0, len(batch), shard_rows)
                ):
                    tree = BallTree(
                        shard["vec_id"].to_numpy(),
                        _to_padded_matrix(shard["vector"], query_matrix.shape[1]),
                        leaf_rows,
                    )
                    tree.search(
                        query_matrix, query_ids if skip_own_id else None, top_hits
                    )
            query_idx, hit_idx = np.nonzero(top_hits.scores > np.iinfo(np.int64).min)
            yield [
                query_idx,
                query_ids[query_idx],
                top_hits.ids[query_idx, hit_idx],
                top_hits.scores[query_idx, hit_idx],
            ]

        return map_partitions(
            df, search_shards, "slot long, query_id long, vec_id long, score long"
        )

    def search_block(block: Broadcast[pa.Table]) -> DataFrame:
        first_round = materialize(
            keep_top_k(run_round(vectors.where(is_first_round), block))
        )
        kth_hits = (
            first_round.where(col("rank") == k)
            .select("slot", "score", "vec_id")
            .toArrow()
        )
        second_round = run_round(
            vectors.where(~is_first_round),
            block,
            [column.to_numpy() for column in kth_hits.columns],
        )
        return keep_top_k(first_round.drop("rank").union(second_round)).select(
            "query_id", "rank", "vec_id", "score"
        )

    blocks = broadcast_blocks(
        queries.select("vec_id", "vector"), 8 * (size("vector") + 2 * k), block_bytes
    )
    return union_batches(search_blocks(blocks, search_block))


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Components past ``width`` would only multiply zeros and are dropped."""
    lengths, values = from_list_array(vectors)
    matrix = np.zeros(
        (len(vectors), lengths.max(initial=0) if width is None else width)
    )
    columns = concat_ranges(0, lengths)
    in_bounds = columns < matrix.shape[1]
    matrix[row_indices(lengths)[in_bounds], columns[in_bounds]] = values.to_numpy()[
        in_bounds
    ]
    return matrix

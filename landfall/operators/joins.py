"""Join fact tables to lookup tables of unknown size, and union tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, width_bucket

from landfall.functions.columns import unique_column_name
from landfall.session import SHUFFLE_PARTITIONS_SETTING, run_concurrently
from landfall.sources.scratch import materialize

# Maximum measured size, in bytes, of a lookup table that can be broadcast.
BROADCAST_LIMIT_SETTING = "spark.landfall.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Keys with at least this share of the fact rows are salted across tasks. At most 1 / share keys can qualify.
HOT_KEY_SHARE = 0.002
MAX_SALT_BUCKETS = 1024


class Lookup(NamedTuple):
    """A lookup table and its equi-join keys. Null keys never match."""

    table: DataFrame
    keys: Sequence[str]


def join_lookups(
    facts: DataFrame, lookups: Sequence[Lookup], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to each lookup on its join keys, avoiding a shuffle of the facts where possible.

    Lookups keyed by shipper or carrier grow with the data, so none is assumed to be small. A lookup that may
    be too large to broadcast is measured. If it exceeds the limit, or the session disables broadcasts, the
    join falls back to a shuffle, with hot keys salted across many tasks.

    Args:
        facts: The large side of the join. Streams are not salted; join them to growing tables per micro-batch instead.
        lookups: The tables to join, in order.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    prepared_lookups = run_concurrently(facts.sparkSession, _prepare_lookup, lookups)
    hot_hashes_iter = iter(
        _find_hot_key_hashes(
            facts,
            [
                lookup.keys
                for lookup, can_broadcast in prepared_lookups
                if not can_broadcast
            ],
        )
    )
    joined = facts
    for (table, keys), can_broadcast in prepared_lookups:
        if can_broadcast:
            joined = joined.join(broadcast(table), list(keys), how)
        else:
            joined = _salted_join(joined, table, keys, how, next(hot_hashes_iter))
    return joined


def join_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a single lookup table. See :func:`join_lookups`."""
    return join_lookups(facts, [Lookup(table, keys)], how)


def _prepare_lookup(lookup: Lookup) -> tuple[Lookup, bool]:
    """Return the lookup, materialized if measuring it would cause costly recomputation, and whether it can be broadcast."""
    spark = lookup.table.sparkSession
    plan = lookup.table._jdf.queryExecution().optimizedPlan()
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if plan.stats().sizeInBytes() <= threshold:
        # The underlying files are small enough that Spark would broadcast the table without a hint.
        return lookup, True
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    materialized = (
        lookup.table
        if plan.nodeName() == "LogicalRelation"
        else materialize(lookup.table)
    )
    broadcast_limit = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        Lookup(materialized, lookup.keys),
        threshold >= 0 and _estimate_size_in_bytes(materialized) <= broadcast_limit,
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of the rows, which can be many times the compressed file size."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"8 * coalesce(array_size(`{name}`) + 2, 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = " + ".join(
        [f"{8 * (len(df.columns) + 1)}L", *string_sizes, *array_sizes]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _find_hot_key_hashes(
    facts: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Return the hot key hashes of each key set, using fixed-size sketches in one pass. May include false positives."""
    if facts.isStreaming or not key_sets:
        return [[] for _ in key_sets]
    hashes = facts.selectExpr(
        *(
            f"{_key_hash_expr(keys)} AS key_{index}"
            for index, keys in enumerate(key_sets)
        )
    )
    return list(hashes.freqItems(hashes.columns, HOT_KEY_SHARE).first())


def _salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Run a shuffle join, salting hot keys so that no single key can overload a task.

    The salt is derived from each fact row's ids and source partition, so it is deterministic across task
    retries. Only the lookup rows of hot keys are replicated for each salt value.
    """
    if not hot_hashes:
        return facts.join(table.hint("merge"), list(keys), how)
    # Salted keys are hash-partitioned, so several salts per task are needed for an even distribution.
    num_buckets = min(
        4 * int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        MAX_SALT_BUCKETS,
    )
    buckets_per_key = f"if({_key_hash_expr(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)}), {num_buckets}, 1)"
    id_columns = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in facts.dtypes
        if dtype == "bigint"
    )
    salt_inputs = ", ".join(["spark_partition_id()", *id_columns])
    salt_column = unique_column_name(facts, "_salt")
    salted_facts = facts.withColumn(
        salt_column, expr(f"pmod(hash({salt_inputs}), {buckets_per_key})")
    )
    cast_lookup = table.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    replicated_lookup = cast_lookup.withColumn(
        salt_column, expr(f"explode(sequence(0, {buckets_per_key} - 1))")
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, salt_column], how
    ).drop(salt_column)


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that equal keys are adjacent, salting hot keys across partitions. ``df`` is scanned twice."""
    (hot_hashes,) = _find_hot_key_hashes(df, [keys])
    key_hash = expr(_key_hash_expr(keys))
    spark = df.sparkSession
    salt = expr(
        f"if({_key_hash_expr(keys)} IN ({', '.join(map(str, hot_hashes or [0]))}), spark_partition_id(), 0)"
    )
    return df.repartition(
        2 * spark.sparkContext.defaultParallelism, key_hash, salt
    ).sortWithinPartitions(key_hash)


def prune_by_id_ranges(
    table: DataFrame, batch: DataFrame, id_column: str, num_ranges: int = 32
) -> DataFrame:
    """Filter ``table`` to a few id ranges that cover every id in ``batch``. ``batch`` is scanned twice.

    The range predicates are pushed down to the scan, so a table sorted by id skips data outside those ranges.
    """
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return table.where("false")
    bucket = width_bucket(
        id_column, lit(float(min_id)), lit(max_id + 1.0), lit(num_ranges)
    )
    id_ranges = (
        batch.dropna(subset=id_column)
        .groupBy(bucket)
        .agg(F.min(id_column), F.max(id_column))
        .collect()
    )
    return table.where(
        " OR ".join(
            f"{id_column} BETWEEN {start}L AND {end}L" for _, start, end in id_ranges
        )
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )

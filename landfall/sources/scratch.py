"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from landfall.session import run_concurrently, is_local
from landfall.sources.filesystem import TempFolder

_scratch_folders: list[TempFolder] = []
_table_folders: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)
_cache_ref_counts: Counter[int] = Counter()
_cache_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir``. Only local sessions default to a temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(TempFolder(spark, tempfile.gettempdir()).path)
    return spark.sparkContext.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> TempFolder:
    folder = TempFolder(spark, get_checkpoint_dir(spark))
    _scratch_folders.append(folder)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory that is retained until the application ends."""
    return f"{_create_scratch_folder(spark).path}/{name}"


def release_scratch() -> None:
    """Delete all scratch folders created so far. Call this between jobs in a long-running application.

    DataFrames from earlier jobs may still read from these folders, so write or collect them first.
    """
    while _scratch_folders:
        _scratch_folders.pop().remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back, using ``spark`` if given.

    Unlike a cached DataFrame, the result survives executor loss, supports column pruning, and has accurate
    size statistics for join planning. Its files are deleted when the enclosing :func:`scratch_scope` exits.
    """
    folder = _create_scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder.path}/rows")
    materialized_df = (
        (spark or df.sparkSession).read.schema(df.schema).parquet(f"{folder.path}/rows")
    )
    _table_folders[materialized_df] = folder
    return _register_in_current_scope(materialized_df)


def _register_in_current_scope(df: DataFrame) -> DataFrame:
    if (scoped_dfs := _scope.get()) is not None:
        scoped_dfs.append(df)
    return df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Release the DataFrames materialized inside the block on exit. Write any results before the block ends."""
    scoped_dfs: list[DataFrame] = []
    token = _scope.set(scoped_dfs)
    try:
        yield scoped_dfs
    finally:
        _scope.reset(token)
        release_materialized(*scoped_dfs)


def materialized[**Arguments](
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize the DataFrame it returns and release its intermediate results."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as scoped_dfs:
            result_df = build(*args, **kwargs)
            if result_df not in scoped_dfs:
                result_df = materialize(result_df)
            scoped_dfs.remove(result_df)
        return _register_in_current_scope(result_df)

    return wrapper


def materialize_all(
    spark: SparkSession, dfs_by_name: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize multiple DataFrames concurrently and return them keyed by name."""
    return dict(
        zip(
            dfs_by_name,
            run_concurrently(spark, materialize, dfs_by_name.values()),
            strict=True,
        )
    )


def collect_and_clean_shuffles(df: DataFrame) -> list[Row]:
    """Collect a small DataFrame and delete its shuffle files, which otherwise remain until garbage collection.

    Shuffle files that a cached DataFrame depends on are retained.
    """
    rows = df.collect()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return rows


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use this instead of :func:`materialize` when partitioning and row order must be preserved."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Partitions lost with an executor are recomputed.

    Spark shares one cache entry between equivalent plans, so the entry is reference-counted and
    unpersisted only when the last block using it exits.
    """
    plan_hash = df.semanticHash()
    with _cache_lock:
        if not _cache_ref_counts[plan_hash]:
            df.persist()
        _cache_ref_counts[plan_hash] += 1
    try:
        yield df
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                df.unpersist()

"""Incrementally updated tables with idempotent appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.columns import aliased_columns
from landfall.sources.tables import read_table_set, write_table_set
from landfall.sources.versions import ADDED_LABEL, Version, VersionedFolder

# Merges rows from multiple commits into one row per key, preserving the columns.
CombineFn = Callable[[DataFrame], DataFrame]

# Each commit writes a delta that is merged on read. After this many deltas, the next commit compacts them into a snapshot.
DELTAS_PER_SNAPSHOT = 16
_SNAPSHOT = "snapshot"


class LoadHistory:
    """A table's incremental loads, each committed atomically with the IDs of the inputs it ingested.

    A failed load commits neither rows nor IDs, so it is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: CombineFn | None = None,
        max_changes: int = DELTAS_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.combine = combine
        self.max_changes = max_changes

    def _read(self, table: str, versions: Sequence[Version]) -> DataFrame | None:
        if not versions:
            return None
        schema = read_table_set(self.spark, versions[-1].path)[table].schema
        return self.spark.read.schema(schema).parquet(
            *(f"{version.path}/{table}" for version in versions)
        )

    def logged(self, table: str) -> DataFrame | None:
        """Read ``ids`` or an extra table across all committed loads, or return ``None`` if there are none."""
        return self._read(table, self.folder.versions())

    def rows(self) -> DataFrame | None:
        """Read the table as of the latest committed load, or return ``None`` if there is none."""
        versions = self.folder.live_versions()
        df = self._read("rows", versions)
        return self.combine(df) if self.combine and len(versions) > 1 else df

    def record(
        self, rows: DataFrame, ids: DataFrame, **extra_tables: DataFrame
    ) -> None:
        """Commit a load. A load with no IDs is skipped, unless it is the first, which initialises the table."""
        versions = self.folder.live_versions()
        label = ADDED_LABEL
        if versions and ids.isEmpty():
            return
        if self.combine and len(versions) > self.max_changes:
            rows = self.combine(rows.unionByName(self._read("rows", versions)))
            label = _SNAPSHOT
        with self.folder.publish(label) as version_dir:
            write_table_set(
                self.spark, {"rows": rows, "ids": ids, **extra_tables}, version_dir
            )


def keep_latest_per_key(keys: Sequence[str]) -> CombineFn:
    """Return a :class:`StreamTable` combine function that keeps each key's row from the latest micro-batch."""

    def combine(df: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"max_by({name}, batch_id)" for name in df.columns if name not in keys
        }
        return df.groupBy(*keys).agg(*aliased_columns(**agg_exprs))

    return combine


def aggregate_per_key(keys: Sequence[str], **agg_functions: str) -> CombineFn:
    """Return a :class:`StreamTable` combine function that aggregates each column by key, for example with ``sum``."""
    agg_exprs = {
        name: f"{function}({name})"
        for name, function in {**agg_functions, "batch_id": "max"}.items()
    }
    return lambda df: df.groupBy(*keys).agg(*aliased_columns(**agg_exprs))


class StreamTable:
    """A streaming sink table written once per micro-batch. Appends by default, or upserts if ``combine`` is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn | None = None,
        max_changes: int = DELTAS_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.combine = combine
        self.max_changes = max_changes

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            *(v.path for v in versions)
        )

    def holds(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed, as can happen when it is replayed after a restart."""
        versions = self.folder.versions()
        return bool(versions) and int(versions[-1].label.rpartition("-")[2]) >= batch_id

    def read(self) -> DataFrame:
        """Read the current table, which is empty until the first micro-batch is committed."""
        versions = self.folder.live_versions()
        df = self._scan(versions)
        return (self.combine(df) if self.combine and len(versions) > 1 else df).select(
            *df.columns[:-1]
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it is already committed. ``changes`` must have at most one row per key."""
        if self.holds(batch_id):
            return
        versions = self.folder.live_versions()
        label = ADDED_LABEL
        df = changes.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if self.combine and len(versions) > self.max_changes:
            df = self.combine(df.unionByName(self._scan(versions)))
            label = _SNAPSHOT
        with self.folder.publish(f"{label}-{batch_id}") as version_dir:
            df.write.parquet(version_dir)

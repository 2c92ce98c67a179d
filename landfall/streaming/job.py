"""Base classes for streaming jobs, covering output layout, startup and checkpoint recovery."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.session import session_settings
from landfall.sources.incremental import CombineFn, StreamTable
from landfall.sources.scratch import materialize, scratch_scope

# State is never evicted without watermarks, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


def _get_unset_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings that are not already set on the session."""
    return {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }


class StreamingJob(ABC):
    """A streaming query and the output table it maintains.

    The table and the checkpoint are both stored under ``output``. Restarting a job with the same ``output``
    resumes from the checkpoint, and an interrupted micro-batch is applied exactly once.

    Attributes:
        source: Name of the input table to stream.
    """

    source: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)
        self.table_path = f"{output}/table"
        self.checkpoint_path = f"{output}/checkpoint"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def _sink(self, results_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the output table."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last committed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or, by default, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._sink(self.transform(stream_df)).option(
            "checkpointLocation", self.checkpoint_path
        )
        # The query copies the session config at startup, so the overrides are only needed until then.
        with _START_LOCK, session_settings(
            self.spark, _get_unset_state_settings(self.spark)
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.table()


class AppendingJob(StreamingJob):
    """Appends results through Spark's file sink, whose metadata log hides files from uncommitted batches."""

    def _sink(self, results_df: DataFrame) -> DataStreamWriter:
        return results_df.writeStream.format("parquet").option("path", self.table_path)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


class UpdatingJob(StreamingJob):
    """Applies the updates from a streaming aggregation to a :class:`StreamTable` using ``foreachBatch``.

    :meth:`changed_rows` receives a materialized micro-batch rather than a stream, so its joins can use
    size statistics, salting and pruning.

    Attributes:
        schema: DDL schema of the stored table.
    """

    schema: str
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, combine_fn: CombineFn | None = None
    ):
        super().__init__(spark, output)
        self.stored = StreamTable(spark, self.table_path, self.schema, combine_fn)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to write for one micro-batch of :meth:`transform` output."""
        return batch_df

    def _sink(self, results_df: DataFrame) -> DataStreamWriter:
        @scratch_scope()
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Even a replayed micro-batch must be fully computed so that Spark commits its state.
            materialized_df = materialize(batch_df, self.spark)
            if not self.stored.holds(batch_id):
                self.stored.apply(self.changed_rows(materialized_df), batch_id)

        return results_df.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )

    def table(self) -> DataFrame:
        return self.stored.read()

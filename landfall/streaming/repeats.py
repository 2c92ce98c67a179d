"""Streaming deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from landfall.functions.columns import aliased_columns


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, so a producer stuck in a retry loop
    cannot cause shuffle skew. ``current_timestamp`` is constant within a micro-batch and unchanged on replay.
    """
    return (
        stream_df.withColumn("_seen", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(*aliased_columns(_is_new="min(_seen) = max(_seen)"))
        .where("_is_new")
        .drop("_is_new")
    )

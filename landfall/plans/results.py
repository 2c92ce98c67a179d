"""Helpers for what jobs return and where they write."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.milestones import Milestone
from landfall.models.inputs import NoTrainingRows
from landfall.operators.joins import union_batches
from landfall.session import Result, run_concurrently
from landfall.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """The caller's output location, or scratch space for a trial run."""
    return new_scratch_path(spark, "output") if output is None else str(output)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A table of facts about a fitted model, such as its coefficients or its loss per epoch."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def return_empty_if_untrainable(schema: str) -> Callable[[Job], Job]:
    """Make a job return no rows, with a warning, if the data leaves it nothing to fit on."""

    def decorate(job: Job) -> Job:
        @wraps(job)
        def guarded(spark: SparkSession, *args, **options) -> DataFrame:
            try:
                return job(spark, *args, **options)
            except NoTrainingRows as reason:
                logger.warning("%s has no result: %s", job.__name__, reason)
                return spark.createDataFrame([], schema)

        return guarded

    return decorate


def map_trainable_milestones(
    spark: SparkSession,
    milestones: Sequence[Milestone],
    work: Callable[[Milestone], Result],
) -> list[Result]:
    """Do the work for all milestones side by side, passing over those that have no training rows."""

    def attempt(milestone: Milestone) -> list[Result]:
        try:
            return [work(milestone)]
        except NoTrainingRows:
            logger.warning(
                "Milestone %s has no training rows and is skipped", milestone.name
            )
            return []

    results = [
        result
        for attempted in run_concurrently(spark, attempt, milestones)
        for result in attempted
    ]
    if not results:
        raise NoTrainingRows("No milestone has rows to fit on")
    return results


def union_trainable_milestones(
    spark: SparkSession,
    milestones: Sequence[Milestone],
    work: Callable[[Milestone], DataFrame],
) -> DataFrame:
    """The rows that :func:`for_trainable` yields for each milestone, as one table."""
    return union_batches(map_trainable_milestones(spark, milestones, work))

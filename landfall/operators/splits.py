"""Train/test splits, cross-validation folds and recency weighting."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, when

from landfall.functions.columns import aliased_columns
from landfall.milestones import MILESTONES, milestone_case_sql

DAYS_PER_YEAR = 365
SEED = 1992

IS_TRAIN = "part = 'train'"
IS_TEST = "part = 'test'"

_HASH_BUCKETS = 1 << 40


def _date_literal(epoch_day: int | None) -> str:
    return f"date_from_unix_date({'NULL' if epoch_day is None else epoch_day})"


def _cutoff_day_expr(max_day_expr: str, days: int, cutoff: datetime.date | None) -> str:
    return (
        f"{max_day_expr} - {days}"
        if cutoff is None
        else f"unix_date(DATE '{cutoff.isoformat()}')"
    )


def time_split(
    df: DataFrame,
    date_col: str = "unload",
    days: int = DAYS_PER_YEAR,
    per_milestone: bool = False,
    cutoff: datetime.date | None = None,
) -> DataFrame:
    """Add ``cutoff`` and ``part``: ``train`` before the cutoff, otherwise ``test``.

    The cutoff defaults to the latest ``date_col`` minus ``days``, either globally or ``per_milestone``.
    It is computed eagerly in a separate pass, so materialize ``df`` if it is expensive to recompute.
    """
    group_filters = (
        {m.name: f"milestone = '{m.name}'" for m in MILESTONES}
        if per_milestone
        else {"all": "true"}
    )
    cutoff_aggs = {
        name: _cutoff_day_expr(
            f"max(unix_date({date_col})) FILTER (WHERE {condition})", days, cutoff
        )
        for name, condition in group_filters.items()
    }
    cutoff_literals = {
        name: _date_literal(day)
        for name, day in df.agg(*aliased_columns(**cutoff_aggs))
        .first()
        .asDict()
        .items()
    }
    cutoff_expr = (
        milestone_case_sql(lambda m: cutoff_literals[m.name])
        if per_milestone
        else cutoff_literals["all"]
    )
    return df.selectExpr(
        "*",
        f"{cutoff_expr} AS cutoff",
        f"if({date_col} < {cutoff_expr}, 'train', 'test') AS part",
    )


def apply_recency_weights(
    df: DataFrame, cutoff: datetime.date | None = None, days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Filter to rows unloaded before the cutoff and add ``weight``: 2 for their most recent ``days``, otherwise 1.

    The cutoff defaults to the latest unload date minus ``days``. One pass collects the distinct unload dates,
    at most one per calendar day, to derive both thresholds, which are then pushed down to the scan of ``df``
    as literals.
    """
    date_aggs = aliased_columns(
        days="collect_set(unix_date(unload))",
        cutoff=_cutoff_day_expr("max(unix_date(unload))", days, cutoff),
    )
    last_train_date = _date_literal(
        df.agg(*date_aggs)
        .selectExpr("array_max(filter(days, day -> day < cutoff))")
        .first()[0]
    )
    return df.where(f"unload <= {last_train_date}").withColumn(
        "weight", expr(f"if(unload > {last_train_date} - {days}, 2, 1)")
    )


def recency_weighted_split(
    df: DataFrame,
    date_col: str = "ata",
    test_days: int = 14,
    double_weight_days: int = 100,
) -> DataFrame:
    """Hold out the last ``test_days`` as the test set and give recent training rows double weight.

    Adds ``part`` and ``weight``: 0 for test rows, 2 for training rows less than ``double_weight_days`` older
    than the latest row, otherwise 1.
    """
    weight_expr = f"CASE WHEN {IS_TEST} THEN 0 WHEN {date_col} > cutoff - {double_weight_days - test_days} THEN 2 ELSE 1 END"
    return (
        time_split(df, date_col, test_days)
        .withColumn("weight", expr(weight_expr))
        .drop("cutoff")
    )


def deterministic_uniform(key_col: str, salt: str, seed: int = SEED) -> Column:
    """Hash ``key_col`` to a uniform value in [0, 1) that is stable across task retries and repartitioning.

    Different salts produce independent values.
    """
    return expr(
        f"pmod(xxhash64({seed}L, '{salt}', {key_col}), {_HASH_BUCKETS}) / {_HASH_BUCKETS}"
    )


def random_split(
    df: DataFrame,
    test_fraction: float = 0.3,
    seed: int = SEED,
    key_col: str = "record_id",
) -> DataFrame:
    """Add ``part``: ``test`` for a reproducible random ``test_fraction`` of the rows, otherwise ``train``."""
    return df.withColumn(
        "part",
        when(
            deterministic_uniform(key_col, "test", seed) < test_fraction, "test"
        ).otherwise("train"),
    )


def with_fold(
    df: DataFrame, num_folds: int, seed: int = SEED, key_col: str = "record_id"
) -> DataFrame:
    """Add ``fold``, a reproducible random fold index from 0 to ``num_folds - 1``."""
    return df.withColumn(
        "fold",
        floor(deterministic_uniform(key_col, "fold", seed) * num_folds).cast("int"),
    )

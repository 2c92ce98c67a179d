"""Helpers for building select and aggregate expression lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

Expression = str | Column


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression string to a Column. A Column is returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def aliased_columns(**expressions: Expression) -> list[Column]:
    """Convert ``name=expression`` pairs to aliased columns, preserving their order."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, however many downstream filters reference it.

    Catalyst pushes a filter through a projection by inlining the projected expression into every
    predicate that references it. It does not push such filters through a generator, and exploding a
    one-element array yields exactly one row per input row.
    """
    return explode(array(expression))

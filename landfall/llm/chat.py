"""Format conversations for training, with per-turn spans and a loss mask.

Turns are ordered by ``turn`` with nulls last, then by role and text. A null role or text is treated as empty,
duplicate rows are kept as separate turns, and all rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from landfall.llm.chat_templates import Template, Turn, chatml, compute_layout
from landfall.llm.tasks import map_partitions
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import with_exclusive_cumsum
from landfall.sources.scratch import materialize

_PART_SCHEMA = """
    conv_id long, part long, text string,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,
    loss_mask array<struct<start: int, end: int>>, rewritten_at int
"""
_PARTS_PER_BATCH = 256
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]


def format_conversations(
    df: DataFrame,
    template: Template = chatml,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
    context_turns: int = 2,
) -> DataFrame:
    """Render every conversation and locate its turns with :func:`landfall.llm.chat_templates.compute_layout`.

    A conversation with more than ``part_turns`` turns is split into parts that separate tasks can render. Each
    part is rendered with the conversation's first turns and the immediately preceding turns as context.
    Concatenating the parts reproduces the full rendering unless the template depends on turns outside that context.

    Args:
        df: One row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.
        template: Any function from turns to text.
        trained_roles: Roles whose text is included in the loss mask. Template markup is never included.
        part_turns: Maximum number of turns per part.
        context_turns: Number of initial turns, and of preceding turns, used as context for each later part.

    Returns:
        ``conv_id``, ``part`` (0-based), the rendered ``text``, the spans of its ``turns``, the ``loss_mask`` as
        spans, ``rewritten_at`` (the part's first turn at which the template changed earlier output, else null)
        and ``is_whole`` (true if the conversation was not split).
    """
    if not 0 <= 2 * context_turns <= part_turns or part_turns < 1:
        raise ValueError("part_turns must be positive and at least twice context_turns")
    turns = df.selectExpr(
        "coalesce(string(conv_id), '') AS conv_key",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(make_valid_utf8(string(role)), '') AS role",
        "coalesce(make_valid_utf8(string(text)), '') AS text",
    )
    long_convs = materialize(
        turns.groupBy("conv_key")
        .agg(count("*").alias("n"))
        .where(col("n") > part_turns)
    )
    render = partial(_render_parts, template=template, trained_roles=trained_roles)

    def format_parts(
        assigned_turns: DataFrame, sort_cols: list[str], is_whole: bool
    ) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct(*sort_cols, "is_context")))
        parts = assigned_turns.groupBy("conv_key", "part").agg(
            sorted_turns.alias("turns")
        )
        fields = (
            "try_cast(conv_key AS bigint)",
            "part",
            "turns.role",
            "turns.text",
            "turns.is_context",
        )
        return map_partitions(
            parts.selectExpr(*fields), render, _PART_SCHEMA
        ).withColumn("is_whole", lit(is_whole))

    short_conv_turns = join_lookup(
        turns, long_convs, ["conv_key"], "left_anti"
    ).selectExpr("*", "0L AS part", "false AS is_context")
    unsplit_df = format_parts(short_conv_turns, _TURN_ORDER, True)
    if not long_convs.count():
        return unsplit_df
    long_conv_turns = _assign_turns_to_parts(
        turns, long_convs, part_turns, context_turns
    )
    return unsplit_df.union(
        format_parts(long_conv_turns, ["place", "role", "text"], False)
    )


def _assign_turns_to_parts(
    turns: DataFrame, long_convs: DataFrame, part_turns: int, context_turns: int
) -> DataFrame:
    """Assign each turn of a long conversation to a part, and replicate it to every part that needs it as context."""
    offsets = with_exclusive_cumsum(long_convs, ["conv_key"], col("n"), "offset")
    # Break ties by input partition id, so that duplicate rows can be spread across tasks.
    joined = join_lookup(turns, offsets, ["conv_key"], "inner").withColumn(
        "origin", spark_partition_id()
    )
    numbered = with_exclusive_cumsum(
        joined, ["conv_key", *_TURN_ORDER, "origin"], lit(1), "before"
    )
    last_part = f"if(place < {context_turns}, n - 1, least(place + {context_turns}, n - 1)) DIV {part_turns}"
    return (
        numbered.withColumn("place", expr("before - offset"))
        .withColumn(
            "part", expr(f"explode(sequence(place DIV {part_turns}, {last_part}))")
        )
        .withColumn("is_context", expr(f"part > place DIV {part_turns}"))
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    template: Template,
    trained_roles: Collection[str],
) -> Iterator[list]:
    def render(
        conv_id: int | None,
        part: int,
        roles: list[str],
        texts: list[str],
        is_context: list[bool],
    ) -> tuple:
        turns = list(map(Turn, roles, texts))
        n_context = sum(is_context)
        layout = compute_layout(template, turns[n_context:], turns[:n_context])
        trained_spans = (
            span
            for span in layout.turns
            if span.role in trained_roles and span.text_start is not None
        )
        loss_mask = [(span.text_start, span.text_end) for span in trained_spans]
        return conv_id, part, layout.text, layout.turns, loss_mask, layout.rewritten_at

    for batch in batches:
        for start in range(0, len(batch), _PARTS_PER_BATCH):
            columns = (
                column.to_pylist()
                for column in batch.slice(start, _PARTS_PER_BATCH).columns
            )
            yield list(map(list, zip(*map(render, *columns), strict=True)))

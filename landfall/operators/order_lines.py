"""Deduplication of re-sent records to the latest version of each order line."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from landfall.functions.columns import aliased_columns
from landfall.functions.text import is_present

ORDER_LINE_KEY = ("customer", "booking_number", "po_number", "equipment_number")


def build_order_lines(records: DataFrame) -> DataFrame:
    """Deduplicate a set of records into order lines; see :func:`merge_lines`."""
    return merge_lines(
        records.selectExpr("*", "1L AS versions", "record_id AS first_record_id")
    )


def merge_lines(lines: DataFrame) -> DataFrame:
    """Merge order lines built from disjoint sets of records. The merge is commutative and associative.

    Each line keeps its latest record by ``exported_at``, breaking ties by highest ``record_id``, along with its
    ``versions`` count and ``first_record_id``. Records with an incomplete key remain separate lines.
    Uses an aggregation instead of a window, so heavily duplicated keys are partially aggregated before the shuffle.
    """
    fallback_key = when(
        ~reduce(and_, map(is_present, ORDER_LINE_KEY)), col("record_id")
    )
    version_aggs = {
        "versions": "sum(versions)",
        "first_record_id": "min(first_record_id)",
    }
    payload_cols = [
        column
        for column in lines.columns
        if column not in (*ORDER_LINE_KEY, *version_aggs)
    ]
    latest_expr = (
        f"max_by(struct({', '.join(payload_cols)}), struct(exported_at, record_id))"
    )
    output_cols = (
        f"latest.{column}" if column in payload_cols else column
        for column in lines.columns
    )
    return (
        lines.groupBy(*ORDER_LINE_KEY, fallback_key)
        .agg(*aliased_columns(latest=latest_expr, **version_aggs))
        .selectExpr(*output_cols)
    )

"""Data profiling for extracts and shipments. Each profile scans its table once, regardless of the number of fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, hll_sketch_agg, lit

from landfall.functions.columns import evaluate_once, aliased_columns
from landfall.functions.dates import parse_extract_date
from landfall.functions.numeric import weighted_mean, whole_number_bin
from landfall.functions.text import null_if_missing, route_key
from landfall.milestones import LANE_COLUMNS
from landfall.operators.cleaning import MONTH_FIRST
from landfall.operators.csv_lines import with_fields
from landfall.operators.distributions import quantile_from_counts, value_counts
from landfall.operators.joins import join_lookup, union_batches
from landfall.operators.ranking import compute_quantiles_from_counts
from landfall.sources.scratch import materialize

# 2 ** 14 registers per sketch give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def _unpivot_fields(
    df: DataFrame, fields: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(list(id_cols), list(fields), "field", "value")


def _count_values_per_field(
    unpivoted_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count values per field, adding a zero-count row for each field so that an empty table still has a profile."""
    zero_counts = unpivoted_df.sparkSession.range(1, numPartitions=1).select(
        *aliased_columns(field=explode(lit(list(fields))), n="0L")
    )
    return union_batches([value_counts(unpivoted_df, "field", "value"), zero_counts])


def _value_summary_aggregates() -> list[Column]:
    """Build aggregates over string value counts: the narrowest inferred type and null, non-null and distinct counts."""
    inferred_type = r"""CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(value RLIKE r'^[+-]?\d+\z') THEN 'integer'
        WHEN bool_and(value RLIKE r'^[+-]?\d+(\.\d+)?\z') THEN 'double'
        ELSE 'string'
    END"""
    return aliased_columns(
        inferred_type=inferred_type,
        missing="sum(nvl2(value, 0, n))",
        present="sum(nvl2(value, n, 0))",
        distinct_values="count(value)",
    )


def profile_text_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile each string field: narrowest inferred type, missing and distinct counts, and maximum length."""
    unpivoted_df = _unpivot_fields(records, fields).withColumn(
        "value", null_if_missing("value")
    )
    max_length_agg = aliased_columns(max_length="max(length(value))")
    return (
        _count_values_per_field(unpivoted_df, fields)
        .groupBy("field")
        .agg(*_value_summary_aggregates(), *max_length_agg)
    )


def profile_csv_lines(lines: DataFrame) -> DataFrame:
    """Profile each column of each CSV file: inferred type, missing and distinct counts, and exact numeric statistics.

    Lines that are empty, have malformed quoting or differ from the header in field count only contribute to
    ``bad_lines``. A file without a parseable header yields no rows. Lines are split once and immediately
    aggregated to value counts.
    """
    column_keys = ["file_id", "position"]
    headers = materialize(
        with_fields(lines.where("line_no = 1")).select("file_id", "fields").dropna()
    )
    header_widths = headers.selectExpr("file_id", "size(fields) AS width")
    # Malformed lines are counted at position 0.
    counts = materialize(
        with_fields(
            join_lookup(lines.where("line_no > 1"), header_widths, ["file_id"], "inner")
        )
        .selectExpr("file_id", "fields", "array_size(fields) <=> width AS is_sound")
        .selectExpr(
            "file_id",
            "is_sound",
            "posexplode(if(is_sound, fields, array(''))) AS (place, value)",
        )
        .transform(
            value_counts,
            "file_id",
            *aliased_columns(
                position="place + int(is_sound)", value=null_if_missing("value")
            ),
        )
    )
    summaries = materialize(
        counts.groupBy(*column_keys).agg(*_value_summary_aggregates())
    )
    numeric_columns_df = summaries.where(
        "inferred_type IN ('integer', 'double')"
    ).select(*column_keys)
    raw_numeric_counts = join_lookup(
        counts.dropna(), numeric_columns_df, column_keys, "left_semi"
    )
    numeric_counts = raw_numeric_counts.withColumn(
        "value", col("value").try_cast("double")
    )
    numeric_stats = numeric_counts.groupBy(*column_keys).agg(
        *aliased_columns(
            min_value="min(value)",
            mean=weighted_mean("value", "n"),
            max_value="max(value)",
        )
    )
    quartiles = compute_quantiles_from_counts(
        numeric_counts, column_keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    bad_line_counts = summaries.where("position = 0").selectExpr(
        "file_id", "missing AS bad_lines"
    )
    defaults = {
        "bad_lines": 0,
        "inferred_type": "empty",
        "missing": 0,
        "present": 0,
        "distinct_values": 0,
    }
    return (
        headers.selectExpr("file_id", "posexplode(fields) AS (place, name)")
        .withColumn("position", col("place") + 1)
        .join(
            summaries.join(numeric_stats, column_keys, "left").join(
                quartiles, column_keys, "left"
            ),
            column_keys,
            "left",
        )
        .join(bad_line_counts, "file_id", "left")
        .fillna(defaults)
        .select(
            *column_keys,
            "name",
            *defaults,
            "min_value",
            "q1",
            "median",
            "mean",
            "q3",
            "max_value",
        )
    )


def profile_measures(shipments: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    """Profile each whole-day measure: null count, range, exact quartiles and mean."""
    agg_exprs = aliased_columns(
        present="sum(nvl2(value, n, 0))",
        missing="sum(nvl2(value, 0, n))",
        min_value="min(value)",
        q1=quantile_from_counts("value", 0.25),
        median=quantile_from_counts("value", 0.5),
        mean=weighted_mean("value", "n"),
        q3=quantile_from_counts("value", 0.75),
        max_value="max(value)",
    )
    counts = _count_values_per_field(
        _unpivot_fields(shipments, measure_names), measure_names
    )
    return (
        counts.groupBy("field")
        .agg(*agg_exprs)
        .withColumnsRenamed({"field": "measure", "present": "n"})
    )


def profile_date_coverage(extracts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile each date field per batch: missing, parsed and unparseable counts, and the date range.

    Values are counted first, so each distinct string is parsed once.
    """
    agg_exprs = aliased_columns(
        missing="sum(nvl2(text, 0, n))",
        parsed="sum(nvl2(date, n, 0))",
        unreadable="sum(if(text IS NOT NULL AND date IS NULL, n, 0))",
        earliest="string(min(date))",
        latest="string(max(date))",
    )
    return (
        value_counts(
            _unpivot_fields(extracts, fields, ["batch"]),
            "batch",
            "field",
            *aliased_columns(text="left(value, 10)"),
        )
        .withColumn("text", null_if_missing("text"))
        .withColumn("date", evaluate_once(parse_extract_date("text", MONTH_FIRST)))
        .groupBy("batch", "field")
        .agg(*agg_exprs)
    )


def count_records(
    extracts: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count records grouped by ``by`` and the raw ``fields``, normalizing missing field values to null."""
    normalized_cols = aliased_columns(
        **{field: null_if_missing(field) for field in fields}
    )
    return extracts.groupBy(*by, *normalized_cols).agg(
        *aliased_columns(records="count(*)")
    )


def count_field_values(extracts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count records per batch, field and distinct value."""
    return count_records(
        _unpivot_fields(extracts, fields, ["batch"]), ["value"], by=["batch", "field"]
    )


def compute_lane_volumes(extracts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Count raw records per lane and assign each lane an equal-width bin between the minimum and maximum count."""
    lane_counts = materialize(count_records(extracts, LANE_COLUMNS).dropna())
    count_range = lane_counts.selectExpr(
        "struct(min(records) AS low, max(records) AS high)"
    ).scalar()
    size_bin = whole_number_bin("records", "extent.low", "extent.high", num_bins)
    return lane_counts.withColumn("extent", count_range).select(
        *lane_counts.columns, *aliased_columns(size_bin=size_bin)
    )


def compute_network_cardinality(shipments: DataFrame) -> DataFrame:
    """Return one row with the record count and exact distinct route, carrier and shipper counts, including null."""
    agg_exprs = aliased_columns(
        records="count(*)",
        routes="count(DISTINCT struct(route_key))",
        carriers="count(DISTINCT struct(carrier))",
        shippers="count(DISTINCT struct(shipper))",
    )
    return shipments.withColumn("route_key", route_key()).agg(*agg_exprs)


def estimate_distinct_counts(extracts: DataFrame, by: str, **fields: str) -> DataFrame:
    """Estimate distinct counts per ``by`` group, plus a grand total row where ``by`` is null.

    The total row merges the groups' HyperLogLog sketches, so the table is scanned once and values shared
    between groups are not double-counted.

    Args:
        extracts: Raw records.
        by: The grouping column.
        fields: Mapping of output column name to the raw field to count.
    """
    sketches = {
        name: hll_sketch_agg(null_if_missing(field), SKETCH_PRECISION)
        for name, field in fields.items()
    }
    estimates = {
        name: f"coalesce(hll_sketch_estimate(hll_union_agg({name})), 0)"
        for name in fields
    }
    agg_exprs = aliased_columns(records="coalesce(sum(records), 0)", **estimates)
    group_sketches = extracts.groupBy(by).agg(
        *aliased_columns(records="count(*)", **sketches)
    )
    return union_batches(
        [group_sketches.groupBy(by).agg(*agg_exprs), group_sketches.agg(*agg_exprs)]
    )

"""Lane-level statistics and lane-normalized shipment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.columns import Expression, aliased_columns
from landfall.functions.dates import calendar_parts
from landfall.functions.numeric import student_two_sided_p, weighted_mean, weighted_std
from landfall.functions.shipments import measure_columns
from landfall.milestones import LANE_COLUMNS
from landfall.operators.distributions import (
    quantile_from_counts,
    histogram,
    value_counts,
)
from landfall.operators.joins import Lookup, join_lookup, join_lookups

LEGS = ("to_receipt", "poo", "route", "pod", "total")
SAILING_KEY = (*LANE_COLUMNS, "etd", "atd", "eta", "ata")
MIN_RANKED_SAILINGS = 5

_ON_SCHEDULE = "coalesce(atd = etd, false)"
_ZSCORE = "if(std = 0, 0D, (y_depart - mean) / std)"


def summarize_lanes(shipments: DataFrame, duration_col: str = "y_depart") -> DataFrame:
    """Compute the record count and a duration's mean, standard deviation, exact median and non-zero count per lane."""
    agg_exprs = aliased_columns(
        records="sum(n)",
        mean=weighted_mean(duration_col, "n"),
        std=weighted_std(duration_col, "n"),
        median=quantile_from_counts(duration_col, 0.5),
        nonzero=f"sum(if({duration_col} = 0, 0, n))",
    )
    return (
        value_counts(shipments.dropna(subset=LANE_COLUMNS), *LANE_COLUMNS, duration_col)
        .groupBy(*LANE_COLUMNS)
        .agg(*agg_exprs)
    )


def with_lane_zscore(shipments: DataFrame) -> DataFrame:
    """Add ``zscore`` and ``on_schedule``, dropping shipments whose lane has a null standard deviation."""
    valid_shipments = shipments.dropna(subset=[*LANE_COLUMNS, "y_depart"])
    lane_stats = (
        summarize_lanes(valid_shipments)
        .where("std IS NOT NULL")
        .select(*LANE_COLUMNS, "mean", "std")
    )
    score_cols = aliased_columns(zscore=_ZSCORE, on_schedule=_ON_SCHEDULE)
    return join_lookup(valid_shipments, lane_stats, LANE_COLUMNS, "inner").select(
        *shipments.columns, *score_cols
    )


def count_zscores(shipments: DataFrame, **group_exprs: Expression) -> DataFrame:
    """Compute the z-scores of :func:`with_lane_zscore` as counts ``n`` per lane, value and group, in a single pass."""
    return (
        value_counts(
            shipments.dropna(subset=[*LANE_COLUMNS, "y_depart"]),
            *LANE_COLUMNS,
            "y_depart",
            *aliased_columns(**group_exprs),
        )
        .withColumns(
            {
                "mean": weighted_mean("y_depart", "n", LANE_COLUMNS),
                "std": weighted_std("y_depart", "n", LANE_COLUMNS),
            }
        )
        .where("std IS NOT NULL")
        .selectExpr(*group_exprs, f"{_ZSCORE} AS zscore", "n")
    )


def compute_zscore_histogram(shipments: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute histograms of transit time z-scores for on-schedule and off-schedule departures."""
    return histogram(
        count_zscores(shipments, on_schedule=_ON_SCHEDULE),
        "zscore",
        ["on_schedule"],
        num_bins,
    )


def compute_seasonal_trend(shipments: DataFrame) -> DataFrame:
    """Compute the mean transit time z-score per ISO week and per quarter of each departure year."""
    return (
        count_zscores(shipments, **calendar_parts("atd", "year", "week", "quarter"))
        .unpivot(["year", "zscore", "n"], ["week", "quarter"], "grain", "period")
        .groupBy("grain", "year", "period")
        .agg(*aliased_columns(n="sum(n)", mean_z="sum(n * zscore) / sum(n)"))
        .withColumn(
            "position",
            expr("row_number() OVER (PARTITION BY grain, year ORDER BY period)"),
        )
        .select("grain", "year", "period", "position", "n", "mean_z")
    )


def two_sample_ttest(
    counts: DataFrame, value_col: str, flag_col: str, min_p_value: float = 1e-6
) -> DataFrame:
    """Run a two-sided, pooled-variance t-test between rows where ``flag_col`` is true and rows where it is false.

    Args:
        counts: Value counts, with each value's frequency in ``n``.
        value_col: The column to compare.
        flag_col: A boolean column that defines the two samples.
        min_p_value: P-values below this threshold are reported as 0.
    """

    def build_moment_exprs(suffix: str, condition: str) -> dict[str, str]:
        def with_filter(agg_expr: str) -> str:
            return f"{agg_expr} FILTER (WHERE {condition})"

        sample_size = with_filter("sum(n)")
        total = with_filter(f"sum(n * {value_col})")
        is_constant = (
            f"{with_filter(f'min({value_col})')} = {with_filter(f'max({value_col})')}"
        )
        sum_of_squares = f"{with_filter(f'sum(n * {value_col} * {value_col})')} - pow({total}, 2) / {sample_size}"
        return {
            f"n_{suffix}": f"coalesce({sample_size}, 0)",
            f"mean_{suffix}": f"{total} / {sample_size}",
            f"squares_{suffix}": f"if({is_constant}, 0D, greatest({sum_of_squares}, 0D))",
        }

    pooled_variance = "try_divide(squares_on + squares_off, df)"
    t_statistic = f"try_divide(mean_on - mean_off, sqrt({pooled_variance} * (try_divide(1, n_on) + try_divide(1, n_off))))"
    return (
        counts.agg(
            *aliased_columns(
                **build_moment_exprs("on", flag_col),
                **build_moment_exprs("off", f"NOT {flag_col}"),
            )
        )
        .selectExpr("*", "n_on + n_off - 2 AS df")
        .selectExpr("n_on", "n_off", "mean_on", "mean_off", "df", f"{t_statistic} AS t")
        .withColumn("p_value", student_two_sided_p("t", "df"))
        .withColumn("p_value", expr(f"if(p_value < {min_p_value}, 0D, p_value)"))
    )


def run_schedule_miss_ttest(shipments: DataFrame) -> DataFrame:
    """Test whether on-schedule and off-schedule departures differ in mean transit time z-score."""
    return two_sample_ttest(
        count_zscores(shipments, on_schedule=_ON_SCHEDULE), "zscore", "on_schedule"
    )


def with_lane_and_carrier_stats(shipments: DataFrame) -> DataFrame:
    """Add the record count and total transit days of each shipment's lane, and its carrier's mean transit time.

    Totals are aggregated and joined back, because a window would shuffle all of a carrier's shipments to one task.
    """
    totals = shipments.groupBy(*LANE_COLUMNS).agg(
        *aliased_columns(
            records="count(*)", days="sum(y_depart)", timed="count(y_depart)"
        )
    )
    lane_stats = totals.selectExpr(
        *LANE_COLUMNS, "records AS lane_records", "coalesce(days, 0) AS lane_days"
    )
    carrier_stats = totals.groupBy("carrier").agg(
        *aliased_columns(carrier_mean="try_divide(sum(days), sum(timed))")
    )
    return join_lookups(
        shipments,
        [Lookup(lane_stats, LANE_COLUMNS), Lookup(carrier_stats, ["carrier"])],
    )


def summarize_legs(shipments: DataFrame) -> DataFrame:
    """Compute each leg's mean and standard deviation per lane, over shipments with complete, chronological dates."""
    is_chronological = "book_date <= actual_receipt AND actual_receipt <= atd AND atd <= ata AND ata <= unload"
    leg_structs = ", ".join(
        f"struct('{leg}' AS leg, count(*) AS n, avg({leg}) AS mean_days, stddev_samp({leg}) AS std_days)"
        for leg in LEGS
    )
    return (
        shipments.dropna(subset=LANE_COLUMNS)
        .where(is_chronological)
        .withColumns(measure_columns(*LEGS))
        .groupBy(*LANE_COLUMNS)
        .agg(*aliased_columns(legs=f"array({leg_structs})"))
        .selectExpr(*LANE_COLUMNS, "inline(legs)")
    )


def rank_carriers_by_reliability(
    shipments: DataFrame, min_sailings: int = MIN_RANKED_SAILINGS
) -> DataFrame:
    """Rank the carriers on each route by their on-time arrival rate across distinct sailings."""
    agg_exprs = aliased_columns(
        sailings="count(*)",
        late_departures="count_if(atd > etd)",
        on_time="count_if(ata <= eta)",
        on_time_share="count_if(ata <= eta) / count(*)",
        mean_delay="avg(datediff(ata, eta))",
    )
    order_by = "on_time_share DESC, sailings DESC, carrier"
    rank_expr = (
        f"row_number() OVER (PARTITION BY origin_port, dest_port ORDER BY {order_by})"
    )
    return (
        shipments.select(*SAILING_KEY)
        .dropna()
        .distinct()
        .groupBy(*LANE_COLUMNS)
        .agg(*agg_exprs)
        .where(f"sailings >= {min_sailings}")
        .withColumn("position", expr(rank_expr))
    )

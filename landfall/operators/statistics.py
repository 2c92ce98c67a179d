"""Recency-weighted lane, port and seasonal statistics shared by training and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.columns import aliased_columns
from landfall.functions.dates import weekday_name
from landfall.functions.numeric import round_half_even, weighted_mean, weighted_std
from landfall.functions.shipments import measure_columns
from landfall.milestones import HAS_LANE, LANE_COLUMNS
from landfall.operators.joins import union_batches
from landfall.operators.splits import apply_recency_weights
from landfall.session import run_concurrently
from landfall.sources.scratch import materialize

MIN_SCHEDULE_VOYAGES = 5

IS_PLAUSIBLE_VOYAGE = (
    "route > 0 AND pod BETWEEN 0 AND 3 AND y_depart > 0 AND y_depart < 40"
)
IS_PLAUSIBLE_ORIGIN_DWELL = "poo > 0 AND poo < 30"

VOYAGE_INPUT_COLUMNS = (*LANE_COLUMNS, "customer", "etd", "atd", "ata", "unload", "cap")
ORIGIN_INPUT_COLUMNS = ("origin_port", "shipper", "actual_receipt", "atd", "unload")

Statistics = Mapping[str, DataFrame]


def plausible_voyages(clean: DataFrame) -> DataFrame:
    """Filter to shipments with plausible voyage durations and positive utilisation at the destination port."""
    return clean.withColumns(measure_columns("route", "pod", "y_depart")).where(
        f"cap > 0 AND {IS_PLAUSIBLE_VOYAGE}"
    )


def plausible_origin_dwells(clean: DataFrame) -> DataFrame:
    """Filter to shipments with a plausible dwell time between cargo receipt and departure."""
    return clean.withColumns(measure_columns("poo")).where(IS_PLAUSIBLE_ORIGIN_DWELL)


def build_weighted_history(clean: DataFrame) -> DataFrame:
    """Return the record-level ``voyage`` and ``origin`` histories that the statistics are computed from."""
    history_filters = {"voyage": plausible_voyages, "origin": plausible_origin_dwells}

    def build_history(name: str) -> DataFrame:
        weighted_df = apply_recency_weights(history_filters[name](clean)).withColumns(
            measure_columns("route", "pod", "poo")
        )
        return weighted_df.selectExpr(
            f"'{name}' AS history",
            "record_id",
            "unload",
            "route",
            "pod",
            "poo",
            "weight",
        )

    return union_batches(
        run_concurrently(clean.sparkSession, build_history, history_filters)
    )


def voyage_history(clean: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Build the pre-aggregated voyage history, with each group's shipment count in ``records`` and total ``weight``.

    Five of the six statistics need only this one scan of the shipments. The output size scales with the
    number of sailings and customers, not with the number of shipments per sailing.
    """
    voyage_counts = (
        plausible_voyages(clean)
        .groupBy(
            *LANE_COLUMNS,
            "customer",
            *aliased_columns(quarter="quarter(etd)"),
            "atd",
            "ata",
            "unload",
        )
        .agg(*aliased_columns(records="count(*)"))
    )
    return apply_recency_weights(materialize(voyage_counts), cutoff).withColumns(
        {"weight": expr("weight * records"), **measure_columns("pod", "y_depart")}
    )


def origin_history(clean: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Build the origin history, with one row per shipment. Scans ``clean`` twice."""
    return apply_recency_weights(plausible_origin_dwells(clean), cutoff)


def lane_transit_mean(history: DataFrame) -> DataFrame:
    """Compute the weighted mean days from departure to unload per lane."""
    mean = round_half_even(weighted_mean("y_depart", "weight"), 2)
    return (
        history.dropna(subset=LANE_COLUMNS)
        .groupBy(*LANE_COLUMNS)
        .agg(*aliased_columns(n="sum(weight)", mean_all_departed=mean))
    )


def deduplicate_voyages(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per sailing, so that each counts once regardless of shipment volume or recency."""
    return (
        history.dropna(subset=LANE_COLUMNS)
        .groupBy(*LANE_COLUMNS, "atd", "ata")
        .agg(
            *aliased_columns(
                **measure_columns("route"),
                departure_day=weekday_name("atd"),
                records="sum(records)",
            )
        )
    )


def lane_schedule(
    history: DataFrame, min_voyages: int = MIN_SCHEDULE_VOYAGES
) -> DataFrame:
    """Compute mean days at sea per lane and departure weekday, for groups with at least ``min_voyages`` sailings."""
    return (
        deduplicate_voyages(history)
        .groupBy(*LANE_COLUMNS, "departure_day")
        .agg(
            *aliased_columns(
                voyages="count(*)", schedule=round_half_even("avg(route)", 1)
            )
        )
        .where(f"voyages >= {min_voyages}")
    )


def lane_route_mean(history: DataFrame) -> DataFrame:
    """Compute mean days at sea per lane, the fallback when no weekday schedule is available."""
    mean = round_half_even("avg(route)", 1)
    return (
        deduplicate_voyages(history)
        .groupBy(*LANE_COLUMNS)
        .agg(*aliased_columns(voyages="count(*)", route_mean=mean))
    )


def _compute_dwell_stats(
    history: DataFrame, keys: tuple[str, ...], leg: str
) -> DataFrame:
    agg_exprs = {
        f"{leg}_mean": round_half_even(weighted_mean(leg, "weight"), 1),
        f"{leg}_std": round_half_even(weighted_std(leg, "weight"), 1),
    }
    return (
        history.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*aliased_columns(n="sum(weight)", **agg_exprs))
    )


def discharge_dwell(history: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of days from arrival to unload, per destination port and customer."""
    return _compute_dwell_stats(history, ("dest_port", "customer"), "pod")


def origin_dwell(history: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of days from cargo receipt to departure, per origin port and shipper."""
    return _compute_dwell_stats(history, ("origin_port", "shipper"), "poo")


def quarter_index(history: DataFrame) -> DataFrame:
    """Compute each quarter's seasonal index: the weighted mean z-score of transit times relative to their lane."""
    lane_stat_cols = {
        "mean": weighted_mean("y_depart", "weight", LANE_COLUMNS),
        "std": weighted_std("y_depart", "weight", LANE_COLUMNS),
    }
    return (
        history.groupBy(*LANE_COLUMNS, "quarter", "y_depart")
        .agg(*aliased_columns(weight="sum(weight)"))
        .withColumns(lane_stat_cols)
        .selectExpr(
            "quarter",
            "weight",
            f"if({HAS_LANE}, try_divide(y_depart - mean, std), NULL) AS z",
        )
        .where("quarter IS NOT NULL")
        .groupBy("quarter")
        .agg(
            *aliased_columns(
                n="sum(nvl2(z, weight, 0))",
                quarter_z=round_half_even(weighted_mean("z", "weight"), 4),
            )
        )
    )


class HistorySpec(NamedTuple):
    """The function that builds a history from clean shipments, and the input columns it requires."""

    draw: Callable[[DataFrame, date | None], DataFrame]
    inputs: tuple[str, ...]


class StatisticTable(NamedTuple):
    """A lookup table definition: its join keys, value columns, source history and build function."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    history: HistorySpec
    build: Callable[[DataFrame], DataFrame]


_VOYAGE_HISTORY = HistorySpec(voyage_history, VOYAGE_INPUT_COLUMNS)
_ORIGIN_HISTORY = HistorySpec(origin_history, ORIGIN_INPUT_COLUMNS)

STATISTIC_TABLES = {
    "lane_transit_mean": StatisticTable(
        LANE_COLUMNS, ("mean_all_departed",), _VOYAGE_HISTORY, lane_transit_mean
    ),
    "lane_route_mean": StatisticTable(
        LANE_COLUMNS, ("route_mean",), _VOYAGE_HISTORY, lane_route_mean
    ),
    "lane_schedule": StatisticTable(
        (*LANE_COLUMNS, "departure_day"), ("schedule",), _VOYAGE_HISTORY, lane_schedule
    ),
    "discharge_dwell": StatisticTable(
        ("dest_port", "customer"),
        ("pod_mean", "pod_std"),
        _VOYAGE_HISTORY,
        discharge_dwell,
    ),
    "origin_dwell": StatisticTable(
        ("origin_port", "shipper"),
        ("poo_mean", "poo_std"),
        _ORIGIN_HISTORY,
        origin_dwell,
    ),
    "quarter_index": StatisticTable(
        ("quarter",), ("quarter_z",), _VOYAGE_HISTORY, quarter_index
    ),
}


def get_statistic_input_columns(names: Iterable[str] = STATISTIC_TABLES) -> list[str]:
    """Return the columns of the clean table required to compute the named statistics."""
    return list(
        dict.fromkeys(
            column for name in names for column in STATISTIC_TABLES[name].history.inputs
        )
    )


def compute_statistics(
    clean: DataFrame,
    names: Iterable[str] = STATISTIC_TABLES,
    cutoff: date | None = None,
) -> dict[str, DataFrame]:
    """Compute the named statistics from a stored or materialized clean table, building each history once.

    Only shipments unloaded before ``cutoff`` are used; by default each history holds out its latest year.
    """
    tables = {name: STATISTIC_TABLES[name] for name in names}
    history_specs = list({table.history for table in tables.values()})
    history_dfs = run_concurrently(
        clean.sparkSession, lambda spec: spec.draw(clean, cutoff), history_specs
    )
    histories = dict(zip(history_specs, history_dfs, strict=True))
    return {
        name: table.build(histories[table.history]) for name, table in tables.items()
    }


def unpivot_statistics(
    statistics: Statistics, include_counts: bool = False
) -> DataFrame:
    """Unpivot all statistics into one table with a row per key and statistic; keys that do not apply are null.

    ``include_counts`` adds ``n``, the number of shipments or sailings each value is based on.
    """
    tables = {name: STATISTIC_TABLES[name] for name in statistics}
    keys = dict.fromkeys(key for table in tables.values() for key in table.keys)
    renamed_dfs = {
        name: df.withColumnRenamed("voyages", "n") for name, df in statistics.items()
    }
    return union_batches(
        renamed_dfs[name].unpivot(
            [*table.keys, "n"], table.values, "statistic", "value"
        )
        for name, table in tables.items()
    ).select("statistic", *keys, "value", *(["n"] if include_counts else []))

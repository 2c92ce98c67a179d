"""Vessel calls, shipment timelines, and the effects of port congestion and holidays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landfall.functions.columns import evaluate_once, aliased_columns
from landfall.functions.shipments import measure_columns
from landfall.operators.distributions import value_counts
from landfall.operators.statistics import IS_PLAUSIBLE_ORIGIN_DWELL

VESSEL_CALL_KEY = ("carrier", "dest_port", "ata")

# Shipment events in their expected chronological order.
EVENT_COLUMNS = (
    "book_date",
    "actual_receipt",
    "consolidation_date",
    "gate_in",
    "atd",
    "ata",
    "unload",
)


def summarize_vessel_calls(shipments: DataFrame) -> DataFrame:
    """Compute record and distinct container counts, and transit time mean and standard deviation, per vessel call."""
    aggregations = aliased_columns(
        records="count(*)",
        containers="count(DISTINCT equipment_number)",
        mean_days="avg(y_depart)",
        std_days="stddev_samp(y_depart)",
    )
    return (
        shipments.dropna(subset=VESSEL_CALL_KEY)
        .groupBy(*VESSEL_CALL_KEY)
        .agg(*aggregations)
    )


def get_busiest_vessel_calls(shipments: DataFrame) -> DataFrame:
    """Return each port's vessel call with the most records, breaking ties by earliest arrival and then by carrier."""
    return (
        value_counts(shipments.dropna(subset=VESSEL_CALL_KEY), *VESSEL_CALL_KEY)
        .groupBy("dest_port")
        .agg(*aliased_columns(call="min(struct(-n, ata, carrier))"))
        .select("call.carrier", "dest_port", "call.ata")
    )


def filter_by_conditions(df: DataFrame, **conditions: object) -> DataFrame:
    """Return the rows that match all conditions.

    A scalar matches by null-safe equality, a list matches any of its values, and a ``(low, high)`` tuple
    matches an inclusive range in which ``None`` means unbounded.
    """
    for name, condition in conditions.items():
        column = col(name)
        if isinstance(condition, tuple):
            low, high = condition
            df = df if low is None else df.where(column >= low)
            df = df if high is None else df.where(column <= high)
        elif isinstance(condition, list):
            df = df.where(column.isin(condition))
        else:
            df = df.where(column.eqNullSafe(condition))
    return df


def build_event_timelines(
    shipments: DataFrame, events: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return one row per shipment and non-null event, numbered chronologically, with out-of-order events flagged.

    An event is ``out_of_order`` if an event that should precede it has a later date. The dates are sorted
    within each row, so no shuffle is needed.
    """

    def build_event_struct(step: int, event: str) -> str:
        is_out_of_order = " OR ".join(
            ["false", *(f"{prior_event} > {event}" for prior_event in events[:step])]
        )
        sort_key = f"{event} AS event_date, {step} AS step"
        return f"struct({sort_key}, '{event}' AS event, ({is_out_of_order}) IS TRUE AS out_of_order)"

    timeline = expr(
        f"sort_array(array({', '.join(build_event_struct(step, event) for step, event in enumerate(events))}))"
    )
    null_date_count = " + ".join(f"int({event} IS NULL)" for event in events)
    return (
        shipments.select(
            "record_id",
            *aliased_columns(undated=null_date_count, timeline=evaluate_once(timeline)),
        )
        .selectExpr("*", "posexplode(timeline) AS (place, entry)")
        .where("entry.event_date IS NOT NULL")
        .selectExpr(
            "record_id",
            "entry.event",
            "entry.event_date",
            "place - undated + 1 AS position",
            "datediff(entry.event_date, get(timeline, place - 1).event_date) AS days_since_previous",
            "entry.out_of_order",
        )
    )


def compute_congestion_effect(clean_shipments: DataFrame) -> DataFrame:
    """Aggregate arrival delay and days to unload by destination port and typical utilisation, in 10% buckets."""
    aggregations = aliased_columns(
        n="count(*)",
        mean_arrival_delay="avg(datediff(ata, eta))",
        mean_pod="avg(pod)",
        late_share="count_if(ata > eta) / count(*)",
    )
    return (
        clean_shipments.dropna(subset=["cap", "eta", "ata", "unload"])
        .withColumns(measure_columns("pod"))
        .groupBy("dest_port", *aliased_columns(band="int(floor(10 * cap + 1e-9))"))
        .agg(*aggregations)
    )


def compute_holiday_effect(clean_shipments: DataFrame) -> DataFrame:
    """Aggregate departure delay and origin dwell time by origin port and whether the planned sailing is in a holiday period."""
    aggregations = aliased_columns(
        n="count(*)",
        late_share="count_if(atd > etd) / count(*)",
        mean_departure_delay="avg(datediff(atd, etd))",
        mean_poo=f"avg(poo) FILTER (WHERE {IS_PLAUSIBLE_ORIGIN_DWELL})",
    )
    return (
        clean_shipments.dropna(subset=["origin_port", "etd", "atd"])
        .withColumns(measure_columns("poo"))
        .groupBy("origin_port", "holiday")
        .agg(*aggregations)
    )

"""Feature engineering for each milestone. Training rows and forecast requests share the same code path."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.columns import aliased_columns
from landfall.functions.dates import WEEKDAYS
from landfall.functions.shipments import MEASURES, required_columns, measure_columns
from landfall.milestones import LANE_COLUMNS, MILESTONES, Milestone, milestone_case_sql
from landfall.operators.cleaning import with_congestion, with_holiday
from landfall.operators.joins import Lookup, join_lookups, union_batches
from landfall.operators.statistics import STATISTIC_TABLES, Statistics

ALL_FEATURES = (
    "pod_mean",
    "pod_std",
    "poo_mean",
    "poo_std",
    "route_mean",
    "schedule",
    "mean_all_departed",
    "quarter_z",
    "cap",
    "is_cfs",
    "holiday",
    "etp",
    "poo_late",
    "poo_latest",
    "late_departure",
)

# All lookup tables that requests are joined to: the statistics plus ``congestion_profile`` and ``holidays``.
FeatureTables = Mapping[str, DataFrame]


def get_feature_names(milestones: Sequence[Milestone]) -> list[str]:
    """Return the features used by any of the milestones."""
    return [
        feature
        for feature in ALL_FEATURES
        if any(feature in m.features for m in milestones)
    ]


def get_required_statistics(milestones: Sequence[Milestone]) -> list[str]:
    """Return the names of the statistics tables that the milestones' features require."""
    features = set(get_feature_names(milestones))
    if "schedule" in features:
        features.add("route_mean")
    return [
        name
        for name, table in STATISTIC_TABLES.items()
        if features.intersection(table.values)
    ]


def get_required_calendars(milestones: Sequence[Milestone]) -> list[str]:
    """Return which of ``congestion_profile`` and ``holidays`` the milestones' features require."""
    table_by_feature = {"cap": "congestion_profile", "holiday": "holidays"}
    return [
        table_by_feature[feature]
        for feature in get_feature_names(milestones)
        if feature in table_by_feature
    ]


def get_required_lookups(milestones: Sequence[Milestone]) -> list[str]:
    """Return the names of all lookup tables needed to build the milestones' features for requests."""
    return [*get_required_statistics(milestones), *get_required_calendars(milestones)]


def get_feature_input_columns(milestones: Sequence[Milestone]) -> list[str]:
    """Return the cleaned shipment columns that the milestones' features and labels are derived from."""
    tables = [STATISTIC_TABLES[name] for name in get_required_statistics(milestones)]
    lookup_features = {column for table in tables for column in table.values}
    row_features = [
        feature
        for feature in get_feature_names(milestones)
        if feature not in lookup_features
    ]
    join_keys = [
        key
        for table in tables
        for key in table.keys
        if key not in ("quarter", "departure_day")
    ]
    date_and_label_columns = [
        column
        for m in milestones
        for column in (m.season_date, m.sailing_date, m.label)
    ]
    return required_columns([*join_keys, *row_features, *date_and_label_columns])


def has_all_features(milestones: Sequence[Milestone]) -> str:
    """Return a SQL predicate that checks that every feature of the row's milestone is non-null."""
    return milestone_case_sql(
        lambda m: " AND ".join(f"{feature} IS NOT NULL" for feature in m.features),
        milestones,
    )


def is_label_in_bounds(milestones: Sequence[Milestone] = MILESTONES) -> str:
    """Return a SQL predicate that checks that ``y`` is strictly within the bounds of the row's milestone."""
    return milestone_case_sql(
        lambda m: f"y > {m.bounds[0]} AND y < {m.bounds[1]}", milestones
    )


def explode_by_milestone(
    shipments: DataFrame, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Return one row per shipment and ``milestone``, with that milestone's label as ``y``."""
    if len(milestones) == 1:
        (milestone,) = milestones
        return shipments.selectExpr(
            "*",
            f"'{milestone.name}' AS milestone",
            f"{MEASURES[milestone.label].sql} AS y",
        )
    label_structs = ", ".join(
        f"struct('{m.name}' AS milestone, {MEASURES[m.label].sql} AS y)"
        for m in milestones
    )
    return shipments.selectExpr("*", f"inline(array({label_structs}))")


def filter_by_milestone(df: DataFrame, milestone: Milestone) -> DataFrame:
    """Return the rows for the given milestone."""
    return df.where(f"milestone = '{milestone.name}'")


def _build_lane_lookup(statistics: Statistics, table_names: Sequence[str]) -> Lookup:
    """Combine the lane statistics so that they need only one join, with ``schedule`` as an array indexed by weekday."""
    aggregations = {
        column: f"max({column})"
        for name in table_names
        for column in STATISTIC_TABLES[name].values
    }
    if "schedule" in aggregations:
        weekday_schedules = (
            f"max(schedule) FILTER (WHERE departure_day = '{day}')" for day in WEEKDAYS
        )
        aggregations["schedule"] = f"array({', '.join(weekday_schedules)})"
    return Lookup(
        union_batches(statistics[name] for name in table_names)
        .groupBy(*LANE_COLUMNS)
        .agg(*aliased_columns(**aggregations)),
        LANE_COLUMNS,
    )


def with_features(
    df: DataFrame, statistics: Statistics, milestones: Sequence[Milestone]
) -> DataFrame:
    """Add the features for each row's ``milestone``. No rows are dropped; unmatched lookups yield null.

    ``df`` must already contain ``cap`` and ``holiday`` if a milestone uses them.
    """
    features = get_feature_names(milestones)
    tables = {
        name: STATISTIC_TABLES[name] for name in get_required_statistics(milestones)
    }
    lane_table_names = [
        name for name, table in tables.items() if set(LANE_COLUMNS) <= set(table.keys)
    ]
    other_lookups = [
        Lookup(statistics[name].selectExpr(*table.keys, *table.values), table.keys)
        for name, table in tables.items()
        if name not in lane_table_names
    ]
    quarter = expr(
        f"quarter({milestone_case_sql(lambda m: m.season_date, milestones)})"
    )
    derived_features = measure_columns(
        *(feature for feature in features if feature in MEASURES)
    )
    if "schedule" in features:
        sailing_weekday = (
            f"weekday({milestone_case_sql(lambda m: m.sailing_date, milestones)})"
        )
        derived_features["schedule"] = expr(
            f"coalesce(schedule[{sailing_weekday}], route_mean)"
        )
    return join_lookups(
        df.withColumn("quarter", quarter),
        [_build_lane_lookup(statistics, lane_table_names), *other_lookups],
    ).withColumns(derived_features)


def build_training_rows(
    clean_shipments: DataFrame,
    statistics: Statistics,
    milestones: Sequence[Milestone],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select each milestone's shipments that have an in-bounds label ``y`` and no missing features, in one pass.

    Returns ``milestone``, ``record_id``, the features, ``unload``, ``y`` and the ``keep`` columns.
    """
    labelled = explode_by_milestone(clean_shipments, milestones).where(
        is_label_in_bounds(milestones)
    )
    return (
        with_features(labelled, statistics, milestones)
        .where(has_all_features(milestones))
        .selectExpr(
            "milestone",
            "record_id",
            *get_feature_names(milestones),
            "unload",
            "y",
            *keep,
        )
    )


def build_request_features(
    requests: DataFrame,
    lookups: FeatureTables,
    milestones: Sequence[Milestone] = MILESTONES,
) -> DataFrame:
    """Add each validated request's milestone features and a ``scorable`` flag that is true if none is missing.

    Features that a request's milestone does not use are null.
    """
    features = get_feature_names(milestones)
    if "cap" in features:
        requests = with_congestion(requests, lookups["congestion_profile"])
    if "holiday" in features:
        requests = with_holiday(requests, lookups["holidays"])

    def mask_if_unused(feature: str) -> str:
        return milestone_case_sql(
            lambda _: feature, (m for m in milestones if feature in m.features)
        )

    masked_features = {feature: expr(mask_if_unused(feature)) for feature in features}
    return with_features(requests, lookups, milestones).withColumns(
        {**masked_features, "scorable": expr(has_all_features(milestones))}
    )


def count_missing_features(request_features: DataFrame) -> DataFrame:
    """Per milestone and feature, count all requests, those missing the feature, and those missing only that feature."""
    missing_count = milestone_case_sql(
        lambda m: " + ".join(f"int({feature} IS NULL)" for feature in m.features)
    )
    is_used = milestone_case_sql(lambda m: f"feature IN {m.features}")
    aggregations = aliased_columns(
        requests="count(*)",
        lacking="count_if(value IS NULL)",
        only_gap="count_if(value IS NULL AND gaps = 1)",
    )
    return (
        request_features.withColumn("gaps", expr(missing_count))
        .unpivot(["milestone", "gaps"], ALL_FEATURES, "feature", "value")
        .groupBy("milestone", "feature")
        .agg(*aggregations)
        .where(is_used)
    )

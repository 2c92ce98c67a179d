"""Data profiling reports on the extracts and exploratory analysis of shipment transit times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from landfall.functions.columns import aliased_columns
from landfall.milestones import ANCHOR_COLUMNS, LABEL_COLUMNS, LANE_COLUMNS, RECEIVED
from landfall.operators import journeys, lanes, profiling
from landfall.operators.distributions import (
    quantile_from_counts,
    kernel_density,
    value_counts,
)
from landfall.operators.features import explode_by_milestone
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import paginate
from landfall.plans.dataset import Dataset
from landfall.plans.results import resolve_output_path
from landfall.sources.csv_files import read_lines, write_csv
from landfall.sources.schemas import SOURCE_DATE_FIELDS, SOURCE_FIELDS
from landfall.sources.scratch import materialized


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).input("shipment_extracts")


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source field: inferred type, missing values, cardinality and longest value."""
    return profiling.profile_text_fields(_read_extracts(spark, data_dir), SOURCE_FIELDS)


@materialized
def profile_csv_files(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Profile CSV files with an unknown schema: type, missing values and numeric summary per file and column.

    If ``files`` is given, read that Latin-1 CSV file or directory instead of ``csv_lines`` and add a ``path`` column.
    """
    if not files:
        return profiling.profile_csv_lines(Dataset(spark, data_dir).input("csv_lines"))
    lines = read_lines(spark, files, pattern="*")
    return profiling.profile_csv_lines(lines).join(
        lines.where("line_no = 1").select("file_id", "path"), "file_id"
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and the missing or unparseable values per batch and date field."""
    return profiling.profile_date_coverage(
        _read_extracts(spark, data_dir), SOURCE_DATE_FIELDS
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct carriers, ports, countries and containers in each batch."""
    fields = (
        "carrier",
        "origin_port",
        "origin_country",
        "dest_port",
        "dest_country",
        "equipment_number",
    )
    return profiling.count_field_values(_read_extracts(spark, data_dir), fields)


def party_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by carrier, consignee and shipper to show trading relationships."""
    return profiling.count_records(
        _read_extracts(spark, data_dir),
        ("carrier", "consignee_name", "consignee", "shipper"),
    )


def lane_volume_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count raw records per lane, classify the lanes by volume, and export the report as CSV."""
    report = profiling.compute_lane_volumes(_read_extracts(spark, data_dir))
    write_csv(report, resolve_output_path(spark, output))
    return report


def approx_network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipper, booking and container counts, per customer and overall, in bounded memory."""
    return profiling.estimate_distinct_counts(
        _read_extracts(spark, data_dir),
        by="customer",
        shippers="shipper",
        bookings="booking_number",
        containers="equipment_number",
    )


def network_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, routes, carriers and shippers in the cleaned data."""
    return profiling.compute_network_cardinality(
        Dataset(spark, data_dir).shipments(*LANE_COLUMNS, "shipper")
    )


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each transit-time label and leg duration: missing values, range, quartiles and mean."""
    columns = (*LABEL_COLUMNS, "etp", "poo", "route", "pod")
    return profiling.profile_measures(
        Dataset(spark, data_dir).shipments(*columns), columns
    )


def transit_densities(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Estimate kernel densities of receipt-to-unload days and of origin dwell for loose (CFS) and other cargo."""
    low, high = RECEIVED.bounds
    bounded_label_expr = (
        f"if(y_receive > {low} AND y_receive < {high}, y_receive, NULL)"
    )
    stack_expr = f"stack(2, 'y_receive', {bounded_label_expr}, if(is_cfs = 1, 'poo_cfs', 'poo_other'), poo) AS (series, days)"
    values = (
        Dataset(spark, data_dir)
        .shipments("y_receive", "poo", "is_cfs")
        .selectExpr(stack_expr)
        .dropna()
    )
    return kernel_density(
        value_counts(values, "series", "days"), "days", ["series"], points
    )


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transit-day quantiles per route and milestone in bounded memory, for quoting lead times.

    Each route is summarised as a histogram of whole days, which is mergeable like a sketch but exact.
    """
    route_columns = ("origin_port", "dest_port")
    labelled = explode_by_milestone(
        Dataset(spark, data_dir).shipments(*route_columns, *ANCHOR_COLUMNS, "unload")
    )
    quantiles = {
        f"p{percent}": quantile_from_counts("y", percent / 100)
        for percent in (25, 50, 75, 90)
    }
    counts = value_counts(labelled, "milestone", *route_columns, "y").dropna()
    return counts.groupBy("milestone", *route_columns).agg(
        *aliased_columns(n="sum(n)", **quantiles)
    )


def lane_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise departure-to-unload days per lane across all shipments."""
    return lanes.summarize_lanes(
        Dataset(spark, data_dir).shipments(*LANE_COLUMNS, "y_depart")
    )


def lane_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each shipment's transit time within its lane."""
    shipments = Dataset(spark, data_dir).shipments(
        "record_id", *LANE_COLUMNS, "etd", "atd", "y_depart", reread=True
    )
    return lanes.with_lane_zscore(shipments).drop("etd")


def zscore_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of transit-time z-scores for on-schedule and off-schedule departures."""
    return lanes.compute_zscore_histogram(
        Dataset(spark, data_dir).shipments(*LANE_COLUMNS, "etd", "atd", "y_depart"),
        bins,
    )


def schedule_miss_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test of whether shipments that miss their scheduled departure take longer than usual for their lane."""
    return lanes.run_schedule_miss_ttest(
        Dataset(spark, data_dir).shipments(*LANE_COLUMNS, "etd", "atd", "y_depart")
    )


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lane-normalised transit times by week and quarter of each year."""
    return lanes.compute_seasonal_trend(
        Dataset(spark, data_dir).shipments(*LANE_COLUMNS, "atd", "y_depart")
    )


def group_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each shipment with volume and transit-time statistics for its lane and carrier."""
    shipments = Dataset(spark, data_dir).shipments(
        "record_id", *LANE_COLUMNS, "y_depart", reread=True
    )
    return lanes.with_lane_and_carrier_stats(shipments).drop(*LANE_COLUMNS)


def leg_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each lane's booking-to-unload duration and its variability by leg."""
    date_columns = ("book_date", "actual_receipt", "atd", "ata", "unload")
    return lanes.summarize_legs(
        Dataset(spark, data_dir).shipments(*LANE_COLUMNS, *date_columns)
    )


def carrier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the carriers on each route by the on-time arrival rate of their sailings."""
    return lanes.rank_carriers_by_reliability(
        Dataset(spark, data_dir).shipments(*lanes.SAILING_KEY)
    )


def congestion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how typical congestion at the destination port relates to arrival delay and unload time."""
    return journeys.compute_congestion_effect(
        Dataset(spark, data_dir).shipments("dest_port", "cap", "eta", "ata", "unload")
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the new year closure delays departures at each origin port."""
    columns = ("origin_port", "holiday", "actual_receipt", "etd", "atd")
    return journeys.compute_holiday_effect(Dataset(spark, data_dir).shipments(*columns))


def milestone_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event timeline for each shipment and flag out-of-order events."""
    return journeys.build_event_timelines(
        Dataset(spark, data_dir).shipments("record_id", *journeys.EVENT_COLUMNS)
    )


def vessel_call_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spread of transit times among shipments on the same vessel call."""
    columns = (*journeys.VESSEL_CALL_KEY, "equipment_number", "y_depart")
    return journeys.summarize_vessel_calls(Dataset(spark, data_dir).shipments(*columns))


def vessel_call_drill_down(
    spark: SparkSession,
    data_dir: str,
    carrier: str | None = None,
    dest_port: str | None = None,
    ata: str | None = None,
    container: str | None = None,
    min_pod: int | None = None,
    max_pod: int | None = None,
) -> DataFrame:
    """List shipments with their container unload dates, by default for each port's busiest vessel call.

    Any optional argument replaces that default with a filter: a vessel call (``carrier``, ``dest_port`` and
    ``ata`` as yyyy-MM-dd), a container, a port, or a range of days from arrival to unload.
    """
    columns = (
        "record_id",
        *journeys.VESSEL_CALL_KEY,
        "equipment_number",
        "atd",
        "unload",
        "pod",
    )
    equality_filters = {
        "carrier": carrier,
        "dest_port": dest_port,
        "ata": ata,
        "equipment_number": container,
    }
    conditions = {
        name: value for name, value in equality_filters.items() if value is not None
    }
    dataset = Dataset(spark, data_dir)
    if conditions or min_pod is not None or max_pod is not None:
        return journeys.filter_by_conditions(
            dataset.shipments(*columns), **conditions, pod=(min_pod, max_pod)
        )
    busiest_calls = journeys.get_busiest_vessel_calls(
        dataset.shipments(*journeys.VESSEL_CALL_KEY)
    )
    return join_lookup(
        dataset.shipments(*columns),
        busiest_calls,
        journeys.VESSEL_CALL_KEY,
        "left_semi",
    ).select(*columns)


def slowest_shipments_page(
    spark: SparkSession, data_dir: str, offset: int = 100, size: int = 100
) -> DataFrame:
    """Return one page of shipments sorted by descending transit time, for inspecting outliers."""
    shipments = Dataset(spark, data_dir).shipments(
        "record_id", *LANE_COLUMNS, "atd", "ata", "unload", "y_depart"
    )
    return paginate(
        shipments.where("y_depart IS NOT NULL"),
        [desc("y_depart"), "record_id"],
        offset,
        size,
    )

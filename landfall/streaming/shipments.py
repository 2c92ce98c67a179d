"""Streaming jobs for shipment extracts and port imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.columns import aliased_columns
from landfall.functions.numeric import weighted_std
from landfall.milestones import LANE_COLUMNS
from landfall.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_shipments,
    parse_shipments,
)
from landfall.operators.ports import compute_daily_volume, with_utilisation
from landfall.operators.statistics import IS_PLAUSIBLE_VOYAGE
from landfall.sources.incremental import keep_latest_per_key
from landfall.streaming.job import AppendingJob, UpdatingJob


class CleanShipmentsJob(AppendingJob):
    """Cleans incoming extract records using static calendar tables. The job is stateless and needs no shuffle."""

    source = "shipment_extracts"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        profile: DataFrame,
        holidays: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, output)
        self.profile = profile
        self.holidays = holidays
        self.rules = rules

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_shipments(stream_df, self.profile, self.holidays, rules=self.rules)


class PortUtilisationJob(UpdatingJob):
    """Maintains daily port volume and utilisation. The state holds one total per port and day.

    A new peak changes the utilisation of every day in that year, so each micro-batch recomputes it from all
    totals and upserts only the rows that changed.
    """

    source = "port_imports"
    schema = (
        "port string, arrival_date date, containers bigint, max_cap bigint, cap double"
    )
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, keep_latest_per_key(["port", "arrival_date"]))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_daily_volume(stream_df)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        join_keys = ["port", "arrival_date", "containers", "max_cap"]
        return with_utilisation(batch_df).join(self.table(), join_keys, "left_anti")


class LaneStatisticsJob(UpdatingJob):
    """Maintains transit time and days at sea per lane. Each micro-batch upserts only the affected lanes.

    The state per lane is a few running sums and a set of distinct sailings, which grows with the date range
    rather than with shipment volume. The set also deduplicates sailings that span multiple micro-batches.
    """

    source = "shipment_extracts"
    schema = (
        "carrier string, origin_port string, dest_port string,"
        " n bigint, mean_days double, std_days double, voyages bigint, route_mean double"
    )

    def __init__(
        self, spark: SparkSession, output: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, output, keep_latest_per_key(LANE_COLUMNS))
        self.rules = rules

    def transform(self, stream_df: DataFrame) -> DataFrame:
        transit_aggs = aliased_columns(
            n="count(*)",
            mean_days="avg(y_depart)",
            std_days=weighted_std("y_depart", "1"),
        )
        return (
            parse_shipments(
                stream_df,
                (*LANE_COLUMNS, "atd", "route", "pod", "y_depart"),
                self.rules,
            )
            .dropna(subset=LANE_COLUMNS)
            .where(IS_PLAUSIBLE_VOYAGE)
            .groupBy(*LANE_COLUMNS)
            .agg(
                *transit_aggs,
                *aliased_columns(sailings="collect_set(struct(atd, route))"),
            )
            .selectExpr(
                "* EXCEPT (sailings)",
                "bigint(size(sailings)) AS voyages",
                "aggregate(sailings, 0L, (total, sailing) -> total + sailing.route) / size(sailings) AS route_mean",
            )
        )

"""Access to the input and derived tables of a data directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.shipments import MEASURES, measure_columns
from landfall.milestones import Milestone
from landfall.operators import (
    baseline,
    cleaning,
    evaluation,
    features,
    ports,
    splits,
    statistics,
)
from landfall.operators.cleaning import CleaningRules
from landfall.operators.joins import union_batches
from landfall.session import run_concurrently
from landfall.sources.csv_files import (
    read_delivered_lines,
    read_extract_lines,
    read_header_mapping,
)
from landfall.sources.schemas import CLEAN_SHIPMENTS_SCHEMA
from landfall.sources.scratch import release_materialized, materialize, materialize_all
from landfall.sources.tables import (
    resolve_current_path,
    list_input_parts,
    compute_input_signature,
    read_input,
    read_table_set,
)
from landfall.sources.versions import ADDED_LABEL, VersionedFolder

logger = logging.getLogger(__name__)

_CLEANING_INPUTS = ("shipment_extracts", "port_imports", "holiday_calendar")


class TrainingData(NamedTuple):
    """Training rows and the statistics tables used to build their features."""

    rows: DataFrame
    statistics: statistics.Statistics


class Dataset:
    """Data access layer through which jobs and reports read a data directory.

    Derived tables are computed on demand from the inputs, limited to the requested columns. If a job has written
    ``clean_shipments``, ``port_summary`` or ``statistics`` under that name in the same directory, the stored
    table is read instead, provided its input files and settings have not changed since it was built.

    Args:
        spark: The Spark session.
        data_dir: The data directory.
        rules: The cleaning rules. Defaults to those the directory's clean table was last written with.
        before: If given, shipments unloaded on or after this date are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: CleaningRules | None = None,
        before: date | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.before = before
        stored_rules = self._folder("clean_shipments").provenance().get("rules", {})
        self.rules = rules or CleaningRules(**stored_rules)
        self._inputs: dict[str, DataFrame] = {}
        self._signatures: dict[str, list[str]] = {}

    def input(self, name: str) -> DataFrame:
        """Return an input table, validated against its declared schema."""
        if name not in self._inputs:
            self._inputs[name] = read_input(self.spark, self.data_dir, name)
        return self._inputs[name]

    def has_input(self, name: str) -> bool:
        """Return whether the input table exists in the data directory."""
        return bool(list_input_parts(self.spark, self.data_dir, name))

    def extract_lines(
        self, delivery: str | None = None, customers: Sequence[str] = ()
    ) -> DataFrame:
        """Read raw extract lines from the ``delivery`` directory if given, otherwise from ``extract_lines``."""
        return (
            read_extract_lines(self.spark, delivery, customers)
            if delivery
            else self.input("extract_lines")
        )

    def csv_lines(self, table: str, files: str | None = None) -> DataFrame:
        """Read an input table's raw source lines from ``files`` if given, otherwise from ``csv_lines``."""
        if files:
            return read_delivered_lines(self.spark, files, table)
        return self.input("csv_lines").where(col("folder") == table)

    def headers(self, mapping_path: str | None = None) -> dict[str, dict[str, str]]:
        """Load each input table's header-to-field mapping from ``mapping_path``, or else ``header_names`` if present."""
        headers: dict[str, dict[str, str]] = {}
        if mapping_path or self.has_input("header_names"):
            mapping_df = (
                read_header_mapping(self.spark, mapping_path)
                if mapping_path
                else self.input("header_names")
            )
            for table, header, field in mapping_df.collect():
                headers.setdefault(table, {})[header] = field
        return headers

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.data_dir}/{name}")

    @cached_property
    def cutoff(self) -> date | None:
        """The holdout start date that the statistics were last written with, if one was given."""
        stored_cutoff = self._folder("statistics").provenance().get("cutoff")
        return stored_cutoff and date.fromisoformat(stored_cutoff)

    def provenance(self, name: str) -> dict[str, Any]:
        """Return the input signatures and settings for a derived table. Call this before reading those inputs."""
        inputs = ("port_imports",) if name == "port_summary" else _CLEANING_INPUTS
        for table in set(inputs).difference(self._signatures):
            self._signatures[table] = compute_input_signature(
                self.spark, self.data_dir, table
            )
        provenance = {table: self._signatures[table] for table in inputs}
        if name != "port_summary":
            provenance["rules"] = asdict(self.rules)
        if name == "statistics":
            provenance |= {"cutoff": self.cutoff, "before": self.before}
        return json.loads(json.dumps(provenance, default=str))

    def stored(self, name: str) -> str | None:
        """Return the path of a stored derived table, or None if it is missing or stale."""
        folder = self._folder(name)
        if not folder.is_published():
            return None
        if folder.provenance() != self.provenance(name):
            logger.warning(
                "The stored %s was made from other inputs or settings, so it is computed afresh",
                name,
            )
            return None
        return resolve_current_path(self.spark, folder.path)

    def update_clean_table(self) -> None:
        """Refresh the stored clean table, incrementally if the only change is newly added extracts."""
        folder = self._folder("clean_shipments")
        current_provenance = self.provenance("clean_shipments")
        stored_provenance = folder.provenance()
        if stored_provenance == current_provenance:
            return
        num_loaded_parts = len(stored_provenance.get("shipment_extracts", ()))
        can_append = stored_provenance == {
            **current_provenance,
            "shipment_extracts": current_provenance["shipment_extracts"][
                :num_loaded_parts
            ],
        }
        extracts = read_input(
            self.spark,
            self.data_dir,
            "shipment_extracts",
            skipped_parts=num_loaded_parts if can_append else 0,
        )
        with folder.publish(
            ADDED_LABEL if can_append else "", current_provenance
        ) as path:
            self.clean(extracts).write.parquet(path)

    @cached_property
    def port_summary(self) -> DataFrame:
        """Daily volume and utilisation per port."""
        stored_path = self.stored("port_summary")
        return (
            self.spark.read.parquet(stored_path)
            if stored_path
            else ports.port_summary(self.input("port_imports"))
        )

    @cached_property
    def congestion_profile(self) -> DataFrame:
        """Typical utilisation per city and day of year, materialized on first access."""
        return materialize(ports.congestion_profile(self.port_summary))

    @cached_property
    def holidays(self) -> DataFrame:
        """The distinct valid dates in the holiday calendar."""
        return cleaning.holiday_dates(self.input("holiday_calendar"))

    def clean(
        self,
        extracts: DataFrame,
        columns: Sequence[str] = tuple(CLEAN_SHIPMENTS_SCHEMA),
    ) -> DataFrame:
        """Clean raw records, reading the port and holiday tables only if ``columns`` requires them."""
        profile = (
            None
            if cleaning.CONGESTION_COLUMNS.isdisjoint(columns)
            else self.congestion_profile
        )
        holidays = self.holidays if "holiday" in columns else None
        return cleaning.clean_shipments(
            extracts, profile, holidays, columns, self.rules
        )

    def shipments(self, *columns: str, reread: bool = False) -> DataFrame:
        """Return the clean shipments with the requested columns and measures.

        Args:
            columns: Columns of the clean table, or derived measures such as ``pod``.
            reread: Set if the caller scans the result more than once, so that the extracts are parsed only once.
        """
        columns = tuple(dict.fromkeys(columns))
        if stored_path := self.stored("clean_shipments"):
            derived_columns = [
                name
                for name in columns
                if name in MEASURES and name not in CLEAN_SHIPMENTS_SCHEMA
            ]
            clean_df = self.spark.read.parquet(stored_path).withColumns(
                measure_columns(*derived_columns)
            )
        else:
            required_columns = dict.fromkeys(
                [*columns, "unload"] if self.before else columns
            )
            clean_df = self.clean(
                self.input("shipment_extracts"), list(required_columns)
            )
        filtered_df = (
            clean_df.where(col("unload") < self.before) if self.before else clean_df
        ).select(*columns)
        return materialize(filtered_df) if reread and not stored_path else filtered_df

    def statistics(
        self, names: Sequence[str], clean_df: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return the named statistics. Pass ``clean_df`` to reuse materialized shipments with their input columns."""
        if stored_path := self.stored("statistics"):
            tables = read_table_set(self.spark, stored_path)
            return {name: tables[name] for name in names}
        if clean_df is None:
            clean_df = self.shipments(
                *statistics.get_statistic_input_columns(names),
                reread="origin_dwell" in names,
            )
        return statistics.compute_statistics(clean_df, names, self.cutoff)

    def calendars(self, milestones: Sequence[Milestone]) -> dict[str, DataFrame]:
        """Return the calendar tables (congestion profile, holidays) required by the milestones' features."""
        return {
            name: getattr(self, name)
            for name in features.get_required_calendars(milestones)
        }

    def _history(
        self, milestones: Sequence[Milestone], extra_columns: Sequence[str]
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the clean shipments and statistics needed to build the milestones' training rows."""
        statistic_names = features.get_required_statistics(milestones)
        input_columns = [
            *features.get_feature_input_columns(milestones),
            *statistics.get_statistic_input_columns(statistic_names),
        ]
        clean_df = self.shipments(
            "record_id", *input_columns, *extra_columns, reread=True
        )
        return clean_df, self.statistics(statistic_names, clean_df)

    def training_data(
        self, milestones: Sequence[Milestone], extra_columns: Sequence[str] = ()
    ) -> TrainingData:
        """Build the milestones' training rows, passing through ``extra_columns`` from the clean table."""
        clean_df, tables = self._history(milestones, extra_columns)
        return TrainingData(
            features.build_training_rows(clean_df, tables, milestones, extra_columns),
            tables,
        )

    def computed_training_data(
        self, milestones: Sequence[Milestone], extra_columns: Sequence[str] = ()
    ) -> TrainingData:
        """Like :meth:`training_data`, but materialized per milestone so that each can be read independently."""
        clean_df, tables = self._history(milestones, extra_columns)
        if not self.stored("statistics"):
            tables = materialize_all(self.spark, tables)

        def build_milestone_rows(milestone: Milestone) -> DataFrame:
            rows = materialize(
                features.build_training_rows(
                    clean_df, tables, [milestone], extra_columns
                ).drop("milestone")
            )
            return rows.selectExpr(f"'{milestone.name}' AS milestone", "*")

        milestone_dfs = run_concurrently(self.spark, build_milestone_rows, milestones)
        release_materialized(clean_df)
        return TrainingData(union_batches(milestone_dfs), tables)

    def holdout(
        self, milestones: Sequence[Milestone], extra_columns: Sequence[str] = ()
    ) -> TrainingData:
        """Like :meth:`computed_training_data`, with each milestone's latest year assigned to the ``test`` split."""
        rows, tables = self.computed_training_data(milestones, extra_columns)
        return TrainingData(splits.time_split(rows, per_milestone=True), tables)

    def lane_means(self, shipments: DataFrame | None = None) -> DataFrame:
        """Return the baseline prediction per milestone and lane. Pass ``shipments`` if already materialized."""
        if shipments is None:
            shipments = self.shipments(*baseline.LABEL_INPUTS, reread=True)
        return baseline.lane_means(baseline.split_labels(shipments))

    def scored(
        self, run_filter: str = "true", shipments: DataFrame | None = None
    ) -> DataFrame:
        """Join logged predictions to actual outcomes for the runs matching the SQL predicate ``run_filter``."""
        if shipments is None:
            shipments = self.shipments("record_id", *baseline.LABEL_INPUTS)
        return evaluation.build_scored_shipments(
            self.input("forecast_log"),
            self.input("model_runs").where(run_filter),
            shipments,
        )

    @cached_property
    def error_bounds(self) -> DataFrame:
        """Exact error bounds of the in-service models per milestone and lane, materialized on first access."""
        return materialize(evaluation.error_bounds(self.scored("in_service")))

"""End-to-end pipeline from raw extracts to a model ready for scoring, run in resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.columns import aliased_columns
from landfall.milestones import DEPART, LANE_COLUMNS, MILESTONES, get_milestone
from landfall.models.bundle import BACKTEST_ERRORS, ERROR_BOUNDS, Bundle
from landfall.models.forest import FINAL_NUM_TREES, RandomForestModel, RandomForest
from landfall.models.inputs import NoTrainingRows
from landfall.operators.cleaning import clean_shipments
from landfall.operators.evaluation import error_bounds
from landfall.operators.features import FeatureTables, build_training_rows
from landfall.operators.joins import Lookup, join_lookups
from landfall.operators.splits import IS_TEST, IS_TRAIN, time_split
from landfall.operators.statistics import compute_statistics
from landfall.plans.dataset import Dataset
from landfall.plans.results import resolve_output_path
from landfall.plans.training.forests import backtest
from landfall.session import run_concurrently
from landfall.sources.scratch import materialized, scratch_scope
from landfall.sources.tables import read_table_set, write_table_set
from landfall.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


class StageCache:
    """On-disk cache of stage outputs. A stage is skipped if it already completed with the same inputs and settings."""

    def __init__(self, spark: SparkSession, folder: str, provenance: dict[str, Any]):
        self.spark = spark
        self.folder = folder
        self.provenance = provenance

    def is_done(self, stage: str) -> bool:
        """Return whether the stage has a cached result with matching provenance."""
        return (
            VersionedFolder(self.spark, f"{self.folder}/{stage}").provenance()
            == self.provenance
        )

    def tables(
        self, stage: str, compute: Callable[[], Mapping[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Return a stage's output tables, computing and writing them on a cache miss."""
        stage_folder = VersionedFolder(self.spark, f"{self.folder}/{stage}")
        if self.is_done(stage):
            logger.info("Stage %s was finished earlier", stage)
        else:
            with scratch_scope(), stage_folder.publish(
                provenance=self.provenance
            ) as version_dir:
                # Every stage's output is retained on disk, so the higher compression ratio is worth the cost.
                write_table_set(self.spark, compute(), version_dir, compression="zstd")
        return read_table_set(self.spark, stage_folder.current())

    def table(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the output of a single-table stage, computing and writing it on a cache miss."""
        return self.tables(stage, lambda: {"rows": compute()})["rows"]


@materialized
def refresh_forecast_bundle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    milestone: str = DEPART.name,
    trees: int = FINAL_NUM_TREES,
) -> DataFrame:
    """Train and save a model and its error bounds from raw extracts, and return a per-lane summary.

    Each stage writes its result under ``output``, ending with ``models/<milestone>``. Rerun the job with
    the same ``output`` to resume after the last completed stage or to add another milestone. Stages whose
    input files or settings have changed are recomputed.
    """
    selected_milestone, dataset, output = (
        get_milestone(milestone),
        Dataset(spark, data_dir),
        resolve_output_path(spark, output),
    )
    data_cache = StageCache(spark, output, dataset.provenance("statistics"))
    model_cache = StageCache(spark, output, {**data_cache.provenance, "trees": trees})

    def clean_extracts() -> DataFrame:
        extracts = dataset.input("shipment_extracts")
        return clean_shipments(
            extracts,
            calendars["congestion_profile"],
            calendars["holidays"],
            rules=dataset.rules,
        )

    def score_holdout() -> DataFrame:
        try:
            return backtest(
                split_df,
                selected_milestone,
                trees,
                f"{output}/holdout_models/{selected_milestone.name}",
            )
        except NoTrainingRows:
            logger.warning(
                "There is under a year of %s shipments, so the model gets no error bounds",
                selected_milestone.name,
            )
            return split_df.where("false").selectExpr("*", "double(NULL) AS error")

    def compute_error_tables() -> dict[str, DataFrame]:
        errors = model_cache.table(
            f"backtest/{selected_milestone.name}", score_holdout
        ).select("milestone", "record_id", *LANE_COLUMNS, "error")
        bounds = model_cache.table(
            f"bounds/{selected_milestone.name}", lambda: error_bounds(errors)
        )
        return {BACKTEST_ERRORS: errors, ERROR_BOUNDS: bounds}

    def fit_final_forest() -> RandomForestModel | None:
        needs_training = has_rows and not model_cache.is_done(
            f"models/{selected_milestone.name}"
        )
        return (
            RandomForest.for_milestone(selected_milestone, trees).fit(features_df)
            if needs_training
            else None
        )

    calendars = data_cache.tables("calendars", lambda: dataset.calendars(MILESTONES))
    clean_df = data_cache.table("clean", clean_extracts)
    statistics = data_cache.tables(
        "statistics", lambda: compute_statistics(clean_df, cutoff=dataset.cutoff)
    )
    features_df = data_cache.table(
        f"features/{selected_milestone.name}",
        lambda: build_training_rows(
            clean_df, statistics, [selected_milestone], keep=LANE_COLUMNS
        ),
    )
    split_df = time_split(features_df)
    has_rows = not features_df.isEmpty()
    error_tables, forest = run_concurrently(
        spark, lambda step: step(), (compute_error_tables, fit_final_forest)
    )

    tables = {**statistics, **calendars, **error_tables}
    if not has_rows:
        logger.warning(
            "There are no usable %s shipments, so no model is saved",
            selected_milestone.name,
        )
        return _describe_lanes(tables, split_df)
    if forest:
        Bundle(selected_milestone, forest, tables).save(
            spark, f"{output}/models", model_cache.provenance
        )
    return _describe_lanes(
        Bundle.load(spark, f"{output}/models", selected_milestone).tables, split_df
    )


def _describe_lanes(tables: FeatureTables, split_df: DataFrame) -> DataFrame:
    lookup_dfs = (
        tables["lane_transit_mean"].select(*LANE_COLUMNS, "mean_all_departed"),
        split_df.groupBy(*LANE_COLUMNS).agg(
            *aliased_columns(
                n_train=f"count_if({IS_TRAIN})", n_test=f"count_if({IS_TEST})"
            )
        ),
        tables[BACKTEST_ERRORS]
        .groupBy(*LANE_COLUMNS)
        .agg(*aliased_columns(holdout_mae="avg(abs(error))")),
        tables[ERROR_BOUNDS].select(*LANE_COLUMNS, "q10", "q90"),
    )
    lanes = join_lookups(
        tables["lane_route_mean"],
        [Lookup(lookup_df, LANE_COLUMNS) for lookup_df in lookup_dfs],
    )
    count_columns = aliased_columns(
        n_train="coalesce(n_train, 0)", n_test="coalesce(n_test, 0)"
    )
    return lanes.select(
        *LANE_COLUMNS,
        "route_mean",
        "mean_all_departed",
        *count_columns,
        "holdout_mae",
        "q10",
        "q90",
    )

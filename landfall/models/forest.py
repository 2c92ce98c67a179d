"""Random forest regression with support for incremental (warm-start) training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from landfall.milestones import Milestone
from landfall.models.growing import BinnedData, bin_rows, grow_trees
from landfall.models.inputs import TREE_SHARD_ROWS, FeatureSpec, expand_training_rows
from landfall.models.splitting import LEAF, SplitBitmaps, PackedTree, Splitter, pack
from landfall.operators.joins import cluster_by_keys
from landfall.operators.splits import SEED
from landfall.session import run_concurrently
from landfall.sources.filesystem import exists, read_json, write_json
from landfall.sources.scratch import release_materialized

FINAL_NUM_TREES = 500
MAX_DEPTH = 30

# Number of Arrow batches scored together, to amortise tree deserialisation and deduplicate rows across batches.
SCORING_BATCHES = 16
# Bytes of serialised trees to write or read at a time.
TRANSFER_BYTES = 32 * 2**20


@dataclass(eq=False)
class TreeGroup:
    """Trees that were trained together and their hyperparameters, exposed through Spark ML-style getters."""

    trees: Sequence[PackedTree]
    seed: int
    features_per_split: int
    min_leaf_rows: int
    bootstrap: bool

    def getSeed(self) -> int:
        """Return the seed of the first tree; it is incremented by 1 for each subsequent tree."""
        return self.seed

    def getFeatureSubsetStrategy(self) -> str:
        """Return the number of features considered at each split."""
        return str(self.features_per_split)

    def getMinInstancesPerNode(self) -> int:
        """Return the minimum number of rows per leaf."""
        return self.min_leaf_rows

    def getBootstrap(self) -> bool:
        """Return whether each tree was trained on its own bootstrap sample."""
        return self.bootstrap

    def getSubsamplingRate(self) -> float:
        """Return the expected number of times each row is sampled per tree."""
        return 1.0

    @cached_property
    def shared(self) -> Broadcast:
        """The serialised trees, broadcast to the executors once."""
        return SparkSession.active().sparkContext.broadcast(
            [tree.message for tree in self.trees]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, one per row, and their hyperparameters to a new directory."""
        trees_per_part = max(
            TRANSFER_BYTES // max(len(tree.message) for tree in self.trees), 1
        )
        parts = list(batched(range(len(self.trees)), trees_per_part))
        for part, tree_ids in enumerate(parts):
            table = pa.table(
                {
                    "tree": tree_ids,
                    "message": [self.trees[tree_id].message for tree_id in tree_ids],
                }
            )
            spark.createDataFrame(table).write.parquet(f"{path}/trees-{part}")
        settings = [
            self.seed,
            self.features_per_split,
            self.min_leaf_rows,
            self.bootstrap,
        ]
        write_json(
            spark, f"{path}/grove.json", {"parts": len(parts), "settings": settings}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeGroup:
        """Load a tree group written by :meth:`save`, falling back to the MLlib format used by older forests."""
        if not exists(spark, f"{path}/grove.json"):
            return cls._from_mllib(spark, path)
        metadata = read_json(spark, f"{path}/grove.json")
        parts = (
            spark.read.parquet(f"{path}/trees-{part}").collect()
            for part in range(metadata["parts"])
        )
        return cls(
            [
                PackedTree(bytes(payload))
                for part in parts
                for _, payload in sorted(part)
            ],
            *metadata["settings"],
        )

    @classmethod
    def _from_mllib(cls, spark: SparkSession, path: str) -> TreeGroup:
        num_features, params = (
            spark.read.json(f"{path}/metadata")
            .select("numFeatures", "paramMap")
            .first()
        )

        def convert_tree(node_table: pa.Table) -> pa.Table:
            nodes_by_id = {
                node["id"]: node for node in node_table["nodeData"].to_pylist()
            }
            nodes = [nodes_by_id[0]]
            features = []
            values = []
            gains = np.zeros(num_features)
            for node in nodes:
                is_split = node["leftChild"] >= 0
                split = node["split"]
                # MLlib treats a one-hot feature as categorical and may send either value to the left child.
                is_categorical = split["numCategories"] > 0
                split_values = split["leftCategoriesOrThreshold"]
                features.append(split["featureIndex"] if is_split else LEAF)
                values.append(
                    0.5
                    if is_categorical
                    else split_values[0] if is_split else node["prediction"]
                )
                if is_split:
                    children = [
                        nodes_by_id[node["leftChild"]],
                        nodes_by_id[node["rightChild"]],
                    ]
                    nodes += (
                        reversed(children)
                        if is_categorical and split_values == [1]
                        else children
                    )
                    gains[features[-1]] += node["gain"] * node["impurityStats"][0]
            payload = pack(np.array(features, np.int32), np.array(values), gains)
            return pa.table({"tree": node_table["treeID"][:1], "message": [payload]})

        trees_df = (
            spark.read.parquet(f"{path}/data")
            .groupBy("treeID")
            .applyInArrow(convert_tree, "tree int, message binary")
        )
        settings = (
            params.seed,
            int(params.featureSubsetStrategy),
            params.minInstancesPerNode,
            params.bootstrap,
        )
        return cls(
            [PackedTree(bytes(payload)) for _, payload in sorted(trees_df.collect())],
            *settings,
        )


@dataclass(frozen=True)
class RandomForest:
    """Random forest estimator that fits each squared-error regression tree on its own bootstrap sample.

    Attributes:
        inputs: The features that the trees may split on.
        depth: Maximum depth, up to 30.
        trees: Number of trees.
        features_per_split: Features considered at each split; defaults to the square root of their count, rounded down.
        min_leaf_rows: Minimum number of rows per leaf.
        bins: Maximum number of bins per feature, which limits the candidate thresholds.
        seed: Seed of the first tree; each subsequent tree adds its index.
        shard_rows: Distinct rows per shard. Sampling depends on this value but not on the cluster configuration.
        task_cells: Maximum distinct binned feature vectors per subtree task. Does not affect the fitted trees.
    """

    inputs: FeatureSpec
    depth: int
    trees: int = FINAL_NUM_TREES
    features_per_split: int | None = None
    min_leaf_rows: int = 10
    bins: int = 32
    seed: int = SEED
    shard_rows: int = TREE_SHARD_ROWS
    task_cells: int = 1_000_000

    @classmethod
    def for_milestone(
        cls, milestone: Milestone, num_trees: int = FINAL_NUM_TREES
    ) -> RandomForest:
        """Return the estimator used for forecasts at a milestone."""
        return cls(FeatureSpec(milestone.features), milestone.depth, num_trees)

    def fit(self, train_df: DataFrame, weight: str = "1") -> RandomForestModel:
        """Fit on a DataFrame with the feature columns and ``y``, counting each row ``weight`` times."""
        binned = self.prepare(train_df, weight)
        model = self.grow(binned)
        release_materialized(binned.blocks)
        return model

    def prepare(self, train_df: DataFrame, weight: str = "1") -> BinnedData:
        """Bin and aggregate the training rows. The result is reusable by forests with the same features and bins."""
        return bin_rows(
            expand_training_rows(train_df, self.inputs, self.shard_rows, weight),
            self.bins,
        )

    def grow(
        self, binned: BinnedData, cut_points: Sequence[int] = ()
    ) -> RandomForestModel:
        """Fit on binned data. :meth:`RandomForestModel.first` can truncate at each tree count in ``cut_points``."""
        splitter = self._splitter(binned)
        return self._forest(
            splitter,
            grow_trees(binned, splitter, self.trees, self.task_cells),
            cut_points,
        )

    def grow_to_depths(
        self, binned: BinnedData, depths: Sequence[int], cut_points: Sequence[int] = ()
    ) -> list[RandomForestModel]:
        """Like :meth:`grow` for each depth. Sampling is independent of depth, so the deepest trees are just pruned."""
        splitters = [replace(self, depth=depth)._splitter(binned) for depth in depths]
        deepest = max(splitters, key=lambda splitter: splitter.depth)._replace(
            prunable=True
        )
        trees = grow_trees(binned, deepest, self.trees, self.task_cells)
        return [
            self._forest(
                splitter, [tree.pruned(splitter.depth) for tree in trees], cut_points
            )
            for splitter in splitters
        ]

    def _splitter(self, binned: BinnedData) -> Splitter:
        if not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"A tree's depth must be from 0 to {MAX_DEPTH}, not {self.depth}"
            )
        # Skip bootstrapping with too few rows to split: the tree just predicts the mean, and a sample could be empty.
        bootstrap = binned.rows >= 2 * self.min_leaf_rows
        params = (
            self.features_per_split or math.isqrt(self.inputs.size),
            self.min_leaf_rows,
            bootstrap,
        )
        return Splitter(
            binned.thresholds,
            self.inputs.indicators,
            self.depth,
            *params,
            binned.mean_label,
            self.seed,
        )

    def _forest(
        self, splitter: Splitter, trees: Sequence[PackedTree], cut_points: Sequence[int]
    ) -> RandomForestModel:
        params = (
            splitter.features_per_split,
            splitter.min_leaf_rows,
            splitter.bootstrap,
        )
        ranges = pairwise(sorted({0, *cut_points, self.trees}))
        groups = [
            TreeGroup(trees[start:end], self.seed + start, *params)
            for start, end in ranges
        ]
        return RandomForestModel(replace(self, depth=splitter.depth), groups)


class RandomForestModel(Transformer):
    """A fitted random forest that predicts the unweighted mean of the trees in all its tree groups."""

    def __init__(self, settings: RandomForest, groves: Sequence[TreeGroup]):
        super().__init__()
        self.groves = list(groves)
        self.sizes = [len(group.trees) for group in groves]
        self.settings = replace(settings, trees=sum(self.sizes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, {"y_hat": self})

    def score_history(self, df: DataFrame) -> DataFrame:
        """Add ``y_hat`` using :func:`predict_history`."""
        return predict_history(df, {"y_hat": self})

    def _cut(self, num_trees: int) -> int:
        cut_points = list(accumulate(self.sizes))
        if num_trees not in cut_points:
            raise ValueError(
                f"This forest can be cut after {cut_points} trees, not after {num_trees}"
            )
        return cut_points.index(num_trees) + 1

    def first(self, num_trees: int) -> RandomForestModel:
        """Return a model with only the first ``num_trees`` trees."""
        return RandomForestModel(self.settings, self.groves[: self._cut(num_trees)])

    def after(self, num_trees: int) -> RandomForestModel:
        """Return a model without the first ``num_trees`` trees."""
        return RandomForestModel(self.settings, self.groves[self._cut(num_trees) :])

    def continued(self, new_df: DataFrame, num_trees: int) -> RandomForestModel:
        """Return this model extended with ``num_trees`` trees, fitted only on ``new_df`` with the same settings."""
        new_model = replace(
            self.settings,
            trees=num_trees,
            seed=self.settings.seed + self.settings.trees,
        ).fit(new_df)
        return RandomForestModel(self.settings, [*self.groves, *new_model.groves])

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's reduction in squared error, averaged over the trees."""
        tree_gains = (tree.gains() for group in self.groves for tree in group.trees)
        shares = sum(gains / (gains.sum() or 1.0) for gains in tree_gains)
        return dict(
            zip(
                self.settings.inputs.names,
                (shares / (shares.sum() or 1.0)).tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, hyperparameters and feature spec to a new directory."""
        for index, group in enumerate(self.groves):
            group.save(spark, f"{path}/grove-{index}")
        write_json(
            spark,
            f"{path}/forest.json",
            {"groves": len(self.groves), "settings": asdict(self.settings)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RandomForestModel:
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/forest.json")
        settings = RandomForest(
            **{
                **metadata["settings"],
                "inputs": FeatureSpec(**metadata["settings"]["inputs"]),
            }
        )
        group_paths = [f"{path}/grove-{index}" for index in range(metadata["groves"])]
        return cls(
            settings,
            run_concurrently(
                spark, lambda group_path: TreeGroup.load(spark, group_path), group_paths
            ),
        )


def _sum_group_predictions(
    groves: Sequence[TreeGroup], feature_spec: FeatureSpec
) -> Column:
    """Return an array of each tree group's summed predictions. Duplicate rows in nearby batches are scored once."""
    broadcasts = [group.shared for group in groves]
    num_numeric = len(feature_spec.numeric)
    num_batches = SCORING_BATCHES

    @arrow_udf("array<double>")
    def sum_predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batched(batches, num_batches):
            rows = np.concatenate(
                [array.flatten().to_numpy().reshape(len(array), -1) for array in arrays]
            )
            is_run_start = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))
            run_rows = rows[is_run_start]
            _, unique_idx, inverse = np.unique(
                run_rows.view(f"V{run_rows[0].nbytes}").ravel(), True, True
            )
            bitmaps = SplitBitmaps(run_rows[unique_idx], num_numeric)
            sums = [
                sum(PackedTree(tree).predict_rows(bitmaps) for tree in broadcast.value)
                for broadcast in broadcasts
            ]
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(sums)
            yield pa.ListArray.from_arrays(
                offsets,
                np.column_stack(sums)[inverse[is_run_start.cumsum() - 1]].ravel(),
            )

    return sum_predictions(feature_spec.tree_row())


def predict(df: DataFrame, forests: Mapping[str, RandomForestModel]) -> DataFrame:
    """Add one prediction column per named forest, without a shuffle.

    The forests must use the same features and may share trees. Rows with a null feature get a null prediction.
    """
    feature_spec = next(iter(forests.values())).settings.inputs
    groups = list(
        dict.fromkeys(group for forest in forests.values() for group in forest.groves)
    )
    scored_df = df.withColumn("_totals", _sum_group_predictions(groups, feature_spec))
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in feature_spec.columns
    )

    def mean_sql(forest: RandomForestModel) -> str:
        terms = (f"_totals[{groups.index(group)}]" for group in forest.groves)
        return (
            f"if({is_complete}, ({' + '.join(terms)}) / {forest.settings.trees}, NULL)"
        )

    return scored_df.selectExpr(
        *df.columns,
        *(f"{mean_sql(forest)} AS {name}" for name, forest in forests.items()),
    )


def predict_history(
    df: DataFrame, forests: Mapping[str, RandomForestModel]
) -> DataFrame:
    """Like :func:`predict`, but optimised for historical shipments, many of which have identical features.

    One shuffle co-locates identical feature vectors. Hot keys are spread over several tasks to limit skew.
    """
    columns = next(iter(forests.values())).settings.inputs.columns
    return predict(cluster_by_keys(df, columns), forests)

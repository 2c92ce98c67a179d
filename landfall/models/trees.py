"""A single explainable regression tree, and gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from landfall.models.inputs import FeatureSpec, aggregate_training_rows
from landfall.operators.splits import SEED
from landfall.sources.scratch import new_scratch_path

NODE_SCHEMA = "node_id int, depth int, feature string, threshold double, n bigint, prediction double"


class Node(NamedTuple):
    """A tree node. Node ``k`` sends rows with ``feature <= threshold`` to ``2k`` and the others to ``2k + 1``."""

    node_id: int
    depth: int
    feature: str | None
    threshold: float | None
    n: int
    prediction: float


class RegressionTreeModel(Transformer):
    """A fitted regression tree that predicts with a single nested SQL conditional."""

    def __init__(self, nodes: Sequence[Node]):
        super().__init__()
        self.nodes = {node.node_id: node for node in nodes}

    def _prediction(self, node_id: int) -> str:
        node = self.nodes[node_id]
        if node.feature is None:
            return f"{node.prediction!r}D"
        left = self._prediction(2 * node_id)
        right = self._prediction(2 * node_id + 1)
        return f"if({node.feature} <= {node.threshold!r}D, {left}, {right})"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("y_hat", expr(self._prediction(1)))


@dataclass(frozen=True)
class RegressionTree:
    """Estimator for a shallow, interpretable regression tree with squared-error loss."""

    features: Sequence[str]
    depth: int = 5
    min_split_rows: int = 15
    min_leaf_rows: int = 5
    bins: int = 256
    seed: int = 7474

    def fit(self, train: DataFrame) -> RegressionTreeModel:
        """Fit on a DataFrame with the feature columns and the label ``y``."""
        data = aggregate_training_rows(train, FeatureSpec(self.features))
        model = DecisionTreeRegressor(
            labelCol="y",
            weightCol="n",
            maxDepth=data.usable_depth(self.depth, self.min_leaf_rows),
            maxBins=self.bins,
            minWeightFractionPerNode=data.leaf_share(self.min_leaf_rows),
            seed=self.seed,
        ).fit(data.rows)
        # MLlib only exposes a tree's nodes in the saved model. The depth bounds their number, so collecting is safe.
        path = new_scratch_path(train.sparkSession, "tree")
        model.save(path)
        saved_nodes = {
            row.id: row
            for row in train.sparkSession.read.parquet(f"{path}/data").collect()
        }
        return RegressionTreeModel(list(self._subtree(saved_nodes, saved_nodes[0], 1)))

    def _subtree(
        self, saved_nodes: Mapping[int, Row], row: Row, node_id: int
    ) -> Iterator[Node]:
        """Renumber MLlib's nodes. MLlib has no minimum split size, so undersized nodes are pruned to leaves here."""
        node = Node(
            node_id,
            node_id.bit_length() - 1,
            None,
            None,
            round(row.impurityStats[0]),
            row.prediction,
        )
        if row.leftChild < 0 or node.n < self.min_split_rows:
            yield node
            return
        split = row["split"]
        yield node._replace(
            feature=self.features[split.featureIndex],
            threshold=split.leftCategoriesOrThreshold[0],
        )
        yield from self._subtree(saved_nodes, saved_nodes[row.leftChild], 2 * node_id)
        yield from self._subtree(
            saved_nodes, saved_nodes[row.rightChild], 2 * node_id + 1
        )


class BoostedModel(Transformer):
    """A fitted gradient-boosted trees model."""

    def __init__(self, inputs: FeatureSpec, model: GBTRegressionModel):
        super().__init__()
        self.inputs = inputs
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(self.inputs.with_vector(dataset)).drop("features")


@dataclass(frozen=True)
class BoostedTrees:
    """Estimator for gradient boosting with squared loss. The first tree is not scaled by the learning rate."""

    inputs: FeatureSpec
    depth: int = 5
    trees: int = 100
    learning_rate: float = 0.01
    features_per_split: int = 2
    min_leaf_rows: int = 10
    seed: int = SEED

    def fit(self, train: DataFrame) -> BoostedModel:
        """Fit on a DataFrame with the feature columns and the label ``y``."""
        data = aggregate_training_rows(train, self.inputs)
        model = GBTRegressor(
            labelCol="y",
            weightCol="n",
            predictionCol="y_hat",
            lossType="squared",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=data.usable_depth(self.depth, self.min_leaf_rows),
            minWeightFractionPerNode=data.leaf_share(self.min_leaf_rows),
            featureSubsetStrategy=str(self.features_per_split),
            seed=self.seed,
        ).fit(data.rows)
        return BoostedModel(self.inputs, model)

"""Spark jobs for distributed random forest training that store no per-row, per-tree state.

Rows are binned, counted by cell (a distinct binned feature vector) and label, and hash-partitioned into shards.
A node with too many cells for one task is split using histograms aggregated across shards. The cells of each
smaller node are shuffled to a single task, which grows the whole subtree (Panda et al., 2009). Bootstrap samples
are regenerated from their seeds in each pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, posexplode

from landfall.functions.columns import aliased_columns
from landfall.models import splitting
from landfall.models.inputs import FeatureSpec, UnweightedRows
from landfall.models.splitting import (
    LEAF,
    NODE_DTYPE,
    PackedTree,
    Splitter,
    make_leaves,
    pack,
    unpack,
)
from landfall.sources.scratch import (
    collect_and_clean_shuffles,
    release_materialized,
    materialize,
)

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(splitting)

# Cells shuffled per pass, across all trees in a batch. For larger datasets the limit is twice the row count.
MAX_CELLS_PER_PASS = 30_000_000

Batches = Iterator[pa.RecordBatch]

# Maps each tree ID to its top levels of nodes, which were built from distributed histograms.
PartialTrees = Mapping[int, list[np.ndarray]]


class BinnedData(NamedTuple):
    """Binned training data, stored as one packed ``block`` of cells per ``shard``, with the bin thresholds."""

    blocks: DataFrame
    thresholds: np.ndarray
    shards: int
    size: int
    rows: int
    mean_label: float


def find_thresholds(
    df: DataFrame, feature_spec: FeatureSpec, num_bins: int
) -> np.ndarray:
    """Compute roughly equal-frequency bin thresholds for each numeric feature, padded with infinity.

    Values equal to six significant digits are grouped, which bounds the number of values to rank.
    """
    values = df.select(
        posexplode(feature_spec.filled_numbers()).alias("feature", "value")
    ).groupBy("feature", "value")
    ranges_df = (
        values.count()
        .groupBy("feature", format_string("%.5e", "value"))
        .agg(*aliased_columns(low="min(value)", high="max(value)", n="sum(count)"))
    )
    window = "OVER (PARTITION BY feature)"
    ordered_window = "OVER (PARTITION BY feature ORDER BY low)"
    quantile_bin = (
        f"floor({num_bins} * (sum(n) {ordered_window} - n / 2) / sum(n) {window})"
    )
    bounds_df = (
        ranges_df.selectExpr(
            "*",
            f"if(count(*) {window} <= {num_bins}, row_number() {ordered_window}, {quantile_bin}) AS bin",
        )
        .groupBy("feature", "bin")
        .agg(*aliased_columns(low="min(low)", high="max(high)"))
    )
    thresholds = np.full((len(feature_spec.numeric), num_bins - 1), np.inf)
    bounds_by_feature = defaultdict(list)
    for feature, _, low, high in sorted(collect_and_clean_shuffles(bounds_df)):
        bounds_by_feature[feature].append((low, high))
    for feature, bounds in bounds_by_feature.items():
        lows, highs = np.nan_to_num(bounds).T
        thresholds[feature, : len(bounds) - 1] = highs[:-1] / 2 + lows[1:] / 2
    return thresholds


def bin_rows(data: UnweightedRows, num_bins: int) -> BinnedData:
    """Bin the rows, count them by cell and label, then shard and sort them deterministically by value."""
    feature_spec = data.inputs
    thresholds = find_thresholds(data.rows, feature_spec, num_bins)
    dtype = np.min_scalar_type(max(num_bins, feature_spec.indicators))
    cell_bytes = len(feature_spec.columns) * dtype.itemsize

    def to_cells(batches: Batches) -> Batches:
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(len(batch), -1).copy()
            for feature, bin_edges in enumerate(thresholds):
                rows[:, feature] = bin_edges.searchsorted(rows[:, feature])
            cells = pa.Array.from_buffers(
                pa.binary(cell_bytes),
                len(batch),
                [None, pa.py_buffer(rows.astype(dtype))],
            )
            yield pa.record_batch({"cell": cells.cast(pa.binary()), "y": batch["y"]})

    def to_block(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("cell", "ascending"), ("y", "ascending")])
        cells = shard["cell"].combine_chunks().dictionary_encode()
        num_cells = len(cells.dictionary)
        matrix = np.frombuffer(b"".join(cells.dictionary.to_pylist()), dtype).reshape(
            num_cells, -1
        )
        block = pack(
            matrix.T,
            cells.indices.to_numpy(),
            shard["y"].to_numpy(),
            shard["count"].to_numpy(),
        )
        return pa.table(
            {"shard": shard["shard"][:1], "cells": [num_cells], "block": [block]}
        )

    labelled_df = data.rows.select(
        *aliased_columns(row=feature_spec.tree_row(), y="double(y)")
    )
    counts_df = materialize(
        labelled_df.mapInArrow(to_cells, "cell binary, y double")
        .groupBy("cell", "y")
        .count()
    )
    num_distinct, mean_label = counts_df.selectExpr(
        "count(*)", "sum(y * count) / sum(count)"
    ).first()
    num_shards = math.ceil(num_distinct / data.shard_rows)
    by_shard = counts_df.withColumn(
        "shard", expr(f"pmod(xxhash64(cell), {num_shards})")
    ).groupBy("shard")
    blocks_df = materialize(
        by_shard.applyInArrow(to_block, "shard bigint, cells bigint, block binary")
    )
    release_materialized(counts_df)
    return BinnedData(
        blocks_df,
        thresholds,
        num_shards,
        blocks_df.agg(F.sum("cells")).first()[0],
        data.total,
        mean_label,
    )


def grow_trees(
    binned: BinnedData, splitter: Splitter, num_trees: int, task_cells: int
) -> list[PackedTree]:
    """Grow a forest's trees, with each task holding at most ``task_cells`` cells, or one shard, at a time."""
    parallelism = binned.blocks.sparkSession.sparkContext.defaultParallelism
    if binned.size <= task_cells:
        payloads = _grow_from_roots(
            binned.blocks, splitter, num_trees, min(num_trees, parallelism)
        )
    else:
        blocks_df = binned.blocks.repartition(min(binned.shards, parallelism))
        partial_trees, payloads = (
            _grow_top_levels(blocks_df, binned.size, splitter, num_trees, task_cells),
            {},
        )
        for tree_batch in batched(
            range(num_trees), max(MAX_CELLS_PER_PASS, 2 * binned.rows) // binned.size
        ):
            payloads |= _grow_subtrees(
                blocks_df,
                splitter,
                {tree: partial_trees[tree] for tree in tree_batch},
                task_cells,
                2 * parallelism,
            )
    return [PackedTree(bytes(payloads[tree])) for tree in range(num_trees)]


def _grow_from_roots(
    blocks_df: DataFrame, splitter: Splitter, num_trees: int, num_tasks: int
) -> dict[int, bytes]:
    """Grow whole trees when all cells fit in one task. The trees in each task share one copy of the cells."""

    def grow_partition(batches: Batches) -> Batches:
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=lambda row: row["shard"],
        )
        shards = {row["shard"]: unpack(row["block"]) for row in rows}
        for task in {row["task"] for row in rows}:
            for tree in range(task, num_trees, num_tasks):
                sample = splitter.joined(
                    splitter.draw(tree, shard, block) for shard, block in shards.items()
                )
                payload = splitter.finished(splitter.subtree(tree, 1, sample))
                yield pa.record_batch({"tree": [tree], "message": [payload]})

    replicated_df = blocks_df.selectExpr(
        "*", f"explode(sequence(0, {num_tasks - 1})) AS task"
    ).repartitionById(num_tasks, "task")
    return dict(
        collect_and_clean_shuffles(
            replicated_df.mapInArrow(grow_partition, "tree bigint, message binary")
        )
    )


def _grow_top_levels(
    blocks_df: DataFrame,
    num_cells: int,
    splitter: Splitter,
    num_trees: int,
    task_cells: int,
) -> PartialTrees:
    """Split the nodes that are too large for one task, using one pass per level for all trees."""
    partial_trees = {
        tree: [make_leaves([1], (0, 0, num_cells))] for tree in range(num_trees)
    }
    active_trees = partial_trees
    for _ in range(splitter.depth):
        active_trees = {
            tree: levels
            for tree, levels in active_trees.items()
            if levels[-1]["cells"].max() > task_cells
        }
        if not active_trees:
            break
        for tree, level, children in collect_and_clean_shuffles(
            _split_large_nodes(blocks_df, splitter, active_trees, task_cells)
        ):
            partial_trees[tree][-1] = np.frombuffer(level, NODE_DTYPE)
            if children:
                partial_trees[tree].append(np.frombuffer(children, NODE_DTYPE))
            else:
                del active_trees[tree]
    return partial_trees


def _split_large_nodes(
    blocks_df: DataFrame,
    splitter: Splitter,
    partial_trees: PartialTrees,
    task_cells: int,
) -> DataFrame:
    """Return one row per ``tree`` with its last ``level`` after splitting the large nodes, and their ``children``."""
    is_large = {
        tree: levels[-1]["cells"] > task_cells for tree, levels in partial_trees.items()
    }
    candidates = {
        tree: splitter.candidates(tree, levels[-1][is_large[tree]])
        for tree, levels in partial_trees.items()
    }

    def build_histograms(batches: Batches) -> Batches:
        totals = defaultdict(float)
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = unpack(row["block"])
            for tree, levels in partial_trees.items():
                sample = splitter.draw(tree, row["shard"], block)
                *_, (_, cells, node_idx) = splitter.descend(sample, levels)
                selected = np.flatnonzero(is_large[tree].take(node_idx))
                cells = cells.take(selected)
                node_idx = (is_large[tree].cumsum() - 1).take(node_idx.take(selected))
                totals[tree] += np.array(
                    [
                        *splitter.histograms(
                            sample, cells, node_idx, candidates[tree], True
                        )
                    ]
                )
        for tree, histograms in totals.items():
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "histograms": [pack(histograms, np.array(histograms.shape))],
                }
            )

    def split_nodes(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        histograms = sum(
            flat.reshape(shape)
            for flat, shape in map(unpack, group["histograms"].to_pylist())
        )
        level = partial_trees[tree][-1].copy()
        nodes = level[is_large[tree]]
        children = splitter.split(nodes, candidates[tree], histograms)
        level[is_large[tree]] = nodes
        return pa.table(
            {
                "tree": [tree],
                "level": [level.tobytes()],
                "children": [children.tobytes()],
            }
        )

    histograms_df = blocks_df.mapInArrow(
        build_histograms, "tree bigint, histograms binary"
    )
    return histograms_df.groupBy("tree").applyInArrow(
        split_nodes, "tree bigint, level binary, children binary"
    )


def _grow_subtrees(
    blocks_df: DataFrame,
    splitter: Splitter,
    partial_trees: PartialTrees,
    task_cells: int,
    num_tasks: int,
) -> dict[int, bytes]:
    """Shuffle the cells by the small node they reach in each tree, grow those subtrees and assemble the trees."""

    def route_cells(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = unpack(row["block"])
            for tree, levels in partial_trees.items():
                sample = splitter.draw(tree, row["shard"], block)
                node_samples = [
                    {
                        "tree": tree,
                        "node": level["id"][index],
                        "sample": pack(*sample.take(cells[node_idx == index])),
                    }
                    for level, cells, node_idx in splitter.descend(
                        sample, levels[: splitter.depth]
                    )
                    for index in np.flatnonzero(
                        (level["feature"] == LEAF) & (level["cells"] <= task_cells)
                    )
                ]
                if node_samples:
                    yield pa.RecordBatch.from_pylist(node_samples)

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        root = group["node"][0].as_py()
        nodes = splitter.subtree(
            tree,
            root,
            splitter.joined(map(unpack, sorted(group["sample"].to_pylist()))),
        )
        return pa.table({"tree": [tree], "nodes": [nodes.tobytes()]})

    def assemble_tree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        subtrees = [
            np.frombuffer(buffer, NODE_DTYPE) for buffer in group["nodes"].to_pylist()
        ]
        return pa.table(
            {
                "tree": [tree],
                "message": [
                    splitter.finished(np.concatenate([*subtrees, *partial_trees[tree]]))
                ],
            }
        )

    trees_df = (
        blocks_df.mapInArrow(route_cells, "tree bigint, node bigint, sample binary")
        .repartition(num_tasks, "tree", "node")
        .groupBy("tree", "node")
        .applyInArrow(grow_subtree, "tree bigint, nodes binary")
        .groupBy("tree")
        .applyInArrow(assemble_tree, "tree bigint, message binary")
    )
    fallback_trees = {
        tree: splitter.finished(np.concatenate(levels))
        for tree, levels in partial_trees.items()
    }
    return fallback_trees | dict(collect_and_clean_shuffles(trees_df))

"""NumPy routines for random forest training and prediction, run by each task on its own partition.

A *cell* aggregates all rows with identical binned features, which no split can separate. Node ``k`` has children
``2k`` and ``2k + 1``. Random sampling depends only on the seed, the tree and the shard or node, so a tree is the
same however the work is distributed, and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1
_NODE_STAT_FIELDS = ("rows", "sum", "cells")
NODE_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("gain", "f8"),
        *((name, "f8") for name in _NODE_STAT_FIELDS),
    ]
)

# Smaller reductions in squared error are floating-point noise.
_MIN_GAIN = 1e-9
# Rows per tree traversal batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 8192
# The top levels have so few nodes that evaluating every split as a bitmap is cheaper than row-wise traversal.
_TOP_LEVELS = 8
# Cells per histogram aggregation chunk, sized to fit in the CPU cache.
_CHUNK_CELLS = 16_384
# Maximum nodes per split search, which bounds histogram memory regardless of tree width.
_CHUNK_NODES = 1024
# Below this many cells per node, recomputing histograms is cheaper than caching one for every column.
_HISTOGRAM_CELLS = 64


def pack(*arrays: np.ndarray) -> bytes:
    """Flatten arrays and serialize them as one compressed Arrow IPC message."""
    batch = pa.record_batch(
        {
            str(k): pa.ListArray.from_arrays([0, a.size], a.ravel())
            for k, a in enumerate(arrays)
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(message: bytes) -> list[np.ndarray]:
    """Deserialize a message from :func:`pack` into flat arrays."""
    reader = pa.ipc.open_stream(
        message, options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.values.to_numpy() for column in reader.read_next_batch().columns]


def make_leaves(ids: Sequence[int], stats: Iterable) -> np.ndarray:
    """Create leaf nodes from their row counts, label sums and, optionally, cell counts."""
    nodes = np.zeros(len(ids), NODE_DTYPE)
    nodes["id"], nodes["feature"] = ids, LEAF
    for name, values in zip(_NODE_STAT_FIELDS, stats, strict=False):
        nodes[name] = values
    return nodes


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with SplitMix64 (Steele et al., 2014)."""
    keys = (keys + 1) * 0x9E3779B97F4A7C15
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31


class SplitBitmaps(dict):
    """A cache, shared by all trees, that maps ``(feature, threshold)`` to a bitmap of the rows that go right.

    Each row holds ``num_numeric`` numeric features, followed by its one-hot index if there are indicator features.
    """

    def __init__(self, rows: np.ndarray, num_numeric: int):
        super().__init__()
        self.rows = rows
        self.numeric = num_numeric
        self._columns = rows.T.copy()

    def __missing__(self, key: tuple[int, float]) -> bytes:
        feature, threshold = key
        if feature < self.numeric:
            goes_right = self._columns[feature] > threshold
        else:
            goes_right = self._columns[self.numeric] == feature - self.numeric
        return self.setdefault(key, np.packbits(goes_right).tobytes())

    def bits(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a 2-D array with one packed bitmap per feature and threshold pair."""
        bitmaps = map(
            self.__getitem__, zip(features.tolist(), thresholds.tolist(), strict=True)
        )
        return np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(features), -1)


class PackedTree(NamedTuple):
    """A serialized tree: each node's feature and threshold or prediction in level order, then per-feature gains.

    A prunable tree also stores each node's mean label and gain.
    """

    message: bytes

    def gains(self) -> np.ndarray:
        """Return the total reduction in squared error for each feature."""
        return unpack(self.message)[2]

    def pruned(self, depth: int) -> PackedTree:
        """Prune to ``depth``, at most the fitted depth. Equivalent to refitting at that depth with the same seed."""
        feature, value, feature_gains, means, gains = unpack(self.message)
        start, end = 0, 1
        for _ in range(depth):
            start, end = end, end + 2 * np.count_nonzero(feature[start:end] != LEAF)
        feature = np.where(np.arange(end) < start, feature[:end], LEAF)
        is_split = feature != LEAF
        feature_gains = np.bincount(
            feature[is_split], gains[:end][is_split], len(feature_gains)
        )
        return PackedTree(
            pack(
                feature,
                np.where(is_split, value[:end], means[:end]),
                feature_gains.astype(float),
            )
        )

    def predict(self, features: Sequence[float]) -> float:
        """Predict the label for one dense feature vector."""
        return float(
            self.predict_rows(
                SplitBitmaps(np.array([list(features)], float), len(features))
            )[0]
        )

    def predict_rows(self, bitmaps: SplitBitmaps) -> np.ndarray:
        """Predict the label for every row in ``bitmaps``."""
        (feature, value, *_), rows, num_numeric = (
            unpack(self.message),
            bitmaps.rows,
            bitmaps.numeric,
        )
        is_split = feature != LEAF
        is_indicator = feature >= num_numeric
        # A row goes right if its feature value is in (low, high]. Leaves point to themselves.
        left = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(feature)))
        low = np.where(
            is_indicator, feature - num_numeric - 0.5, np.where(is_split, value, np.inf)
        )
        high = np.where(is_indicator, low + 1, np.inf) if is_indicator.any() else None
        column = feature.clip(0, num_numeric).astype(np.intp)
        node_idx = len(feature) - 1
        depth = 0
        parents = np.flatnonzero(is_split)
        while node_idx:
            node_idx = parents[(node_idx - 1) // 2]
            depth = depth + 1

        # A row's path sets one bit per right branch taken; ``path_nodes`` maps each path to the node it reaches.
        path_nodes = np.zeros(1, np.intp)
        paths = np.zeros(len(rows), np.uint8)
        path_masks = np.empty(
            (2 ** min(depth, _TOP_LEVELS), -(-len(rows) // 8)), np.uint8
        )
        path_masks[0] = 255
        for _ in range(min(depth, _TOP_LEVELS)):
            masks = path_masks[: len(path_nodes)]
            right_masks = path_masks[len(path_nodes) : 2 * len(path_nodes)]
            masks ^= np.bitwise_and(
                masks,
                bitmaps.bits(feature[path_nodes], low[path_nodes]),
                out=right_masks,
            )
            paths += np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=len(rows)
            ) * len(path_nodes)
            path_nodes = np.concatenate(
                [left[path_nodes], left[path_nodes] + is_split[path_nodes]]
            )
        if depth <= _TOP_LEVELS:
            return value[path_nodes].take(paths)

        flat_rows = rows.ravel()
        predictions = np.empty(len(rows))
        for offset in range(0, len(rows), _TRAVERSAL_BATCH_ROWS):
            node = path_nodes.take(paths[offset : offset + _TRAVERSAL_BATCH_ROWS])
            row_offsets = np.arange(
                offset * rows.shape[1],
                (offset + len(node)) * rows.shape[1],
                rows.shape[1],
            )
            for _ in range(depth - _TOP_LEVELS):
                feature_values = flat_rows.take(column.take(node) + row_offsets)
                goes_right = feature_values > low.take(node)
                if high is not None:
                    goes_right &= feature_values <= high.take(node)
                node = left.take(node) + goes_right
            predictions[offset : offset + _TRAVERSAL_BATCH_ROWS] = value.take(node)
        return predictions


class BootstrapSample(NamedTuple):
    """The cells sampled for one tree: their bins (shape ``(columns, cells)``), sampled row counts and label sums."""

    bins: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    def take(self, cells: np.ndarray) -> BootstrapSample:
        """Select the cells at the given indices."""
        return BootstrapSample(*(array.take(cells, axis=-1) for array in self))


class _Frontier:
    """Tracks which open (still splittable) node each cell belongs to.

    ``place`` holds each cell's node index, with one extra index for cells that have reached a leaf.
    ``tallies`` optionally caches the histograms of every column and node for histogram subtraction: after a split
    only the smaller child is aggregated, and its sibling's histogram is the parent's minus the smaller child's.
    """

    def __init__(
        self,
        sample: BootstrapSample,
        num_numeric: int,
        num_thresholds: int,
        cache_histograms: bool,
    ):
        self.bins = np.ascontiguousarray(sample.bins)
        self.numeric = num_numeric
        self.width = num_thresholds + 1
        # Pack row counts and label sums into complex numbers to aggregate both in a single pass.
        self.weights = np.empty(len(sample.rows), complex)
        self.weights.real, self.weights.imag = sample.rows, sample.sums
        self.place = np.zeros(len(sample.rows), np.intp)
        self._steps = np.arange(min(len(sample.rows), _CHUNK_CELLS))
        self.tallies = (
            self._tally(np.arange(len(self.place)), self.place, 1)
            if cache_histograms
            else None
        )

    def _tally(self, cells: np.ndarray, node_idx: np.ndarray, nodes: int) -> np.ndarray:
        """Sum the weights of the given cells by column, node and bin."""
        totals = np.zeros((len(self.bins), nodes * self.width), complex)
        for offset in range(0, len(cells), _CHUNK_CELLS):
            chunk = slice(offset, offset + _CHUNK_CELLS)
            node_offsets = node_idx[chunk] * self.width
            weights = self.weights.take(cells[chunk])
            for column_totals, cell_bins in zip(
                totals, self.bins.take(cells[chunk], axis=1), strict=True
            ):
                np.add.at(column_totals, node_offsets + cell_bins, weights)
        return totals.reshape(len(self.bins), nodes, self.width)

    def _pieces(
        self, features: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield, per chunk of cells, its slice, the node indices and each cell's bin for its node's feature."""
        features = np.append(features, features[0])
        column_offsets = features.clip(0, self.numeric).astype(np.intp) * len(
            self.place
        )
        is_single_column = column_offsets.min() == column_offsets.max()
        indicators = features - self.numeric
        has_indicators = indicators.max() >= 0
        for offset in range(0, len(self.place), _CHUNK_CELLS):
            chunk = slice(offset, offset + _CHUNK_CELLS)
            bins = self.bins.ravel()[offset:]
            node_idx = self.place[chunk]
            if is_single_column:
                cell_bins = bins[column_offsets[0] : column_offsets[0] + len(node_idx)]
            else:
                positions = column_offsets.take(node_idx)
                positions += self._steps[: len(node_idx)]
                cell_bins = bins.take(positions)
            if has_indicators:
                indicator_idx = indicators.take(node_idx)
                cell_bins = cell_bins * (indicator_idx < 0) + (
                    cell_bins == indicator_idx
                )
            yield chunk, node_idx, cell_bins

    def histogram(self, features: np.ndarray) -> np.ndarray:
        """Return row counts and label sums by bin and node, given one feature per node."""
        totals = (
            self._counted(features)
            if self.tallies is None
            else self._looked_up(features)
        )
        return np.ascontiguousarray(totals.view(float).reshape(-1, self.width, 2).T)

    def _counted(self, features: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(features) + 1) * self.width, complex)
        for chunk, node_idx, cell_bins in self._pieces(features):
            keys = node_idx * self.width
            keys += cell_bins
            np.add.at(totals, keys, self.weights[chunk])
        return totals[: -self.width]

    def _looked_up(self, features: np.ndarray) -> np.ndarray:
        totals = self.tallies[features.clip(0, self.numeric), np.arange(len(features))]
        if len(nodes := np.flatnonzero(features >= self.numeric)):
            node_totals = totals[nodes].sum(axis=1)
            right_totals = totals[nodes, features[nodes] - self.numeric]
            totals[nodes] = 0
            totals[nodes, 0], totals[nodes, 1] = (
                node_totals - right_totals,
                right_totals,
            )
        return totals

    def _inherited(
        self, parents: np.ndarray, children: np.ndarray, is_open: np.ndarray
    ) -> np.ndarray:
        """Derive the open children's histograms by subtraction. ``place`` must hold ``2 * parent index + side``."""
        smaller_side = children["rows"].reshape(-1, 2).argmin(axis=1)
        pair_lookup = np.full(2 * self.tallies.shape[1] + 2, -1)
        pair_lookup[2 * parents + smaller_side] = np.arange(len(parents))
        cells = np.flatnonzero((pair_lookup >= 0).take(self.place))
        smaller_hists = self._tally(
            cells, pair_lookup.take(self.place.take(cells)), len(parents)
        )
        child_hists = np.concatenate(
            [smaller_hists, self.tallies.take(parents, axis=1) - smaller_hists], axis=1
        )
        pairs, sides = np.divmod(np.flatnonzero(is_open), 2)
        return child_hists.take(
            pairs + len(parents) * (sides != smaller_side[pairs]), axis=1
        )

    def advance(
        self, nodes: np.ndarray, children: np.ndarray, is_open: np.ndarray
    ) -> None:
        """Reassign the cells from ``nodes`` to their open children."""
        num_open = np.count_nonzero(is_open)
        parents = np.flatnonzero(nodes["feature"] != LEAF)
        child_idx = np.full((len(nodes) + 1, 2), num_open)
        cuts = np.append(nodes["cut"], 0).astype(self.bins.dtype)
        child_idx[parents] = np.where(is_open, is_open.cumsum() - 1, num_open).reshape(
            -1, 2
        )
        for _, node_idx, cell_bins in self._pieces(nodes["feature"]):
            goes_right = cell_bins > cuts.take(node_idx)
            node_idx += node_idx
            node_idx += goes_right
        cache_histograms = (
            self.tallies is not None and len(self.place) >= _HISTOGRAM_CELLS * num_open
        )
        self.tallies = (
            self._inherited(parents, children, is_open) if cache_histograms else None
        )
        self.place = child_idx.take(self.place)
        is_active = self.place < num_open
        if np.count_nonzero(is_active) < 0.8 * len(is_active):
            self._keep(is_active)

    def part(self, start: int, end: int) -> _Frontier:
        """Return the frontier restricted to node indices in ``[start, end)``."""
        subset = copy(self)
        subset._keep((self.place >= start) & (self.place < end))
        subset.place -= start
        subset.tallies = None if self.tallies is None else self.tallies[:, start:end]
        return subset

    def _keep(self, mask: np.ndarray) -> None:
        cells = np.flatnonzero(mask)
        arrays = (self.bins, self.weights, self.place)
        self.bins, self.weights, self.place = (
            array.take(cells, axis=-1) for array in arrays
        )


class Splitter(NamedTuple):
    """Draws bootstrap samples and finds the best splits for a forest's trees, which are indexed from 0."""

    thresholds: np.ndarray
    indicators: int
    depth: int
    features_per_split: int
    min_leaf_rows: int
    bootstrap: bool
    mean_label: float
    seed: int
    prunable: bool = False

    @property
    def columns(self) -> int:
        """Number of binned columns: one per numeric feature, plus one shared by all indicators."""
        return len(self.thresholds) + bool(self.indicators)

    def draw(
        self, tree: int, shard: int, block: Sequence[np.ndarray]
    ) -> BootstrapSample:
        """Draw one shard's part of a tree's bootstrap sample.

        Each row gets a Poisson(1) weight, so ``n`` rows with the same cell and label get a Poisson(n) weight.
        """
        bins, cell, labels, counts = block
        if self.bootstrap:
            counts = np.random.default_rng(
                [(self.seed + tree) % 2**64, shard]
            ).poisson(counts)
        sample = BootstrapSample(
            bins.reshape(self.columns, -1),
            np.bincount(cell, counts),
            np.bincount(cell, counts * labels),
        )
        return sample.take(np.flatnonzero(sample.rows > 0))

    def joined(self, parts: Iterable[Sequence[np.ndarray]]) -> BootstrapSample:
        """Concatenate partial samples into one."""
        bins, rows, sums = zip(*parts, strict=True)
        return BootstrapSample(
            np.hstack([part.reshape(self.columns, -1) for part in bins]),
            np.hstack(rows),
            np.hstack(sums),
        )

    def candidates(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Sample a random subset of candidate features for each node, returned as one column per node."""
        features = np.arange(len(self.thresholds) + self.indicators, dtype=np.uint64)
        subset_size = self.features_per_split
        keys = _splitmix64(
            _splitmix64(np.array([(self.seed + tree) % 2**64], np.uint64))
            + nodes["id"].astype(np.uint64)
        )
        subsets = [
            _splitmix64(chunk[:, None] + features)
            .argsort(axis=1)[:, :subset_size]
            .astype(np.int32)
            for chunk in np.array_split(keys, len(keys) * len(features) // 2**20 + 1)
        ]
        return np.sort(np.concatenate(subsets), axis=1).T

    def _bins_of(
        self,
        bins: np.ndarray,
        cells: np.ndarray,
        node_idx: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Look up each cell's bin for its node's feature. Indicator features have bins 0 and 1."""
        num_numeric = len(self.thresholds)
        positions = (
            features.clip(0, num_numeric).astype(np.intp) * bins.shape[1]
        ).take(node_idx)
        positions += cells
        cell_bins = bins.ravel().take(positions)
        if features.max() < num_numeric:
            return cell_bins
        indicator_idx = (features - num_numeric).take(node_idx)
        return cell_bins * (indicator_idx < 0) + (cell_bins == indicator_idx)

    def histograms(
        self,
        sample: BootstrapSample,
        cells: np.ndarray,
        node_idx: np.ndarray,
        candidates: np.ndarray,
        count_cells: bool = False,
    ) -> Iterator[np.ndarray]:
        """Yield row counts, label sums and optionally cell counts by bin and node, for each row of ``candidates``."""
        num_nodes = candidates.shape[1]
        num_bins = self.thresholds.shape[1] + 1
        weights = [
            sample.rows.take(cells),
            sample.sums.take(cells),
            *[None] * count_cells,
        ]
        for features in candidates:
            keys = np.multiply(
                self._bins_of(sample.bins, cells, node_idx, features),
                num_nodes,
                dtype=np.intp,
            )
            keys += node_idx
            totals = [
                np.bincount(keys, weight, num_bins * num_nodes) for weight in weights
            ]
            yield np.array(totals, float).reshape(-1, num_bins, num_nodes)

    def split(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        histograms: Iterable[np.ndarray],
    ) -> np.ndarray:
        """Update each node in place with the split that most reduces its squared error, and return the children."""
        node_idx, left_totals = np.arange(len(nodes)), 0.0
        for features, histogram in zip(candidates, histograms, strict=True):
            cumulative = histogram.cumsum(axis=1)
            totals = cumulative[:, -1]
            left_rows = cumulative[0]
            left_sums = cumulative[1]
            right_rows = totals[0] - left_rows
            gains = np.square(
                left_sums * totals[0] - totals[1] * left_rows
            ) / np.maximum(left_rows * right_rows * totals[0], 1)
            gains *= np.minimum(left_rows, right_rows) >= self.min_leaf_rows
            cuts = gains.argmax(axis=0)
            best_gains = gains[cuts, node_idx]
            is_better = best_gains > np.maximum(nodes["gain"], _MIN_GAIN)
            for name, values in (
                ("feature", features),
                ("cut", cuts),
                ("gain", best_gains),
            ):
                np.copyto(nodes[name], values, where=is_better)
            left_totals = np.where(
                is_better, cumulative[:, cuts, node_idx], left_totals
            )
        nodes["rows"], nodes["sum"] = totals[:2]
        is_split = nodes["feature"] != LEAF
        child_totals = np.stack([left_totals, totals - left_totals], axis=2)[
            :, is_split
        ]
        return make_leaves(
            (2 * nodes["id"][is_split, None] + [0, 1]).ravel(),
            (total.ravel() for total in child_totals),
        )

    def descend(
        self, sample: BootstrapSample, levels: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each level, the cells that reach it and their node indices. ``levels`` may grow during iteration."""
        cells = np.arange(len(sample.rows))
        node_idx = np.zeros(len(sample.rows), np.intp)
        parent_level = None
        for level in levels:
            if parent_level is not None:
                is_split = parent_level["feature"] != LEAF
                if not is_split.all():
                    active_idx = np.flatnonzero(is_split.take(node_idx))
                    cells = cells.take(active_idx)
                    node_idx = node_idx.take(active_idx)
                goes_right = self._bins_of(
                    sample.bins, cells, node_idx, parent_level["feature"]
                ) > parent_level["cut"].take(node_idx)
                node_idx = (2 * is_split.cumsum() - 2).take(node_idx) + goes_right
            yield level, cells, node_idx
            parent_level = level

    def _may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["rows"] >= 2 * self.min_leaf_rows) & (nodes["id"] < 2**self.depth)

    def _keeps_tallies(self, sample: BootstrapSample) -> bool:
        """Return whether to cache histograms, which is only worthwhile if many columns are split candidates.

        Caching needs one bin per indicator, and integer label sums so that histogram subtraction is exact.
        """
        is_worthwhile = (
            2 * self.features_per_split >= self.columns
            and self.indicators <= self.thresholds.shape[1]
        )
        return is_worthwhile and np.array_equal(sample.sums, np.rint(sample.sums))

    def subtree(self, tree: int, root_id: int, sample: BootstrapSample) -> np.ndarray:
        """Grow the subtree rooted at ``root_id`` from the cells that reach it, and return its nodes sorted by id."""
        nodes = make_leaves([root_id], (sample.rows.sum(), sample.sums.sum()))
        if not self._may_split(nodes).any():
            return nodes
        completed = []
        stack = [
            (
                nodes,
                _Frontier(sample, *self.thresholds.shape, self._keeps_tallies(sample)),
            )
        ]
        while stack:
            nodes, frontier = stack.pop()
            if len(nodes) > _CHUNK_NODES:
                mid = len(nodes) // 2
                stack += [
                    (nodes[:mid], frontier.part(0, mid)),
                    (nodes[mid:], frontier.part(mid, len(nodes))),
                ]
                continue
            candidates = self.candidates(tree, nodes)
            children = self.split(
                nodes, candidates, map(frontier.histogram, candidates)
            )
            is_open = self._may_split(children)
            completed += [nodes, children[~is_open]]
            if is_open.any():
                frontier.advance(nodes, children, is_open)
                stack.append((children[is_open], frontier))
        nodes = np.concatenate(completed)
        return nodes.take(nodes["id"].argsort())

    def finished(self, nodes: np.ndarray) -> bytes:
        """Serialize nodes as a :class:`PackedTree` message, deduplicating by id and keeping the first occurrence."""
        nodes = nodes[np.unique(nodes["id"], return_index=True)[1]]
        feature = nodes["feature"]
        num_numeric = len(self.thresholds)
        means = np.where(
            nodes["rows"] > 0,
            nodes["sum"] / np.maximum(nodes["rows"], 1),
            self.mean_label,
        )
        is_split = feature != LEAF
        is_numeric_split = is_split & (feature < num_numeric)
        value = np.where(is_split, 0.5, means)
        value[is_numeric_split] = self.thresholds[
            feature[is_numeric_split], nodes["cut"][is_numeric_split]
        ]
        gains = np.bincount(
            feature[is_split], nodes["gain"][is_split], num_numeric + self.indicators
        )
        return pack(
            feature,
            value,
            gains.astype(float),
            *((means, nodes["gain"]) if self.prunable else ()),
        )

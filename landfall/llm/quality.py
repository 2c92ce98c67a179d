"""A document quality classifier trained with weak supervision, without manual labels.

1. Heuristic labelling functions vote on every document, and Spark counts the documents per vote pattern.
2. Expectation-maximisation over those counts estimates each labelling function's accuracy.
3. The posteriors of a bounded sample train a logistic regression on hashed word, word shape and repetition features.
4. The classifier scores every document in full, including those on which the labelling functions abstain.

Null texts and texts with no words score 0 and are filtered out. A row's score depends only on its text, so null
or duplicate ``doc_id`` values have no effect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from landfall.llm.arrays import (
    from_binary_array,
    concat_ranges,
    row_indices,
    run_start_mask,
    splitmix64,
    to_binary_array,
)
from landfall.llm.label_model import LabelModel, sigmoid
from landfall.llm.labellers import LABELLING_FUNCTIONS, Labeller, Traits
from landfall.llm.optimiser import Adam
from landfall.llm.tables import select_texts
from landfall.llm.tasks import filter_texts, map_texts

# Vote patterns are collected to the driver, and n labelling functions can produce up to 3**n of them.
MAX_LABELLING_FUNCTIONS = 12


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseFeatures:
        """Select rows by index."""
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseFeatures(
            np.append(0, np.cumsum(lengths)),
            self.buckets[indices],
            self.values[indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``, whose last entry is the intercept."""
        lengths = np.diff(self.offsets)
        return (
            np.bincount(
                row_indices(lengths), weights[self.buckets] * self.values, len(lengths)
            )
            + weights[-1]
        )


def hashed_features(attrs: Traits, num_buckets: int) -> SparseFeatures:
    """Hash each word's spelling, shape, punctuation and repetition features into buckets.

    A bucket's value is the square root of its count divided by the word count, which normalises for text length.
    """
    words = attrs.words
    shapes = (
        attrs.kind_sets.astype(np.int64) << 8
        | attrs.endings << 4
        | np.minimum(words.lengths // 3, 5)
    )
    boundaries = attrs.kinds[words.starts] << 4 | attrs.endings
    feature_groups = (
        attrs.hashes,
        shapes,
        boundaries,
        attrs.echoes * 2 + attrs.restates,
    )
    hashed = (
        splitmix64(values.astype(np.uint64) * len(feature_groups) + i)
        for i, values in enumerate(feature_groups)
    )
    keys = np.sort(
        np.concatenate(
            [
                words.rows * num_buckets + (h % num_buckets).astype(np.int64)
                for h in hashed
            ]
        )
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows, columns = np.divmod(keys[run_starts], num_buckets)
    values = np.sqrt(np.diff(run_starts, append=len(keys)) / words.counts[rows])
    offsets = np.searchsorted(rows, np.arange(len(words.offsets)))
    return SparseFeatures(offsets, columns.astype(np.int32), values.astype(np.float32))


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions, their fitted label model and the trained classifier weights."""

    labellers: Sequence[Labeller]
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1), ``keep`` flag and ``weak_label``."""

        def score_batch(batch: pa.RecordBatch) -> list:
            attrs = Traits(batch["text"])
            scores = self._scores(attrs)
            weak_labels = self.label_model.posterior(
                _build_label_matrix(attrs, self.labellers)
            )
            return [
                batch["doc_id"],
                scores,
                (scores >= threshold) & (attrs.words.counts > 0),
                weak_labels,
            ]

        return map_texts(
            select_texts(docs),
            score_batch,
            "doc_id long, score double, keep boolean, weak_label double",
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`score` would keep, preserving all columns and avoiding a shuffle."""

        def compute_keep_masks(chunks: Iterator[pa.Array]) -> Iterator[np.ndarray]:
            for attrs in map(Traits, chunks):
                yield (self._scores(attrs) >= threshold) & (attrs.words.counts > 0)

        return filter_texts(docs, compute_keep_masks)

    def _scores(self, attrs: Traits) -> np.ndarray:
        scores = sigmoid(
            hashed_features(attrs, len(self.weights) - 1).times(self.weights)
        )
        return np.where(attrs.words.counts > 0, scores, 0.0)


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLING_FUNCTIONS,
    max_training_rows: int = 8192,
    num_buckets: int = 4096,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a sample.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labellers: The heuristic labelling functions.
        max_training_rows: Maximum size of the training sample. Texts are sampled by hash, so the
            sample is deterministic and contains no duplicates.
        num_buckets: Number of hashed features. The sample uses at most 8 bytes per row per bucket.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"There must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers"
        )
    texts = select_texts(docs).select("text")
    pattern_counts = (
        map_texts(
            texts,
            partial(_count_vote_patterns, labellers=labellers),
            "votes binary, texts long",
        )
        .groupBy("votes")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
        .sort_by("votes")
    )
    counts = pattern_counts["texts"].to_numpy()
    patterns = from_binary_array(pattern_counts["votes"].combine_chunks(), np.int8)[
        1
    ].reshape(-1, len(labellers))
    label_model = LabelModel.fit(patterns, counts)

    def label_batch(batch: pa.RecordBatch) -> list:
        attrs = Traits(batch["text"])
        offsets, *csr_arrays = hashed_features(attrs, num_buckets)
        posteriors = label_model.posterior(_build_label_matrix(attrs, labellers))
        return [
            batch["draw"],
            posteriors,
            *(to_binary_array(offsets, values) for values in csr_arrays),
        ]

    hash_cutoff = math.floor(min(max_training_rows / max(counts.sum(), 1), 1) * 2**62)
    sampled = texts.withColumn("draw", shiftrightunsigned(xxhash64("text"), 2)).where(
        col("draw") < hash_cutoff
    )
    train_set = (
        map_texts(
            sampled.dropDuplicates(["draw"]),
            label_batch,
            "draw long, label double, buckets binary, values binary",
        )
        .where("length(buckets) > 0")
        .orderBy("draw")
        .limit(max_training_rows)
        .toArrow()
    )
    offsets, columns = from_binary_array(
        train_set["buckets"].combine_chunks(), np.int32
    )
    features = SparseFeatures(
        offsets,
        columns,
        from_binary_array(train_set["values"].combine_chunks(), np.float32)[1],
    )
    return QualityModel(
        labellers,
        label_model,
        _fit_scorer(features, train_set["label"].to_numpy(), num_buckets),
    )


def _build_label_matrix(attrs: Traits, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.column_stack([labeller.vote(attrs) for labeller in labellers])


def _count_vote_patterns(batch: pa.RecordBatch, labellers: Sequence[Labeller]) -> list:
    attrs = Traits(batch["text"])
    patterns, counts = np.unique(
        _build_label_matrix(attrs, labellers)[attrs.words.counts > 0],
        axis=0,
        return_counts=True,
    )
    return [[pattern.tobytes() for pattern in patterns], counts]


def _fit_scorer(
    features: SparseFeatures,
    labels: np.ndarray,
    num_buckets: int,
    steps: int = 400,
    batch_size: int = 128,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using mini-batch Adam with linear learning rate decay."""
    weights = np.zeros(num_buckets + 1)
    optimiser = Adam(weights)
    rng = np.random.default_rng(0)
    for step in range(steps if len(labels) else 0):
        rows = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        batch = features.take(rows)
        errors = (sigmoid(batch.times(weights)) - labels[rows]) / len(rows)
        gradient = np.bincount(
            batch.buckets,
            batch.values * np.repeat(errors, np.diff(batch.offsets)),
            num_buckets,
        )
        optimiser.step(
            np.append(gradient + l2_penalty * weights[:-1], errors.sum()),
            rate=0.1 * (1 - step / steps),
        )
    return weights

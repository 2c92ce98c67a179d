"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, with one hash table per segment. Two fingerprints within the maximum
distance must be very close in at least one segment, so enumerating a small Hamming ball around each segment value
retrieves every candidate (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Fingerprints are deduplicated before indexing, skewed buckets are salted into cells, and each task emits only a
spanning forest of the edges it verifies. This avoids materializing all pairs of a large near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from landfall.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from landfall.llm.components import connected_components, local_star_edges
from landfall.llm.tables import apply_copy_counts, row_key, select_texts
from landfall.llm.tasks import map_partitions, map_texts
from landfall.llm.words import Words
from landfall.sources.scratch import materialize, materialized

HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_PAIR_BATCH_SIZE = 2**19

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 10


class Segment(NamedTuple):
    """The fingerprint bit range used as the key of one hash table, and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the XOR masks that enumerate the Hamming ball around a segment value."""
        bit_flips = (
            bits
            for distance in range(self.radius + 1)
            for bits in combinations(range(self.width), distance)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_flips]

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost of probing this table for one fingerprint, in candidate verifications."""
        n_probes = sum(
            comb(self.width, distance) for distance in range(self.radius + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**self.width)


def split_into_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Split the 64 bits so that any pair within ``max_distance`` is within the radius of at least one segment."""
    bounds = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    segments = (
        Segment(low, high - low, (max_distance - i) // n_segments)
        for i, (low, high) in enumerate(bounds)
    )
    return [segment for segment in segments if segment.radius >= 0]


def choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation that balances probe count against false positives. All find the same matches."""
    segmentations = (
        split_into_segments(n_segments, max_distance)
        for n_segments in range(2, max_distance + 3)
    )
    return min(
        segmentations,
        key=lambda segments: sum(segment.cost(n_fingerprints) for segment in segments),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. A text shorter than a shingle counts as one shingle, and a text with no words gives 0.
    """
    texts = select_texts(docs).withColumn("row_key", row_key())
    schema = "doc_id long, row_key string, fingerprint long"
    return map_texts(
        texts, partial(_fingerprint_texts, shingle_words=shingle_words), schema
    )


@materialized
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    cell_size: int = 256,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with a null ``doc_id`` get a
    fingerprint but are excluded from grouping. Rows that share a ``doc_id`` are each grouped by their own text.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        shingle_words: Words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        segments: Number of hash tables, at least 2. Defaults to the cheapest option and does not affect the result.
        cell_size: Approximate maximum number of fingerprints per cell. Larger buckets are split into several cells.

    Returns:
        The output of :func:`compute_fingerprints` plus ``component_id``, the smallest ``doc_id`` in the group.
    """
    if not 0 <= max_distance < 63 or (segments is not None and not 2 <= segments <= 64):
        raise ValueError(
            "max_distance must lie between 0 and 62, and segments between 2 and 64"
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    rows_with_id = fingerprints.where("doc_id IS NOT NULL")
    nodes = materialize(
        rows_with_id.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    segmentation = (
        split_into_segments(segments, max_distance)
        if segments
        else choose_segments(nodes.count(), max_distance)
    )
    roots = connected_components(
        _find_near_duplicate_edges(
            _build_buckets(nodes, segmentation, cell_size), segmentation, max_distance
        )
    )
    # Materialize each step so Spark can split skewed partitions in the next join when one group is very large.
    node_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    groups = node_roots.join(component_ids, "root").selectExpr(
        "node AS fingerprint", "component_id"
    )
    return fingerprints.join(groups, "fingerprint", "left").selectExpr(
        *fingerprints.columns, "if(doc_id IS NULL, NULL, component_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate group, plus all rows with a null ``doc_id``."""
    copy_counts = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("row_key")
        .agg(
            count("*").alias("rows"),
            expr(
                "count_if(doc_id IS NULL) + int(count_if(doc_id = component_id) > 0) AS copies"
            ),
        )
    )
    return apply_copy_counts(docs, row_key(), copy_counts)


def _fingerprint_texts(batch: pa.RecordBatch, shingle_words: int) -> list:
    words = Words.split(batch["text"], lower=True).single_spaced()
    first_words, lengths = words.shingles(shingle_words)
    content = words.data.tobytes()
    byte_ranges = zip(
        words.starts[first_words].tolist(),
        words.ends[first_words + lengths - 1].tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(content[start:end], HASH_SEED) for start, end in byte_ranges],
        "<u8",
    )

    row_indices = words.rows[first_words]
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(row_indices * 256 + byte, minlength=len(batch) * 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    majority_bits = (
        2 * bit_counts > np.bincount(row_indices, minlength=len(batch))[:, None]
    )
    return [
        batch["doc_id"],
        batch["row_key"],
        np.packbits(majority_bits, bitorder="little").view("<i8"),
    ]


def _build_buckets(
    nodes: DataFrame, segments: list[Segment], cell_size: int
) -> DataFrame:
    """Collect the ``members`` of each (``segment``, ``value``) bucket, salting large buckets into bounded cells."""
    segment_values = (
        shiftrightunsigned("node", segment.shift).bitwiseAND(2**segment.width - 1)
        for segment in segments
    )
    entries = nodes.select(
        "node", posexplode(array(*segment_values)).alias("segment", "value")
    )
    skewed_buckets = materialize(
        entries.groupBy("segment", "value").count().where(col("count") > cell_size)
    )
    salt = pmod(xxhash64("node"), ceil(col("count") / cell_size))
    return materialize(
        entries.join(skewed_buckets, ["segment", "value"], "left")
        .groupBy("segment", "value", coalesce(salt, lit(0)).alias("cell"))
        .agg(collect_list("node").alias("members"))
    )


def _find_near_duplicate_edges(
    cells: DataFrame, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``."""
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in segment.ball())})"
        for segment in segments
    )
    # Hamming distance is symmetric, so probe each pair of cells only once, from the one with the greater key.
    probes = (
        cells.selectExpr("*", f"explode(array({masks_sql})[segment]) AS mask")
        .where("value ^ mask <= value")
        .selectExpr(
            "segment",
            "value ^ mask AS value",
            "if(mask = 0, cell, NULL) AS last_cell",
            "members AS visitors",
        )
    )
    has_match = f"exists(visitors, a -> exists(members, b -> a != b AND bit_count(a ^ b) <= {max_distance}))"
    cell_pairs = probes.join(cells, ["segment", "value"]).where(
        f"cell <= coalesce(last_cell, cell) AND {has_match}"
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_partitions(
        cell_pairs.select("visitors", "members"), verify, "node long, root long"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare full fingerprints across each pair of cells and yield a spanning forest of the matches."""
    for batch in batches:
        (n_probes, probes), (n_members, members) = from_list_array(
            batch["visitors"]
        ), from_list_array(batch["members"])
        n_candidates = np.repeat(n_members, n_probes)
        candidate_starts = np.repeat(lengths_to_offsets(n_members)[:-1], n_probes)
        chunk_starts = np.flatnonzero(
            run_start_mask(np.cumsum(n_candidates) // _PAIR_BATCH_SIZE)
        )
        nodes = roots = np.empty(0, np.int64)
        for chunk in np.split(np.arange(len(n_candidates)), chunk_starts[1:]):
            left = np.repeat(probes.to_numpy()[chunk], n_candidates[chunk])
            right = members.to_numpy()[
                concat_ranges(candidate_starts[chunk], n_candidates[chunk])
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, roots = local_star_edges(
                np.append(nodes, left[is_match]), np.append(roots, right[is_match])
            )
        yield nodes, roots

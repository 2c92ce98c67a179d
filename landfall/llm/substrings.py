"""Substring deduplication: remove passages that already occur in an earlier document, using seed-and-extend.

1. **Winnow.** For every window of ``min_words`` words, select the ``anchor_words``-gram with the smallest hash
   as its anchor. Identical windows select the same anchor, and adjacent windows usually share one.
2. **Seed.** Join documents on their anchors. Each occurrence is paired only with the anchor's earliest
   occurrence, so a passage in a million documents produces only a million pairs.
3. **Extend.** Compare the words on both sides of the two occurrences up to the first mismatch. A window missing
   from the earliest occurrence may still be shared by later ones, so unmatched windows go through a second join,
   keyed on the full window. No repeat is missed.
4. **Chain.** Merge matches that are contiguous in both documents into one maximal repeat.

Text is split on ASCII whitespace and words are compared without normalization. A null text has no words. Rows
with a null ``doc_id`` are excluded from matching and keep all their words. Rows that share a ``doc_id`` are not
deduplicated against each other.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from landfall.llm.arrays import (
    from_binary_array,
    from_list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary_array,
)
from landfall.llm.tables import eager_shuffle_cleanup, select_texts
from landfall.llm.tasks import map_texts
from landfall.llm.words import Words, ngram_hashes
from landfall.sources.scratch import release_materialized, materialize, materialized

# The variant column distinguishes different texts that share a doc_id.
_ROW_KEY_COLUMNS = ["doc_id", "variant"]


class Anchors(NamedTuple):
    """N-grams selected by winnowing, with the number of words their windows cover before and after each."""

    hashes: np.ndarray
    first_word: np.ndarray
    n_before: np.ndarray
    n_after: np.ndarray


def winnow(words: Words, min_words: int, anchor_words: int) -> Anchors:
    """Return the anchors of all windows in text order. Hash ties within a window go to the leftmost n-gram."""
    context_words = min_words - anchor_words
    hashes = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
    window_starts = words.window_starts(min_words)
    window_anchors = (
        window_starts
        + sliding_window_view(
            np.pad(hashes, (0, context_words + 1)), context_words + 1
        ).argmin(axis=1)[window_starts]
    )
    is_first = run_start_mask(window_anchors)
    positions = window_anchors[is_first]
    return Anchors(
        hashes[positions],
        positions,
        positions - window_starts[is_first],
        window_starts[np.roll(is_first, -1)] + context_words - positions,
    )


@materialized
def find_repeats(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns:
        ``doc_id``, ``variant`` (a hash of the text), the word range ``start`` to ``end`` (exclusive), and the
        earlier occurrence's ``source_id`` and ``source_start``. A repeat ends where the two documents diverge,
        or where an even earlier source matches instead. Repeats from different sources can overlap.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    with eager_shuffle_cleanup(docs.sparkSession):
        seeds = _find_seeds(
            _with_variant(docs).where("doc_id IS NOT NULL"), min_words, anchor_words
        )
        extended_seeds = _extend_seeds(seeds, min_words, anchor_words)
        release_materialized(seeds)
        seed_matches = extended_seeds.where(
            f"source_id < doc_id AND end - start >= {min_words}"
        )
        window_matches = _match_windows(
            extended_seeds.select(*_ROW_KEY_COLUMNS, "anchor", inline("unmatched"))
        )
        columns = [*_ROW_KEY_COLUMNS, "start", "end", "source_id", "source_start"]
        matches = seed_matches.select(columns).union(
            window_matches.withColumn("end", col("start") + min_words).select(columns)
        )
        return materialize(_merge_matches(matches))


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 6,
    single_spaced: bool = False,
) -> DataFrame:
    """Remove the passages found by :func:`find_repeats`, keeping each only in its earliest document.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``. Words are removed with their
        trailing whitespace and the rest of the text is unchanged. If ``single_spaced`` is set, the remaining
        words are joined by single spaces instead.
    """
    spans = (
        find_repeats(docs, min_words, anchor_words)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    docs_with_spans = _with_variant(docs).join(spans, _ROW_KEY_COLUMNS, "left")
    remove_spans = partial(_cut, single_spaced=single_spaced)
    return map_texts(
        docs_with_spans,
        remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _with_variant(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("variant", F.hash("text"))


@materialized
def _find_seeds(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return the occurrences of anchors shared by multiple documents, with the context words on either side.

    Most anchors are unique, so anchors are shuffled without context, which is extracted only for the shared ones.
    """
    winnow_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    anchor_schema = "doc_id long, variant int, anchor long, position int"
    anchors = materialize(
        map_texts(texts, partial(_extract_anchors, **winnow_kwargs), anchor_schema)
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    # Both sides of the join are materialized, which lets Spark split the skewed partition of a very common anchor.
    seed_positions = materialize(
        anchors.join(shared_anchors, "anchor")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            expr(
                "collect_set(struct(position, doc_id = first_id AS is_earliest)) AS wanted"
            )
        )
    )
    release_materialized(anchors, shared_anchors)
    schema = f"{anchor_schema}, is_earliest boolean, n_before int, before string, n_after int, after string"
    return map_texts(
        texts.join(seed_positions, _ROW_KEY_COLUMNS),
        partial(_extract_anchors_with_context, **winnow_kwargs),
        schema,
    )


def _anchor_positions(batch: pa.RecordBatch, words: Words, anchors: Anchors) -> list:
    row_indices = words.rows[anchors.first_word]
    return [
        *batch.select(_ROW_KEY_COLUMNS).take(row_indices).columns,
        anchors.hashes,
        anchors.first_word - words.offsets[row_indices],
    ]


def _extract_anchors(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> list:
    words = Words.split(batch["text"])
    return _anchor_positions(batch, words, winnow(words, min_words, anchor_words))


def _extract_anchors_with_context(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> list:
    words = Words.split(batch["text"]).single_spaced()
    all_anchors = winnow(words, min_words, anchor_words)
    counts, seeds = from_list_array(batch["wanted"])
    positions = (
        np.repeat(words.offsets[:-1], counts) + seeds.field("position").to_numpy()
    )
    anchor_indices = np.searchsorted(all_anchors.first_word, positions)
    anchors = Anchors(*(field[anchor_indices] for field in all_anchors))
    before = words.passages(positions - anchors.n_before, anchors.n_before)
    after = words.passages(positions + anchor_words, anchors.n_after)
    context_columns = [anchors.n_before, before, anchors.n_after, after]
    return [
        *_anchor_positions(batch, words, anchors),
        seeds.field("is_earliest"),
        *context_columns,
    ]


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words on one side of the anchor that match the source, starting at the anchor."""
    context = col(side)
    source_context = col(f"source.{side}")

    def split_from_anchor(text: Column) -> Column:
        return reverse(split(text, " ")) if side == "before" else split(text, " ")

    word_matches = zip_with(
        split_from_anchor(context),
        split_from_anchor(source_context),
        lambda word, source_word: word.eqNullSafe(source_word),
    )
    return (
        when(context == source_context, col(f"n_{side}"))
        .otherwise(array_position(word_matches, False) - 1)
        .cast("int")
    )


@materialized
def _extend_seeds(seeds: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Extend each seed against its anchor's earliest occurrence, and list the windows the match does not cover."""
    context_words = min_words - anchor_words
    sources = materialize(
        seeds.where("is_earliest")
        .groupBy("anchor")
        .agg(F.min(struct("doc_id", "position", "before", "after")).alias("source"))
    )

    def build_window(offset: Column) -> Column:
        before = call_function("substring_index", col("before"), lit(" "), -offset)
        after = call_function(
            "substring_index", col("after"), lit(" "), context_words - offset
        )
        return struct(
            (col("position") - offset).alias("start"),
            xxhash64(offset, before, after).alias("flanks"),
        )

    # A window is identified by its anchor offset: the number of its words that precede the anchor.
    anchor_offsets = sequence(context_words - col("n_after"), col("n_before"))
    unmatched_offsets = F.filter(
        anchor_offsets,
        lambda offset: (offset > col("left")) | (context_words - offset > col("right")),
    )
    return (
        seeds.join(sources, "anchor")
        .withColumns(
            {
                "left": _count_matching_words("before"),
                "right": _count_matching_words("after"),
            }
        )
        .select(
            *_ROW_KEY_COLUMNS,
            "anchor",
            expr("position - left AS start"),
            expr(f"position + {anchor_words} + right AS end"),
            expr("source.doc_id AS source_id"),
            expr("source.position - left AS source_start"),
            when(
                expr("left < n_before OR right < n_after"),
                transform(unmatched_offsets, build_window),
            ).alias("unmatched"),
        )
    )


def _match_windows(windows: DataFrame) -> DataFrame:
    """Join each full window to its earliest occurrence, if that is in an earlier document."""
    sources = materialize(
        windows.groupBy("anchor", "flanks")
        .agg(
            F.min(struct("doc_id", "start")).alias("source"),
            F.max("doc_id").alias("last_id"),
        )
        .where("source.doc_id < last_id")
        .selectExpr(
            "anchor",
            "flanks",
            "source.doc_id AS source_id",
            "source.start AS source_start",
        )
    )
    return windows.join(sources, ["anchor", "flanks"]).where("source_id < doc_id")


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches that have the same source and the same offset relative to it."""
    partition_columns = [*_ROW_KEY_COLUMNS, "source_id", "shift"]
    window_spec = Window.partitionBy(*partition_columns).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("shift", expr("source_start - start"))
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("repeat", count_if("after_gap").over(window_spec))
        .groupBy(*partition_columns, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            *_ROW_KEY_COLUMNS,
            "start",
            "end",
            "source_id",
            "start + shift AS source_start",
        )
    )


def _cut(batch: pa.RecordBatch, single_spaced: bool) -> list:
    words = Words.split(batch["text"])
    counts, spans = from_list_array(batch["spans"])
    row_offsets = np.repeat(words.offsets[:-1], counts)
    starts, ends = merge_spans(
        *(row_offsets + spans.field(bound).to_numpy() for bound in ("start", "end"))
    )
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    remaining_words = words.where(keep_mask)
    if single_spaced:
        texts = remaining_words.single_spaced().passages(
            remaining_words.offsets[:-1], remaining_words.counts
        )
    else:
        texts = _remove_words(batch["text"], words, np.flatnonzero(~keep_mask))
    return [batch["doc_id"], words.counts, words.counts - remaining_words.counts, texts]


def _remove_words(
    texts: pa.Array, words: Words, word_indices: np.ndarray
) -> pa.StringArray:
    text_offsets, data = from_binary_array(texts)
    starts = words.starts[word_indices]
    next_starts = np.append(words.starts, len(data))[word_indices + 1]
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        concat_ranges(
            starts,
            np.minimum(next_starts, text_offsets[words.rows[word_indices] + 1])
            - starts,
        )
    ] = False
    return to_binary_array(
        lengths_to_offsets(keep_mask)[text_offsets], data[keep_mask]
    ).view(pa.string())

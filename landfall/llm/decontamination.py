"""Detect and remove benchmark contamination in training documents, using one FM-index per shard.

Each task splits its documents into shards and indexes the words of every shard. Benchmark phrases are looked up
by backward search, and their matches are merged into spans. The search never shuffles the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A phrase is any
``phrase_words`` consecutive words of a benchmark item, or the entire item if it is shorter. A null text has no
words. Items that share an ``item_id`` count as one; an item with a null ID still matches but is not reported.
Every document row is checked against its own text, even if its ``doc_id`` is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    size,
    substring,
    try_element_at,
    when,
    zip_with,
)

from landfall.functions.columns import unique_column_name
from landfall.llm.arrays import (
    distinct,
    from_binary_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    to_list_array,
)
from landfall.llm.fm_index import FmIndex
from landfall.llm.tables import (
    broadcast_blocks,
    repeat_rows,
    row_key,
    search_blocks,
    select_texts,
)
from landfall.llm.tasks import split_batches, filter_texts, map_partitions
from landfall.llm.words import ALPHANUMERIC, Words
from landfall.operators.joins import join_lookup, union_batches
from landfall.sources.scratch import release_materialized, materialize, materialized

# Symbols in a shard's index: the document separator, an out-of-vocabulary benchmark word, and the first word ID.
_BOUNDARY, _ABSENT, _FIRST_WORD = 1, 2, 3

_SPANS_SCHEMA = "array<struct<start: int, end: int, start_byte: int, end_byte: int>>"


class _BenchmarkPhrases:
    """The phrases in a block of benchmark items, stored as ranges of dictionary-encoded words."""

    def __init__(self, items: pa.Table, phrase_words: int):
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        self.numbered_words = words.strings().dictionary_encode()
        self.starts, self.lengths = words.shingles(phrase_words)
        self.items = words.rows[self.starts]
        self.item_ids = items["item_id"].combine_chunks()

    def spelt_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode all benchmark words as index symbols, using the given shard vocabulary."""
        indices = pc.index_in(self.numbered_words.dictionary, vocabulary).fill_null(
            _ABSENT - _FIRST_WORD
        )
        return (indices.to_numpy() + _FIRST_WORD)[
            self.numbered_words.indices.to_numpy()
        ]


@materialized
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Report which words of each document are covered by a benchmark phrase.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        benchmark: Rows with ``item_id`` and ``text``.
        phrase_words: Number of words per phrase.
        shard_bytes: Bytes of text per index. Larger shards suit large benchmarks; building an index takes
            40 times this much memory.
        block_bytes: Bytes of benchmark text per broadcast. Each block requires one pass over the documents.

    Returns:
        One row per document row: ``doc_id``, ``row_key``, ``n_words``, ``n_hit``, the matching
        ``items`` (as sorted strings) and the merged ``spans``, as both word and UTF-8 byte offsets.
    """
    texts_df = select_texts(docs).withColumn("row_key", row_key())
    schema = f"doc_id long, row_key string, n_words long, spans {_SPANS_SCHEMA}, items array<string>"

    def search_block(block: Broadcast[pa.Table]) -> DataFrame:
        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            phrases = _BenchmarkPhrases(block.value, phrase_words)
            for shard in split_batches(batches, "text", shard_bytes):
                yield [
                    shard["doc_id"],
                    shard["row_key"],
                    *_search_shard(shard["text"], phrases),
                ]

        return map_partitions(texts_df, search_shards, schema)

    block_results = search_blocks(
        _broadcast_benchmark_blocks(benchmark, phrase_words, block_bytes), search_block
    )
    return (
        union_batches(block_results)
        .groupBy("doc_id", "row_key", "n_words")
        .agg(
            (count("*") / len(block_results)).cast("long").alias("copies"),
            _merge_ordered_spans(array_sort(flatten(collect_set("spans")))).alias(
                "spans"
            ),
            array_sort(
                array_distinct(array_compact(flatten(collect_set("items"))))
            ).alias("items"),
        )
        .transform(repeat_rows, col("copies"))
        .withColumn(
            "n_hit",
            expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .select("doc_id", "row_key", "n_words", "n_hit", "items", "spans")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match, given the same arguments.

    Documents are filtered in the task that indexes them, which avoids joining a report back to the texts.
    With multiple blocks, each pass searches only the documents that the previous pass kept.
    """

    def filter_clean(df: DataFrame, block: Broadcast[pa.Table]) -> DataFrame:
        def compute_clean_masks(shards: Iterator[pa.Array]) -> Iterator[np.ndarray]:
            phrases = _BenchmarkPhrases(block.value, phrase_words)
            for texts in shards:
                _, spans, _ = _search_shard(texts, phrases)
                yield spans.value_lengths().to_numpy() == 0

        return filter_texts(df, compute_clean_masks, shard_bytes)

    blocks = _broadcast_benchmark_blocks(benchmark, phrase_words, block_bytes)
    remaining_df, current_block = docs, next(blocks)
    for next_block in blocks:
        previous_df = remaining_df
        remaining_df = materialize(filter_clean(remaining_df, current_block))
        if previous_df is not docs:
            release_materialized(previous_df)
        current_block.destroy()
        current_block = next_block
    return filter_clean(remaining_df, current_block)


def remove_contaminated_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return all documents, with the spans reported by :func:`find_contamination` removed from their texts."""
    key_col = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "spans")
    hits_df = (
        report.where("n_hit > 0")
        .select(col("row_key").alias(key_col), col("spans").alias(spans_col))
        .distinct()
    )
    clean_segments = zip_with(
        array_prepend(col(spans_col)["end_byte"], 0),
        array_append(col(spans_col)["start_byte"], octet_length("text")),
        lambda start, end: substring(
            col("text").cast("binary"), start + 1, end - start
        ).cast("string"),
    )
    return (
        join_lookup(docs.withColumn(key_col, row_key()), hits_df, [key_col])
        .withColumn("text", coalesce(array_join(clean_segments, ""), "text"))
        .drop(key_col, spans_col)
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, phrase_words: int, block_bytes: int
) -> Iterator[Broadcast[pa.Table]]:
    if phrase_words < 1:
        raise ValueError("phrase_words must be at least 1")
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).where("text IS NOT NULL")
    return broadcast_blocks(
        items_df, expr("octet_length(concat_ws(' ', item_id, text)) + 8"), block_bytes
    )


def _merge_ordered_spans(ordered_spans: Column) -> Column:
    """Merge overlapping or adjacent spans found by different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"])).withField(
            "end_byte", greatest(last["end_byte"], span["end_byte"])
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["start"] <= last["end"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(ordered_spans, array().cast(_SPANS_SCHEMA), merge_span)


def _search_shard(texts: pa.Array, phrases: _BenchmarkPhrases) -> list:
    """Index one shard and return each document's word count, matched spans and matched items."""
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    encoded = words.strings().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _BOUNDARY
    )
    doc_starts = lengths_to_offsets(words.counts + 1)
    index = FmIndex(symbols, len(encoded.dictionary) + _FIRST_WORD)
    first_rows, counts = index.search(
        phrases.spelt_in(encoded.dictionary), phrases.starts, phrases.lengths
    )

    # Deduplicate phrases by (first row, length) so that identical phrases are located only once.
    matched = np.flatnonzero(counts)
    phrase_keys = (
        first_rows[matched] * (phrases.lengths.max(initial=0) + 1)
        + phrases.lengths[matched]
    )
    _, unique_indices, phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    unique_phrases = matched[unique_indices]
    positions = index.locate(
        concat_ranges(first_rows[unique_phrases], counts[unique_phrases])
    )
    hit_phrase_ids = row_indices(counts[unique_phrases])

    starts, ends = merge_spans(
        positions, positions + phrases.lengths[unique_phrases][hit_phrase_ids]
    )
    hit_docs = np.searchsorted(doc_starts, positions, "right") - 1
    docs, items = _match_docs_to_items(
        hit_docs, hit_phrase_ids, phrase_ids, phrases.items[matched]
    )
    item_lists = to_list_array(
        np.searchsorted(docs, np.arange(len(texts) + 1)), phrases.item_ids.take(items)
    )
    return [
        words.counts,
        _build_span_lists(texts, words, doc_starts, starts, ends),
        item_lists,
    ]


def _build_span_lists(
    texts: pa.Array,
    words: Words,
    doc_starts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.ListArray:
    """Convert shard-level symbol spans to per-document spans with word and byte offsets."""
    docs = np.searchsorted(doc_starts, starts, "right") - 1
    doc_byte_offsets = from_binary_array(texts)[0][docs]
    fields = {
        "start": starts - doc_starts[docs],
        "end": ends - doc_starts[docs],
        "start_byte": words.starts[starts - docs] - doc_byte_offsets,
        "end_byte": words.ends[ends - docs - 1] - doc_byte_offsets,
    }
    return to_list_array(
        np.searchsorted(starts, doc_starts),
        pa.StructArray.from_arrays(fields.values(), list(fields)),
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left << 32 | right), 2**32)


def _match_docs_to_items(
    docs: np.ndarray,
    doc_phrases: np.ndarray,
    item_phrases: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document, item) pairs that share a phrase."""
    docs, doc_phrases = _distinct_pairs(docs, doc_phrases)
    item_phrases, items = _distinct_pairs(item_phrases, items)
    starts = np.searchsorted(item_phrases, doc_phrases)
    counts = np.searchsorted(item_phrases, doc_phrases, "right") - starts
    return _distinct_pairs(
        np.repeat(docs, counts), items[concat_ranges(starts, counts)]
    )

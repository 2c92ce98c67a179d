"""Score whole documents with a recurrent language model trained on the corpus itself.

1. Spark counts every training token. Frequent tokens are looked up in a bounded broadcast table, the rest by a join.
2. The most frequent tokens form the network's vocabulary. All others share one ID, whose probability is split
   among them in proportion to their smoothed counts, so every text gets a normalised probability.
3. Training documents are hash-partitioned into shards. In each phase, tasks train model replicas on their shards
   and Spark averages the weights. Each phase uses eight times as many shards as the previous one, until all
   have been used. The procedure is independent of the number of cores.
4. Every document is scored in full, without truncation.

Tokens are delimited by ASCII whitespace, with A to Z lower-cased, plus one end token per document. They are
identified by 64-bit hashes. A null text is treated as empty and has only the end token. Every row is scored and
counted, even if its ``doc_id`` is null; rows with the same ID and text are deduplicated for network training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from landfall.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from landfall.llm.gru import END_TOKEN_ID, Gru
from landfall.llm.tables import eager_shuffle_cleanup
from landfall.llm.tasks import split_batches, map_partitions, map_texts
from landfall.llm.words import Words
from landfall.sources.scratch import materialize, materialized

SMOOTHING = 0.5
RARE = END_TOKEN_ID + 1
_FIRST_WORD = END_TOKEN_ID + 2

# Maximum number of tokens whose counts are broadcast, at 16 bytes each. Does not affect results.
MAX_BROADCAST_TOKENS = 2**20

_PHASE_GROWTH = 8
_MIN_UPDATES_PER_SHARD = 64
_WEIGHT_BLOCKS = 32


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters.

    Attributes:
        vocabulary: Vocabulary size, including the end token and the rare token; at most 65,536.
        classes: Maximum number of classes in the class-factored softmax.
        hidden: Size of the hidden state and of the embedding.
        window: Number of time steps for truncated backpropagation.
        lanes: Maximum batch size, in sequences per update.
        shard_tokens: Number of tokens each model replica trains on before weights are averaged.
        epochs: Number of passes over the training documents.
        rate: Initial learning rate.
        seed: Random seed for weight initialisation and document order.
    """

    vocabulary: int = 4096
    classes: int = 32
    hidden: int = 16
    window: int = 32
    lanes: int = 256
    shard_tokens: int = 2**20
    epochs: int = 1
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class _Lexicon:
    """The frequent training words sorted by descending count, plus totals over all training tokens."""

    words: np.ndarray
    counts: np.ndarray
    documents: int
    tokens: int
    distinct_words: int
    network_words: int

    @cached_property
    def places(self) -> pd.Index:
        return pd.Index(self.words)

    @property
    def smoothed_tokens(self) -> float:
        """The smoothed total token count, including one unseen token."""
        return self.tokens + SMOOTHING * (
            self.distinct_words + (self.documents > 0) + 1
        )

    @property
    def id_counts(self) -> np.ndarray:
        """The smoothed count of each ID in the network's vocabulary."""
        vocab_counts = self.counts[: self.network_words]
        rare_count = (
            self.tokens
            - self.documents
            - vocab_counts.sum()
            + SMOOTHING * (self.distinct_words - len(vocab_counts))
        )
        return np.concatenate([[self.documents, rare_count], vocab_counts]) + SMOOTHING


@materialized
def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents that are not held out, then score all documents.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        held_out: True for rows to exclude from training; null counts as false.
        settings: Model and training hyperparameters.

    Returns:
        One row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, and the text's log10 probability under the smoothed unigram baseline (``base_score``)
        and under the network (``score``).
    """
    if not _FIRST_WORD <= settings.vocabulary <= 2**16:
        raise ValueError("The vocabulary must have between 2 and 65,536 ids")
    texts_df = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("draw"),
        expr("string(text) AS text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        train_df = texts_df.where("NOT held_out").select("text")
        partial_counts_df = map_texts(
            train_df, _count_words, "word long, count long", max_bytes=2**22
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        lexicon = _build_lexicon(
            counts_df, train_df.count(), settings.vocabulary - _FIRST_WORD
        )
        encoded_df = materialize(
            _encode(texts_df, lexicon).withColumn("row", monotonically_increasing_id())
        )
        model = _train(encoded_df.where("NOT held_out"), lexicon, settings)
        return materialize(_score(encoded_df, counts_df, lexicon, model))


def _count_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes = [
        Words.split(chunk["text"], lower=True).hashes()
        for chunk in split_batches([batch], "text")
    ]
    return np.unique(np.concatenate(hashes).view(np.int64), return_counts=True)


def _build_lexicon(
    counts_df: DataFrame, num_documents: int, network_words: int
) -> _Lexicon:
    """Bucket words by log count and collect the most frequent buckets that fit within ``MAX_BROADCAST_TOKENS``."""
    bucket = floor(8 * log2("count")).alias("level")
    histogram = (
        counts_df.groupBy(bucket)
        .agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .toArrow()
    )
    bucket_ids, words, tokens = (
        column.to_numpy()
        for column in histogram.sort_by([("level", "descending")]).columns
    )
    top_buckets = bucket_ids[np.cumsum(words) <= MAX_BROADCAST_TOKENS].tolist()
    frequent = (
        counts_df.where(bucket.isin(top_buckets))
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    columns = (frequent[name].to_numpy() for name in ("word", "count"))
    return _Lexicon(
        *columns,
        num_documents,
        int(tokens.sum()) + num_documents,
        int(words.sum()),
        network_words,
    )


def _encode(texts_df: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each row as token IDs, log-count sums for words in the lexicon, and hashes of the remaining words."""
    lexicon_bc = texts_df.sparkSession.sparkContext.broadcast(lexicon)

    def encode_batch(batch: pa.RecordBatch) -> list:
        local_lexicon = lexicon_bc.value
        words = Words.split(batch["text"], lower=True)
        hashes = words.hashes().view(np.int64)
        ranks = local_lexicon.places.get_indexer(hashes)
        in_lexicon = ranks >= 0
        ids = np.where(
            in_lexicon & (ranks < local_lexicon.network_words),
            ranks + _FIRST_WORD,
            RARE,
        ).astype(np.uint16)
        rows = words.rows[in_lexicon]
        log_counts = np.log10(local_lexicon.counts[ranks[in_lexicon]] + SMOOTHING)
        return [
            *batch.drop_columns("text").columns,
            to_binary_array(
                lengths_to_offsets(words.counts + 1),
                np.insert(ids, words.offsets[1:], END_TOKEN_ID),
            ),
            np.bincount(rows, log_counts, len(batch))
            + math.log10(local_lexicon.documents + SMOOTHING),
            np.bincount(
                rows, log_counts * (ids[in_lexicon] == RARE), len(batch)
            ).astype(np.float64),
            to_list_array(
                lengths_to_offsets(~in_lexicon)[words.offsets], hashes[~in_lexicon]
            ),
        ]

    encoded_schema = (
        "ids binary, log_counts double, rare_log_counts double, unlisted array<long>"
    )
    return map_texts(
        texts_df,
        encode_batch,
        f"doc_id long, held_out boolean, draw long, {encoded_schema}",
    )


def _train(
    encoded_df: DataFrame, lexicon: _Lexicon, settings: LanguageModelConfig
) -> Gru:
    model = Gru.initial(
        lexicon.id_counts, settings.classes, settings.hidden, settings.seed
    )
    num_shards = math.ceil(lexicon.tokens / settings.shard_tokens)
    phase = 0
    for epoch in range(settings.epochs):
        sharded_df = encoded_df.select(
            xxhash64("draw", lit(epoch)).alias("draw"), "ids"
        )
        sharded_df = sharded_df.withColumn("shard", pmod("draw", lit(num_shards)))
        first_shard = 0
        while first_shard < num_shards:
            last_shard = first_shard * _PHASE_GROWTH
            phase = phase + 1
            phase_df = sharded_df.where(col("shard").between(first_shard, last_shard))
            model = _train_phase(model, phase_df, settings, settings.rate / phase)
            first_shard = last_shard + 1
    return model


def _train_phase(
    model: Gru, phase_df: DataFrame, settings: LanguageModelConfig, learning_rate: float
) -> Gru:
    """Train a model replica on each shard and average the replicas, weighted by token count."""
    model_bc = phase_df.sparkSession.sparkContext.broadcast(model)

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # The last entry holds the total token count; the others hold the token-weighted sums of the model weights.
        sums = np.zeros(len(model_bc.value.weights) + 1)
        for shard in (shard for batch in batches for shard in batch["ids"]):
            ids = from_binary_array(shard.values, np.uint16)[1]
            replica = model_bc.value.with_weights(model_bc.value.weights)
            batch_size = np.clip(
                len(ids) // (settings.window * _MIN_UPDATES_PER_SHARD),
                1,
                settings.lanes,
            )
            replica.train(ids, settings.window, int(batch_size), learning_rate)
            sums += len(ids) * np.append(replica.weights.astype(np.float64), 1)
        if sums[-1]:
            yield [
                list(range(_WEIGHT_BLOCKS)),
                [block.tobytes() for block in np.array_split(sums, _WEIGHT_BLOCKS)],
            ]

    shards_df = phase_df.groupBy("shard").agg(
        sort_array(collect_set(struct("draw", "ids")))["ids"].alias("ids")
    )
    blocks_df = map_partitions(
        shards_df.select("ids"), train_replicas, "block int, sums binary"
    )
    block_sums = (
        map_partitions(
            blocks_df.repartition("block"), _sum_weight_blocks, blocks_df.schema
        )
        .toArrow()
        .sort_by("block")
    )
    model_bc.destroy()
    sums = from_binary_array(block_sums["sums"].combine_chunks(), np.float64)[1]
    return model.with_weights(sums[:-1] / sums[-1]) if len(sums) else model


def _sum_weight_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"], strict=True):
            totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_py())
    yield [list(totals), [total.tobytes() for total in totals.values()]]


def _score(
    encoded_df: DataFrame, counts_df: DataFrame, lexicon: _Lexicon, model: Gru
) -> DataFrame:
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "ids", 2**24):
            offsets, ids = from_binary_array(batch["ids"], np.uint16)
            rare_counts = np.diff(np.searchsorted(np.flatnonzero(ids == RARE), offsets))
            scores = model_bc.value.log_likelihoods(offsets, ids) / math.log(10)
            yield [
                *batch.drop_columns("ids").columns,
                np.diff(offsets),
                rare_counts,
                scores,
            ]

    input_df = encoded_df.drop("draw", "unlisted")
    passthrough_schema = input_df.drop("ids").schema.toDDL()
    scored_df = map_partitions(
        input_df,
        score_batches,
        f"{passthrough_schema}, n_tokens long, n_rare long, network double",
    )
    unlisted_stats_df = (
        encoded_df.select("row", explode("unlisted").alias("word"))
        .join(counts_df, "word", "left")
        .groupBy("row")
        .agg(
            expr("count_if(count IS NULL) AS n_unseen"),
            expr(f"sum(log10(coalesce(count, 0) + {SMOOTHING}D)) AS unlisted"),
        )
    )
    return (
        scored_df.join(unlisted_stats_df, "row", "left")
        .fillna(0, ["n_unseen", "unlisted"])
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            f"if({lexicon.documents} > 0, n_tokens - n_unseen, 0) AS n_known",
            f"{lexicon.tokens}L AS train_tokens",
            f"log_counts + unlisted - n_tokens * log10({lexicon.smoothed_tokens}D) AS base_score",
            f"network + rare_log_counts + unlisted - n_rare * log10({lexicon.id_counts[RARE]}D) AS score",
        )
    )

"""Queries that run each corpus operator on a data directory with production settings and summarise it per row.

Texts and spans are reported as digests, so two runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from landfall.llm import (
    chat,
    decontamination,
    language_model,
    mixing,
    quality,
    search,
    secret_scan,
    simhash,
    substrings,
    token_files,
)
from landfall.llm.arrays import from_list_array
from landfall.llm.chat_templates import parse_chatml, unescape
from landfall.llm.tables import read_corpus_table
from landfall.llm.tasks import split_batches, map_partitions
from landfall.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
PHRASE_WORDS = 10
SOURCE_WEIGHTS = (1, 2, 3)

_TOKEN_DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_CHAT_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a model trained only on the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.fit_quality_model(docs).score(docs)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating substrings of 13 or more words against earlier ones."""
    deduped = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"),
        min_words=13,
        single_spaced=True,
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarise each document."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"), output)


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` read back from them.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        output: Output directory. Defaults to a scratch path.
        tokenizer_dir: Directory containing the tokenizer file. Defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    output = output or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(docs, output, tokenizer_file, END_OF_DOCUMENT)
    return token_files.map_token_files(
        docs.sparkSession, output, _token_digests, _TOKEN_DIGEST_SCHEMA
    )


def _token_digests(batch: pa.RecordBatch) -> list:
    lengths, ids = from_list_array(batch["ids"])
    documents = np.split(
        ids.to_numpy().astype("<i4", copy=False), np.cumsum(lengths)[:-1]
    )
    return [
        batch["doc_id"],
        batch["start"],
        lengths,
        [zlib.crc32(document) for document in documents],
    ]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, PHRASE_WORDS).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by integer inner product for every 50th ``vec_id``, excluding self-matches."""
    vectors = search.quantise(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest for the base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix from :func:`plan_standard_mix`."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).report()


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with round-robin source weights 1, 2, 3 and at most three copies of a document."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as ChatML, with turn spans and a loss mask over the assistant's messages."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations as ChatML, then compute digests of the turns and loss mask text parsed from the result.

    Hashing is order-dependent, so the parts of a long conversation are streamed sequentially through a single
    task here. Formatting itself has no such restriction.
    """
    parts = chat.format_conversations(rows).drop("turns", "rewritten_at")
    sorted_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_digests = map_partitions(
        parts.where("is_whole"), _conversation_digests, _CHAT_DIGEST_SCHEMA
    )
    return single_part_digests.union(
        map_partitions(sorted_parts, _conversation_digests, _CHAT_DIGEST_SCHEMA)
    )


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    parts = (
        part
        for batch in batches
        for chunk in split_batches([batch], "text")
        for part in chunk.to_pylist()
    )
    digests = (
        (conv_id, *_digest_parts(conv_parts))
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 4096):
        yield list(map(list, zip(*rows, strict=True)))


def _digest_parts(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_chatml(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_mask"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent language model trained on an 80% split."""
    held_out = expr("crc32(string(doc_id)) % 5 = 1")
    return language_model.score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out
    )

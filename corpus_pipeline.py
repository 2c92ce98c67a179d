"""Pipeline that turns raw documents into token files for training.

Each stage reads the full output of the previous stage and is materialized before the next one starts, so losing
an executor never requires recomputing more than part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import decontamination, quality, queries, simhash
from landfall.llm.tables import read_corpus_table
from landfall.session import build_session
from landfall.sources.scratch import release_materialized, materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.fit_quality_model(docs).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that contain a benchmark phrase, since the surrounding text often leaks the answer."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, queries.PHRASE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once for each time it is sampled."""
    return queries.plan_standard_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return a manifest with each document's location and checksum."""
    return queries.export_tokens(docs, output)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing token files to ``output`` or to scratch space."""
    *selection_stages, (_, export_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in selection_stages:
        previous_docs = docs
        docs = materialized(stage)(spark, docs, sf_dir)
        release_materialized(previous_docs)
    manifest = materialized(export_stage)(spark, docs, sf_dir, output)
    release_materialized(docs)
    return manifest


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder holding documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where the token files go")
    arguments = parser.parse_args()
    stored = run(build_session(), arguments.data_dir, arguments.output)
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()

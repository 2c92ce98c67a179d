"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.plans.results import create_small_table
from tests.llm.brute_force import Docs

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row_key",
        "ROW_KEY_",
        "copies",
        "rows",
        "row",
        "first_copy",
        "spans",
        "score",
        "size",
        "variant",
        "anchor",
    ),
    *(
        "fingerprint",
        "draw",
        "held_out",
        "part",
        "start",
        "target",
        "weight",
        "vector",
        "rank",
        "n",
        "a.b",
    ),
    *("source_key", "epoch", "tie"),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


PASSAGE = generate_text(1, 60)
LONG_TEXT = generate_text(2, 220_000)

EDGE_CASE_DOCS: Docs = [
    (-5, PASSAGE),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (
        5,
        f"Ünïcode\u00a0stays 𝔸\u2003together \x00 ÀB\x1c ... {PASSAGE.replace(' ', '\n\t')} The END",
    ),
    (6, f"{LONG_TEXT} {PASSAGE}"),
    (7, "x" * 30_000),
    (8, f"{generate_text(3, 20)} {PASSAGE}"),
    (8, f"{generate_text(3, 20)} {PASSAGE}"),
    (9, generate_text(4, 30)),
    (9, f"{generate_text(4, 30)} {generate_text(3, 20)}"),
    (None, PASSAGE),
    (None, PASSAGE),
    (2**62, PASSAGE.upper()),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, docs: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame of the documents, with extra columns to test for name collisions."""
    return with_clashing_columns(create_small_table(spark, docs, schema).repartition(3))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as :func:`tests.comparing.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def has_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle. Broadcast exchanges do not count."""
    return " Exchange " in df._jdf.queryExecution().executedPlan().toString()

"""Scan documents for credentials using a trigram index.

Each task splits its documents into shards and builds an inverted trigram index per shard. A rule's regex runs
only on documents that contain its required trigrams, so additional rules add very little cost.
A rule with no required trigrams falls back to a full scan. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.tables import select_utf8_texts
from landfall.llm.tasks import map_texts
from landfall.llm.trigrams import TrigramIndex, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects leftmost non-overlapping matches with at least ``min_length`` characters in ``group``.

    Character classes and case folding in the pattern are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each full match whose ``group`` meets ``min_length``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield match.span()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented credential formats.
VENDOR_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN (?:RSA |DSA |EC |OPENSSH |PGP |ENCRYPTED )?PRIVATE KEY(?: BLOCK)?-----",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +[\w.~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + VENDOR_RULES,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Find all rule matches in each document's full text. Matches from different rules may overlap.

    Null text is treated as empty. Rows are scanned independently, so null or duplicate ``doc_id`` values have no effect.

    Returns:
        One row per input row: ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` (exclusive)
        in code points, sorted by start offset and then by rule order.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]

    def scan_shard(shard: pa.RecordBatch) -> list:
        index = TrigramIndex(shard["text"])
        texts = shard["text"]
        spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(shard))]
        for rule, query in zip(rules, queries, strict=True):
            candidate_rows = index.candidates(query)
            for row, text in zip(
                candidate_rows, texts.take(candidate_rows).to_pylist(), strict=True
            ):
                spans_by_row[row] += [(rule.kind, *span) for span in rule.spans(text)]
        return [
            shard["doc_id"],
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
        ]

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(select_utf8_texts(docs), scan_shard, schema, shard_bytes)

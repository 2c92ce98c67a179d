"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash
from tokenizers import Tokenizer

Docs = list[tuple[int | None, str | None]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingles(items: list[str], size: int) -> list[tuple[str, ...]]:
    return ngrams(items, min(size, len(items))) if items else []


def remove_repeated_spans(docs: Docs, size: int = 13) -> list[tuple]:
    """Return each document's ID, word count, removed word count and remaining text."""
    min_id_by_ngram: dict[tuple, int] = {}
    for doc_id, text in docs:
        for ngram in ngrams(words(text), size) if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    result = []
    for doc_id, text in docs:
        doc_words, removed_positions = words(text), set()
        for start, ngram in enumerate(ngrams(doc_words, size)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + size))
        remaining_text = " ".join(
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        )
        result.append((doc_id, len(doc_words), len(removed_positions), remaining_text))
    return result


def compute_token_digests(
    docs: Docs, tokenizer_file: str, end_id: int = 2
) -> list[tuple]:
    """Return each document's ID, token offset, token count and CRC-32. Assumes IDs alone determine the order."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    result = []
    for doc_id, text in sorted(
        docs, key=lambda row: -math.inf if row[0] is None else row[0]
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        result.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    return result


def find_contamination(
    docs: Docs, benchmark_items: Docs, size: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word count and sorted IDs of matching benchmark items."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for shingle in shingles(tokenize(text), size):
            item_ids_by_ngram.setdefault(shingle, set()).add(item_id)
    lengths = {len(shingle) for shingle in item_ids_by_ngram}
    result = []
    for doc_id, text in docs:
        doc_words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(doc_words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def compute_simhash(text: str | None, size: int = 4) -> int:
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles(words(lowercase_ascii(text)), size)
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
        & np.uint64(1)
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def group_by_simhash(docs: Docs, max_distance: int = 4, size: int = 4) -> list[tuple]:
    """Return each document's ID, unsigned fingerprint and the smallest ID in its connected component."""
    rows = [(doc_id, compute_simhash(text, size)) for doc_id, text in docs]
    rows_with_id = sorted(row for row in rows if row[0] is not None)
    unvisited, component_ids = {simhash for _, simhash in rows_with_id}, {}
    for doc_id, start in rows_with_id:
        frontier = {start} & unvisited
        while frontier:
            unvisited -= frontier
            component_ids |= dict.fromkeys(frontier, doc_id)
            frontier = {
                other
                for other in unvisited
                if any((other ^ node).bit_count() <= max_distance for node in frontier)
            }
    return [
        (doc_id, simhash, None if doc_id is None else component_ids[simhash])
        for doc_id, simhash in rows
    ]


def find_top_k_neighbours(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return the query ID, rank, neighbour ID and dot product of each query's top-k matches, for integer vectors."""
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return result


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of each credential assignment, access key and hexadecimal string."""
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def compute_unigram_scores(docs: Docs) -> list[tuple]:
    """Return each document's ID, held-out flag, token count, in-vocabulary count, training token total and log10 probability."""
    tokenized = [[*words(lowercase_ascii(text)), None] for _, text in docs]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(docs, tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    denominator = total + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.5) / denominator) for token in tokens),
        )
        for (doc_id, _), tokens in zip(docs, tokenized)
    ]

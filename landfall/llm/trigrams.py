"""Trigram index for finding the candidate texts that may match a regular expression.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of UTF-8
with A to Z lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import distinct, from_binary_array, row_indices

# A subpattern with more exact strings than this is treated as matching anything, which only adds false positives.
MAX_EXACT_STRINGS = 64


@dataclass(frozen=True)
class AndQuery:
    """Matches texts that satisfy every subquery."""

    parts: frozenset[Query]


@dataclass(frozen=True)
class OrQuery:
    """Matches texts that satisfy at least one subquery."""

    parts: frozenset[Query]


Query = bytes | AndQuery | OrQuery
ExactSet = set[bytes]

MATCH_ALL = AndQuery(frozenset())


def and_query(subqueries: Iterable[Query]) -> Query:
    """Return the simplified conjunction of the subqueries."""
    operands = frozenset(subqueries) - {MATCH_ALL}
    return next(iter(operands)) if len(operands) == 1 else AndQuery(operands)


def or_query(subqueries: Iterable[Query]) -> Query:
    """Return the simplified disjunction of the subqueries."""
    operands = frozenset(subqueries)
    if MATCH_ALL in operands:
        return MATCH_ALL
    return next(iter(operands)) if len(operands) == 1 else OrQuery(operands)


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every matching text satisfies, for a pattern compiled with ``re.ASCII``."""
    return _to_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def _to_query(part: ExactSet | Query) -> Query:
    if not isinstance(part, set):
        return part
    return or_query(
        and_query(text[start : start + 3] for start in range(len(text) - 2))
        for text in part
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> ExactSet | Query:
    """Return the exact set of a node sequence if it is small, otherwise the conjunction of its segments' queries."""
    exact_set, required = {b""}, []
    for part in _analyse_nodes(nodes):
        if not isinstance(part, set):
            required += [_to_query(exact_set), part]
            exact_set = {b""}
        elif len(exact_set) * len(part) > MAX_EXACT_STRINGS:
            required.append(_to_query(exact_set))
            exact_set = part
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
    return and_query([*required, _to_query(exact_set)]) if required else exact_set


def _analyse_nodes(nodes: Iterable[tuple]) -> Iterator[ExactSet | Query]:
    for opcode, args in nodes:
        match opcode:
            case syntax.LITERAL:
                yield _analyse_char_class([(opcode, args)])
            case syntax.IN:
                yield _analyse_char_class(args)
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                yield {b""}
            case syntax.SUBPATTERN if not args[1] & re.UNICODE:
                yield from _analyse_nodes(args[3])
            case syntax.BRANCH:
                yield _analyse_alternation(
                    [_analyse_sequence(branch) for branch in args[1]]
                )
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
                yield from _analyse_repetition(*args)
            case _:
                yield MATCH_ALL


def _analyse_char_class(members: list[tuple]) -> ExactSet | Query:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        (args, args) if opcode == syntax.LITERAL else args for opcode, args in members
    ]
    if sum(last - first + 1 for first, last in ranges) ** 2 > MAX_EXACT_STRINGS:
        return MATCH_ALL
    code_points = (code for first, last in ranges for code in range(first, last + 1))
    return {chr(code).encode(errors="surrogatepass").lower() for code in code_points}


def _analyse_alternation(branches: list[ExactSet | Query]) -> ExactSet | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return or_query(map(_to_query, branches))


def _analyse_repetition(
    min_count: int, max_count: int, body: list[tuple]
) -> Iterator[ExactSet | Query]:
    if (min_count, max_count) == (0, 1):
        yield _analyse_alternation([{b""}, _analyse_sequence(body)])
        return
    # Repetitions beyond the third produce no new trigrams.
    for _ in range(min(min_count, 3)):
        yield from _analyse_nodes(body)
    if max_count > min(min_count, 3):
        yield MATCH_ALL


class TrigramIndex:
    """Inverted index from each trigram to the sorted indices of the texts in which it starts."""

    def __init__(self, texts: pa.Array):
        offsets, data = from_binary_array(texts)
        content = data.tobytes().lower() + bytes(4)
        entries = (np.ndarray(len(data), ">u4", content, strides=(1,)) >> 8).astype(
            np.int64
        )
        entries <<= 32
        entries |= row_indices(np.diff(offsets))
        self._entries = distinct(entries)
        self._texts = len(texts)

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the posting list (sorted text indices) for a trigram."""
        key = int.from_bytes(trigram) << 32
        start, end = self._entries.searchsorted([key, key + 2**32])
        return self._entries[start:end] - key

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy a query."""
        match query:
            case OrQuery(subqueries):
                return reduce(np.union1d, map(self.candidates, subqueries))
            case AndQuery(subqueries):
                matches = np.arange(self._texts)
                for subquery in subqueries:
                    if len(matches):
                        matches = np.intersect1d(
                            matches, self.candidates(subquery), assume_unique=True
                        )
                return matches
            case _:
                return self.postings(query)

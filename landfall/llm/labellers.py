"""Heuristic labelling functions that vote a text good or bad, or abstain. None requires a word list.

They overlap by design, and each one misses most types of low-quality text. Their accuracies are estimated by
:mod:`landfall.llm.label_model`.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from landfall.llm.arrays import lengths_to_offsets, splitmix64
from landfall.llm.words import Words, ngram_hashes

GOOD, ABSTAIN, BAD = 1, 0, -1

# Byte classes. Non-ASCII characters count as caseless letters; any byte not listed below is a symbol.
SYMBOL, LOWER, UPPER, CASELESS, DIGIT, STOP, PUNCTUATION, BLANK = range(8)
_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
_BYTE_CLASSES[128:] = CASELESS
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = LOWER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = UPPER
_BYTE_CLASSES[list(string.digits.encode())] = DIGIT
_BYTE_CLASSES[list(b".?")] = STOP
_BYTE_CLASSES[list(b""",;:'"()-""")] = PUNCTUATION
_BYTE_CLASSES[list(string.whitespace.encode())] = BLANK

# In UTF-8, characters from the Greek block onwards have a lead byte of at least this value.
_NON_LATIN_LEAD_BYTE = 0xCD


class Traits:
    """Per-word features for a batch of texts. Each feature is computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self.words = Words.split(texts)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The class of each byte."""
        return np.frombuffer(
            self.words.data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )

    @cached_property
    def kind_sets(self) -> np.ndarray:
        """A bitmask of the byte classes present in each word."""
        bits = np.append(np.uint8(1) << self.kinds, np.uint8(0))
        return np.bitwise_or.reduceat(
            bits, np.append(self.words.starts, len(self.kinds))
        )[:-1] & np.uint8(127)

    @cached_property
    def endings(self) -> np.ndarray:
        """The class of each word's last byte."""
        return self.kinds[self.words.ends - 1]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return self.words.hashes()

    @cached_property
    def echoes(self) -> np.ndarray:
        """The distance to each word's previous occurrence, or 0 if there is none within four words."""
        keys = self.hashes + self.words.rows.astype(np.uint64)
        distances = np.zeros(len(self.words), np.uint8)
        for distance in range(4, 0, -1):
            distances[distance:][keys[distance:] == keys[:-distance]] = distance
        return distances

    @cached_property
    def restates(self) -> np.ndarray:
        """Whether each word starts a trigram that occurred earlier in the same text."""
        starts = self.words.window_starts(3)
        is_repeat = np.zeros(len(self.words), bool)
        is_repeat[starts] = pd.Index(
            ngram_hashes(self.hashes, 3)[starts] ^ splitmix64(self.words.rows[starts])
        ).duplicated()
        return is_repeat

    def holds(self, *byte_classes: int) -> np.ndarray:
        """Return whether each word contains a byte of any of the given classes."""
        return self.kind_sets & sum(1 << byte_class for byte_class in byte_classes) != 0

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words for which ``mask`` is true."""
        return np.diff(lengths_to_offsets(mask)[self.words.offsets]) / np.maximum(
            self.words.counts, 1
        )

    def if_latin(self, scores: np.ndarray) -> np.ndarray:
        """Keep the scores of mostly Latin-script texts and set the rest to NaN, so the labelling function abstains."""
        return np.where(
            self.share(self.words.data[self.words.starts] < _NON_LATIN_LEAD_BYTE)
            >= 0.5,
            scores,
            np.nan,
        )


@dataclass(frozen=True)
class Labeller:
    """Votes by thresholding a score where higher is worse. Abstains between the thresholds and on short texts."""

    measure: Callable[[Traits], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 4

    @property
    def name(self) -> str:
        """The name of the scoring function."""
        return self.measure.__name__

    def vote(self, traits: Traits) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        scores = self.measure(traits)
        conditions = [
            traits.words.counts < self.min_words,
            scores > self.bad_above,
            scores < self.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


def words_with_symbols(traits: Traits) -> np.ndarray:
    """Return the fraction of words containing symbols, which indicate markup, separators or decoration."""
    return traits.share(traits.holds(SYMBOL))


def words_not_ending_in_letters(traits: Traits) -> np.ndarray:
    """Return the fraction of words not ending in a letter. Prose has several words between punctuation marks."""
    return traits.share(~np.isin(traits.endings, (LOWER, UPPER, CASELESS)))


def words_without_letters(traits: Traits) -> np.ndarray:
    """Return the fraction of words with no letters, which is high in tables, menus and lists of numbers."""
    return traits.share(~traits.holds(LOWER, UPPER, CASELESS))


def words_in_capitals(traits: Traits) -> np.ndarray:
    """Return the fraction of words in all caps, not counting single letters."""
    return traits.if_latin(
        traits.share(
            traits.holds(UPPER) & ~traits.holds(LOWER) & (traits.words.lengths > 1)
        )
    )


def lack_of_short_words(traits: Traits) -> np.ndarray:
    """Return one minus the fraction of short words. Keyword lists lack articles and prepositions."""
    return traits.if_latin(
        1
        - traits.share(
            traits.holds(LOWER, UPPER, CASELESS) & (traits.words.lengths <= 4)
        )
    )


def stuttered_words(traits: Traits) -> np.ndarray:
    """Return the fraction of words that repeat the previous word."""
    return traits.share(traits.echoes == 1)


def echoed_words(traits: Traits) -> np.ndarray:
    """Return the fraction of words that repeat one of the previous four words."""
    return traits.share(traits.echoes > 0)


def restated_phrases(traits: Traits) -> np.ndarray:
    """Return the fraction of words that start a repeated trigram, which is high in text padded with duplicates."""
    return traits.share(traits.restates)


LABELLING_FUNCTIONS = (
    Labeller(words_with_symbols, good_below=0.1, bad_above=0.3),
    Labeller(
        words_not_ending_in_letters, good_below=0.35, bad_above=0.55, min_words=12
    ),
    Labeller(words_without_letters, good_below=0.1, bad_above=0.3),
    Labeller(words_in_capitals, good_below=0.1, bad_above=0.4),
    Labeller(lack_of_short_words, good_below=0.8, bad_above=0.92, min_words=25),
    Labeller(stuttered_words, good_below=0.1, bad_above=0.3),
    Labeller(echoed_words, good_below=0.2, bad_above=0.35),
    Labeller(restated_phrases, good_below=0.2, bad_above=0.6, min_words=25),
)

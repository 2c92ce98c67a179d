"""Vectorised word tokenisation for a batch of texts, with words stored as UTF-8 byte offsets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    splitmix64,
    to_binary_array,
)

# Lookup tables marking which byte values are part of a word. Non-ASCII characters always are.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE, lower: bool = False
    ) -> Words:
        """Tokenise into maximal runs of ``word_bytes``, optionally lowercasing A to Z. Null texts have no words."""
        text_offsets, data = from_binary_array(texts)
        content = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(b"\0" + content.translate(word_bytes) + b"\0", bool)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            np.frombuffer(content, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return row_indices(self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the first word index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of every ``size``-word shingle. A shorter, non-empty text is one shingle."""
        lengths = np.minimum(self.counts, size)
        shingle_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return concat_ranges(self.offsets[:-1], shingle_counts), np.repeat(
            lengths, shingle_counts
        )

    def where(self, mask: np.ndarray) -> Words:
        """Filter the words by a boolean mask."""
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_offsets(mask)[self.offsets],
        )

    def single_spaced(self) -> Words:
        """Normalise separators so that each word is followed by exactly one space."""
        word_offsets = lengths_to_offsets(self.lengths + 1)
        data = self.data.take(concat_ranges(self.starts, self.lengths + 1), mode="clip")
        data[word_offsets[1:] - 1] = ord(" ")
        return Words(data, word_offsets[:-1], word_offsets[1:] - 1, self.offsets)

    def passages(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> pa.StringArray:
        """Return the text spanning ``counts`` words from each start index, including the separators between them."""
        starts = np.append(self.starts, 0)[start_indices]
        sizes = np.where(
            counts > 0, np.append(self.ends, 0)[start_indices + counts - 1] - starts, 0
        )
        return to_binary_array(
            lengths_to_offsets(sizes), self.data[concat_ranges(starts, sizes)]
        ).view(pa.string())

    def strings(self) -> pa.StringArray:
        """Return the words as a string array."""
        return self.passages(np.arange(len(self)), 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = splitmix64(
            u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offset = 8 * concat_ranges(1, extra_blocks)
        blocks = (
            u64_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes, word_idx, splitmix64(splitmix64(blocks) + offset.astype(np.uint64))
        )
        return splitmix64(hashes + self.lengths.astype(np.uint64))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position. N-grams are truncated at the end of the array."""
    combined = hashes.copy()
    for step in range(1, size):
        combined *= _HASH_MULTIPLIER
        combined[:-step] += hashes[step:]
    return splitmix64(combined)

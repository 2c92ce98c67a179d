"""An FM-index over an integer sequence, with vectorised multi-pattern search."""

from __future__ import annotations

import numpy as np

from landfall.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends in a unique zero sentinel.

    Uses prefix doubling: each pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied_rows):
        order = np.argsort(keys)
        tied_suffixes = suffixes[tied_rows] = suffixes[tied_rows][order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(
            np.where(is_run_start, tied_rows, 0)
        )
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied_rows = tied_rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        counts = np.bitwise_count(self._blocks)
        self._before = np.cumsum(counts, dtype=np.int64) - counts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A level-wise wavelet tree that branches on the least significant bit first.

    Each level stably partitions zeros before ones, so the leaves are sorted by symbol. Traversing from a
    position to its leaf therefore gives the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[RankBitVector, int]] = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            left_symbols = symbols.compress(~bits)
            self._levels.append((RankBitVector(bits), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position, by default for the symbol there."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            num_ones = bits.ones_before(positions)
            goes_right = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(goes_right, num_zeros + num_ones, positions - num_ones)
        return positions


class FmIndex:
    """Finds patterns in a sequence of symbols from 1 to ``alphabet_size - 1``, without storing the sequence.

    Stores the Burrows-Wheeler transform as a wavelet tree, and the position of every ``sample_step``-th suffix.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_step: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_step == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffixes - 1], alphabet_size)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the patterns ``symbols[start:start + length]``.

        Returns:
            For each pattern, the first matching suffix array row and the number of matching rows.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            preceding_symbols = symbols[
                starts[active] + lengths[active] - 1 - num_matched
            ]
            bounds[:, active] = self._transform.sorted_rank(
                bounds[:, active], preceding_symbols
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions

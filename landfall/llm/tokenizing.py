"""Encode text with a ``tokenizers`` file, caching token ids to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landfall.llm.arrays import (
    distinct,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    splitmix64,
    to_binary_array,
    to_list_array,
)

# Number of cache slots per Python worker. A cache key is a text piece's bytes followed by its length.
CACHE_SLOTS = 1_500_000
_KEY_BYTES = 24
_IDS_PER_SLOT = 10
_PIECES_PER_CALL = 2048

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the concatenated token ids."""
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return lengths_to_offsets(np.array([len(row) for row in ids])), np.concatenate(
            ids
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(
            self.tokenizer.encode_batch_fast([text], **options)[0].ids, np.uint32
        )


class CachingEncoder(Encoder):
    """A caching encoder for byte-level BPE that produces the same ids several times faster.

    Byte-level BPE tokens never cross the start of a whitespace run, so texts are split into pieces there and only
    cache misses are sent to the tokenizer. The cache is fixed-size and direct-mapped: a piece overwrites the slot
    it hashes to. Pieces too long for a slot are encoded once per batch.
    """

    def __init__(self, definition: str, slots: int = CACHE_SLOTS):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        id_dtype = np.min_scalar_type(max(vocabulary.values()))
        self._cache = np.zeros(
            slots,
            [
                ("key", "u8", _KEY_BYTES // 8),
                ("n", "u1"),
                ("ids", id_dtype, _IDS_PER_SLOT),
            ],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_offsets, data = from_binary_array(texts)
        piece_offsets = distinct(
            np.concatenate([text_offsets, _white_space_starts(data)])
        )
        pieces = to_binary_array(piece_offsets, data).dictionary_encode()
        lengths, ids = from_list_array(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
            ids.to_numpy(),
        )

    def _look_up(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece, falling back to the tokenizer on a cache miss."""
        keys = _cache_keys(pieces)
        entries = self._cache.take(self._slots(keys))
        valid_mask = np.arange(_IDS_PER_SLOT) < entries["n"][:, None]
        id_arrays = [
            to_list_array(
                lengths_to_offsets(entries["n"].astype(np.int64)),
                entries["ids"][valid_mask].astype(np.uint32),
            )
        ]
        misses = np.flatnonzero((entries["key"] != keys).any(axis=1))
        for start in range(0, len(misses), _PIECES_PER_CALL):
            chunk = misses[start : start + _PIECES_PER_CALL]
            id_arrays.append(self._learn(pieces.take(chunk), keys[chunk]))
        indices = np.arange(len(pieces))
        indices[misses] = len(pieces) + np.arange(len(misses))
        return pa.concat_arrays(id_arrays).take(indices)

    def _learn(self, pieces: pa.BinaryArray, keys: np.ndarray) -> pa.ListArray:
        """Encode pieces and cache those that fit in a slot."""
        byte_offsets, data = from_binary_array(pieces)
        # The tokenizer has per-string overhead, so concatenate pieces wherever it would split them again anyway.
        joined_pieces = to_binary_array(
            byte_offsets[~np.isin(byte_offsets, _white_space_starts(data))], data
        )
        ids = self._ids(joined_pieces.cast(pa.string()).to_pylist())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        is_cacheable = (np.diff(byte_offsets) < _KEY_BYTES) & (
            np.diff(offsets) <= _IDS_PER_SLOT
        )
        entries = np.empty(len(pieces), self._cache.dtype)
        entries["key"], entries["n"], entries["ids"] = (
            keys,
            np.diff(offsets),
            _pad_rows(offsets, ids, _IDS_PER_SLOT),
        )
        self._cache.put(self._slots(keys[is_cacheable]), entries[is_cacheable])
        return to_list_array(offsets, ids)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = reduce(
            lambda acc, key_part: splitmix64(acc + key_part), keys.T, np.uint64(0)
        )
        return (hashes % len(self._cache)).astype(np.int64)


def _pad_rows(offsets: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Convert a ragged array to a 2D array, truncating or zero-padding each row to ``width``."""
    indices = offsets[:-1, None] + np.arange(width)
    return values.take(indices, mode="clip") * (indices < offsets[1:, None])


def _cache_keys(pieces: pa.BinaryArray) -> np.ndarray:
    """Build fixed-width cache keys. Distinct pieces can collide only if both are at least ``_KEY_BYTES`` long."""
    offsets, data = from_binary_array(pieces)
    keys = _pad_rows(offsets, data, _KEY_BYTES)
    keys[:, -1] = np.minimum(np.diff(offsets), _KEY_BYTES)
    return keys.view(np.uint64)


def _white_space_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and line feeds that are guaranteed to follow a non-whitespace character."""
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data.take(candidates - 1, mode="clip")
    second_prev_byte = data.take(candidates - 2, mode="clip")
    return candidates[
        (prev_byte > ord(" "))
        & ((prev_byte < 0x80) | ~np.isin(second_prev_byte, _UNICODE_SPACE_BYTES))
    ]


def _splits_at_white_space(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition. Each Python worker reuses it across tasks."""
    return (
        CachingEncoder(definition)
        if _splits_at_white_space(json.loads(definition))
        else Encoder(definition)
    )

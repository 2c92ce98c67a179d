"""Read and write token files in the Zstandard seekable format, with one independent frame per document.

    document frame ... | catalogue (skippable frame) | seek table (skippable frame)

A document frame contains little-endian token ids. The catalogue stores the token id width in bytes and the document
ids. The seek table stores each frame's compressed size, decompressed size and checksum. Any Zstandard decoder can
read the whole file as a single stream of token ids, since decoders ignore skippable frames.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from landfall.llm.arrays import lengths_to_offsets

# Constants from the seekable format specification, plus the skippable frame magic number chosen for the catalogue.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
CATALOGUE_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_CATALOGUE_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Writes documents to a stream. Call :meth:`finish` to complete the file."""

    def __init__(self, stream: BinaryIO, bytes_per_token: int, level: int = 3):
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._stream = stream
        self._id_bytes = bytes_per_token
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._seek_entries = bytearray()

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append one document."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Append the catalogue and the seek table."""
        catalogue = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _CATALOGUE_ENTRY
        )
        self._write_frame(
            _pack_skippable_frame(
                CATALOGUE_MAGIC, bytes([self._id_bytes]) + catalogue.tobytes()
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self.doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._seek_entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._seek_entries += _SEEK_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Provides random access to documents. Opening a file reads only its seek table and catalogue.

    Attributes:
        doc_ids: The document id of each frame.
        token_offsets: The starting token offset of each frame.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = self._seek_table().T
        self._byte_offsets = lengths_to_offsets(compressed_sizes)
        catalogue = self._frame(len(compressed_sizes) - 1)
        if catalogue != _pack_skippable_frame(
            CATALOGUE_MAGIC, content := catalogue[_SKIPPABLE_HEADER.size :]
        ):
            raise CorruptTokenFile("The seek table does not lead to the catalogue")
        self._id_bytes = content[0]
        entries = np.frombuffer(content, _CATALOGUE_ENTRY, offset=1)
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["is_null"].copy()
        )
        self.token_offsets = (
            lengths_to_offsets(decompressed_sizes[:-1]) // self._id_bytes
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Decompress one frame, verify its checksum and return its token ids."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Document {self.doc_ids[frame_index]} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptTokenFile(
                f"Document {self.doc_ids[frame_index]} does not match its checksum"
            )
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._byte_offsets[frame_index : frame_index + 2]
        return self._file.read_at(end - start, start)

    def _tail(self, size: int) -> bytes:
        if size > self._file.size():
            raise CorruptTokenFile("The file is too short to hold its seek table")
        return self._file.read_at(size, self._file.size() - size)

    def _seek_table(self) -> np.ndarray:
        n_frames, descriptor, magic = _FOOTER.unpack(self._tail(_FOOTER.size))
        if (descriptor, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptTokenFile("The file does not end with a seek table")
        return np.frombuffer(
            self._tail(n_frames * _SEEK_ENTRY.size + _FOOTER.size), "<u4", 3 * n_frames
        ).reshape(-1, 3)

"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table and user metadata are stored in skippable frames, so any ``zstd`` tool can decompress the content.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from pagereel.llm.arrays import sizes_to_offsets

# Magic numbers and layouts from the format specification; the metadata uses an unassigned skippable magic number.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated, corrupted or not in the seekable format."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


class SeekableWriter:
    """Compresses a byte stream into frames of up to ``frame_bytes`` uncompressed bytes."""

    def __init__(self, target: BinaryIO, frame_bytes: int):
        self._target = target
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending, self._entries = b"", []

    def write(self, content: bytes) -> None:
        content = self._pending + content
        aligned_size = len(content) - len(content) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._add_content(content[start : start + self._frame_bytes])
        self._pending = content[aligned_size:]

    def finish(self, metadata: bytes) -> None:
        """Flush the last frame, then write the metadata and the seek table."""
        if self._pending:
            self._add_content(self._pending)
        self._add_frame(
            _skippable_frame(_METADATA_MAGIC, self._compressor.compress(metadata)), b""
        )
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._target.write(
            _skippable_frame(
                _SEEK_TABLE_MAGIC, np.array(self._entries, _ENTRY).tobytes() + footer
            )
        )

    def _add_content(self, content: bytes) -> None:
        self._add_frame(self._compressor.compress(content), content)

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self._target.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads byte ranges of the uncompressed content, decompressing and verifying only the overlapping frames."""

    def __init__(self, source: BinaryIO, size: int):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = size - struct.calcsize(_FOOTER)
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._raw(footer_start, size)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError("The file does not end in a seek table.")
        self._entries = np.frombuffer(
            self._raw(footer_start - num_frames * _ENTRY.itemsize, footer_start), _ENTRY
        )
        self._file_offsets, self._offsets = sizes_to_offsets(
            self._entries["compressed"]
        ), sizes_to_offsets(self._entries["plain"])
        self._last_number, self._last_content = None, b""

    def metadata(self) -> bytes:
        return self._decompress(
            self._file_offsets[-2] + struct.calcsize(_SKIPPABLE_HEADER),
            self._file_offsets[-1],
        )

    def read(self, start: int, stop: int) -> bytes:
        frame_indices = range(
            self._offsets.searchsorted(start, "right") - 1,
            self._offsets.searchsorted(stop),
        )
        return b"".join(
            self._frame(index)[
                max(start - self._offsets[index], 0) : stop - self._offsets[index]
            ]
            for index in frame_indices
        )

    def _frame(self, index: int) -> bytes:
        if index != self._last_number:
            content = self._decompress(*self._file_offsets[index : index + 2])
            if (len(content), _checksum(content)) != self._entries[
                ["plain", "checksum"]
            ][index].item():
                raise CorruptFileError(f"Frame {index} does not match its checksum.")
            self._last_number, self._last_content = index, content
        return self._last_content

    def _decompress(self, start: int, stop: int) -> bytes:
        try:
            return self._decompressor.decompress(self._raw(start, stop))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame at byte {start} cannot be read: {error}"
            ) from error

    def _raw(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short for its seek table.")
        self._source.seek(start)
        return self._source.read(stop - start)

"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any ``zstd`` tool can decompress the file as usual.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from lapledger.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts from the format specification, all little-endian.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_SIZE, _ENTRY_SIZE, _FOOTER_SIZE = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class DamagedFile(OSError):
    """Raised when a frame or the seek table is corrupt."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class FrameWriter:
    """Appends frames to an open file. Call ``finish`` to write the seek table."""

    def __init__(self, file: pa.NativeFile, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Append metadata as a skippable frame, which decompressors ignore."""
        self._append(
            _pack_skippable_frame(_METADATA_MAGIC, self._compressor.compress(metadata)),
            b"",
        )

    def finish(self) -> None:
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_SIZE, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._file.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Provides random access to individual frames of an open file. ``sizes`` holds their decompressed lengths."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.size() - _FOOTER_SIZE
        if footer_start < 0:
            raise DamagedFile("the file is too short to hold a seek table")
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_SIZE, footer_start)
        )
        table_start = footer_start - num_frames * _ENTRY_SIZE
        if (
            magic != _FOOTER_MAGIC
            or descriptor != _CHECKSUM_FLAG
            or table_start < _HEADER_SIZE
        ):
            raise DamagedFile("the file does not end in a seek table with checksums")
        table = np.frombuffer(
            file.read_at(num_frames * _ENTRY_SIZE, table_start), "<u4"
        ).reshape(num_frames, 3)
        compressed_sizes, self.sizes, self._checksums = table.astype(np.int64).T
        self._edges = lengths_to_offsets(compressed_sizes)
        if self._edges[-1] != table_start - _HEADER_SIZE:
            raise DamagedFile("the seek table does not add up to the file's size")

    def read(self, frame_index: int) -> bytes:
        content = self._decompress(frame_index, 0)
        if (
            len(content) != self.sizes[frame_index]
            or _checksum(content) != self._checksums[frame_index]
        ):
            raise DamagedFile(
                f"frame {frame_index} does not match its entry in the seek table"
            )
        return content

    def read_note(self, frame_index: int) -> bytes:
        return self._decompress(frame_index, _HEADER_SIZE)

    def _decompress(self, frame_index: int, skip_bytes: int) -> bytes:
        start = int(self._edges[frame_index]) + skip_bytes
        end = int(self._edges[frame_index + 1])
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise DamagedFile(f"frame {frame_index} cannot be decompressed") from error

"""The seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can read the file sequentially, ignoring the seek table. The table provides
random access, so a reader can decompress a single frame without reading the preceding ones.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from rowtide.llm.task_files import AtomicFileWriter

# Constants and binary layouts from version 0.1 of the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
TABLE_HEADER = "<II"
TABLE_ENTRY = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)
TABLE_FOOTER = "<IBI"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames sequentially; :meth:`finish` appends the seek table."""

    def __init__(self, out: AtomicFileWriter, level: int) -> None:
        self._out = out
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []

    def write(self, data: bytes) -> int:
        """Compress ``data`` as an independent frame and return the frame index."""
        frame = self._compressor.compress(data)
        self._out.write(frame)
        self._entries.append((len(frame), len(data), _checksum(data)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(
            TABLE_FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        seek_table = np.array(self._entries, TABLE_ENTRY).tobytes() + footer
        self._out.write(
            struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads frames by index from a file written by :class:`FrameWriter`."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - struct.calcsize(TABLE_FOOTER)
        footer = source.read_at(source.size() - footer_offset, footer_offset)
        self.n_frames, flags, magic = struct.unpack(TABLE_FOOTER, footer)
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise ValueError("the file doesn't end in a seek table with checksums")
        size = self.n_frames * TABLE_ENTRY.itemsize
        self._entries = np.frombuffer(
            source.read_at(size, footer_offset - size), TABLE_ENTRY
        )
        self._ends = self._entries["compressed"].cumsum(dtype=np.int64)
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        frame = self._source.read_at(
            compressed_size, self._ends[index] - compressed_size
        )
        data = self._decompressor.decompress(frame, max_output_size=decompressed_size)
        if _checksum(data) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return data

"""A file format that bit-packs token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. A file contains these sections, in order:

    blocks       ``block_size`` token ids per block, LSB first, padded to a multiple of 64 ids
    block table  the byte offset and CRC-32 of each block
    documents    the id, null-id flag and token count of each document
    footer       see ``FOOTER``

This layout supports random access: reading a range only loads the blocks that overlap it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from rowtide.llm.task_files import AtomicFileWriter

MAGIC = b"RTOKENS1"
# Bit width, block size, block count, document count, block table offset and magic bytes.
FOOTER = "<IIQQQ8s"
FOOTER_SIZE = struct.calcsize(FOOTER)
BLOCK = np.dtype([("offset", "<i8"), ("crc32", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_no_id", "?"), ("n_ids", "<i8")])
LANES = 64


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids at ``bit_width`` bits each. Every 64 ids fill exactly ``bit_width`` 64-bit words."""
    if ids.max(initial=0) >= 2**bit_width:
        raise ValueError(f"id {ids.max()} needs more than {bit_width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % LANES))
        .reshape(-1, LANES)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bit_width, 64)
        words[word_index] |= lane << shift
        if shift + bit_width > 64:
            words[word_index + 1] |= lane >> 64 - shift
    return words.T.tobytes()


def unpack_bits(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack ids encoded by :func:`pack_bits`, including the padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bit_width)
    word_index, shift = np.divmod(np.arange(LANES, dtype=np.uint64) * bit_width, 64)
    ids = words.take(word_index.astype(int), axis=1) >> shift
    split_lanes = np.flatnonzero(shift + bit_width > 64)
    ids[:, split_lanes] |= (
        words[:, word_index[split_lanes] + 1] << 64 - shift[split_lanes]
    )
    return (ids.astype("<u4") & 2**bit_width - 1).ravel()


def write_tokens(
    out: AtomicFileWriter,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bit_width: int,
    block_size: int,
) -> int:
    """Write (document ids, flat token ids, tokens per document) batches; return the token count."""
    blocks = []
    doc_entries = []
    buffer = np.empty(0, np.uint32)

    def write_block(ids: np.ndarray) -> None:
        data = pack_bits(ids, bit_width)
        blocks.append((out.size, zlib.crc32(data)))
        out.write(data)

    for doc_ids, ids, n_ids in batches:
        doc_entries.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_null(), n_ids], DOCUMENT_DTYPE
            )
        )
        buffer = np.concatenate([buffer, ids])
        while len(buffer) > block_size:
            write_block(buffer[:block_size])
            buffer = buffer[block_size:]
    write_block(buffer)

    doc_table = np.concatenate(doc_entries)
    tables_offset = out.size
    out.write(np.array(blocks, BLOCK).tobytes() + doc_table.tobytes())
    out.write(
        struct.pack(
            FOOTER,
            bit_width,
            block_size,
            len(blocks),
            len(doc_table),
            tables_offset,
            MAGIC,
        )
    )
    return int(doc_table["n_ids"].sum())


class TokenFile:
    """Random-access reader for a token file. ``documents`` holds the per-document metadata."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer = struct.unpack(
            FOOTER, source.read_at(FOOTER_SIZE, source.size() - FOOTER_SIZE)
        )
        self.bits, self._block_size, n_blocks, n_documents, tables_offset, magic = (
            footer
        )
        if magic != MAGIC:
            raise ValueError("this is no token file")
        tables = source.read_at(
            source.size() - FOOTER_SIZE - tables_offset, tables_offset
        )
        self._source = source
        self._blocks = np.frombuffer(tables, BLOCK, n_blocks)
        self._sizes = np.diff(self._blocks["offset"], append=tables_offset)
        self.documents = np.frombuffer(
            tables, DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids in the file-relative range ``[start, end)``. Requires ``end > start``."""
        first_block, offset = divmod(start, self._block_size)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-end // self._block_size))
        ]
        return np.concatenate(blocks)[offset : offset + end - start]

    def _block(self, index: int) -> np.ndarray:
        offset, crc32 = self._blocks[index]
        data = self._source.read_at(self._sizes[index], offset)
        if zlib.crc32(data) != crc32:
            raise ValueError(f"block {index} of the token file is damaged")
        return unpack_bits(data, self.bits)[: self._block_size]

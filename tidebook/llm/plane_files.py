"""Reader and writer for the token shard file format.

Token ids are split into fixed-size blocks. Each block is transposed into planes that hold one byte or
one bit of every id, and each plane is compressed as a separate zstandard frame. The high bits of ids
vary far less than the low bits, so planes compress better than the raw ids. A file contains:

    the planes of all blocks
    the chunk index     the start offset of every plane plus the final end offset, as 64-bit integers
    the document table  ``doc_id`` and ``n_tokens`` of each document, as an Arrow stream
    the trailer         the offsets of the chunk index and document table, the layout, and the magic bytes

All numbers are little-endian.
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tidebook.llm.arrays import lengths_to_offsets

_MAGIC_BYTES = b"IDPLANE1"
_TRAILER_FORMAT = "<qqIBB8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_TABLE_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


@dataclass(frozen=True)
class PlaneLayout:
    """Shard layout: ``block_ids`` ids per block, ``id_bytes`` (1 to 4) per id, ``plane_bits`` (8 or 1) per plane."""

    block_ids: int = 2**16
    id_bytes: int = 4
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.block_ids < 1
            or self.id_bytes not in (1, 2, 3, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"not a valid layout: {self}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, token_ids: np.ndarray) -> list[bytes]:
        byte_matrix = token_ids.astype("<u4").view(np.uint8).reshape(-1, 4)
        if byte_matrix[:, self.id_bytes :].any():
            raise ValueError(f"an id does not fit into {self.id_bytes} bytes")
        planes = byte_matrix[:, : self.id_bytes].T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [plane.tobytes() for plane in planes]

    def from_planes(self, planes: list[bytes], n_tokens: int) -> np.ndarray:
        plane_matrix = np.frombuffer(b"".join(planes), np.uint8).reshape(
            self.planes, -1
        )
        if self.plane_bits == 1:
            plane_matrix = np.packbits(
                np.unpackbits(plane_matrix, axis=1, count=n_tokens),
                axis=0,
                bitorder="little",
            )
        byte_matrix = np.zeros((n_tokens, 4), np.uint8)
        for byte_index, plane in enumerate(plane_matrix):
            byte_matrix[:, byte_index] = plane
        return byte_matrix.view("<u4").ravel()


class PlaneWriter:
    """Appends documents to a shard, buffering less than one block of token ids between calls."""

    def __init__(self, sink: pa.NativeFile, layout: PlaneLayout) -> None:
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._held = np.empty(0, np.int32)
        self._plane_sizes: list[int] = []
        self._documents: list[pa.RecordBatch] = []
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        # Copy the document ids, because a slice of a batch would keep all its texts in memory.
        self._documents.append(
            pa.record_batch(
                [doc_ids.to_pylist(), lengths], schema=_DOCUMENT_TABLE_SCHEMA
            )
        )
        self.n_tokens += len(token_ids)
        self._held = np.concatenate([self._held, token_ids])
        while len(self._held) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> pa.Table:
        """Flush the buffered ids, write the file metadata and return the document table."""
        if len(self._held):
            self._write_block()
        index_offset = self._sink.tell()
        self._sink.write(lengths_to_offsets(self._plane_sizes).astype("<i8").tobytes())
        table_offset = self._sink.tell()
        doc_table = pa.Table.from_batches(self._documents, _DOCUMENT_TABLE_SCHEMA)
        with pa.ipc.new_stream(self._sink, _DOCUMENT_TABLE_SCHEMA) as stream:
            stream.write_table(doc_table.combine_chunks())
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT,
                index_offset,
                table_offset,
                *astuple(self._layout),
                _MAGIC_BYTES,
            )
        )
        return doc_table

    def _write_block(self) -> None:
        block, self._held = np.split(self._held, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            self._plane_sizes.append(self._sink.write(self._compressor.compress(plane)))


class PlaneReader:
    """Random-access shard reader. Document ``i`` has id ``doc_ids[i]`` and starts at token ``offsets[i]``."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_offset = max(source.size() - _TRAILER_BYTES, 0)
        trailer = source.read_at(_TRAILER_BYTES, trailer_offset)
        if not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token shard")
        index_offset, table_offset, *layout, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        doc_table = pa.ipc.open_stream(
            source.read_at(trailer_offset - table_offset, table_offset)
        ).read_all()
        self._source = source
        self._layout = PlaneLayout(*layout)
        self._chunk_index = np.frombuffer(
            source.read_at(table_offset - index_offset, index_offset), "<i8"
        )
        self.doc_ids = doc_table["doc_id"].combine_chunks()
        self.offsets = lengths_to_offsets(doc_table["n_tokens"].to_numpy())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, fetching their blocks in a single read."""
        block_size = self._layout.block_ids
        n_planes = self._layout.planes
        blocks = range(start // block_size, -(-stop // block_size))
        plane_offsets = self._chunk_index[
            blocks.start * n_planes : blocks.stop * n_planes + 1
        ]
        compressed = memoryview(
            self._source.read_at(
                int(plane_offsets[-1] - plane_offsets[0]), int(plane_offsets[0])
            )
        )
        decompressor = zstandard.ZstdDecompressor()
        planes = [
            decompressor.decompress(compressed[begin:end])
            for begin, end in pairwise(plane_offsets - plane_offsets[0])
        ]
        token_ids = np.empty(
            min(blocks.stop * block_size, self.offsets[-1]) - blocks.start * block_size,
            "<u4",
        )
        for i in range(len(blocks)):
            block = token_ids[i * block_size : (i + 1) * block_size]
            block[:] = self._layout.from_planes(
                planes[i * n_planes : (i + 1) * n_planes], len(block)
            )
        return token_ids[
            start - blocks.start * block_size : stop - blocks.start * block_size
        ]

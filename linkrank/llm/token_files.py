"""Shard files of token ids, bit-packed to the minimum width that the vocabulary needs.

All numbers are little-endian. The file layout is:

1. blocks of ``BLOCK_IDS`` ids (the last may have fewer), lowest bit first and padded to 64 ids;
2. the byte offset of each block and of the end of the last one, as 64-bit integers;
3. the token offset of each document and the total token count, as 64-bit integers;
4. the document ids, as 64-bit integers, then a null mask of one byte per document (1 if null);
5. a trailer: ``MAGIC``, bits per id, ids per block, number of blocks, number of documents.

Reading needs only NumPy and a seekable file, so a trainer can use :class:`ShardReader` directly.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from linkrank.llm.arrays import lengths_to_offsets

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 17

_TRAILER_FORMAT = "<8s4q"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack each group of 64 ids into ``bits`` 64-bit words."""
    lanes = (
        np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Decode the output of :func:`pack` into unsigned 32-bit ids, including any padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & (2**bits - 1)
    return lanes.T.ravel()


class ShardWriter:
    """Streams documents to a shard file, buffering only the index and a partial block of ids."""

    def __init__(self, file: BinaryIO, bits: int) -> None:
        self._file, self._bits = file, bits
        self._held = np.empty(0, np.uint32)
        self._block_sizes: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]
        self.n_documents = self.n_tokens = 0

    def _write_blocks(self, count: int) -> None:
        for start in range(0, count, BLOCK_IDS):
            block = pack(self._held[start : start + BLOCK_IDS], self._bits)
            self._file.write(block)
            self._block_sizes.append(len(block))
        self._held = self._held[count:]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their flattened token ids and the token count of each."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._held = np.concatenate([self._held, token_ids])
        self._write_blocks(len(self._held) // BLOCK_IDS * BLOCK_IDS)

    def finish(self) -> None:
        """Write the last block, the index and the trailer."""
        self._write_blocks(len(self._held))
        doc_ids = pa.concat_arrays(self._doc_ids)
        block_offsets = lengths_to_offsets(np.array(self._block_sizes))
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for section in (block_offsets, doc_offsets, doc_ids.fill_null(0).to_numpy()):
            self._file.write(section.astype("<i8").tobytes())
        self._file.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        counts = len(self._block_sizes), self.n_documents
        self._file.write(
            struct.pack(_TRAILER_FORMAT, MAGIC, self._bits, BLOCK_IDS, *counts)
        )


class ShardReader:
    """Random-access shard reader. Document ``i`` has id ``doc_ids[i]`` and offset ``starts[i]``."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        size = file.seek(0, 2)
        trailer = self._read(max(size - _TRAILER_BYTES, 0), size)
        if len(trailer) < _TRAILER_BYTES or not trailer.startswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        _, self.bits, self._block_ids, n_blocks, n_docs = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_entries = n_blocks + 2 * n_docs + 2
        index = self._read(
            size - _TRAILER_BYTES - 8 * n_entries - n_docs, size - _TRAILER_BYTES
        )
        self._block_offsets, self.starts, doc_ids = np.split(
            np.frombuffer(index, "<i8", n_entries),
            [n_blocks + 1, n_blocks + n_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_entries)
        )

    def _read(self, start: int, stop: int) -> bytes:
        self._file.seek(start)
        return self._file.read(stop - start)

    def _offset(self, position: int) -> int:
        block, position_in_block = divmod(position, self._block_ids)
        return int(self._block_offsets[block] + position_in_block * self.bits // 8)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the 64-id groups they span."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"{start}:{stop} is not within the {self.starts[-1]} ids of the file"
            )
        aligned_start = start - start % 64
        aligned_stop = stop + -stop % 64
        data = self._read(self._offset(aligned_start), self._offset(aligned_stop))
        return unpack(data, self.bits)[start - aligned_start : stop - aligned_start]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index``."""
        return self.ids(self.starts[index], self.starts[index + 1])

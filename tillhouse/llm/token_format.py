"""A binary file format for bit-packed token ids with random access.

All numbers are little-endian::

    blocks          one per document: its token ids, ``bits`` bits each, least significant first,
                    zero-padded to a multiple of eight ids so that blocks are byte-aligned
    block offsets   int64 × (documents + 1)   the byte offset of each block
    id offsets      int64 × (documents + 1)   the number of token ids before each block
    document ids    int64 × documents         ascending
    footer          int64 documents, int64 bits, and the eight magic bytes ``TOKBITS1``
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets

_FOOTER = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"TOKBITS1"

# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8


def bits_for(highest_id: int) -> int:
    """Return the minimum bit width needed to store ids up to ``highest_id``."""
    return max(1, highest_id.bit_length())


def pack(token_ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Bit-pack token ids into bytes. The number of ids must be a multiple of eight."""
    lanes = np.ascontiguousarray(token_ids.reshape(-1, _IDS_PER_GROUP).T, np.uint32)
    packed = np.zeros((bit_width, lanes.shape[1]), np.uint8)
    for lane, byte_index, shift in _iter_byte_overlaps(bit_width):
        shifted = lanes[lane] << shift if shift >= 0 else lanes[lane] >> -shift
        packed[byte_index] |= shifted.astype(np.uint8)
    return packed.T.ravel()


def unpack(data: bytes, bit_width: int) -> np.ndarray:
    """Decode token ids from bytes produced by ``pack``."""
    packed = np.ascontiguousarray(
        np.frombuffer(data, np.uint8).reshape(-1, bit_width).T, np.uint32
    )
    lanes = np.zeros((_IDS_PER_GROUP, packed.shape[1]), np.uint32)
    for lane, byte_index, shift in _iter_byte_overlaps(bit_width):
        lanes[lane] |= (
            packed[byte_index] >> shift if shift >= 0 else packed[byte_index] << -shift
        )
    return (lanes & (2**bit_width - 1)).T.ravel()


def _iter_byte_overlaps(bit_width: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lane, byte_index, shift)`` for every byte that each id in a group overlaps.

    ``shift`` is the id's starting bit relative to that byte, negative if it starts earlier.
    """
    for lane in range(_IDS_PER_GROUP):
        for byte_index in range(
            lane * bit_width // 8, (lane * bit_width + bit_width + 7) // 8
        ):
            yield lane, byte_index, lane * bit_width - 8 * byte_index


def _non_padding_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of non-padding positions, given the number of token ids in each block."""
    lengths = np.column_stack([sizes, -sizes % _IDS_PER_GROUP]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), lengths)


def write_token_file(
    file: BinaryIO,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    bit_width: int,
) -> tuple[np.ndarray, int]:
    """Write batches of (doc ids, token ids, bounds). Return all doc ids and the total token count."""
    doc_ids = [np.zeros(0, np.int64)]
    sizes = [np.zeros(0, np.int64)]
    for batch_doc_ids, token_ids, bounds in batches:
        doc_ids.append(batch_doc_ids.astype(np.int64))
        sizes.append(np.diff(bounds))
        token_mask = _non_padding_mask(sizes[-1])
        padded_ids = np.zeros(len(token_mask), np.uint32)
        padded_ids[token_mask] = token_ids
        file.write(pack(padded_ids, bit_width).tobytes())

    doc_ids = np.concatenate(doc_ids)
    sizes = np.concatenate(sizes)
    block_offsets = sizes_to_offsets(
        (sizes + _IDS_PER_GROUP - 1) // _IDS_PER_GROUP * bit_width
    )
    file.write(
        np.concatenate([block_offsets, sizes_to_offsets(sizes), doc_ids])
        .astype("<i8")
        .tobytes()
    )
    file.write(struct.pack(_FOOTER, len(doc_ids), bit_width, _MAGIC))
    return doc_ids, int(sizes.sum())


class TokenFile:
    """Random-access reader for a seekable token file that reads only the byte ranges it needs."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER_BYTES
        footer = (
            self._read(footer_offset, footer_offset + _FOOTER_BYTES)
            if footer_offset >= 0
            else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_docs, self.bits, _ = struct.unpack(_FOOTER, footer)
        index_tables = np.frombuffer(
            self._read(footer_offset - 8 * (3 * n_docs + 2), footer_offset), "<i8"
        )
        self._blocks, self.bounds, self.doc_ids = np.split(
            index_tables, [n_docs + 1, 2 * n_docs + 2]
        )

    def documents(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and bounds of the documents at indices ``[start, end)``."""
        bounds = self.bounds[start : end + 1] - self.bounds[start]
        padded_ids = unpack(
            self._read(self._blocks[start], self._blocks[end]), self.bits
        )
        return padded_ids[_non_padding_mask(np.diff(bounds))], bounds

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return token ids at positions ``[start, end)`` across documents, e.g. for one sample."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"ids {start} to {end} of {self.bounds[-1]}")
        parts = [np.zeros(0, np.uint32)]
        while start < end:
            block_index = np.searchsorted(self.bounds, start, "right") - 1
            n_tokens = min(end, self.bounds[block_index + 1]) - start
            group_index, offset_in_group = divmod(
                start - self.bounds[block_index], _IDS_PER_GROUP
            )
            byte_offset = self._blocks[block_index] + group_index * self.bits
            n_bytes = (
                (offset_in_group + n_tokens + _IDS_PER_GROUP - 1)
                // _IDS_PER_GROUP
                * self.bits
            )
            token_ids = unpack(
                self._read(byte_offset, byte_offset + n_bytes), self.bits
            )
            parts.append(token_ids[offset_in_group : offset_in_group + n_tokens])
            start += n_tokens
        return np.concatenate(parts)

    def _read(self, start: int, end: int) -> bytes:
        self._file.seek(int(start))
        return self._file.read(int(end - start))

"""Elias-Fano encoding of a non-decreasing integer sequence, with random access.

The low bits of each value are stored verbatim. The high bits are unary coded: value ``i`` sets the
bit at its high part plus ``i``. With a mean gap of ``g``, this takes about ``2 + log2(g)`` bits per
value. Reading value ``i`` is a select query for the ``i``-th set bit, backed by a small rank
directory that stores the number of set bits before each 512-bit block.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_HEADER = struct.Struct("<qIIB")
_BLOCK_BYTES = 64
# Lookup table from a byte value to the positions of its set bits, in ascending order.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """Up to a billion signed 64-bit integers, stored as offsets from the first value."""

    first: int
    count: int
    low_width: int
    low_bits: np.ndarray
    high_blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding needs at least one number, and none may fall."
            )
        offsets = values.view(np.uint64) - values[:1].view(np.uint64)
        width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        offset_bytes = offsets.astype("<u8").view(np.uint8).reshape(-1, 8)
        low = np.unpackbits(offset_bytes, axis=1, bitorder="little")[:, :width]
        bit_positions = (offsets >> width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(
            (bit_positions[-1] // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), bool
        )
        high.flat[bit_positions] = True
        block_popcounts = high.sum(axis=1)
        return cls(
            int(values[0]),
            len(values),
            width,
            np.packbits(low, bitorder="little"),
            np.packbits(high, axis=1, bitorder="little"),
            (block_popcounts.cumsum() - block_popcounts).astype("<u4"),
        )

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based positions without decoding the rest."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < self.count:
            raise IndexError(f"The sequence has {self.count} numbers.")
        rows = np.arange(len(positions))
        block_idx = np.searchsorted(self.ones_before, positions, "right") - 1
        blocks = self.high_blocks[block_idx]
        rank = positions - self.ones_before[block_idx]
        popcounts = np.bitwise_count(blocks)
        cumulative_popcounts = popcounts.cumsum(axis=1, dtype=np.int16)
        byte_idx = (cumulative_popcounts <= rank[:, None]).sum(axis=1)
        rank -= cumulative_popcounts[rows, byte_idx] - popcounts[rows, byte_idx]
        bit = (
            8 * (block_idx * _BLOCK_BYTES + byte_idx)
            + _SET_BITS[blocks[rows, byte_idx], rank]
        )

        offsets = (bit - positions).astype(np.uint64) << self.low_width
        for shift in range(self.low_width):
            low_idx = positions * self.low_width + shift
            offsets |= (self.low_bits[low_idx // 8] >> low_idx % 8 & 1).astype(
                np.uint64
            ) << shift
        return offsets.view(np.int64) + self.first

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and rank directory, all little-endian."""
        header = _HEADER.pack(
            self.first, self.count, len(self.high_blocks), self.low_width
        )
        return b"".join([header, self.low_bits, self.high_blocks, self.ones_before])

    @classmethod
    def read(cls, file: BinaryIO) -> "EliasFano":
        """Deserialize one sequence written by ``to_bytes``, without reading past its end."""
        first, count, n_blocks, width = _HEADER.unpack(file.read(_HEADER.size))
        low = np.frombuffer(file.read(-(-count * width // 8)), np.uint8)
        high = np.frombuffer(file.read(n_blocks * _BLOCK_BYTES), np.uint8).reshape(
            n_blocks, -1
        )
        return cls(
            first,
            count,
            width,
            low,
            high,
            np.frombuffer(file.read(4 * n_blocks), "<u4"),
        )

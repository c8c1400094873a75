"""Elias-Fano encoding of sorted integers (Vigna, "Quasi-succinct indices", 2013).

For n values up to u, the low log2(u / n) bits of each value are stored verbatim. The high bits of
value i set bit `high + i` in a bit vector, which takes under three bits per value. Value i is
decoded with a *select* query for the i-th set bit, using a rank directory sampled every 512 bits.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_HEADER_FORMAT = "<IIB"
# Lookup table from byte value to the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of up to 2^32 - 1 unsigned 64-bit integers."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode `values`, raising ValueError if they are not sorted in ascending order."""
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs ascending numbers")
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low = np.empty((count, low_bits), bool)
        for bit in range(low_bits):
            low[:, bit] = values >> bit & 1
        num_blocks = ((max_value >> low_bits) + count) // _BLOCK_BITS + 1
        high = np.zeros((num_blocks, _BLOCK_BITS), bool)
        high.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        block_popcounts = high.sum(axis=1)
        directory = (np.cumsum(block_popcounts) - block_popcounts).astype("<u4")
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(count, low_bits, *packed, directory)

    @classmethod
    def read(cls, source: BinaryIO) -> "EliasFano":
        """Deserialize the output of `to_bytes` without reading past its end."""
        count, num_blocks, low_bits = struct.unpack(
            _HEADER_FORMAT, source.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = np.frombuffer(source.read((count * low_bits + 7) // 8), np.uint8)
        high = np.frombuffer(source.read(num_blocks * _BLOCK_BYTES), np.uint8)
        directory = np.frombuffer(source.read(4 * num_blocks), "<u4", num_blocks)
        return cls(count, low_bits, low, high, directory)

    def to_bytes(self) -> bytes:
        """Serialize a header (count, block count, `low_bits`), then `low`, `high`, `directory`."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, len(self.directory), self.low_bits
        )
        return b"".join([header, self.low, self.high, self.directory])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at `indices`."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are {self.count} numbers")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            bit_offset = indices * self.low_bits + bit
            values |= (self.low[bit_offset >> 3] >> (bit_offset & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, searching by block, byte, then bit."""
        block = np.searchsorted(self.directory, ranks, "right") - 1
        ranks = ranks - self.directory[block]
        block_data = self.high.reshape(-1, _BLOCK_BYTES)[block]
        popcounts = np.bitwise_count(block_data)
        skipped = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
        byte = skipped.sum(axis=1)
        ranks = ranks - (popcounts * skipped).sum(axis=1, dtype=np.int64)
        bit = _SET_BIT_POSITIONS[block_data[np.arange(len(byte)), byte], ranks]
        return block * _BLOCK_BITS + 8 * byte + bit

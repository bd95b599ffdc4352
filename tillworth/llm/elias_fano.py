"""Elias-Fano encoding of a non-decreasing sequence, with select support.

Given n values below u, the low log2(u / n) bits of each are stored verbatim. The high bits h of the value at
index i set bit h + i of a bit vector. This takes about 2 + log2(u / n) bits per value. The position of every
`SAMPLE_STEP`th set bit is stored, so a lookup scans only a short range of the bit vector.
"""

import struct
from typing import NamedTuple, Self

import numpy as np

SAMPLE_STEP = 256
# Header fields: number of values, low bits per value, and length of the high bit vector.
HEADER_FORMAT = "<IBI"


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence of unsigned 64-bit integers."""

    size: int
    low_bits: int
    high_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, non-decreasing array of values."""
        values = values.astype(np.uint64)
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        lows = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        set_bits = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(set_bits[-1] + 1, np.uint8)
        highs[set_bits] = 1
        packed = [
            np.packbits(bits, bitorder="little")
            for bits in (lows[:, :low_bits].ravel(), highs)
        ]
        return cls(
            len(values),
            low_bits,
            len(highs),
            set_bits[::SAMPLE_STEP].astype("<u4"),
            *packed,
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, select samples, low bits and high bit vector, in that order."""
        header = struct.pack(HEADER_FORMAT, self.size, self.low_bits, self.high_bits)
        return (
            header + self.samples.tobytes() + self.lows.tobytes() + self.highs.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple[Self, int]:
        """Deserialize the sequence at `offset` without decoding its values, and return it with its end offset."""
        size, low_bits, high_bits = struct.unpack_from(HEADER_FORMAT, data, offset)
        offset = offset + struct.calcsize(HEADER_FORMAT)
        arrays = []
        for dtype, count, step in (
            ("<u4", size, SAMPLE_STEP),
            ("u1", size * low_bits, 8),
            ("u1", high_bits, 8),
        ):
            arrays.append(np.frombuffer(data, dtype, -(-count // step), offset))
            offset += arrays[-1].nbytes
        return cls(size, low_bits, high_bits, *arrays), offset

    def select(self, start: int, end: int) -> np.ndarray:
        """Decode only the values in the index range [`start`, `end`)."""
        if not 0 <= start <= end <= self.size:
            raise IndexError(f"no values {start} to {end} among {self.size}")
        if start == end:
            return np.empty(0, np.uint64)
        next_sample = (end - 1) // SAMPLE_STEP + 1
        lo = int(self.samples[start // SAMPLE_STEP])
        hi = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else self.high_bits
        )
        set_bits = (
            lo
            + np.flatnonzero(_unpack_bits(self.highs, lo, hi))[start % SAMPLE_STEP :][
                : end - start
            ]
        )
        lows = _unpack_bits(
            self.lows, start * self.low_bits, end * self.low_bits
        ).reshape(end - start, self.low_bits)
        place_values = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (set_bits - np.arange(start, end)).astype(
            np.uint64
        ) << self.low_bits | lows @ place_values

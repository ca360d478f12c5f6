"""Elias-Fano encoding of sorted integers, with a select index (Vigna, "Quasi-succinct indices").

For n values up to u, the low ``log2(u / n)`` bits are stored verbatim. The high bits of value i are encoded by
setting bit ``high + i`` in a bit vector, and the position of every 256th set bit is sampled. This uses fewer
than ``3 + log2(u / n)`` bits per value, and lookups scan from the nearest preceding sample.
"""

import struct

import numpy as np

_SAMPLE_INTERVAL = 256

# Header fields: value count, low-bit width and size of the high-bits vector in bytes.
_HEADER = struct.Struct("<IBI")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than one billion unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values have to be in ascending order")
    width = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    lows = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
    highs = np.zeros(set_bits.max(initial=-1) + 1, np.uint8)
    highs[set_bits] = 1
    highs, lows = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (highs, lows)
    )
    return (
        _HEADER.pack(len(values), width, len(highs))
        + set_bits[::_SAMPLE_INTERVAL].astype("<u4").tobytes()
        + highs
        + lows
    )


class EliasFano:
    """Zero-copy, random-access reader for a buffer produced by ``encode``."""

    def __init__(self, buffer: bytes):
        self._count, self._width, high_bytes = _HEADER.unpack_from(buffer)
        self._samples = np.frombuffer(
            buffer, "<u4", -(-self._count // _SAMPLE_INTERVAL), _HEADER.size
        )
        bits = np.frombuffer(buffer, np.uint8)[_HEADER.size + self._samples.nbytes :]
        self._highs = bits[:high_bytes]
        self._lows = bits[high_bytes:]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, place: int) -> int:
        return int(self.select(place, place + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, reading only the bits between the enclosing samples."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(
                f"there are no places {start} to {stop} among {self._count}"
            )
        sample = start // _SAMPLE_INTERVAL
        next_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self._samples[sample])
        end_bit = (
            int(self._samples[next_sample])
            if next_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bits(self._highs, start_bit, end_bit))[
                start % _SAMPLE_INTERVAL :
            ][: stop - start]
        )
        highs = (set_bits - np.arange(start, stop)).astype(np.uint64)
        lows = _unpack_bits(
            self._lows, start * self._width, stop * self._width
        ).reshape(stop - start, self._width)
        return highs << np.uint64(self._width) | lows @ (
            np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        )


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]

"""Elias-Fano encoding of a sorted sequence, with random access by index.

For n values up to u, the low `log2(u / n)` bits of each value are stored in a packed array. Its
high bits plus its index give the position of a set bit in a vector of 2n to 3n bits. This takes
about `2 + log2(u / n)` bits per value. The position of every 256th set bit is sampled, so a lookup
scans only a short range.
"""

import struct

import numpy as np

_SAMPLE_INTERVAL = 256
# Value count, size of the high-bit vector in bytes, and number of low bits per value.
_HEADER_FORMAT = "<IIB"
_SAMPLE_DTYPE = np.dtype("<u4")
_MAX_COUNT = 1 << 30


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit values."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if count > _MAX_COUNT or (values[1:] < values[:-1]).any():
        raise ValueError(
            f"Elias-Fano needs at most {_MAX_COUNT} values, in rising order."
        )
    if not count:
        return struct.pack(_HEADER_FORMAT, 0, 0, 0)
    width = max(0, (int(values[-1]) // count).bit_length() - 1)
    all_bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
    lows = np.packbits(all_bits.reshape(count, 64)[:, :width], bitorder="little")
    set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(set_positions[-1] + 1, bool)
    high_bits[set_positions] = True
    highs = np.packbits(high_bits, bitorder="little")
    samples = set_positions[::_SAMPLE_INTERVAL].astype(_SAMPLE_DTYPE)
    return b"".join(
        [struct.pack(_HEADER_FORMAT, count, len(highs), width), samples, lows, highs]
    )


class EliasFano:
    """Zero-copy reader for `encode` output at `offset` in a buffer. Decodes values on demand."""

    def __init__(self, buffer: bytes | memoryview, offset: int = 0):
        self._count, high_bytes, self._width = struct.unpack_from(
            _HEADER_FORMAT, buffer, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        self._samples = np.frombuffer(
            buffer, _SAMPLE_DTYPE, -(-self._count // _SAMPLE_INTERVAL), offset
        )
        offset += self._samples.nbytes
        self._lows = np.frombuffer(
            buffer, np.uint8, -(-self._count * self._width // 8), offset
        )
        offset += self._lows.nbytes
        self._highs = np.frombuffer(buffer, np.uint8, high_bytes, offset)
        self.end_offset = offset + high_bytes

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range [`start`, `stop`)."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start} to {stop} isn't within {self._count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        start_sample = start // _SAMPLE_INTERVAL
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self._samples[start_sample])
        stop_bit = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        set_positions = start_bit + np.flatnonzero(
            _unpack_bits(self._highs, start_bit, stop_bit)
        )
        highs = set_positions[start % _SAMPLE_INTERVAL :][: stop - start] - np.arange(
            start, stop
        )
        low_bits = _unpack_bits(self._lows, start * self._width, stop * self._width)
        bit_weights = np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        lows = low_bits.reshape(stop - start, self._width) @ bit_weights
        return highs.astype(np.uint64) << np.uint64(self._width) | lows


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]

"""NumPy helpers for tasks that receive texts as Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 1 << 19
_SPACE = ord(" ")


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `weights` into consecutive (start, stop) index ranges.

    The total weight of each range, excluding its last entry, is less than `limit`.
    """
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(weights)])


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about `limit` bytes of `column` to bound memory use."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_weight(lengths, limit):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the final element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every `range(start, start + length)` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array, byte_map: bytes) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat binary array of words and each text's offsets into it.

    `byte_map` is a `bytes.translate` table that maps every separator to a space.
    """
    encoded = to_utf8_bytes(texts)
    joined = b" ".join([b"", *encoded, b""]).translate(byte_map)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, stops = boundaries[::2], boundaries[1::2]
    buffers = [
        pa.py_buffer(lengths_to_offsets(stops - starts)),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )

"""The benchmark side of a prefix-filtered set similarity join between word windows and documents.

A window is represented as a set of m shingles with their offsets. A document span of the same
length contains the window if at least `needed` shingles match at the same offsets. Any subset of
`m - needed + 1` shingles must then include a match, so only that many of the rarest are indexed, as
the window's prefix. Words are encoded as benchmark vocabulary ids, so verification is unaffected by
hash collisions.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from remitlens.llm.batches import (
    split_by_weight,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    split_words,
)

# Words are runs of ASCII letters, digits and non-ASCII bytes; only A to Z are lowercased.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_BYTE_MAP = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Word ids for a batch of texts (-1 if out of vocabulary), with each text's offsets."""

    numbers: np.ndarray
    bounds: np.ndarray


class Overlap(NamedTuple):
    """The benchmark items that a text overlaps, and the disjoint word spans that match."""

    item_ids: list[str]
    spans: list[tuple[int, int]]


class WindowIndex:
    """Inverted index of distinct benchmark windows. Call `choose_prefixes` before `overlaps`."""

    def __init__(self, items: pa.Table, window_words: int, min_containment: float):
        self._item_ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks()
        self._vocabulary = split_words(texts, _BYTE_MAP)[0].unique()
        words = self.read(texts)
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window_words)
        self._by_length = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            window_counts = np.where(lengths == length, word_counts - length + 1, 0)
            windows = sliding_window_view(words.numbers, length)[
                concat_ranges(words.bounds[:-1], window_counts)
            ]
            item_indices = np.repeat(np.arange(len(window_counts)), window_counts)
            self._by_length.append(
                _FixedLengthWindows(windows, item_indices, min_containment)
            )
        self._first_shingles = lengths_to_offsets(
            [len(group.shingles) for group in self._by_length]
        )

    @property
    def shingle_count(self) -> int:
        return int(self._first_shingles[-1])

    def read(self, texts: pa.Array) -> EncodedWords:
        words, offsets = split_words(texts, _BYTE_MAP)
        return EncodedWords(
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy(), offsets
        )

    def count_shingles(self, words: EncodedWords, frequencies: np.ndarray) -> None:
        """Add the counts of benchmark shingles in `words` to `frequencies`, in place."""
        for group, offset in zip(self._by_length, self._first_shingles):
            np.add.at(frequencies, offset + group.shared_shingles(words)[1], 1)

    def choose_prefixes(self, frequencies: np.ndarray) -> None:
        """Index every window by its rarest shingles."""
        for group, offset in zip(self._by_length, self._first_shingles):
            group.choose_prefixes(frequencies[offset:])

    def overlaps(self, words: EncodedWords) -> list[Overlap]:
        """Return each text's overlap with the benchmark."""
        match_ends = np.zeros(len(words.numbers), np.int64)
        items_by_text = defaultdict(set)
        for group in self._by_length:
            for text_indices, starts, window_indices in group.occurrences(words):
                match_ends[starts] = np.maximum(
                    match_ends[starts], starts + group.length
                )
                for text_index, window_index in np.unique(
                    np.column_stack([text_indices, window_indices]), axis=0
                ).tolist():
                    items_by_text[text_index].update(group.owners_of(window_index))
        results = [Overlap([], [])] * (len(words.bounds) - 1)
        for text_index, item_indices in items_by_text.items():
            start, stop = words.bounds[text_index : text_index + 2]
            is_covered = np.maximum.accumulate(match_ends[start:stop]) > np.arange(
                start, stop
            )
            span_bounds = np.flatnonzero(
                np.diff(is_covered, prepend=False, append=False)
            ).tolist()
            item_ids = sorted(
                {self._item_ids[item_index] for item_index in item_indices}
            )
            results[text_index] = Overlap(
                item_ids, list(zip(span_bounds[::2], span_bounds[1::2]))
            )
        return results


class _FixedLengthWindows:
    """Distinct windows of a single length, stored as rows of word ids."""

    def __init__(
        self, windows: np.ndarray, item_indices: np.ndarray, min_containment: float
    ):
        self._windows, window_indices = np.unique(windows, axis=0, return_inverse=True)
        self._owners = item_indices[np.argsort(window_indices.ravel(), kind="stable")]
        self._owner_bounds = lengths_to_offsets(np.bincount(window_indices.ravel()))
        self.length = windows.shape[1]
        self._width = min(_SHINGLE_WORDS, self.length)
        hashes = _hash_shingles(sliding_window_view(self._windows, self._width, axis=1))
        self.shingles = np.unique(hashes)
        self._members = np.searchsorted(self.shingles, hashes).astype(np.int32)
        self._needed = max(1, math.ceil(round(min_containment * hashes.shape[1], 9)))

    def owners_of(self, window_index: int) -> list[int]:
        return self._owners[
            self._owner_bounds[window_index] : self._owner_bounds[window_index + 1]
        ].tolist()

    def choose_prefixes(self, frequencies: np.ndarray) -> None:
        prefix_size = self._members.shape[1] - self._needed + 1
        prefix_offsets = np.argsort(frequencies[self._members], axis=1, kind="stable")[
            :, :prefix_size
        ]
        shingle_indices = np.take_along_axis(
            self._members, prefix_offsets, axis=1
        ).ravel()
        order = np.argsort(shingle_indices, kind="stable")
        self._posting_bounds = lengths_to_offsets(
            np.bincount(shingle_indices, minlength=len(self.shingles))
        )
        self._posting_windows, self._posting_offsets = (
            order // prefix_size,
            prefix_offsets.ravel()[order],
        )

    def shared_shingles(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending positions of matching shingles in `words`, and their indices."""
        if len(words.numbers) < self._width:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        cumulative_oov = lengths_to_offsets(words.numbers < 0)
        positions = np.flatnonzero(
            cumulative_oov[self._width :] == cumulative_oov[: -self._width]
        )
        hashes = _hash_shingles(
            sliding_window_view(words.numbers, self._width)[positions]
        )
        shingle_indices = lookup_indices(self.shingles, hashes)
        return positions[shingle_indices >= 0], shingle_indices[shingle_indices >= 0]

    def occurrences(
        self, words: EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matches in bounded batches of (text index, start position, window index)."""
        positions, shingle_indices = self.shared_shingles(words)
        posting_starts = self._posting_bounds[shingle_indices]
        posting_counts = self._posting_bounds[shingle_indices + 1] - posting_starts
        for start, stop in split_by_weight(posting_counts, _CANDIDATE_BATCH_SIZE):
            postings = concat_ranges(
                posting_starts[start:stop], posting_counts[start:stop]
            )
            probes = np.repeat(positions[start:stop], posting_counts[start:stop])
            text_indices = np.searchsorted(words.bounds, probes, side="right") - 1
            window_starts = probes - self._posting_offsets[postings]

            # Length filter: the whole window around the probe must fit within the text.
            text_starts = words.bounds[text_indices]
            text_stops = words.bounds[text_indices + 1]
            in_bounds = (text_starts <= window_starts) & (
                window_starts + self.length <= text_stops
            )
            # Positional filter: enough positions in the span must match some benchmark shingle.
            hit_bounds = np.searchsorted(
                positions, [window_starts, window_starts + self._members.shape[1]]
            )
            candidates = np.flatnonzero(
                in_bounds & (hit_bounds[1] - hit_bounds[0] >= self._needed)
            )
            window_indices = self._posting_windows[postings[candidates]]
            verified = self._is_contained(
                words, window_starts[candidates], window_indices
            )
            yield text_indices[candidates][verified], window_starts[candidates][
                verified
            ], window_indices[verified]

    def _is_contained(
        self, words: EncodedWords, starts: np.ndarray, window_indices: np.ndarray
    ) -> np.ndarray:
        word_matches = (
            words.numbers[starts[:, None] + np.arange(self.length)]
            == self._windows[window_indices]
        )
        shingle_matches = sliding_window_view(word_matches, self._width, axis=1).all(
            axis=2
        )
        return shingle_matches.sum(axis=1) >= self._needed


def _hash_shingles(shingles: np.ndarray) -> np.ndarray:
    """Hash the word ids along the last axis."""
    hashes = np.zeros(shingles.shape[:-1], np.uint64)
    for word_ids in np.moveaxis(shingles, -1, 0):
        hashes = (hashes + word_ids.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes

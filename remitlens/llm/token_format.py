"""Token file format: the concatenated token ids of many documents, plus two Elias-Fano indexes.

header      magic, bytes per token id, null doc_id count, token count, minimum doc_id (32 bytes)
ids         little-endian unsigned integers, suitable for memory mapping
boundaries  start offset of each document, followed by the total token count
doc_ids     stored as deltas from the minimum; documents with a null doc_id come first
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np

from remitlens.llm.batches import lengths_to_offsets
from remitlens.llm.elias_fano import EliasFano, encode

_MAGIC = b"RLTOKEN1"
_HEADER_FORMAT = "<8sIIQq"


def serialize_token_file(
    doc_ids: Sequence[int | None], encoded_docs: Sequence[bytes], id_type: np.dtype
) -> Iterator[bytes]:
    """Yield the bytes of a token file, given packed token ids in ascending `doc_id` order."""
    boundaries = (
        lengths_to_offsets([len(ids) for ids in encoded_docs]) // id_type.itemsize
    )
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    min_doc_id = min(non_null_ids, default=0)
    null_count = len(doc_ids) - len(non_null_ids)
    yield struct.pack(
        _HEADER_FORMAT, _MAGIC, id_type.itemsize, null_count, boundaries[-1], min_doc_id
    )
    yield from encoded_docs
    yield encode(boundaries)
    yield encode(np.array([doc_id - min_doc_id for doc_id in non_null_ids], np.uint64))


class TokenFile:
    """Random-access reader for the documents in a token file. `content` may be memory-mapped."""

    def __init__(self, content: bytes | memoryview):
        magic, id_bytes, self._unknown, n_tokens, self._lowest = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("This isn't a token file.")
        header_bytes = struct.calcsize(_HEADER_FORMAT)
        self.ids = np.frombuffer(content, f"<u{id_bytes}", n_tokens, header_bytes)
        self.boundaries = EliasFano(content, header_bytes + self.ids.nbytes)
        self._doc_ids = EliasFano(content, self.boundaries.end_offset)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        start, stop = self.boundaries.select(index, index + 2)
        return self.ids[start:stop]

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        """Return the doc_ids from index `start` (inclusive) to `stop` (exclusive)."""
        deltas = self._doc_ids.select(
            max(start - self._unknown, 0), max(stop - self._unknown, 0)
        )
        return [None] * (stop - start - len(deltas)) + [
            self._lowest + delta for delta in deltas.tolist()
        ]

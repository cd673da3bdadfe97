"""Encode texts as packed token ids using a vocabulary file from the `tokenizers` library."""

import re
import string
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from remitlens.llm.batches import lengths_to_offsets

# Limits the cache to about 100 MB per Python worker.
_MAX_CACHED_WORDS = 680_000
_MAX_CACHED_WORD_BYTES = 32
# End of the Latin, Greek and Cyrillic blocks. Normalization never merges two of their letters.
_ALPHABET_CODE_POINT_LIMIT = 0x530
_PROBE_TEXT = "The quick, QUICK  foxes'll\tjump.\n\nÉtés 12.5%, don't e.g., naïve_x 中文 end.".encode()


class TokenEncoder:
    """Encodes texts without truncation or special tokens, and appends `end_id` to each.

    The file is read eagerly, so executors don't need access to it. Set `word_level` for a tokenizer
    that lowercases, drops whitespace and never merges across words or punctuation. Each worker then
    caches the encoding of each word, which produces the same ids many times faster.
    """

    def __init__(self, path: str, end_id: int, word_level: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_level = word_level
        tokenizer = self._tokenizer()
        self._code = (
            "H" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._end = _pack_token_ids([end_id], self._code)
        self.id_type = np.dtype(f"<{self._code}")
        word_cache = _WordIds(tokenizer, self._code)
        if word_level and word_cache.by_word([_PROBE_TEXT]) != [
            word_cache.whole(_PROBE_TEXT)
        ]:
            raise ValueError(f"{path} doesn't encode each word on its own.")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each UTF-8 text's token ids followed by the end id, packed as `id_type`."""
        encoded = (
            self._words.by_word(texts)
            if self._word_level
            else map(self._words.whole, texts)
        )
        return [ids + self._end for ids in encoded]

    @cached_property
    def _words(self) -> "_WordIds":
        return _WordIds(self._tokenizer(), self._code)

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordIds(dict):
    """Bounded cache of packed token ids for the first words seen, which include the common ones."""

    def __init__(self, tokenizer: Tokenizer, format_code: str):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._code = format_code
        self._spellings = _build_normalized_letter_map(tokenizer)
        self._letters = frozenset(map(chr, self._spellings))
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode().lower() for token in added_tokens]

    def whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _pack_token_ids(encoding.ids, self._code)

    def by_word(self, texts: list[bytes]) -> list[bytes]:
        """Encode with one lookup per distinct word. Texts with added tokens use `whole` instead."""
        words, offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        distinct_word_ids = [
            *map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        ]
        ids = pa.array(distinct_word_ids, pa.large_binary()).take(dict_encoded.indices)
        ids_by_text = pa.LargeListArray.from_arrays(offsets, ids)
        joined = pc.binary_join(ids_by_text, pa.scalar(b"", ids.type))
        return [
            (
                self.whole(text)
                if any(map(text.lower().__contains__, self._added))
                else token_ids
            )
            for text, token_ids in zip(texts, joined.to_pylist())
        ]

    def __missing__(self, word: bytes) -> bytes:
        if self._letters.issuperset(decoded := word.decode(errors="replace")):
            tokens = self._model.tokenize(decoded.translate(self._spellings))
            ids = _pack_token_ids([token.id for token in tokens], self._code)
        else:
            ids = self.whole(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one binary array, with each text's offsets into it.

    To improve the cache hit rate, ASCII letters are lowercased and punctuation after a letter
    starts a new word.
    """
    joined = b" ".join([b"", *texts, b""])
    content = np.frombuffer(joined, np.uint8).copy()
    upper_indices = np.flatnonzero(
        _byte_membership_mask(joined, string.ascii_uppercase)
    )
    # Keep the case before non-ASCII bytes: an accent may compose with only the lowercase form.
    content[upper_indices[content[upper_indices + 1] < 128]] += ord("a") - ord("A")

    in_word = ~_byte_membership_mask(joined, string.whitespace)
    after_letter = np.roll(_byte_membership_mask(joined, string.ascii_letters), 1)
    is_word_start = in_word & ~np.roll(
        in_word, 1
    ) | after_letter & _byte_membership_mask(joined, string.punctuation)
    word_offsets = np.flatnonzero(np.append(is_word_start[in_word], True))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content[in_word])]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(
        np.flatnonzero(is_word_start),
        lengths_to_offsets([len(text) + 1 for text in texts]),
    )


def _byte_membership_mask(content: bytes, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(content.translate(table), bool)


def _build_normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code point of each letter that doesn't split a word to its normalized form.

    Words made of these letters can skip normalization and pre-tokenization, which are more
    expensive than the model itself.
    """
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABET_CODE_POINT_LIMIT))):
        word = f"a{letter}a"
        if tokenizer.normalizer is not None:
            word = tokenizer.normalizer.normalize_str(word)
        if tokenizer.pre_tokenizer is not None:
            word = " ".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)
            )
        if match := re.fullmatch(r"a(\S+)a", word):
            letter_map[ord(letter)] = match[1]
    return letter_map


def _pack_token_ids(ids: list[int], format_code: str) -> bytes:
    return struct.pack(f"<{len(ids)}{format_code}", *ids)

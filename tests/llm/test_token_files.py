import math
import os
import random
import string
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from remitlens.errors import TableStateError
from remitlens.llm import elias_fano, queries, token_files
from remitlens.llm.token_encoder import TokenEncoder
from remitlens.llm.token_format import TokenFile
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)


def get_vocabulary_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def word_level():
    path = get_vocabulary_path("word_bpe_49k.json")
    return TokenEncoder(path, 2, word_level=True), Tokenizer.from_file(path)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_elias_fano_round_trips_sorted_sequences(values):
    sequence = elias_fano.EliasFano(
        elias_fano.encode(np.array(sorted(values), np.uint64))
    )
    assert (
        sequence.select(0, len(sequence)).tolist() == list(sequence) == sorted(values)
    )


def test_elias_fano_uses_near_optimal_space_and_supports_range_select():
    offsets = np.cumsum(np.random.default_rng(0).geometric(0.001, 5000))
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / len(offsets) < 2.2 + math.log2(offsets[-1] / len(offsets))
    sequence = elias_fano.EliasFano(b"pad" + encoded, 3)
    for start, stop in [(0, 1), (255, 257), (256, 512), (700, 3000), (4999, 5000)]:
        assert sequence.select(start, stop).tolist() == offsets[start:stop].tolist()
    with pytest.raises(ValueError):
        elias_fano.encode(offsets[::-1])


@settings(max_examples=500, deadline=None)
@given(
    st.text("aJsTΣé1.,'̌ \n\x0b\x1c \x00") | st.text() | st.just("a <|endoftext|>b.")
)
def test_cached_word_encoding_matches_full_text_tokenization(word_level, text):
    encoder, tokenizer = word_level
    token_ids = np.frombuffer(encoder.encode([text.encode()])[0], encoder.id_type)
    assert token_ids.tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_letter_and_punctuation_encoding_matches_full_text_tokenization(word_level):
    encoder, tokenizer = word_level
    rng = random.Random(0)
    letters = [*filter(str.isalpha, map(chr, range(0x600)))]
    words = [*letters, *("".join(rng.choices(letters, k=3)) for _ in range(20_000))]
    text = " ".join(
        word + "".join(rng.choices(string.printable, k=2)) for word in words
    )
    token_ids = np.frombuffer(encoder.encode([text.encode()])[0], encoder.id_type)
    assert token_ids.tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|StartOfText|>",
    "'S",
    "J\u030c",
    "ll",
    "é",
    *"a'.<1 \n",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_batched_texts_are_encoded_independently(word_level, texts):
    encoder, tokenizer = word_level
    encoded = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(buffer, encoder.id_type).tolist() for buffer in encoded] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def test_stored_tokens_query_returns_offsets_lengths_and_checksums(
    spark, tmp_path, word_level
):
    rows = [(3, generate_prose(3)), (1, None), (2, "É 😀")]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        token_ids = [*word_level[1].encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, str(tmp_path)).collect()))
        == expected
    )


def test_word_level_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        TokenEncoder(get_vocabulary_path("byte_bpe_50k.json"), 2, word_level=True)


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, name, end_id, by_word
):
    rows = [
        (n * 7 % 601, generate_prose(n, n % 30)) for n in range(600)
    ] + make_edge_case_rows()
    output_dir = tmp_path / "a b"
    encoder = TokenEncoder(get_vocabulary_path(name), end_id, by_word)
    token_files.write_tokens(make_df(spark, rows[:3]), str(output_dir), encoder)
    token_files.write_tokens(
        with_conflicting_columns(make_df(spark, rows)), str(output_dir), encoder, 9000
    )
    actual = sorted(
        records(token_files.read_tokens(spark, str(output_dir))),
        key=lambda row: row["start"],
    )

    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    assert Counter((row["doc_id"], *row["ids"]) for row in actual) == Counter(
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id)
        for row in rows
    )
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(row["ids"]) for row in actual[:-1]),
    ]

    files = sorted(output_dir.glob("write_id=v2*/tokens/*.tokens"))
    assert len(files) > 3
    assert TokenFile(np.memmap(files[0], mode="r"))[5].tolist() == actual[5]["ids"]
    files[1].unlink()
    with pytest.raises(TableStateError):
        token_files.read_tokens(spark, str(output_dir))

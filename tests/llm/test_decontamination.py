import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from remitlens.llm import decontamination
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, window_size, share):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        length = min(window_size, len(item))
        n = min(3, length)
        for item_start in range(len(item) - length + 1 if item else 0):
            item_window = item[item_start : item_start + length]
            for doc_start in range(len(words) - length + 1):
                doc_window = words[doc_start : doc_start + length]
                ngram_offsets = range(length - n + 1)
                if doc_window == item_window or (
                    share < 1
                    and sum(
                        doc_window[i : i + n] == item_window[i : i + n]
                        for i in ngram_offsets
                    )
                    >= math.ceil(share * len(ngram_offsets))
                ):
                    matched_positions.update(range(doc_start, doc_start + length))
                    item_ids.add("" if item_id is None else str(item_id))
    return len(words), tuple(sorted(matched_positions)), tuple(sorted(item_ids))


def assert_matches_reference(spark, rows, items, window_size=10, share=1.0, **options):
    docs_df = with_conflicting_columns(make_df(spark, rows))
    benchmark_df = with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    actual = Counter()
    for row in records(
        decontamination.find_overlaps(
            docs_df, benchmark_df, window_size, share, **options
        )
    ):
        positions = tuple(
            i for span in row["spans"] for i in range(span["start"], span["stop"])
        )
        assert (row["n_hit"], row["contaminated"]) == (len(positions), bool(positions))
        actual[row["doc_id"], row["n_words"], positions, tuple(row["item_ids"])] += 1
    assert actual == Counter(
        (row[0], *reference_contamination(row[1], items, window_size, share))
        for row in rows
    )


@pytest.mark.parametrize("options", [{}, {"share": 0.5}, {"block_bytes": 150}])
def test_overlaps_match_brute_force_on_small_vocabulary(spark, options):
    rng = random.Random(2)

    def generate_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B", "b,", "é", "c"], k=rng.randint(min_words, max_words))
        )

    items = [(n, generate_text(4, 12)) for n in range(14)]
    assert_matches_reference(
        spark, [(n, generate_text(0, 40)) for n in range(150)], items, 6, **options
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_words = generate_prose("item", 25).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:18])),
        (9, generate_prose("e", 12)),
        (None, "ONE"),
        (3, None),
        (4, "?!"),
        (5, " ".join(generate_prose("long", 40_000).split()[-10:])),
    ]
    rows = [
        (1, "-".join(item_words[4:16]).upper()),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
        (4, " ".join([*item_words[:10], "gap", *item_words[:11]])),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, items)


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    clean_df = decontamination.drop_contaminated(
        docs_df,
        make_df(
            spark, [(1, generate_prose("c")), (2, generate_prose("f"))], ITEMS_SCHEMA
        ),
    )
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row in make_edge_case_rows()
        if row[1] not in (generate_prose("c"), generate_prose("f"))
    ]
    assert Counter(row[:4] for row in clean_df.collect()) == Counter(expected)


def test_empty_benchmark_yields_no_overlaps(spark):
    assert_matches_reference(spark, make_edge_case_rows(), [])

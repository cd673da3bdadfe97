import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from remitlens.llm import simhash
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)

MASK_64_BITS = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance, max_bucket", [(2, 16), (3, 1000), (0, 1)])
def test_oversized_buckets_preserve_connected_components(spark, distance, max_bucket):
    rng, fingerprints = random.Random(3), set()
    for _ in range(3):
        center = rng.getrandbits(64)
        for _ in range(150):
            fingerprints.add(
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints = [value - (1 << 63) for value in fingerprints]
    fingerprints_df = make_df(
        spark,
        [(value,) for value in fingerprints],
        pa.schema({"fingerprint": pa.int64()}),
    )
    edges = simhash.build_similarity_edges(
        fingerprints_df, distance, max_bucket
    ).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (n, generate_prose(n // 4, 900) + " tail" * (n % 4)) for n in range(40)
    ]
    return [
        *near_duplicates,
        (50, generate_prose(0, 900).upper()),
        (51, "two words"),
        (52, generate_prose("c")),
        *make_edge_case_rows(),
    ]


def test_connected_components_match_brute_force(spark, rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = groups(fingerprints, find_pairs_within_distance(set(fingerprints), 2))

    def get_min_doc_id(fingerprint):
        doc_ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    actual = records(
        simhash.find_near_duplicates(with_conflicting_columns(make_df(spark, rows)))
    )
    assert max(map(len, components.values())) > 1
    assert Counter(
        (row["doc_id"], row["fingerprint"] & MASK_64_BITS, row["component_id"])
        for row in actual
    ) == Counter(
        (row[0], fingerprint, get_min_doc_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(52, generate_prose("c")), *make_edge_case_rows()])
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [
        52,
        9001,
        9004,
        9005,
        None,
        9006,
        9007,
        9007,
        9008,
        -(2**63),
        2**63 - 1,
    ]
    assert Counter(row["doc_id"] for row in records(deduped_df)) == Counter(
        expected_ids
    )

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from remitlens.llm import packing, sharding
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)


def reference_bin_packing(sizes, capacity):
    free_space, bin_ids = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        if not candidates:
            free_space.append(capacity)
        bin_ids.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[bin_ids[-1]] -= size
    return bin_ids


def get_shard_loads(rows):
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        loads[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row["text"], row["shard"]) for row in rows}) == len(
        {row["text"] for row in rows}
    )
    return loads


@given(st.lists(st.integers(1, 40), max_size=120), st.integers(1, 60))
def test_run_length_packing_matches_per_item_packing(sizes, capacity):
    packed = packing.best_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), capacity
    )
    stops = [*packed.firsts[1:], len(sizes)]
    runs = zip(packed.firsts, stops, packed.bins)
    bin_ids = [bin_id for start, stop, bin_id in runs for _ in range(start, stop)]
    assert bin_ids == reference_bin_packing(sizes, capacity)


def test_tree_stays_shallow_with_many_ascending_bins():
    histogram = [(size, 1) for size in range(30_000, 20_000, -1)]
    assert packing.best_fit_decreasing(histogram, 30_000).bin_count == 10_000


def test_fixed_capacity_shard_loads_match_sequential_packing(cramped):
    rng = random.Random(1)
    rows = [(n, generate_prose(rng.randrange(150), 3)) for n in range(300)]
    actual = records(sharding.assign_shards(make_df(cramped, rows), capacity=400))
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[text] += len(text.encode()) + 8
    expected = Counter()
    for size, bin_id in zip(
        sorted(group_sizes.values(), reverse=True),
        reference_bin_packing(group_sizes.values(), 400),
    ):
        expected[bin_id] += size
    assert get_shard_loads(actual) == expected


def test_isolates_skewed_group_and_balances_remaining_shards(spark, tmp_path):
    rows = [
        (
            n,
            generate_prose(
                "hot" if n % 3 == 0 else n, 30 if n % 3 == 0 else 1 + n % 50
            ),
        )
        for n in range(900)
    ]
    sharded_df = sharding.assign_shards(make_df(spark, rows), shard_count=8)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    loads = get_shard_loads(records(spark.read.parquet(str(tmp_path / "shards"))))
    assert sorted(loads) == list(range(8))
    assert loads.pop(0) == 300 * (len(generate_prose("hot", 30)) + 8)
    assert max(loads.values()) < 1.02 * min(loads.values())


def test_assigns_edge_case_rows_same_slots_regardless_of_partitioning(spark):
    def collect_assignments(partitions):
        docs_df = with_conflicting_columns(
            make_df(spark, make_edge_case_rows(), partitions=partitions)
        )
        return sorted(records(sharding.assign_shards(docs_df, shard_count=3)), key=repr)

    actual = collect_assignments(1)
    assert actual == collect_assignments(5)
    assert sorted(get_shard_loads(actual)) == [0, 1, 2]
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in actual)
    assert all(
        actual[0][name] == "extra" for name in CONFLICTING_COLUMNS if name != "Size"
    )


def test_duplicate_rows_exceeding_task_size_get_distinct_slots(cramped):
    rows = (
        [(None, None)] * 90 + [(1, "twice")] * 2 + [(n, str(n)) for n in range(2, 60)]
    )
    docs_df = with_conflicting_columns(make_df(cramped, rows))
    actual = records(sharding.assign_shards(docs_df, shard_count=2))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert sorted(get_shard_loads(actual)) == [0, 1]


@pytest.mark.parametrize(
    "options", [{}, {"capacity": 0}, {"capacity": 5, "shard_count": 5}]
)
def test_requires_exactly_one_positive_limit(spark, options):
    with pytest.raises(ValueError):
        sharding.assign_shards(make_df(spark, []), **options)

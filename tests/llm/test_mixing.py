from collections import Counter, defaultdict

import numpy as np
import pytest

from remitlens.llm import mixing
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)


def reference_budget_allocation(sizes, weights, budget):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def test_pivotal_rounding_preserves_total_and_expected_values():
    sizes = np.array([0, 1, 7, 7, 30, 200, 3])
    expected = sizes * np.array([0.5, 0.9, 0.2, 0.5, 0.35, 0.6, 0.0])
    outcomes = np.tile(expected, (4000, 1))
    for seed, allocation in enumerate(outcomes):
        remainder_index = mixing.pivotal_round(
            allocation, sizes, np.random.default_rng(seed)
        )
        assert np.delete(
            (allocation == 0) | (allocation == sizes), remainder_index
        ).all()
    assert outcomes.sum(axis=1) == pytest.approx(expected.sum())
    assert (abs(outcomes.mean(axis=0) - expected) <= 0.03 * sizes).all()


def test_source_totals_are_within_half_a_document_of_redistributed_targets(cramped):
    sources = ["B", "a", "a", "a", "a", "b", "b", "é", "é", None]
    rows = [
        (n, generate_prose(n, 1 + n % 37), "en", sources[n % 10]) for n in range(600)
    ]

    def collect_mix_plan(partitions):
        docs_df = make_df(cramped, rows, partitions=partitions)
        weights = mixing.assign_round_robin_weights(docs_df, (5, 2, 1))
        return sorted(
            records(mixing.plan_mix(docs_df, weights, 1.5, fan_in=8)), key=repr
        )

    actual = collect_mix_plan(1)
    assert actual == collect_mix_plan(7)
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_budget_allocation(
        sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}, 1.5 * sum(sizes.values())
    )
    for source, source_rows in rows_by_source.items():
        assert source_rows[0]["source_size"] == sizes[source]
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) <= 37 / 2
        assert all(
            abs(row["copies"] - targets[source] / sizes[source]) < 1
            for row in source_rows
        )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_prose(1), "en", "unweighted"),
        *[(2, generate_prose(2), "en", "few")] * 9,
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    weights = {"web": 50, None: 1, "few": 1}
    options = {"budget_share": 1.2}
    planned_copies = Counter()
    for row in records(mixing.plan_mix(docs_df, weights, **options)):
        planned_copies[row["doc_id"]] += row["copies"]
    mixed_df = mixing.mix_documents(docs_df, weights, **options)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in records(mixed_df)) == planned_copies
    assert [planned_copies[doc_id] for doc_id in (1, 9001, 9002, 9003, 9005)] == [
        0,
        0,
        0,
        0,
        2,
    ]
    assert 9 < planned_copies[2] < 18

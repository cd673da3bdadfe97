"""A block-partitioned graph gives the same community weights as its edge list, without a per-edge shuffle."""

import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, length, when

from remitlens.operators import graphs
from remitlens.operators.edge_blocks import EdgeBlocks
from remitlens.operators.graphs import hashed_id
from remitlens.plans import network
from tests.builders import make_df, payment, payments, collect_sorted

VERTICES = range(150)


@pytest.mark.parametrize(("limit", "hubs"), [(10_000, []), (700, [0, 1])])
def test_step_sends_one_message_per_block_pair_and_aggregates_all_edge_weights(
    spark, limit, hubs
):
    rng = random.Random(0)
    edges = [(*rng.choices(VERTICES, k=2), rng.randint(1, 3)) for _ in range(600)]
    edges += [(hub, vertex, 1) for hub in (0, 1) for vertex in VERTICES] * 5
    edges += [(dst, src, weight) for src, dst, weight in edges]
    community = {vertex: rng.randrange(60) for vertex in VERTICES}
    weighted_degree = Counter()
    volume = Counter()
    pair_weights = Counter()
    candidate_weights = {vertex: Counter({community[vertex]: 0}) for vertex in VERTICES}
    for src, dst, weight in edges:
        weighted_degree[src] += weight
        volume[community[src]] += weight
        pair_weights[community[src], community[dst]] += weight
        candidate_weights[src][community[dst]] += weight * (src != dst)

    def score_candidate(vertex, label):
        is_current = label == community[vertex]
        expected_weight = (
            weighted_degree[vertex]
            / weighted_degree.total()
            * (volume[label] - is_current * weighted_degree[vertex])
        )
        return (
            candidate_weights[vertex][label] - expected_weight,
            is_current,
            volume[label],
            label,
        )

    assignments = [
        (vertex, label, volume[label]) for vertex, label in community.items()
    ]
    assignments = make_df(
        spark,
        {"vertex": "bigint", "community": "bigint", "volume": "double"},
        assignments,
    )
    with patch("remitlens.operators.edge_blocks.task_limit", return_value=limit):
        graph = EdgeBlocks(
            make_df(spark, dict.fromkeys(("src", "dst", "weight"), "bigint"), edges)
        )
    with graph:
        messages_df = graph.announce(assignments)
        assert sorted(graph.hubs) == hubs
        assert messages_df.count() <= (len(edges) // limit + 1) ** 2
        assert collect_sorted(
            graph.best_offers(messages_df), "vertex", "best", "own"
        ) == [
            (
                vertex,
                max(
                    score_candidate(vertex, candidate)
                    for candidate in candidate_weights[vertex]
                ),
                score_candidate(vertex, label),
            )
            for vertex, label in community.items()
            if vertex not in hubs
        ]
        assert collect_sorted(
            graph.hub_offers(messages_df).groupBy("vertex", "community").sum("weight")
        ) == [
            (hub, *candidate)
            for hub in hubs
            for candidate in sorted(candidate_weights[hub].items())
        ]
        assert collect_sorted(
            graph.between_communities(messages_df).groupBy("src", "dst").sum("weight")
        ) == [(*pair, weight) for pair, weight in sorted(pair_weights.items())]


def test_account_hash_collisions_do_not_merge_edges(spark):
    def weak_hash(bank, account):
        length_hash = length(account).cast("bigint") * 1024
        return when(col(bank) == "weak", length_hash).otherwise(
            hashed_id(bank, account)
        )

    pairs = [("A", "B"), ("A", "B"), ("B", "C"), ("CC", "A"), ("C", "DD")]
    banks = {"from_bank": "weak", "to_bank": "weak"}
    payments_df = payments(
        spark, *(payment(n, *pair, **banks) for n, pair in enumerate(pairs))
    )
    with patch.object(graphs, "hashed_id", weak_hash):
        with patch.object(network, "hashed_id", weak_hash):
            graph = network.PaymentGraph(payments_df)
    account_by_vertex = dict(collect_sorted(graph.accounts, "vertex", "account"))
    actual = {
        (account_by_vertex[src], account_by_vertex[dst]): count
        for src, dst, count in collect_sorted(graph.weighted_links())
    }
    assert actual == Counter(pairs)

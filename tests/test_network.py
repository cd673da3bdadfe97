"""Test the network analyses against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, permutations

import pytest

from remitlens.plans import network
from remitlens.queries import network as queries
from remitlens.sources import scratch
from tests.builders import at, payment, payments, collect_sorted

parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.001", "odd", "empty"])


def links(rows, with_self=False):
    for row in rows:
        payer = (row["from_bank"], row["from_account"])
        payee = (row["to_bank"], row["to_account"])
        if None not in payer + payee and (with_self or payer != payee):
            yield payer, payee, row


def reference_strongly_connected_components(edges):
    """Return each account with the minimum account and size of its component."""
    successors = defaultdict(set)
    for payer, payee in edges:
        successors[payer].add(payee)
        successors[payee].add(payee)
    reachable = {}
    for start in successors:
        visited = frontier = {start}
        while (
            frontier := set().union(*(successors[account] for account in frontier))
            - visited
        ):
            visited = visited | frontier
        reachable[start] = visited
    components = {u: {v for v in reachable[u] if u in reachable[v]} for u in reachable}
    return sorted(
        (*account, *min(members), len(members))
        for account, members in components.items()
    )


def expected_networks(rows):
    laundering_edges = [
        (a, b) for a, b, row in links(rows, with_self=True) if row["is_laundering"] == 1
    ]
    return reference_strongly_connected_components(
        laundering_edges + [(b, a) for a, b in laundering_edges]
    )


def expected_circles(rows):
    return [
        row
        for row in reference_strongly_connected_components(
            (a, b) for a, b, _ in links(rows)
        )
        if row[-1] > 1
    ]


def expected_trace(rows):
    sorted_rows = sorted(
        (row for row in rows if row["transaction_time"]),
        key=lambda r: r["transaction_time"],
    )
    reached_at, direct_payees = {}, set()
    for payer, payee, row in links(sorted_rows):
        time = row["transaction_time"]
        if row["is_laundering"] == 1:
            direct_payees.add(payee)
        if row["is_laundering"] == 1 or reached_at.get(payer, time) < time:
            reached_at.setdefault(payee, time)
    return sorted(
        (*account, time, account in direct_payees)
        for account, time in reached_at.items()
    )


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.laundering_networks, expected_networks),
        (queries.circular_flow_groups, expected_circles),
        (queries.fund_tracing, expected_trace),
    ],
)
def test_reachability_matches_brute_force_search(outcome, expected):
    assert sorted(outcome.rows) == expected(outcome.payments)


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.account_importance])
def test_importance_matches_twenty_iterations_of_weighted_pagerank(outcome):
    edges = [(payer, payee) for payer, payee, _ in links(outcome.payments)]
    accounts = {account for edge in edges for account in edge}
    out_degree = Counter(payer for payer, _ in edges)
    scores = {account: 1 / len(accounts) for account in accounts}
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if account not in out_degree
        )
        contribs = {account: dangling_mass / len(accounts) for account in accounts}
        for payer, payee in edges:
            contribs[payee] += scores[payer] / out_degree[payer]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contribs[account]
            for account in accounts
        }
    assert len(outcome.rows) == len(scores)
    assert {row[:2]: row[2] for row in outcome.rows} == pytest.approx(scores, rel=1e-9)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("query", [queries.account_communities])
def test_community_metrics_match_member_aggregates(outcome):
    community_by_account = {row[:2]: row[2:4] for row in outcome.rows}
    transfers = list(links(outcome.payments))
    assert len(community_by_account) == len(outcome.rows)
    assert set(community_by_account) == {
        account for edge in transfers for account in edge[:2]
    }
    for row in outcome.rows:
        members = {
            account
            for account, label in community_by_account.items()
            if label == row[2:4]
        }
        outgoing = [(payee, txn) for payer, payee, txn in transfers if payer in members]
        internal_count = sum(payee in members for payee, _ in outgoing)
        laundering_count = sum(txn["is_laundering"] == 1 for _, txn in outgoing)
        assert row[2:8] == (
            *min(members),
            len(members),
            len(outgoing),
            internal_count,
            laundering_count,
        )


def test_hub_does_not_merge_cliques_into_one_community(spark):
    cliques = [[f"{letter}{n}" for n in range(6)] for letter in "ABCDE"]
    edges = [edge for clique in cliques for edge in permutations(clique, 2)]
    edges += [("hub", account) for clique in cliques for account in clique] * 3
    result_df = network.detect_account_communities(
        payments(spark, *(payment(n, *edge) for n, edge in enumerate(edges)))
    )
    community_by_account = dict(
        collect_sorted(result_df, "account", "community_account")
    )
    assert [
        {community_by_account[account] for account in clique} for clique in cliques
    ] == [{clique[0]} for clique in cliques]


def test_large_planted_communities_are_recovered(spark):
    rng = random.Random(0)

    def sample_payee(account):
        is_internal = rng.random() < 0.95
        return (
            account // 1000 * 1000 + rng.randrange(1000)
            if is_internal
            else rng.randrange(4000)
        )

    edges = [
        (account, sample_payee(account)) for account in range(4000) for _ in range(6)
    ]
    df = payments(
        spark, *(payment(n, str(a), str(b)) for n, (a, b) in enumerate(edges))
    )
    assignments = collect_sorted(
        network.detect_account_communities(df), "account", "community_account"
    )
    overlaps = Counter(
        (int(account) // 1000, community) for account, community in assignments
    )
    assert len({community for _, community in assignments}) == 4
    assert sum(size for _, size in overlaps.most_common(4)) >= 3960


def test_long_cycles_linked_one_way_remain_separate_components(spark):
    cycles = [[f"{letter}{n:02d}" for n in range(40)] for letter in "AB"]
    edges = [edge for cycle in cycles for edge in pairwise(cycle + cycle[:1])]
    edges += [("A05", "between"), ("between", "B05"), ("between", "between")]
    rows = [payment(n, *edge) for n, edge in enumerate(edges)]
    actual = collect_sorted(network.circular_flow_groups(payments(spark, *rows)))
    assert actual == expected_circles(rows)
    assert Counter(row[3:] for row in actual) == {("A00", 40): 40, ("B00", 40): 40}


@pytest.mark.parametrize(
    "analysis", [network.laundering_networks, network.circular_flow_groups]
)
def test_components_converge_in_few_iterations_on_long_bidirectional_chain(
    spark, analysis
):
    chain = [f"A{n:03d}" for n in range(400)]
    edges = [*pairwise(chain), *pairwise(reversed(chain))]
    df = payments(spark, *(payment(n, *edge, label=1) for n, edge in enumerate(edges)))
    with scratch.scope() as scratch_writes:
        assert {row[2:] for row in analysis(df).collect()} == {("01", "A000", 400)}
    assert len(scratch_writes) < 40


def test_trace_funds_converges_in_few_iterations_on_long_peeling_chain(spark):
    rows = []
    for hop in range(400):
        time = at(1) + timedelta(minutes=2 * hop)
        rows.append(
            payment(2 * hop, f"A{hop}", f"peeled {hop}", time - timedelta(minutes=1))
        )
        rows.append(
            payment(2 * hop + 1, f"A{hop}", f"A{hop + 1}", time, label=int(hop == 0))
        )
    rows += [
        payment(900, "A300", "too early", at(1)),
        payment(901, "A390", "A5", at(9)),
    ]
    with scratch.scope() as scratch_writes:
        assert collect_sorted(
            network.trace_funds(payments(spark, *rows))
        ) == expected_trace(rows)
    assert len(scratch_writes) < 50


def test_trace_funds_requires_strictly_later_payments_and_keeps_earliest_arrival(spark):
    times = [at(1) + timedelta(minutes=n) for n in range(10)]
    df = payments(
        spark,
        payment(1, "source", "A", times[1], label=1),
        payment(2, "A", "same time", times[1]),
        payment(3, "A", "B", times[2]),
        payment(4, "B", "C", times[3]),
        payment(5, "source", "C", times[9], label=1),
        payment(6, "C", "D", times[4]),
    )
    assert collect_sorted(
        network.trace_funds(df), "account", "reached_at", "is_direct"
    ) == [
        ("A", times[1], True),
        ("B", times[2], False),
        ("C", times[3], True),
        ("D", times[4], False),
    ]

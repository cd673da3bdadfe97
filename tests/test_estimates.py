"""Approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, when

from remitlens.plans import estimates
from remitlens.queries import estimates as queries
from tests.builders import at, payment, payments, collect_sorted

parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])


def group_by_currency(rows):
    groups = defaultdict(list)
    for row in rows:
        if row["amount_paid"] is not None:
            groups[row["payment_currency"]].append(
                (row["amount_paid"], row["is_laundering"] == 1)
            )
    return groups


def distance(sorted_rows, value, target_rank):
    """Return the rank error: the distance from `target_rank` to the nearest rank of `value`."""
    return min(
        abs(rank - target_rank)
        for rank, (amount, _) in enumerate(sorted_rows, 1)
        if amount == value
    )


def payers(rows):
    rows_with_payer = (
        row for row in rows if None not in (row["from_bank"], row["from_account"])
    )
    return [
        ((row["from_bank"], row["from_account"]), row["transaction_time"])
        for row in rows_with_payer
    ]


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_amount_thresholds])
def test_percentiles_are_observed_amounts_within_rank_error(outcome):
    groups = group_by_currency(outcome.payments)
    assert Counter(row[:2] for row in outcome.rows) == {
        (currency, percentile): 1
        for currency in groups
        for percentile in (50, 90, 95, 99)
    }
    for currency, percentile, count, amount in outcome.rows:
        assert count == len(groups[currency])
        target_rank = math.ceil(count * percentile / 100)
        assert distance(sorted(groups[currency]), amount, target_rank) <= math.ceil(
            count / 1000
        )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_large_transaction_risk])
def test_counts_are_exact_for_the_estimated_threshold(outcome):
    groups = group_by_currency(outcome.payments)
    assert Counter(row[0] for row in outcome.rows) == dict.fromkeys(groups, 1)
    for currency, count, laundering_count, threshold, *large_counts in outcome.rows:
        group = sorted(groups[currency], reverse=True)
        large_labels = [
            is_laundering for amount, is_laundering in group if amount >= threshold
        ]
        assert (count, laundering_count) == (
            len(group),
            sum(is_laundering for _, is_laundering in group),
        )
        assert large_counts == [len(large_labels), sum(large_labels)]
        assert (
            distance(group, threshold, math.ceil(count / 100))
            <= math.ceil(count / 1000) + 1
        )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_active_accounts])
def test_active_accounts_are_within_five_percent(outcome):
    payer_dates = [
        (payer, time.date()) for payer, time in payers(outcome.payments) if time
    ]
    assert sorted(row[:2] for row in outcome.rows) == sorted(
        Counter(day for _, day in payer_dates).items()
    )
    for day, _, daily_count, cumulative_count in outcome.rows:
        exact = [
            len({p for p, d in payer_dates if d == day}),
            len({p for p, d in payer_dates if d <= day}),
        ]
        assert [daily_count, cumulative_count] == pytest.approx(exact, rel=0.05, abs=2)


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_heavy_senders])
def test_finds_all_heavy_senders_with_bounded_count_error(outcome):
    exact = Counter(payer for payer, _ in payers(outcome.payments))
    total = exact.total()
    assert {row[:2] for row in outcome.rows} >= {
        p for p, n in exact.items() if n >= 0.005 * total
    }
    for bank, account, estimate, reported_total in outcome.rows:
        assert reported_total == total
        assert exact[bank, account] >= 0.004 * total
        assert abs(estimate - exact[bank, account]) <= total / 1000


@pytest.mark.parametrize("is_heavy", ["id < 2000", "id >= 398000", "id % 200 = 0"])
def test_finds_sender_at_threshold_when_accounts_far_exceed_sketch_capacity(
    spark, is_heavy
):
    account = when(expr(is_heavy), "1:heavy").otherwise(col("id").cast("string"))
    senders_df = spark.range(400_000).select(
        lit("a:b").alias("from_bank"), account.alias("from_account")
    )
    assert collect_sorted(estimates.estimate_heavy_senders(senders_df)) == [
        ("a:b", "1:heavy", pytest.approx(2000, abs=400), 400_000)
    ]


def test_amounts_beyond_double_precision_keep_their_rank(spark):
    base = Decimal(10**17)
    payments_df = payments(
        spark, *(payment(n, amount=base + Decimal(n) / 100) for n in range(1, 101))
    )
    assert collect_sorted(
        estimates.estimate_amount_thresholds(payments_df, [50, 99]), "amount"
    ) == [
        (base + Decimal("0.50"),),
        (base + Decimal("0.99"),),
    ]


def test_estimates_active_accounts_for_date_range_from_daily_sketches(spark):
    payments_df = payments(
        spark, *(payment(n, f"A{n // 2}", time=at(n + 1)) for n in range(10))
    )
    sketches_df = estimates.daily_account_sketches(payments_df)
    estimate_df = estimates.estimate_active_accounts_between(
        sketches_df, date(2022, 9, 2), date(2022, 9, 5)
    )
    assert collect_sorted(estimate_df) == [(3,)]

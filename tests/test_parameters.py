"""Test analysis parameters and boundary conditions against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

from remitlens.plans import accounts, currencies, profiles, repeats, reports
from tests.builders import at, payment, payments, collect_sorted


def test_cohorts_respect_custom_tile_count_and_cutoff(spark):
    first_day_rows = [
        payment(n, payer, amount=n, label=int(n > 4))
        for n, payer in enumerate("AAABBC", 1)
    ]
    df = payments(spark, *first_day_rows, payment(7, "D", time=at(2), amount=7))
    comparisons_df = reports.build_comparisons(df, cutoff=date(2022, 9, 2), tiles=2)
    assert collect_sorted(
        comparisons_df, "analysis", "cohort", "transaction_count", "laundering_count"
    ) == [
        ("high_frequency", "high_frequency", 5, 1),
        ("high_frequency", "other", 1, 1),
        ("large_transaction", "large", 4, 2),
        ("large_transaction", "other", 3, 0),
        ("tail_sensitivity", "high_frequency", 6, 1),
        ("tail_sensitivity", "other", 1, 1),
    ]


def test_collation_ignores_case_and_accents_but_not_spaces(spark):
    spellings = enumerate(["Peso", "PESO", "péso", "Peso "])
    df = payments(spark, *(payment(n, payment_currency=name) for n, name in spellings))
    summary_df = currencies.currency_summary(df, collated=True)
    assert collect_sorted(summary_df, "payment_currency", "transaction_count") == [
        ("PESO", 3),
        ("Peso ", 1),
    ]


def test_finds_id_gaps_within_and_across_64_bit_words(spark):
    ids = [-65, -64, -1, 0, 62, 63, 64, 127, 2**62]
    assert collect_sorted(
        profiles.find_id_gaps(payments(spark, *map(payment, ids)))
    ) == [
        (-64, -1, 62, 2),
        (0, 62, 61, 4),
        (64, 127, 62, 7),
        (127, 2**62, 2**62 - 128, 8),
    ]


def test_id_gap_ends_reloaded_run(spark):
    originals = [payment(n, amount=n) for n in range(1, 7)]
    duplicates = [payment(n + 10, amount=n) for n in (1, 2, 3, 5, 6)]
    runs_df = repeats.find_reloaded_runs(
        payments(spark, *originals, *duplicates), min_rows=3
    )
    assert collect_sorted(runs_df) == [(11, 13, 3, 10)]


def test_trailing_window_excludes_start_and_includes_all_rows_at_end(cramped):
    times = [at(1, 12), at(2, 11), at(2, 12), at(2, 12), at(3, 11, 59)]
    df = payments(cramped, *(payment(n, time=time) for n, time in enumerate(times)))
    assert collect_sorted(accounts.compute_rolling_velocity(df)) == [
        (0, 1, 1, Decimal(10)),
        (1, 1, 2, Decimal(20)),
        (2, 2, 3, Decimal(30)),
        (3, 2, 3, Decimal(30)),
        (4, 1, 3, Decimal(30)),
    ]


def test_pass_through_time_limit_and_min_percent_are_inclusive(spark):
    df = payments(
        spark,
        payment(1, "source", "A", at(1, 12), "100"),
        payment(2, "A", "at once", at(1, 12), "100"),
        payment(3, "A", "just in time", at(1, 13), "50"),
        payment(4, "A", "too little", at(1, 13), "49.99"),
        payment(5, "A", "too late", at(1, 13, 1), "100"),
    )
    result_df = accounts.find_pass_through_payments(
        df, within=timedelta(hours=1), min_percent=50
    )
    assert collect_sorted(result_df, "transaction_id", "source_id", "gap_minutes") == [
        (3, 1, 60)
    ]

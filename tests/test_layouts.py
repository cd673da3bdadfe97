"""Each layout enables data skipping for the access pattern it is designed for."""

from datetime import date
from decimal import Decimal

import pytest

from remitlens.errors import DataCheckError
from remitlens.jobs.analytics_layer import build_analytics_layer
from remitlens.jobs.corrections import apply_changes
from remitlens.jobs.layouts import AmountLayout
from remitlens.jobs.warehouse import Warehouse
from remitlens.plans.inquiries import create_single_inquiry
from tests.builders import (
    at,
    make_change_log,
    payment,
    payments,
    count_result_and_scan_rows,
    collect_sorted,
)

ROWS = [
    payment(
        n,
        f"A{n % 50}",
        time=at(1 + n % 8, n % 24),
        amount=n,
        payment_currency="XY"[n % 2],
    )
    for n in range(2000)
]


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("layer")))
    warehouse.by_time().replace(payments(session, payment(-1, "left by a stopped run")))
    warehouse.facts().append(payments(session, *ROWS))
    build_analytics_layer(warehouse.payments(), warehouse, fact_version=1)
    return warehouse


def test_time_range_query_scans_only_matching_dates(layer):
    two_days_df = layer.by_time().between(date(2022, 9, 2), date(2022, 9, 4))
    assert count_result_and_scan_rows(two_days_df) == (500, 500)
    partial_days_df = layer.by_time().between(at(2, 9), at(3, 10))
    assert partial_days_df.count() == sum(
        at(2, 9) <= row["transaction_time"] < at(3, 10) for row in ROWS
    )


def test_payments_since_scans_only_matching_dates(layer):
    assert count_result_and_scan_rows(layer.payments_since(date(2022, 9, 7))) == (
        500,
        500,
    )


def test_inquiries_use_sender_layout_when_up_to_date(layer):
    candidates_df = layer.payments_near(
        create_single_inquiry(layer.spark, "01", "A7", None, None)
    )
    assert all("/by_sender/" in path for path in candidates_df.inputFiles())
    assert 40 <= candidates_df.count() <= len(ROWS) / 5


def test_statements_reflect_corrections_without_rewriting_the_layout(spark, warehouse):
    facts = warehouse.facts()
    inquiry = create_single_inquiry(spark, "01", "A", None, at(4))
    facts.append(
        payments(spark, payment(1), payment(2, time=at(2)), payment(3, "C"), payment(4))
    )
    warehouse.by_sender().follow(facts)
    initial_pieces = warehouse.by_sender().pieces()
    changes = [payment(3, time=at(1, 0), amount=None), payment(4, time=at(4)), 1]
    apply_changes(facts, make_change_log(spark, *enumerate(changes, 20)))
    columns = ("statement_line", "transaction_id", "running_paid")
    assert collect_sorted(warehouse.statements(inquiry), *columns) == [
        (1, 3, None),
        (2, 2, 10),
    ]
    assert set(initial_pieces) < set(warehouse.by_sender().pieces())


def test_account_lookup_scans_few_files_and_returns_rows_in_time_order(layer):
    history_df = layer.by_sender().of_account("01", "A7")
    returned, scanned = count_result_and_scan_rows(history_df)
    times = [row.transaction_time for row in history_df.collect()]
    assert returned == 40 and scanned <= len(ROWS) / 5
    assert times == sorted(times)


def test_currency_and_amount_filter_skips_unrelated_files(layer):
    returned, scanned = count_result_and_scan_rows(
        layer.by_currency_amount().at_least("X", Decimal("1900.00"))
    )
    assert returned == 50 and scanned <= len(ROWS) / 3


def test_summary_date_filter_skips_other_dates(layer):
    one_day_df = layer.summary().read().filter("transaction_date = date'2022-09-03'")
    assert count_result_and_scan_rows(one_day_df) == (25, 25)


def test_build_fails_when_layout_alters_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        AmountLayout, "arrange", lambda _, df: df.replace("Mark", "Peso")
    )
    with pytest.raises(DataCheckError, match="table: by_currency_amount$"):
        build_analytics_layer(payments(spark, payment(1)), warehouse)
    assert collect_sorted(warehouse.by_time().read(), "transaction_id") == [(1,)]

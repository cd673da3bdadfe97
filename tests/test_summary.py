"""Test that the stored summary matches a full rebuild after refreshes and corrections."""

from datetime import date
from unittest.mock import patch

import pytest

from remitlens.errors import TableStateError
from remitlens.jobs import corrections
from remitlens.jobs.summary import (
    SummaryTable,
    build_summary,
    refresh_summary,
    sync_summary,
    tail_sensitivity,
)
from remitlens.plans.account_days import summarise
from remitlens.schema import CHANGES_SCHEMA
from tests.builders import at, make_df, payment, payments, collect_sorted, stopping

SUMMARY_COLUMNS = list(SummaryTable.schema)


def test_catalog_summary_persists_cutoff_and_is_replaced_only_on_rebuild(
    spark, tmp_path
):
    df = payments(spark, *(payment(day, time=at(day)) for day in (1, 2, 3)))
    build_summary(df, SummaryTable(spark, tmp_path, "named.days"), date(2022, 9, 4))
    reopened = SummaryTable(spark, tmp_path)
    with pytest.raises(TableStateError, match="rebuild"):
        build_summary(df, reopened, date(2022, 9, 2))
    assert spark.table("named.days").count() == 3

    build_summary(df, reopened, date(2022, 9, 2), rebuild=True)
    assert collect_sorted(spark.table("named.days"), "transaction_date") == [
        (date(2022, 9, 1),)
    ]
    assert ("cutoff", "2022-09-02") in collect_sorted(
        spark.sql("SHOW TBLPROPERTIES named.days")
    )
    assert collect_sorted(
        tail_sensitivity(SummaryTable(spark, tmp_path), df), "transaction_count"
    ) == [(3,)]


def test_rerun_updates_stale_catalog_entry_after_interruption(spark, tmp_path):
    summary = SummaryTable(spark, tmp_path, "named.behind")
    new_df = payments(spark, payment(2))
    build_summary(payments(spark, payment(1)), summary)
    with patch.object(summary, "update_catalog"):
        refresh_summary(summary, new_df, "monday")
    assert collect_sorted(spark.table("named.behind"), "daily_transaction_count") == [
        (1,)
    ]
    refresh_summary(SummaryTable(spark, tmp_path), new_df, "monday")
    assert collect_sorted(spark.table("named.behind"), "daily_transaction_count") == [
        (2,)
    ]


def test_rejects_catalog_name_used_by_another_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(TableStateError, match="already names"):
        build_summary(
            payments(spark, payment(1)), SummaryTable(spark, tmp_path, "someone_elses")
        )
    assert spark.table("someone_elses").count() == 3


def test_batch_is_merged_exactly_once_across_failures_and_reruns(spark, warehouse):
    summary = warehouse.summary()
    build_summary(
        payments(spark, payment(1, label=None), payment(2, time=at(2))), summary
    )
    second_day_partition = summary.folder.live[1]
    new_df = payments(
        spark, payment(3, label=1), payment(4, "C"), payment(5, time=at(11))
    )
    with stopping(summary):
        refresh_summary(summary, new_df, "monday")
    for _ in range(2):
        assert collect_sorted(
            refresh_summary(warehouse.summary(), new_df, "monday")
        ) == [
            (date(2022, 9, 1), "01", "A", 2, 1, "updated"),
            (date(2022, 9, 1), "01", "C", 1, 0, "inserted"),
            (date(2022, 9, 2), "01", "A", 1, 0, "unchanged"),
        ]
    assert second_day_partition in warehouse.summary().folder.live


def test_rebuild_resets_merged_batch_history(spark, warehouse):
    summary = warehouse.summary()
    initial_df = payments(spark, payment(1))
    new_df = payments(spark, payment(2))
    for _ in range(2):
        build_summary(initial_df, summary, rebuild=True)
        merged_df = refresh_summary(summary, new_df, "monday")
        assert collect_sorted(merged_df, "daily_transaction_count", "merge_action") == [
            (2, "updated")
        ]


def test_corrections_update_both_tables_after_failure_between_commits(spark, warehouse):
    facts = warehouse.facts()
    summary = warehouse.summary()
    facts.append(
        payments(spark, payment(1), payment(2, label=None), payment(3, "C", time=at(2)))
    )
    build_summary(facts.read(), summary)
    change_log = [
        {"transaction_id": 1, "is_deleted": True},
        payment(3, "moved", time=at(3), label=1, is_deleted=False),
    ]
    changes_df = make_df(
        spark,
        CHANGES_SCHEMA,
        [{"change_id": n, "changed_at": at(20), **c} for n, c in enumerate(change_log)],
    )
    with stopping(facts):
        corrections.correct(facts, summary, changes_df)
    assert warehouse.payments().count() == 3

    for _ in range(2):
        corrections.correct(warehouse.facts(), warehouse.summary(), changes_df)
    assert collect_sorted(warehouse.facts().read(), "transaction_id", "change_id") == [
        (2, None),
        (3, 1),
    ]
    rebuilt_df = summarise(warehouse.payments(), summary.cutoff)
    assert collect_sorted(
        warehouse.summary().read(), *SUMMARY_COLUMNS
    ) == collect_sorted(rebuilt_df, *SUMMARY_COLUMNS)


def test_sync_rebuilds_only_changed_dates_even_when_totals_match(spark, warehouse):
    summary = warehouse.summary()
    unchanged_row = payment(1)
    build_summary(
        payments(spark, unchanged_row, payment(2, time=at(2)), payment(3, time=at(3))),
        summary,
    )
    first_day_partition = summary.folder.live[0]
    current_df = payments(
        spark,
        unchanged_row,
        payment(2, "other payer", time=at(2)),
        payment(4, time=at(4)),
    )
    assert [row[1:] for row in collect_sorted(sync_summary(summary, current_df))] == [
        (1, 1, False),
        (1, 1, True),
        (1, 0, True),
        (0, 1, True),
    ]
    assert collect_sorted(summary.read(), *SUMMARY_COLUMNS) == collect_sorted(
        summarise(current_df), *SUMMARY_COLUMNS
    )
    assert first_day_partition in summary.folder.live

"""Test warehouse consistency across corrections, reruns, load rollbacks and compaction.

The payments and CSV lines are synthetic, and some are intentionally malformed.
"""

from datetime import date
from threading import current_thread, main_thread

import pytest

from remitlens.errors import DataCheckError, TableStateError
from remitlens.jobs import ledger
from remitlens.jobs.compaction import compact_facts
from remitlens.jobs.corrections import apply_changes, correct
from remitlens.jobs.load import load_with_quarantine
from remitlens.jobs.reporting import (
    export_analyses,
    run_report_pipeline,
    update_warehouse,
)
from remitlens.jobs.summary import SummaryTable, update_summary
from remitlens.jobs.undo import undo_files
from remitlens.jobs.warehouse import Warehouse
from remitlens.plans import cohorts
from remitlens.plans.account_days import summarise
from remitlens.sources.facts import FactTable
from tests.builders import (
    at,
    make_change_log,
    write_input_csv,
    make_csv_line,
    payment,
    payments,
    get_executed_plan,
    collect_sorted,
    stopping,
)

ID_AND_ACCOUNT_COLUMNS = ("transaction_id", "from_account")


def assert_summary_is_current(warehouse):
    summary = warehouse.summary()
    expected_df = summarise(warehouse.payments(), summary.cutoff)
    assert collect_sorted(summary.read()) == collect_sorted(
        expected_df, *SummaryTable.schema
    )


@pytest.mark.parametrize("order", ["ABA", "BA"])
def test_change_logs_are_order_independent_and_idempotent(
    spark, warehouse, tmp_path, order
):
    change_logs = {
        "A": [
            (20, payment(1, "old")),
            (21, payment(2, "old")),
            (22, 3),
            (23, payment(4, label=1)),
        ],
        "B": [
            (25, payment(1, "new", time=at(2), label=None)),
            (26, 2),
            (27, payment(3, "back")),
        ],
    }
    facts = warehouse.facts()
    summary = warehouse.summary()
    load_with_quarantine(
        write_input_csv(tmp_path / "in", "a.csv", *[make_csv_line()] * 4), facts
    )
    for log_name in order:
        correct(facts, summary, make_change_log(spark, *change_logs[log_name]))
    assert collect_sorted(facts.read(), *ID_AND_ACCOUNT_COLUMNS, "line_no") == [
        (1, "new", 2),
        (3, "back", 4),
        (4, "A", 5),
    ]
    assert_summary_is_current(warehouse)


def test_delete_takes_precedence_over_late_arriving_upsert(spark, warehouse):
    facts = warehouse.facts()
    facts.append(payments(spark, payment(1)))
    apply_changes(facts, make_change_log(spark, (25, 7)))
    apply_changes(facts, make_change_log(spark, (20, payment(7)), (21, payment(8))))
    assert collect_sorted(facts.read(), "transaction_id") == [(1,), (8,)]


def test_rerun_after_correction_adds_no_rows_and_uses_corrected_data(
    spark, warehouse, tmp_path
):
    input_dir = write_input_csv(
        tmp_path / "in", "a.csv", make_csv_line(), make_csv_line()
    )
    run_report_pipeline(spark, input_dir, warehouse.root)
    apply_changes(
        warehouse.facts(),
        make_change_log(spark, (20, 1), (21, payment(2, "new", label=1))),
    )
    count_columns = ("transaction_count", "laundering_count")
    assert collect_sorted(export_analyses(warehouse), *count_columns) == [(1, 1)] * 3
    assert (
        collect_sorted(
            run_report_pipeline(spark, input_dir, warehouse.root), *count_columns
        )
        == [(1, 1)] * 3
    )
    assert collect_sorted(warehouse.payments(), *ID_AND_ACCOUNT_COLUMNS) == [(2, "new")]


def test_update_reports_changed_file_as_skipped_and_continues(
    spark, warehouse, tmp_path
):
    load_with_quarantine(
        write_input_csv(tmp_path / "in", "a.csv", make_csv_line()), warehouse.facts()
    )
    write_input_csv(tmp_path / "in", "a.csv", make_csv_line(), make_csv_line())
    report_df = update_warehouse(
        warehouse, write_input_csv(tmp_path / "in", "b.csv", make_csv_line("B"))
    )
    assert collect_sorted(report_df, "transaction_count") == [(1,)] * 6
    skipped_df = spark.read.csv(warehouse.export_folder("skipped_files"), header=True)
    assert collect_sorted(skipped_df) == [("a.csv", ledger.SKIP_REASON_CHANGED)]


def test_incremental_load_and_summary_do_not_read_existing_payments(
    warehouse, tmp_path
):
    facts = warehouse.facts()
    summary = warehouse.summary()
    load_with_quarantine(
        write_input_csv(tmp_path / "in", "a.csv", make_csv_line()), facts
    )
    update_summary(summary, facts)
    for parquet_file in (tmp_path / "warehouse" / "transactions").glob(
        "*/transaction_date=*/*.parquet"
    ):
        parquet_file.write_text("corrupted on purpose, so that reading it fails")
    load_with_quarantine(
        write_input_csv(tmp_path / "in", "b.csv", make_csv_line()), facts
    )
    update_summary(summary, facts)
    assert collect_sorted(summary.read(), "daily_transaction_count") == [(2,)]


def test_correction_writes_only_affected_rows(spark, warehouse):
    facts = warehouse.facts()
    summary = warehouse.summary()
    facts.append(payments(spark, *(payment(n, f"payer {n}") for n in range(1000))))
    update_summary(summary, facts)
    assert (
        correct(
            facts, summary, make_change_log(spark, (20, payment(7, "payer 8")))
        ).count()
        == 2
    )
    assert facts.rows_on_disk().count() == 1001
    assert summary.scan(summary.folder.on_disk()).count() == 1002
    update_summary(summary, facts, cutoff=date(2022, 9, 1))
    assert summary.read().isEmpty()


def test_undone_file_is_not_reloaded_until_repaired(spark, warehouse, tmp_path):
    write_input_csv(
        tmp_path / "in", "a.csv", make_csv_line(), "cut,short", make_csv_line()
    )
    input_dir = write_input_csv(tmp_path / "in", "b.csv", make_csv_line())
    load_with_quarantine(input_dir, warehouse.facts())
    correct(
        warehouse.facts(),
        warehouse.summary(),
        make_change_log(spark, (20, payment(1, "moved"))),
    )
    with pytest.raises(TableStateError, match="no file c.csv"):
        undo_files(warehouse, ["a.csv", "c.csv"])
    for _ in range(2):
        undo_files(warehouse, ["a.csv"])
        load_with_quarantine(input_dir, warehouse.facts())
    assert collect_sorted(warehouse.payments(), *ID_AND_ACCOUNT_COLUMNS) == [(3, "A")]
    assert collect_sorted(
        ledger.get_latest_entries(warehouse.facts()),
        "file_name",
        "status",
        "removed_count",
    ) == [
        ("a.csv", "undone", 2),
        ("b.csv", "loaded", None),
    ]
    assert warehouse.quarantine().isEmpty()
    assert_summary_is_current(warehouse)

    load_with_quarantine(
        write_input_csv(tmp_path / "in", "a.csv", make_csv_line("repaired")),
        warehouse.facts(),
    )
    assert collect_sorted(warehouse.payments(), *ID_AND_ACCOUNT_COLUMNS) == [
        (3, "A"),
        (4, "repaired"),
    ]


def test_catalog_reflects_each_commit_and_compaction_preserves_payments(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name]"), database="upkeep")
    facts = warehouse.facts()
    input_dir = write_input_csv(
        tmp_path / "in", "a.csv", make_csv_line("B"), make_csv_line("C", day=2)
    )
    change_log = make_change_log(spark, (20, payment(3, "moved", time=None)), (21, 4))

    def collect_catalog_rows():
        return collect_sorted(
            spark.sql("SELECT * FROM upkeep.transactions"), *ID_AND_ACCOUNT_COLUMNS
        )

    facts.append(payments(spark, payment(1), payment(2, time=at(5))))
    untouched_partition = facts.pieces(["2022-09-05"])
    update_summary(warehouse.summary(), facts)
    with stopping(facts):
        facts.append(payments(spark, payment(9)))
    assert collect_catalog_rows() == [(1, "A"), (2, "A")]
    facts = FactTable(spark, facts.folder.root)
    load_with_quarantine(input_dir, facts)
    apply_changes(facts, change_log)
    assert collect_catalog_rows() == [(1, "A"), (2, "A"), (3, "moved")]

    result = compact_facts(facts)
    assert (result.files_before, result.files_after, result.unused_folders) == (
        5,
        3,
        [],
    )
    assert facts.pieces(["2022-09-05"]) == untouched_partition
    version = facts.version
    load_with_quarantine(input_dir, facts)
    apply_changes(facts, change_log)
    compact_facts(facts)
    assert facts.version == version
    assert (
        collect_catalog_rows()
        == collect_sorted(facts.rows_on_disk(), *ID_AND_ACCOUNT_COLUMNS)
        == [(1, "A"), (2, "A"), (3, "moved")]
    )
    update_summary(warehouse.summary(), facts)
    assert_summary_is_current(warehouse)


def test_compaction_does_not_commit_if_payments_would_change(
    spark, warehouse, monkeypatch
):
    facts = warehouse.facts()
    for transaction_id in (1, 2):
        facts.append(payments(spark, payment(transaction_id)))
    monkeypatch.setattr(facts, "arrange", lambda df: df.replace("Mark", "Peso"))
    with pytest.raises(DataCheckError, match="would have changed"):
        compact_facts(facts)
    assert collect_sorted(warehouse.payments(), "payment_currency") == [("Mark",)] * 2


def test_report_merges_changes_once_instead_of_per_scan(spark, warehouse, monkeypatch):
    warehouse.facts().append(payments(spark, payment(1), payment(2), payment(3, "C")))
    update_summary(warehouse.summary(), warehouse.facts())
    apply_changes(
        warehouse.facts(),
        make_change_log(spark, (5, payment(2, "C", amount="99", label=1))),
    )
    plans = []
    original_sum_by_band = cohorts.sum_by_band

    def capture_plan(df, *args):
        if current_thread() is main_thread():
            plans.append(get_executed_plan(df))
        return original_sum_by_band(df, *args)

    monkeypatch.setattr(cohorts, "sum_by_band", capture_plan)
    monkeypatch.setattr("remitlens.sources.facts.BROADCAST_MAX_ROWS", 0)
    report_df = export_analyses(warehouse).filter("cohort <> 'other'")
    assert collect_sorted(
        report_df, "analysis", "transaction_count", "laundering_count"
    ) == [
        ("high_frequency", 2, 1),
        ("large_transaction", 1, 1),
        ("tail_sensitivity", 2, 1),
    ]
    assert len(plans) == 3
    assert not any("Aggregate" in plan or "Join" in plan for plan in plans)

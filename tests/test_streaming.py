"""Test that streaming output is independent of arrival order, batch size, restarts and replays."""

import pyarrow.parquet as pq
import pytest

from remitlens.defaults import CUTOFF
from remitlens.jobs.ledger import SKIP_REASON_UNFINISHED
from remitlens.jobs.load import load_batch
from remitlens.jobs.summary import SummaryTable, build_summary
from remitlens.plans.account_days import summarise
from remitlens.queries import storage, streams
from remitlens.schema import ACCOUNT_DAYS_SCHEMA, PAYMENTS_SCHEMA
from remitlens.sources.datasets import read_payments, stream_table
from remitlens.streaming import alerts, batches, bursts, changes, summaries
from remitlens.streaming.load import load_incremental
from tests.builders import (
    make_arrow_table,
    at,
    write_input_csv,
    make_csv_line,
    payment,
    payments,
    collect_sorted,
    stopping,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def in_two_runs(spark, data_dirs, tmp_path):
    """Run a job on half of an edge-case table, clear its commit log, and restart on all rows."""

    def run_with_replay(table_name, start_query, checkpoint_root):
        table = pq.read_table(f"{data_dirs['odd']}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        pq.write_table(table.slice(0, len(table) // 2), input_dir / "first.parquet")
        start_query(stream_table(spark, tmp_path, table_name)).awaitTermination()
        for commit_file in (checkpoint_root / "_checkpoint" / "commits").iterdir():
            commit_file.unlink()
        pq.write_table(table.slice(len(table) // 2), input_dir / "second.parquet")
        restarted_query = start_query(stream_table(spark, tmp_path, table_name))
        restarted_query.processAllAvailable()
        restarted_query.stop()
        assert {progress.batchId for progress in restarted_query.recentProgress} == {
            0,
            1,
        }

    return run_with_replay


def test_summary_and_daily_risk_match_sql_after_replay(
    spark, data_dirs, tmp_path, in_two_runs
):
    def open_tables():
        return SummaryTable(spark, tmp_path / "days"), summaries.DailyRiskTable(
            spark, tmp_path / "risk"
        )

    def start_query(stream_df):
        return summaries.start_daily_risk_stream(stream_df, *open_tables())

    in_two_runs("bank_transactions", start_query, tmp_path / "days")
    summary_df, risk_df = (table.read() for table in open_tables())
    stored = summary_df.select(*ACCOUNT_DAYS_SCHEMA).toArrow()
    assert_matches_sql(stored, streams.STREAM_DAILY_ACCOUNT_STATS_SQL, data_dirs["odd"])
    assert_matches_sql(
        risk_df.toArrow(), streams.STREAM_HIGH_FREQUENCY_RISK_SQL, data_dirs["odd"]
    )


@pytest.mark.parametrize(
    ("source", "job", "table_type", "reader", "statement"),
    [
        (
            "bank_transactions",
            summaries.maintain_currency_windows,
            summaries.CurrencyWindowTable,
            "read",
            streams.STREAM_CURRENCY_WINDOWS_SQL,
        ),
        (
            "bank_transactions",
            bursts.maintain_bursts,
            bursts.BurstTable,
            "bursts",
            streams.STREAM_PAYMENT_BURSTS_SQL,
        ),
        (
            "transaction_changes",
            changes.maintain_latest_changes,
            changes.LatestChangeTable,
            "read",
            streams.STREAM_APPLY_CHANGES_SQL,
        ),
    ],
    ids=["windows", "bursts", "changes"],
)
def test_merged_table_matches_sql_after_replay(
    spark, data_dirs, tmp_path, in_two_runs, source, job, table_type, reader, statement
):
    path = tmp_path / "table"
    in_two_runs(source, lambda stream_df: job(stream_df, table_type(spark, path)), path)
    stored_df = getattr(table_type(spark, path), reader)()
    assert_matches_sql(stored_df.toArrow(), statement, data_dirs["odd"])


def test_alerts_keep_initial_thresholds_after_restart(
    spark, data_dirs, tmp_path, in_two_runs
):
    history_df = read_payments(spark, data_dirs["odd"])
    alerts_dir = tmp_path / "alerts"
    history_dfs = iter([history_df, history_df.limit(1)])
    in_two_runs(
        "raw_payments",
        lambda raw_df: alerts.start_alert_stream(raw_df, next(history_dfs), alerts_dir),
        alerts_dir,
    )
    stored_alerts = alerts.read_alerts(spark, alerts_dir).toArrow()
    assert_matches_sql(
        stored_alerts, streams.STREAM_LARGE_PAYMENT_ALERTS_SQL, data_dirs["odd"]
    )


def test_late_payment_merges_two_bursts_across_midnight(spark, tmp_path):
    table = bursts.BurstTable(spark, tmp_path / "bursts")
    input_dir = tmp_path / "bank_transactions.parquet"
    input_dir.mkdir()
    for name, times in {
        "early": [at(1, 23, 40), at(2, 0, 40)] * 3,
        "late": [at(2, 0, 10)],
    }.items():
        pq.write_table(
            make_arrow_table(
                PAYMENTS_SCHEMA, [payment(0, time=time) for time in times]
            ),
            input_dir / name,
        )
        stream_df = stream_table(spark, tmp_path, "bank_transactions")
        bursts.maintain_bursts(stream_df, table).awaitTermination()
    assert collect_sorted(table.read()) == [
        ("01", "A", at(1, 23, 40), at(2, 0, 40), 7, 0)
    ]


def test_late_batches_have_bounded_write_amplification_and_expire_old_writes(
    spark, tmp_path
):
    session = spark.newSession()
    input_dir = tmp_path / "bank_transactions.parquet"
    session.conf.set(batches.RETAINED_VERSIONS_KEY, 2)
    summary = SummaryTable(session, tmp_path / "days")
    history_rows = [payment(n, f"payer {n}", time=at(1 + n % 2)) for n in range(40_000)]
    build_summary(payments(session, *history_rows), summary)
    input_dir.mkdir()
    late_rows = [
        payment(n, f"payer {n % 30}", time=at(1 + n % 2), label=1) for n in range(100)
    ]
    for batch in range(20):
        pq.write_table(
            make_arrow_table(PAYMENTS_SCHEMA, late_rows[batch::20]),
            input_dir / f"{batch}.parquet",
        )

    written_row_counts = []
    original_write = summary._write

    def write_and_count_rows(df):
        paths = original_write(df)
        written_row_counts.extend(
            pq.read_table(tmp_path / "days" / path).num_rows for path in paths
        )
        return paths

    summary._write = write_and_count_rows
    stream_df = stream_table(session, tmp_path, "bank_transactions", files_per_batch=1)
    summaries.start_summary_stream(stream_df, summary).awaitTermination()
    assert summary.folder.version == 21 and sum(written_row_counts) < 3 * len(late_rows)
    assert len(summary.folder.on_disk()) < len(written_row_counts) / 2
    assert collect_sorted(summary.read()) == collect_sorted(
        summarise(payments(session, *history_rows, *late_rows)), *summary.schema
    )


def test_stream_updates_existing_summary_and_preserves_cutoff(
    spark, data_dirs, warehouse
):
    summary = warehouse.summary()
    build_summary(read_payments(spark, data_dirs["empty"]), summary)
    stream_df = stream_table(spark, data_dirs["odd"], "bank_transactions")
    summaries.start_summary_stream(stream_df, summary).awaitTermination()
    stored = summary.read().select(*ACCOUNT_DAYS_SCHEMA).toArrow()
    assert_matches_sql(stored, storage.DAILY_ACCOUNT_STATS_SQL, data_dirs["odd"])
    assert summary.cutoff == CUTOFF


def test_rejects_table_written_from_another_checkpoint(spark, data_dirs, tmp_path):
    summary = SummaryTable(spark, tmp_path)
    summary.folder.commit([], cutoff=None, stream_id="another", stream_position=[0, 0])
    query = summaries.start_summary_stream(
        stream_table(spark, data_dirs["odd"], "bank_transactions"), summary
    )
    with pytest.raises(Exception, match="another checkpoint"):
        query.awaitTermination()


def test_interrupted_load_preserves_committed_chunks_and_resumes_after_them(
    spark, warehouse, tmp_path
):
    # Synthetic input; the third non-empty line is intentionally malformed.
    lines = [
        make_csv_line("A1"),
        "",
        make_csv_line("A2"),
        make_csv_line(label="?"),
        make_csv_line("refused"),
        make_csv_line("A3"),
    ]
    input_dir = write_input_csv(tmp_path / "in", "a b.csv", *lines)

    def run_load(audit, chunk_size):
        batch_options = {
            "chunk_size": chunk_size,
            "chunks_per_commit": 2,
            "files_per_batch": 1,
        }
        facts = warehouse.facts()
        load_incremental(
            spark, input_dir, facts, audit, **batch_options, in_parts=True
        ).awaitTermination()

    audit = warehouse.load_audit()
    with stopping(audit):
        run_load(audit, chunk_size=2)
    assert collect_sorted(warehouse.payments(), "transaction_id", "from_account") == [
        (1, "A1"),
        (2, "A2"),
    ]
    assert load_batch(spark, input_dir, warehouse.facts()).intake.skipped == {
        "a b.csv": SKIP_REASON_UNFINISHED
    }

    write_input_csv(tmp_path / "in" / "in parts.csv", "part-1", make_csv_line("B1"))
    (tmp_path / "in" / "in parts.csv" / "part-2").write_text(make_csv_line("B2"))
    for _ in range(2):
        run_load(warehouse.load_audit(), chunk_size=50)
    stored = collect_sorted(warehouse.payments(), "transaction_id", "from_account")
    assert stored == list(enumerate(["A1", "A2", "A3", "B1", "B2"], 1))
    assert collect_sorted(warehouse.load_audit().read()) == [
        ("a b.csv", 1, 2, 4, 2, 0, "committed", 2),
        ("a b.csv", 2, 5, 6, 2, 1, "refused", 2),
        ("a b.csv", 3, 7, 7, 1, 0, "committed", 3),
        ("in parts.csv", 1, 2, 3, 2, 0, "committed", 2),
    ]

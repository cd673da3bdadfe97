"""Launch streaming jobs by name against the tables in a data directory."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from remitlens.jobs.summary import SummaryTable
from remitlens.sources.datasets import read_payments, stream_table
from remitlens.streaming.alerts import start_alert_stream
from remitlens.streaming.bursts import BurstTable, maintain_bursts
from remitlens.streaming.changes import LatestChangeTable, maintain_latest_changes
from remitlens.streaming.summaries import (
    CurrencyWindowTable,
    DailyRiskTable,
    maintain_currency_windows,
    start_daily_risk_stream,
    start_summary_stream,
)

JOBS = ("summary", "risk", "windows", "bursts", "alerts", "changes")


def start_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    state_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a job with its default parameters, writing to `<state_dir>/<job>`."""
    read_stream = partial(stream_table, spark, data_dir)
    output_dir = f"{state_dir}/{job}"
    stream_payments = partial(read_stream, "bank_transactions")
    match job:
        case "summary":
            return start_summary_stream(
                stream_payments(), SummaryTable(spark, output_dir), every
            )
        case "risk":
            summary_table = SummaryTable(spark, f"{output_dir}_days")
            return start_daily_risk_stream(
                stream_payments(),
                summary_table,
                DailyRiskTable(spark, output_dir),
                every=every,
            )
        case "windows":
            window_table = CurrencyWindowTable(spark, output_dir)
            return maintain_currency_windows(
                stream_payments(), window_table, every=every
            )
        case "bursts":
            return maintain_bursts(
                stream_payments(), BurstTable(spark, output_dir), every=every
            )
        case "alerts":
            history_df = read_payments(spark, data_dir)
            return start_alert_stream(
                read_stream("raw_payments"), history_df, output_dir, every=every
            )
        case "changes":
            change_table = LatestChangeTable(spark, output_dir)
            return maintain_latest_changes(
                read_stream("transaction_changes"), change_table, every
            )
    raise ValueError(f"unknown job {job!r}; choose one of {', '.join(JOBS)}")

"""Streaming jobs that process all available input and return the contents of their sink table."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.jobs.summary import SummaryTable
from remitlens.queries import sql_parts as sql
from remitlens.schema import ACCOUNT_DAYS_SCHEMA
from remitlens.sources.datasets import read_payments, stream_table
from remitlens.sources.scratch import create_scratch_folder
from remitlens.streaming import alerts, bursts, changes, summaries


def stream_daily_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the account-day summary for all dates from a payment stream."""
    summary = SummaryTable(spark, str(create_scratch_folder(spark)))
    summaries.start_summary_stream(
        _stream_payments(spark, data_dir), summary
    ).awaitTermination()
    return summary.read().select(*ACCOUNT_DAYS_SCHEMA)


STREAM_DAILY_ACCOUNT_STATS_SQL = f"FROM {sql.account_days(sql.HAS_TIME)}"


def stream_high_frequency_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the daily high-frequency comparison from a payment stream."""
    summary = SummaryTable(spark, str(create_scratch_folder(spark)))
    risk_table = summaries.DailyRiskTable(spark, str(create_scratch_folder(spark)))
    summaries.start_daily_risk_stream(
        _stream_payments(spark, data_dir), summary, risk_table
    ).awaitTermination()
    return risk_table.read()


STREAM_HIGH_FREQUENCY_RISK_SQL = f"""
SELECT transaction_date, frequency_type, {sql.POOLED_METRICS}
FROM {sql.account_days_with_cohort(sql.HAS_TIME)} GROUP BY 1, 2"""


def stream_currency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amounts and labels per currency in 1-hour windows with a 15-minute slide."""
    window_table = summaries.CurrencyWindowTable(
        spark, str(create_scratch_folder(spark))
    )
    summaries.maintain_currency_windows(
        _stream_payments(spark, data_dir), window_table
    ).awaitTermination()
    return window_table.read()


STREAM_CURRENCY_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, transaction_time) - to_minutes(back) AS window_start,
       payment_currency, count(*) AS transaction_count,
       sum(amount_paid)::DECIMAL(30, 2) AS total_amount, max(amount_paid) AS maximum_amount,
       sum(is_laundering)::BIGINT AS laundering_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM bank_transactions WHERE {sql.HAS_TIME})
GROUP BY 1, 2"""


def stream_large_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming raw payments that reach their currency's historical top-1% threshold."""
    raw_stream = stream_table(spark, data_dir, "raw_payments")
    folder = str(create_scratch_folder(spark))
    alerts.start_alert_stream(
        raw_stream, read_payments(spark, data_dir), folder
    ).awaitTermination()
    return alerts.read_alerts(spark, folder)


STREAM_LARGE_PAYMENT_ALERTS_SQL = f"""
SELECT row_id, transaction_time, from_bank, from_account, payment_currency, amount_paid, threshold
FROM {sql.CLEANED_RAW} JOIN {sql.THRESHOLDS} USING (payment_currency)
WHERE is_valid AND amount_paid >= threshold"""


def stream_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions of three or more payments by one account with no gap over 30 minutes."""
    table = bursts.BurstTable(spark, str(create_scratch_folder(spark)))
    bursts.maintain_bursts(_stream_payments(spark, data_dir), table).awaitTermination()
    return table.bursts()


STREAM_PAYMENT_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, transaction_time > INTERVAL 30 MINUTE + lag(transaction_time) OVER (
        PARTITION BY from_bank, from_account ORDER BY transaction_time) AS follows_gap
    FROM bank_transactions WHERE {sql.HAS_TIME} AND {sql.HAS_PAYER}),
runs AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY from_bank, from_account ORDER BY transaction_time) AS run
    FROM gaps)
SELECT from_bank, from_account, min(transaction_time) AS first_time,
       max(transaction_time) AS last_time, count(*) AS transaction_count,
       count(*) FILTER (is_laundering = 1) AS labelled_count
FROM runs GROUP BY from_bank, from_account, run HAVING count(*) >= 3"""


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the change stream and return the latest change for each payment."""
    table = changes.LatestChangeTable(spark, str(create_scratch_folder(spark)))
    change_stream = stream_table(spark, data_dir, "transaction_changes")
    changes.maintain_latest_changes(change_stream, table).awaitTermination()
    return table.read()


STREAM_APPLY_CHANGES_SQL = f"FROM {sql.LATEST_CHANGES}"


def _stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "bank_transactions")

"""Account-level lookup and behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.jobs.warehouse import Warehouse
from remitlens.plans import accounts, inquiries
from remitlens.queries import sql_parts as sql
from remitlens.sources.datasets import is_warehouse, read_payments, read_table


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's activity, counterparties, laundering labels and time range."""
    return accounts.profile_accounts(read_payments(spark, data_dir))


ACCOUNT_PROFILE_SQL = """
WITH sides AS (
    SELECT *, from_bank AS bank, from_account AS account, to_bank AS b, to_account AS a,
           true AS pays
    FROM bank_transactions
    UNION ALL
    SELECT *, to_bank, to_account, from_bank, from_account, false FROM bank_transactions)
SELECT bank, account, count(*) FILTER (pays) AS sent_count,
       count(*) FILTER (NOT pays) AS received_count,
       count(DISTINCT (b, a)) FILTER (
           b IS NOT NULL AND a IS NOT NULL AND (b <> bank OR a <> account)) AS counterparty_count,
       count(DISTINCT transaction_id) FILTER (is_laundering = 1) AS labelled_count,
       count(DISTINCT transaction_time::DATE) AS active_days,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM sides WHERE bank IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2"""


def inquiry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outgoing payments for each inquiry's account and period."""
    inquiries_df = read_table(spark, data_dir, "account_inquiries")
    return inquiries.compute_inquiry_totals(
        inquiries_df, _read_payments_for_payers(inquiries_df, data_dir)
    )


_INQUIRY_JOIN_CONDITION = """i.from_bank = p.from_bank AND i.from_account = p.from_account
    AND transaction_time >= coalesce(period_start, '-infinity')
    AND transaction_time < coalesce(period_end, 'infinity')"""

INQUIRY_TOTALS_SQL = f"""
SELECT inquiry_id, count(transaction_id) AS transaction_count,
       count(*) FILTER (is_laundering = 1) AS labelled_count,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM account_inquiries i LEFT JOIN bank_transactions p ON {_INQUIRY_JOIN_CONDITION} GROUP BY 1"""


def inquiry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment that matches at least one inquiry."""
    inquiries_df = read_table(spark, data_dir, "account_inquiries")
    return inquiries.extract_inquiry_payments(
        inquiries_df, _read_payments_for_payers(inquiries_df, data_dir)
    )


INQUIRY_EXTRACT_SQL = f"""
SELECT p.*, count(*) AS inquiry_count
FROM account_inquiries i JOIN bank_transactions p ON {_INQUIRY_JOIN_CONDITION} GROUP BY ALL"""


def rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payer's activity over trailing 1-hour and 24-hour windows for each payment."""
    return accounts.compute_rolling_velocity(read_payments(spark, data_dir))


ROLLING_VELOCITY_SQL = f"""
SELECT transaction_id, count(*) OVER (payer RANGE 3599999999 PRECEDING) AS count_1h,
       count(*) OVER (payer RANGE 86399999999 PRECEDING) AS count_24h,
       (sum(amount_paid) OVER (wallet RANGE 86399999999 PRECEDING))::DECIMAL(30, 2) AS amount_24h
FROM bank_transactions WHERE {sql.HAS_TIME} AND {sql.HAS_PAYER}
WINDOW payer AS (PARTITION BY from_bank, from_account ORDER BY epoch_us(transaction_time)),
       wallet AS (PARTITION BY from_bank, from_account, payment_currency
                  ORDER BY epoch_us(transaction_time))"""


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that forward 90% to 100% of the payer's latest receipt within 24 hours."""
    return accounts.find_pass_through_payments(read_payments(spark, data_dir))


PASS_THROUGH_PAYMENTS_SQL = f"""
WITH transfers AS (FROM bank_transactions WHERE {sql.HAS_TIME} AND {sql.IS_TRANSFER}),
receipts AS (
    SELECT to_bank AS bank, to_account AS account, receiving_currency AS currency,
           transaction_time AS received_at, max(transaction_id) AS source_id,
           arg_max(amount_received, transaction_id) AS source_amount
    FROM transfers WHERE amount_received > 0 GROUP BY ALL)
SELECT transaction_id, source_id, payment_currency, amount_paid, source_amount,
       (epoch_us(transaction_time) - epoch_us(received_at)) // 60000000 AS gap_minutes
FROM transfers ASOF JOIN receipts
  ON from_bank = bank AND from_account = account AND payment_currency = currency
 AND transaction_time > received_at
WHERE transaction_time <= received_at + INTERVAL 24 HOUR
  AND amount_paid BETWEEN source_amount * 0.9 AND source_amount"""


def _read_payments_for_payers(payers: DataFrame, data_dir: str) -> DataFrame:
    if is_warehouse(spark := payers.sparkSession, data_dir):
        return Warehouse(spark, data_dir).payments_near(payers)
    return read_payments(spark, data_dir)

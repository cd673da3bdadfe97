"""Queries for per-currency totals, currency conversion and interbank flows."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.defaults import TILES
from remitlens.plans import currencies
from remitlens.queries import sql_parts as sql
from remitlens.sources.datasets import read_payments, read_table


def currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total, mean, maximum and share of payments per currency."""
    return currencies.currency_summary(read_payments(spark, data_dir))


_SHARE = sql.quotient("100 * count(*)", "SELECT count(*) FROM bank_transactions", 5, 2)
_PER_CURRENCY = f"""
SELECT min(p.payment_currency) AS payment_currency, count(*) AS transaction_count,
       sum(amount_paid)::DECIMAL(30, 2) AS total_amount,
       {sql.quotient("sum(amount_paid)", "count(amount_paid)", 20, 2)} AS average_amount,
       max(amount_paid) AS maximum_amount, {_SHARE} AS transaction_share_pct
FROM bank_transactions p"""

CURRENCY_SUMMARY_SQL = f"""{_PER_CURRENCY} GROUP BY p.payment_currency
ORDER BY 2 DESC, 1 NULLS FIRST"""


def currency_summary_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the currency summary with case- and accent-insensitive grouping."""
    return currencies.currency_summary(read_payments(spark, data_dir), collated=True)


CURRENCY_SUMMARY_COLLATED_SQL = f"""{_PER_CURRENCY}
GROUP BY lower(strip_accents(p.payment_currency))
ORDER BY 2 DESC, 1 NULLS FIRST"""


def converted_currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's total in the base currency, using rates as of payment time."""
    exchange_rates = read_table(spark, data_dir, "exchange_rates")
    return currencies.summarise_converted_currencies(
        read_payments(spark, data_dir), exchange_rates
    )


_CONVERTED = """(
    SELECT p.*, round(amount_paid::DECIMAL(22, 2) * base_rate, 2) AS base_amount
    FROM bank_transactions p ASOF LEFT JOIN (
        SELECT currency, quoted_at, arg_max(base_rate, quote_id) AS base_rate
        FROM exchange_rates WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL) q
    ON payment_currency = currency AND transaction_time >= quoted_at)"""

CONVERTED_CURRENCY_SUMMARY_SQL = f"""
SELECT payment_currency, count(*) AS transaction_count, count(base_amount) AS converted_count,
       sum(base_amount)::DECIMAL(38, 2) AS total_base_amount
FROM {_CONVERTED} GROUP BY 1"""


def converted_large_risk(
    spark: SparkSession, data_dir: str, tiles: int = TILES
) -> DataFrame:
    """Compare laundering rates for the overall top 1% by base-currency amount and the rest."""
    exchange_rates = read_table(spark, data_dir, "exchange_rates")
    return currencies.compute_converted_large_risk(
        read_payments(spark, data_dir), exchange_rates, tiles
    )


CONVERTED_LARGE_RISK_SQL = f"""
WITH tiled AS (
    SELECT *, ntile(100) OVER (
        PARTITION BY base_amount IS NULL ORDER BY base_amount DESC, transaction_id) AS tile
    FROM {_CONVERTED})
SELECT if(base_amount IS NULL, 'unconverted', if(tile = 1, 'large', 'other')) AS amount_type,
       {sql.MEAN_LABEL}
FROM tiled GROUP BY 1"""


def bank_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative net interbank flows per bank and currency."""
    return currencies.compute_bank_net_flows(read_payments(spark, data_dir))


BANK_NET_FLOWS_SQL = f"""
WITH between_banks AS (FROM bank_transactions WHERE {sql.HAS_TIME} AND from_bank <> to_bank),
flows AS (
    SELECT to_bank AS bank, receiving_currency AS currency, {sql.DAY},
           amount_received AS received, 0 AS paid
    FROM between_banks
    UNION ALL
    SELECT from_bank, payment_currency, {sql.DAY}, 0, amount_paid FROM between_banks),
daily AS (
    SELECT bank, currency, transaction_date, sum(received)::DECIMAL(32, 2) AS inflow,
           sum(paid)::DECIMAL(32, 2) AS outflow, sum(received - paid)::DECIMAL(32, 2) AS net_flow
    FROM flows WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT *, (sum(net_flow) OVER (
    PARTITION BY bank, currency ORDER BY transaction_date))::DECIMAL(32, 2) AS running_net_flow
FROM daily"""

"""Sensitivity of the risk results to the threshold, cutoff date and tie-breaking rule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens.defaults import CUTOFF, TILES
from remitlens.plans import robustness
from remitlens.plans.account_days import materialise_summary, summarise
from remitlens.queries import sql_parts as sql
from remitlens.sources.datasets import read_payments


def amount_risk_curve(
    spark: SparkSession, data_dir: str, tiles: int = TILES
) -> DataFrame:
    """Compute the laundering rate and cumulative share of laundering labels per amount tile."""
    return robustness.compute_amount_risk_curve(read_payments(spark, data_dir), tiles)


AMOUNT_RISK_CURVE_SQL = f"""
WITH tiles AS (
    SELECT tile::INT AS amount_group, count(*) AS transaction_count,
           coalesce(sum(is_laundering), 0)::BIGINT AS laundering_count,
           count(is_laundering) AS labels
    FROM (SELECT *, ntile(100) OVER ({sql.BY_AMOUNT}) AS tile FROM bank_transactions) GROUP BY 1),
running AS (
    SELECT *, sum(laundering_count) OVER (ORDER BY amount_group) AS caught,
           sum(laundering_count) OVER () AS total
    FROM tiles)
SELECT amount_group, transaction_count, laundering_count,
       {sql.rate("laundering_count", "labels")} AS laundering_rate_pct,
       {sql.rate("caught", "total")} AS captured_pct
FROM running"""


def frequency_threshold_sweep(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Run the high-frequency comparison for the top 1, 2, 5, 10, 25 and 50 percent."""
    return robustness.sweep_frequency_thresholds(
        materialise_summary(read_payments(spark, data_dir), cutoff)
    )


_COHORT_COUNTS = """
    coalesce(sum(payments) FILTER (is_top), 0)::BIGINT AS top_count,
    coalesce(sum(labels) FILTER (is_top), 0)::BIGINT AS top_laundering_count,
    coalesce(sum(payments) FILTER (NOT is_top), 0)::BIGINT AS other_count,
    coalesce(sum(labels) FILTER (NOT is_top), 0)::BIGINT AS other_laundering_count"""
_COHORT_RATES = f"""{sql.rate("top_laundering_count", "top_count")} AS top_rate_pct,
    {sql.rate("other_laundering_count", "other_count")} AS other_rate_pct"""

FREQUENCY_THRESHOLD_SWEEP_SQL = f"""
WITH ranked AS (
    SELECT daily_transaction_count AS payments, daily_laundering_count AS labels,
           row_number() OVER ({sql.BY_FREQUENCY}) AS place,
           count(*) OVER (PARTITION BY transaction_date) AS n
    FROM {sql.account_days(sql.IS_MAIN)}),
split AS (
    SELECT *, place <= (n * top_pct + 99) // 100 AS is_top
    FROM (SELECT unnest([1, 2, 5, 10, 25, 50]) AS top_pct) LEFT JOIN ranked ON true),
counts AS (
    SELECT top_pct, {_COHORT_COUNTS}
    FROM split GROUP BY 1)
SELECT *, {sql.LIFT} FROM (SELECT *, {_COHORT_RATES} FROM counts)"""


def cutoff_sweep(spark: SparkSession, data_dir: str, tiles: int = TILES) -> DataFrame:
    """Run the high-frequency comparison for every possible end date."""
    return robustness.sweep_cutoffs(
        materialise_summary(read_payments(spark, data_dir)), tiles
    )


CUTOFF_SWEEP_SQL = f"""
WITH days AS (SELECT *, frequency_type <> 'other' AS is_top FROM {sql.account_days_with_cohort(sql.HAS_TIME)}),
counts AS (
    SELECT last_date, sum(daily_transaction_count)::BIGINT AS transaction_count,
           sum(daily_transaction_count) FILTER (is_top) AS top_count,
           sum(daily_laundering_count) FILTER (is_top) AS top_laundering_count,
           sum(daily_transaction_count) FILTER (NOT is_top) AS other_count,
           sum(daily_laundering_count) FILTER (NOT is_top) AS other_laundering_count
    FROM (SELECT DISTINCT transaction_date AS last_date FROM days)
    JOIN days ON transaction_date <= last_date GROUP BY 1)
SELECT *, {sql.LIFT} FROM (SELECT last_date, transaction_count, {_COHORT_RATES} FROM counts)"""


def tie_break_bounds(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute the top cohort's daily min and max laundering count over all possible tie-breaks."""
    return robustness.compute_tie_break_bounds(
        summarise(read_payments(spark, data_dir), cutoff), tiles
    )


TIE_BREAK_BOUNDS_SQL = f"""
WITH days AS (
    SELECT transaction_date, daily_transaction_count AS n,
           coalesce(daily_laundering_count, 0) AS labels
    FROM {sql.account_days(sql.IS_MAIN)}),
tiled AS (
    SELECT *, ntile(100) OVER (PARTITION BY transaction_date ORDER BY n DESC, labels) = 1 AS low,
           ntile(100) OVER (PARTITION BY transaction_date ORDER BY n DESC, labels DESC) = 1 AS high
    FROM days),
edged AS (SELECT *, min(n) FILTER (low) OVER (PARTITION BY transaction_date) AS edge FROM tiled)
SELECT transaction_date, count(*) FILTER (low) AS top_size, edge AS edge_count,
       count(*) FILTER (n = edge) AS tied_account_days,
       count(*) FILTER (n = edge AND low) AS tied_places,
       (sum(labels) FILTER (low))::BIGINT AS min_laundering_count,
       (sum(labels) FILTER (high))::BIGINT AS max_laundering_count
FROM edged GROUP BY transaction_date, edge"""


def next_day_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute laundering rates by the account's frequency cohort on the previous day."""
    return robustness.compute_next_day_risk(
        materialise_summary(read_payments(spark, data_dir), cutoff), tiles
    )


NEXT_DAY_RISK_SQL = f"""
WITH days AS {sql.account_days_with_cohort(sql.IS_MAIN)},
paired AS (
    SELECT today.*, coalesce(yesterday.frequency_type, 'idle') AS previous_type
    FROM days today LEFT JOIN days yesterday
      ON yesterday.transaction_date + 1 = today.transaction_date
     AND yesterday.from_bank IS NOT DISTINCT FROM today.from_bank
     AND yesterday.from_account IS NOT DISTINCT FROM today.from_account)
SELECT previous_type, {sql.POOLED_METRICS} FROM paired GROUP BY 1"""


def high_frequency_streaks(
    spark: SparkSession, data_dir: str, tiles: int = TILES
) -> DataFrame:
    """Find each account's streaks of consecutive high-frequency days."""
    return robustness.find_high_frequency_streaks(
        materialise_summary(read_payments(spark, data_dir)), tiles
    )


HIGH_FREQUENCY_STREAKS_SQL = f"""
WITH top AS (
    SELECT *, transaction_date - (row_number() OVER (
        PARTITION BY from_bank, from_account ORDER BY transaction_date))::INT AS streak
    FROM {sql.account_days_with_cohort(sql.HAS_TIME)} WHERE frequency_type <> 'other')
SELECT from_bank, from_account, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, count(*) AS day_count,
       sum(daily_transaction_count)::BIGINT AS transaction_count,
       sum(daily_laundering_count)::BIGINT AS laundering_count
FROM top GROUP BY from_bank, from_account, streak"""


def frequency_risk_by_format(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Stratify the high-frequency comparison by payment format to expose confounding."""
    return robustness.compute_frequency_risk_by_format(
        read_payments(spark, data_dir), cutoff, tiles
    )


FREQUENCY_RISK_BY_FORMAT_SQL = f"""
WITH split AS (
    SELECT payment_format, 1 AS payments, is_laundering AS labels,
           frequency_type <> 'other' AS is_top
    FROM bank_transactions p JOIN {sql.account_days_with_cohort(sql.IS_MAIN)} d ON {sql.ACCOUNT_DAY_JOIN_CONDITION}),
counts AS (SELECT payment_format, {_COHORT_COUNTS} FROM split GROUP BY 1)
SELECT *, {sql.LIFT} FROM (SELECT *, {_COHORT_RATES} FROM counts)"""

"""Individual analysis and reporting steps, runnable in isolation for inspection or benchmarking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitlens.defaults import CUTOFF, TILES
from remitlens.functions.times import payment_date
from remitlens.jobs.layouts import AmountLayout
from remitlens.plans import cohorts, profiles, reports
from remitlens.plans.account_days import (
    materialise_summary,
    summarise,
    append_tail_summary,
)
from remitlens.queries import sql_parts as sql
from remitlens.schema import ACCOUNT_DAYS_SCHEMA
from remitlens.sources.datasets import read_payments
from remitlens.sources.exports import export_report, read_export
from remitlens.sources.scratch import create_scratch_folder


def development_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the development sample: payments with ids up to one million."""
    return cohorts.select_development_sample(read_payments(spark, data_dir))


DEVELOPMENT_SAMPLE_SQL = "FROM bank_transactions WHERE transaction_id <= 1000000"


def payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar date of each payment."""
    return read_payments(spark, data_dir).select("transaction_id", payment_date())


PAYMENT_DATES_SQL = f"SELECT transaction_id, {sql.DAY} FROM bank_transactions"


def account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-day summary for all dates."""
    return summarise(read_payments(spark, data_dir)).select(*ACCOUNT_DAYS_SCHEMA)


ACCOUNT_DAYS_SQL = f"FROM {sql.account_days(sql.HAS_TIME)}"


def summary_with_tail(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Append the tail summary to the main-period summary; the result must equal `account_days`."""
    payments = read_payments(spark, data_dir)
    return append_tail_summary(summarise(payments, cutoff), payments, cutoff).select(
        *ACCOUNT_DAYS_SCHEMA
    )


SUMMARY_WITH_TAIL_SQL = ACCOUNT_DAYS_SQL


def payment_cohorts(
    spark: SparkSession, data_dir: str, tiles: int = TILES
) -> DataFrame:
    """Classify each payment by whether its amount is in the top 1% for its currency."""
    return cohorts.with_amount_type(
        read_payments(spark, data_dir).select(*AmountLayout.schema), tiles
    )


PAYMENT_COHORTS_SQL = f"""
SELECT transaction_id, payment_currency, amount_paid, is_laundering, amount_type
FROM {sql.payments_with_cohort("true")}"""


def account_day_cohorts(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Classify each main-period account-day as high-frequency or other."""
    daily_summary = materialise_summary(read_payments(spark, data_dir), cutoff)
    return cohorts.with_frequency_type(
        daily_summary.select(*ACCOUNT_DAYS_SCHEMA), tiles
    )


ACCOUNT_DAY_COHORTS_SQL = f"FROM {sql.account_days_with_cohort(sql.IS_MAIN)}"


def exported_period_profile(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Export the period profile with Chinese headers and read it back using schema inference."""
    header_by_column = {
        column: header for header, column in reports.CHINESE_HEADERS.items()
    }
    profile = profiles.period_profile(read_payments(spark, data_dir), cutoff)
    export_dir = str(create_scratch_folder(spark))
    export_report(profile.withColumnsRenamed(header_by_column), export_dir)
    inferred_df = read_export(spark, export_dir).withColumnsRenamed(
        reports.CHINESE_HEADERS
    )
    return inferred_df.select(
        *(col(name).cast(data_type) for name, data_type in profile.dtypes)
    )


EXPORTED_PERIOD_PROFILE_SQL = f"""
SELECT {sql.PERIOD} AS period, {sql.COUNTS}
FROM bank_transactions WHERE {sql.HAS_TIME} GROUP BY 1"""

"""Approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.jobs.warehouse import Warehouse
from remitlens.plans import estimates
from remitlens.sources.datasets import read_payments


def approx_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each currency's median and upper percentiles, with at most 0.1% rank error."""
    return estimates.estimate_amount_thresholds(read_payments(spark, data_dir))


def approx_large_transaction_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and labels at or above each currency's approximate 99th percentile."""
    return estimates.estimate_large_transaction_risk(read_payments(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct payers to within 5%, using stored daily sketches."""
    sketches = Warehouse.temporary(spark).account_sketches()
    sketches.replace(estimates.daily_account_sketches(read_payments(spark, data_dir)))
    return estimates.active_accounts(sketches.read())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: accounts that send at least 0.5% of all payments."""
    return estimates.estimate_heavy_senders(read_payments(spark, data_dir))

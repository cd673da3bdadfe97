"""Queries that train and apply models on payment data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens.defaults import CUTOFF, TILES
from remitlens.models import anomalies, odds, scores, segments
from remitlens.sources.datasets import read_payments
from remitlens.sources.scratch import create_scratch_folder


def cohort_odds_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Estimate the laundering odds ratios for large amounts and high frequency."""
    return odds.fit_cohort_odds_model(read_payments(spark, data_dir), cutoff, tiles)


def laundering_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the first week's labels and score later payments."""
    scored, _ = scores.train_and_score_payments(
        read_payments(spark, data_dir), str(create_scratch_folder(spark))
    )
    return scored


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster paying accounts into six segments by activity."""
    return segments.segment_accounts(read_payments(spark, data_dir))


def account_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account-day, relative to the account's usual activity."""
    return anomalies.score_account_day_anomalies(read_payments(spark, data_dir))

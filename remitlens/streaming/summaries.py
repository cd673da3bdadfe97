"""Incremental aggregates over a stream of payments. Each micro-batch writes only its delta."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from remitlens.defaults import TILES
from remitlens.functions.arithmetic import RATE_TYPE
from remitlens.functions.times import floor_time, minutes
from remitlens.jobs.summary import SummaryTable
from remitlens.operators.frames import sum_columns
from remitlens.plans import account_days
from remitlens.plans.cohorts import DATE, compute_high_frequency_risk
from remitlens.schema import AMOUNT_TYPE, TIME_TYPE
from remitlens.sources.tables import AdditiveTable, StoredTable
from remitlens.streaming.batches import (
    StreamPosition,
    add_once,
    start_foreach_batch,
    vacuum_old_writes,
)


class DailyRiskTable(StoredTable):
    """Daily laundering rates for high-frequency accounts compared with other accounts."""

    schema = {
        "transaction_date": "date",
        "frequency_type": "string",
        "account_day_count": "bigint",
        "transaction_count": "bigint",
        "laundering_count": "bigint",
        "laundering_rate_pct": RATE_TYPE,
    }
    partition_column = "transaction_date"


class CurrencyWindowTable(AdditiveTable):
    """Transaction counts, amounts and laundering counts per sliding window and currency."""

    schema = {
        "window_start": TIME_TYPE,
        "payment_currency": "string",
        "transaction_count": "bigint",
        "total_amount": "decimal(30,2)",
        "maximum_amount": AMOUNT_TYPE,
        "laundering_count": "bigint",
    }
    partition_column = "day"

    def partition_value(self) -> Column:
        return col("window_start").cast("date")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "payment_currency").agg(
            *sum_columns("transaction_count", "total_amount", "laundering_count"),
            F.max("maximum_amount").alias("maximum_amount"),
        )


def start_summary_stream(
    payments: DataFrame, summary: SummaryTable, every: str | None = None
) -> StreamingQuery:
    """Aggregate incoming payments into the account-day summary, with no limit on lateness.

    A new summary covers all dates; an existing summary retains its cutoff, if any.
    """
    return start_foreach_batch(payments, summary, partial(_add_batch, summary), every)


def start_daily_risk_stream(
    payments: DataFrame,
    summary: SummaryTable,
    risk_table: DailyRiskTable,
    tiles: int = TILES,
    every: str | None = None,
) -> StreamingQuery:
    """Update the summary and recompute risk for the dates affected by each batch."""

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        account_days_df = _add_batch(summary, batch_df, position)
        if position.is_new_to(risk_table):
            affected_dates = summary.partitions_of(account_days_df)
            risk_df = compute_high_frequency_risk(
                summary.read(affected_dates), tiles, per=DATE
            )
            risk_table.replace(risk_df, affected_dates, **position.properties)
            vacuum_old_writes(risk_table, position.batch_id)

    return start_foreach_batch(payments, summary, process_batch, every)


def maintain_currency_windows(
    payments: DataFrame,
    windows: CurrencyWindowTable,
    length_minutes: int = 60,
    slide_minutes: int = 15,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain sliding-window aggregates. The slide must evenly divide the length and a day."""
    if length_minutes % slide_minutes or (24 * 60) % slide_minutes:
        raise ValueError(
            "slide_minutes must divide length_minutes and the minutes of a day"
        )

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        add_once(windows, _windows(batch_df, length_minutes, slide_minutes), position)

    return start_foreach_batch(payments, windows, process_batch, every)


def _add_batch(
    summary: SummaryTable, payments: DataFrame, position: StreamPosition
) -> DataFrame:
    """Idempotently add a batch to the summary and return the batch's account-day aggregates."""
    daily_df = account_days.materialise_summary(
        payments, summary.cutoff if summary.exists else None
    )
    if position.is_new_to(summary):
        cutoff = summary.properties.get("cutoff")
        summary.add(daily_df, cutoff=cutoff, fact_version=None, **position.properties)
    return daily_df


def _windows(payments: DataFrame, length_minutes: int, slide_minutes: int) -> DataFrame:
    """Pre-aggregate by slide interval, so only the aggregated rows are exploded into windows."""
    slide_start = floor_time(col("transaction_time"), slide_minutes).alias(
        "slide_start"
    )
    return (
        payments.filter(isnotnull("transaction_time"))
        .groupBy(slide_start, "payment_currency")
        .agg(
            count("*").alias("transaction_count"),
            F.sum("amount_paid").alias("total_amount"),
            F.max("amount_paid").alias("maximum_amount"),
            F.sum("is_laundering").alias("laundering_count"),
        )
        .withColumn(
            "minutes_in", explode(lit(list(range(0, length_minutes, slide_minutes))))
        )
        .withColumn("window_start", col("slide_start") - minutes(col("minutes_in")))
        .select(*CurrencyWindowTable.schema)
    )

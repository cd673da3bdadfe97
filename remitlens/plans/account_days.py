"""The account-day summary: payment and label counts per calendar day and payer account."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collate, isnotnull, when

from remitlens.functions.arithmetic import checksum, coalesce_zero
from remitlens.functions.times import filter_from_date, in_main_period, payment_date
from remitlens.operators.frames import sum_columns
from remitlens.plans.tallies import (
    DAILY_COUNT_COLUMNS,
    COUNT_COLUMNS,
    count_payments,
    account_day_count_exprs,
    payment_count_exprs,
)
from remitlens.schema import ACCOUNT_DAY_KEY, ACCOUNT_DAYS_SCHEMA, COLLATION, PAYER_KEY
from remitlens.sources.scratch import materialize


def summarise(payments: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Aggregate payments per account-day, before `cutoff` if given. Null timestamps are excluded."""
    return (
        _filter_to_period(payments, cutoff)
        .groupBy(payment_date(), *PAYER_KEY)
        .agg(*count_payments("daily_"))
    )


def materialise_summary(payments: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Materialize the summary for analyses that read it repeatedly when no stored copy exists."""
    return materialize(summarise(payments, cutoff))


def append_tail_summary(
    main_summary: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Extend the pre-cutoff summary to all dates, aggregating only payments from `cutoff` onward."""
    return main_summary.unionByName(
        materialise_summary(filter_from_date(payments, cutoff))
    )


def summarise_collated(payments: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Build a case- and accent-insensitive summary, keyed by each group's minimum original values.

    Collation is expensive, so it is applied to the exact-match summary rather than every payment.
    """
    collated_keys = [collate(name, COLLATION).alias(f"_{name}") for name in PAYER_KEY]
    return (
        summarise(payments, cutoff)
        .groupBy("transaction_date", *collated_keys)
        .agg(
            *(F.min(name).alias(name) for name in PAYER_KEY),
            *sum_columns(*DAILY_COUNT_COLUMNS),
        )
        .select(*ACCOUNT_DAYS_SCHEMA)
    )


def compute_summary_delta(payments: DataFrame, cutoff: date | None) -> DataFrame:
    """Compute the summary delta for inserted (`copies` = 1) and deleted (`copies` = -1) payments."""
    signed_sums = (
        F.sum(value * col("copies")) for value in payment_count_exprs().values()
    )
    delta_exprs = (
        expr.alias(name) for name, expr in zip(DAILY_COUNT_COLUMNS, signed_sums)
    )
    return (
        _filter_to_period(payments, cutoff)
        .groupBy(payment_date(), *PAYER_KEY)
        .agg(*delta_exprs)
    )


def total(account_days: DataFrame) -> DataFrame:
    """Sum summaries and deltas, dropping rows that net to zero. Unlabelled rows get a null label sum."""
    payment_count, label_count, label_sum = map(col, DAILY_COUNT_COLUMNS)
    return (
        account_days.groupBy(*ACCOUNT_DAY_KEY)
        .agg(*sum_columns(*DAILY_COUNT_COLUMNS))
        .withColumn(
            "daily_laundering_count",
            when((label_count != 0) | (label_sum != 0), coalesce_zero(label_sum)),
        )
        .filter((payment_count != 0) | label_sum.isNotNull())
    )


def detect_drift(
    account_days: DataFrame, payments: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return stored and actual payment counts per date, and whether any account-day differs.

    The checksums are linear in the counts, so payments and their summary produce the same value.
    This allows them to be reconciled without grouping the payments by account.
    """

    def aggregate_by_date(
        df: DataFrame, count_exprs: dict[str, Column], side: str
    ) -> DataFrame:
        return df.groupBy("transaction_date").agg(
            F.sum(count_exprs["transaction_count"]).alias(f"{side}_count"),
            array(
                *(checksum(PAYER_KEY, count_exprs[name]) for name in COUNT_COLUMNS)
            ).alias(side),
        )

    dated_payments = _filter_to_period(payments, cutoff).withColumn(
        "transaction_date", payment_date()
    )
    return (
        aggregate_by_date(account_days, account_day_count_exprs(), "stored")
        .join(
            aggregate_by_date(dated_payments, payment_count_exprs(), "actual"),
            "transaction_date",
            "full",
        )
        .select(
            "transaction_date",
            *(
                coalesce_zero(name).alias(name)
                for name in ("stored_count", "actual_count")
            ),
            (~col("stored").eqNullSafe(col("actual"))).alias("is_stale"),
        )
    )


def _filter_to_period(payments: DataFrame, cutoff: date | None) -> DataFrame:
    return payments.filter(
        in_main_period(cutoff) if cutoff else isnotnull("transaction_time")
    )

"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, lit, make_dt_interval, minute, when

from remitlens.schema import TIME_TYPE

_EPOCH = date(1970, 1, 1)


def time_literal(value: date | datetime) -> Column:
    """Return a timezone-naive timestamp literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast(TIME_TYPE)


def payment_date() -> Column:
    """Return a payment's calendar date, aliased as `transaction_date`."""
    return col("transaction_time").cast("date").alias("transaction_date")


def partition_date(payments: DataFrame) -> Column:
    """Return the payment date, preferring the stored column, which partition pruning requires."""
    return (
        col("transaction_date")
        if "transaction_date" in payments.columns
        else payment_date()
    )


def filter_from_date(payments: DataFrame, start: date) -> DataFrame:
    """Return the payments on or after `start`."""
    return payments.filter(
        partition_date(payments) >= lit(start.isoformat()).cast("date")
    )


def in_main_period(cutoff: date) -> Column:
    """Check whether a payment is before the cutoff. A null timestamp is in neither period."""
    return col("transaction_time") < time_literal(cutoff)


def in_tail_period(cutoff: date) -> Column:
    """Check whether a payment is at or after the cutoff."""
    return col("transaction_time") >= time_literal(cutoff)


def payment_period(cutoff: date) -> Column:
    """Return a `period` column: 'main', 'tail', or null if the timestamp is null."""
    period = when(in_main_period(cutoff), "main").when(in_tail_period(cutoff), "tail")
    return period.alias("period")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from `start` to `end`."""
    return (end - start).cast("interval minute").cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, for time-based window frames."""
    seconds = (timestamp - time_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `epoch_micros`."""
    return duration // timedelta(microseconds=1)


def minutes(count: Column | int) -> Column:
    """Return an interval of `count` minutes."""
    return make_dt_interval(mins=lit(count))


def floor_time(timestamp: Column, step_minutes: int) -> Column:
    """Round a timestamp down to a multiple of `step_minutes` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return timestamp.cast("date").cast(TIME_TYPE) + minutes(
        minute_of_day - minute_of_day % step_minutes
    )

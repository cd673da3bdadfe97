"""Account behaviour over time. Payments may be heavily skewed towards a single account."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from remitlens.functions.arithmetic import coalesce_zero
from remitlens.functions.fields import is_laundering, is_self_payment
from remitlens.functions.times import (
    epoch_micros,
    micros,
    minutes_between,
    payment_date,
)
from remitlens.operators.frames import named, explode_variants, sum_columns
from remitlens.operators.joins import materialize_lookup, join_null_safe
from remitlens.operators.ranking import with_rank
from remitlens.operators.running import as_of_join
from remitlens.operators.skew import find_hot_keys
from remitlens.schema import ACCOUNT_KEY, PAYEE_KEY, PAYER_KEY

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_TIME_BUCKET_DAYS = 2
_PAYER_TIME_CURRENCY_KEYS = (*PAYER_KEY, "transaction_time", "payment_currency")
_VELOCITY_COLUMNS = ("count_1h", "count_24h", "amount_24h")


def with_payment_no(payments: DataFrame) -> DataFrame:
    """Add `payment_no`, which numbers each payer's payments in time order."""
    return with_rank(
        payments, PAYER_KEY, ["transaction_time", "transaction_id"], "payment_no"
    )


def profile_accounts(payments: DataFrame) -> DataFrame:
    """Summarise each account's activity, counterparties, labels and time span as payer and payee."""

    def build_role_columns(
        account_key: tuple[str, str], counterparty_key: tuple[str, str], is_payer: bool
    ) -> dict:
        names = (*ACCOUNT_KEY, "other_bank", "other_account", "is_payer")
        return dict(zip(names, (*account_key, *counterparty_key, lit(is_payer))))

    is_payer = col("is_payer")
    is_self = col("to_self")
    payment_legs = payments.select(
        "transaction_time",
        "is_laundering",
        is_self_payment().alias("to_self"),
        explode_variants(
            build_role_columns(PAYER_KEY, PAYEE_KEY, True),
            build_role_columns(PAYEE_KEY, PAYER_KEY, False),
        ),
    ).dropna(subset=ACCOUNT_KEY)
    counterparty_bank = when(~is_self, col("other_bank"))
    return payment_legs.groupBy(*ACCOUNT_KEY).agg(
        count_if(is_payer).alias("sent_count"),
        count_if(~is_payer).alias("received_count"),
        count_distinct(counterparty_bank, "other_account").alias("counterparty_count"),
        count_if(is_laundering() & (is_payer | ~is_self)).alias("labelled_count"),
        count_distinct(payment_date()).alias("active_days"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def compute_rolling_velocity(payments: DataFrame) -> DataFrame:
    """For each payment, compute the payer's trailing 1h and 24h counts and 24h same-currency total."""
    valid_payments = payments.dropna(subset=["transaction_time", *PAYER_KEY]).select(
        "transaction_id",
        *_PAYER_TIME_CURRENCY_KEYS,
        lit(1).alias("payments"),
        isnotnull("amount_paid").cast("int").alias("amounts"),
        col("amount_paid").alias("paid"),
    )
    if (hot_keys := find_hot_keys(valid_payments, PAYER_KEY, payments.count())) is None:
        velocity_df = _with_velocity(valid_payments, PAYER_KEY)
    else:
        regular_df, skewed_df = (
            valid_payments.join(hot_keys, list(PAYER_KEY), how)
            for how in ("left_anti", "left_semi")
        )
        velocity_df = _with_velocity(regular_df, PAYER_KEY).unionByName(
            _with_bucketed_velocity(skewed_df)
        )
    return velocity_df.select("transaction_id", *_VELOCITY_COLUMNS)


def find_pass_through_payments(
    payments: DataFrame, within: timedelta = _DAY, min_percent: int = 90
) -> DataFrame:
    """Find payments that quickly forward nearly all of the payer's latest receipt in that currency."""
    valid_payments = payments.dropna(
        subset=["transaction_time", *PAYER_KEY, *PAYEE_KEY]
    )
    transfers = valid_payments.filter(~is_self_payment())
    join_keys = [*PAYER_KEY, "payment_currency"]
    columns = ["transaction_id", "transaction_time", *join_keys]
    outgoing = transfers.filter(col("amount_paid") > 0).select(*columns, "amount_paid")
    incoming = (
        transfers.filter(col("amount_received") > 0)
        .select(*columns[:2], *PAYEE_KEY, "receiving_currency", "amount_received")
        .toDF(*columns, "amount_received")
    )
    matched = as_of_join(
        outgoing.dropna(),
        incoming.dropna(),
        join_keys,
        "transaction_time",
        "transaction_id",
        strictly_earlier=True,
    )
    paid = col("amount_paid")
    paid_at = col("transaction_time")
    received = col("match.amount_received")
    received_at = col("match.transaction_time")
    is_within_window = paid_at - received_at <= make_dt_interval(
        secs=lit(within.total_seconds())
    )
    return matched.filter(
        is_within_window & (paid <= received) & (paid * 100 >= received * min_percent)
    ).select(
        "transaction_id",
        col("match.transaction_id").alias("source_id"),
        "payment_currency",
        "amount_paid",
        received.alias("source_amount"),
        minutes_between(received_at, paid_at).alias("gap_minutes"),
    )


def _with_velocity(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    # Both windows have the same leading partition keys, so they share one shuffle.
    keys = [col("_hash"), *partition_cols]
    time_micros = epoch_micros(col("transaction_time"))
    payer_window = Window.partitionBy(*keys).orderBy("_clock")
    currency_window = Window.partitionBy(*keys, "payment_currency").orderBy("_clock")
    amount_24h = _trailing_sum("paid", currency_window, _DAY).cast("decimal(30,2)")
    metrics = (
        _trailing_sum("payments", payer_window, _HOUR),
        _trailing_sum("payments", payer_window, _DAY),
        when(_trailing_sum("amounts", currency_window, _DAY) > 0, amount_24h),
    )
    keyed = df.withColumns({"_hash": xxhash64(*partition_cols), "_clock": time_micros})
    return keyed.select(*df.columns, *named(dict(zip(_VELOCITY_COLUMNS, metrics))))


def _with_bucketed_velocity(df: DataFrame) -> DataFrame:
    """Add velocity metrics for payers with too many payments for a single task.

    Payments are pre-aggregated by payer, timestamp and currency. Each window partition covers one
    time bucket plus the preceding day, so its size is bounded by the timestamps in that range.
    """
    epoch_day = unix_date(payment_date())
    current_bucket, next_day_bucket = (
        floor((epoch_day + offset) / _TIME_BUCKET_DAYS) for offset in (0, 1)
    )
    bucketed = (
        df.groupBy(*_PAYER_TIME_CURRENCY_KEYS)
        .agg(*sum_columns("payments", "amounts", "paid"))
        .withColumn("stretch", explode(sequence(current_bucket, next_day_bucket)))
    )
    velocity_df = _with_velocity(bucketed, [*PAYER_KEY, "stretch"]).filter(
        col("stretch") == current_bucket
    )
    return join_null_safe(
        df,
        materialize_lookup(
            velocity_df.select(*_PAYER_TIME_CURRENCY_KEYS, *_VELOCITY_COLUMNS)
        ),
        _PAYER_TIME_CURRENCY_KEYS,
    )


def _trailing_sum(value_col: str, window: WindowSpec, duration: timedelta) -> Column:
    """Subtract two running sums, since Spark recomputes a sliding frame for every row."""
    cumulative_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -micros(duration))
    )
    return cumulative_sum - coalesce_zero(expired_sum)

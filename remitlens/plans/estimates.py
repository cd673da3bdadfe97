"""Approximate aggregations using sketches, whose size doesn't grow with the payment count."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    exists,
    first,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    split,
    substr,
)

from remitlens.functions.arithmetic import ceil_divide
from remitlens.functions.fields import is_laundering
from remitlens.functions.times import payment_date
from remitlens.operators.frames import explode_variants
from remitlens.operators.joins import materialize_lookup, join_null_safe
from remitlens.operators.ranking import with_rank
from remitlens.plans.cohorts import CURRENCY
from remitlens.schema import AMOUNT_TYPE, PAYER_KEY
from remitlens.sources import scratch

PERCENTILES = (50, 90, 95, 99)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
# Below this, amounts with two decimal places have at most 15 digits, which a double preserves.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Counters per potential heavy hitter. Keeps the count error below a tenth of the share threshold.
_COUNTERS_PER_HEAVY_SENDER = 40
# Target task count. This many partial sketches merge quickly, even if a cluster starts with fewer cores.
SKETCH_TASKS_SETTING = "spark.remitlens.sketchTasks"


def estimate_amount_thresholds(
    payments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per currency. Each result is an amount seen in that currency.

    The sketch stores doubles, so a currency falls back to exact ranking if any of its estimates is
    large enough to lose precision.
    """
    amounts = payments.dropna(subset="amount_paid")
    fractions = [percentile / 100 for percentile in percentiles]
    as_double = col("amount_paid").cast("double")
    per_currency = scratch.save(
        _coalesce_for_sketch(amounts)
        .groupBy(*CURRENCY)
        .agg(
            count("*").alias("amount_count"),
            percentile_approx(as_double, fractions, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumn(
            "is_too_long",
            exists("estimates", lambda x: F.abs(x) >= _MAX_EXACT_DOUBLE_AMOUNT),
        ),
        too_long=count_if("is_too_long"),
    )
    percentile_variants = (
        {
            "percentile": lit(percentile),
            "amount": get("estimates", index).try_cast(AMOUNT_TYPE),
        }
        for index, percentile in enumerate(percentiles)
    )
    estimates = per_currency.rows.select("*", explode_variants(*percentile_variants))
    if per_currency.figures["too_long"]:
        exact = _with_exact_amount(
            estimates.filter("is_too_long").drop("amount"), amounts
        )
        estimates = estimates.filter(~col("is_too_long")).unionByName(exact)
    return estimates.select(*CURRENCY, "percentile", "amount_count", "amount")


def estimate_large_transaction_risk(
    payments: DataFrame, percentile: int = 99
) -> DataFrame:
    """Return exact counts at or above each currency's estimated percentile, including all ties."""
    thresholds = estimate_amount_thresholds(payments, [percentile]).select(
        *CURRENCY, col("amount").alias("threshold")
    )
    is_large = col("amount_paid") >= col("threshold")
    return (
        join_null_safe(
            payments.dropna(subset="amount_paid"),
            materialize_lookup(thresholds),
            CURRENCY,
        )
        .groupBy(*CURRENCY)
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_laundering()).alias("labelled_count"),
            first("threshold").alias("threshold"),
            count_if(is_large).alias("large_count"),
            count_if(is_large & is_laundering()).alias("large_labelled_count"),
        )
    )


def daily_account_sketches(payments: DataFrame) -> DataFrame:
    """Return each date's payment count and `accounts`, a HyperLogLog sketch of its payers."""
    return (
        _coalesce_for_sketch(payments.dropna(subset=["transaction_time", *PAYER_KEY]))
        .groupBy(payment_date())
        .agg(
            count("*").alias("transaction_count"),
            hll_sketch_agg(_encode_payer_key(), _REGISTER_BITS).alias("accounts"),
        )
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct payer counts using only the daily sketches."""
    # This unpartitioned window processes only one row per date.
    cumulative_sketch = hll_union_agg("accounts").over(
        Window.orderBy("transaction_date")
    )
    return sketches.select(
        "transaction_date",
        "transaction_count",
        hll_sketch_estimate("accounts").alias("active_accounts"),
        hll_sketch_estimate(cumulative_sketch).alias("accounts_to_date"),
    )


def estimate_active_accounts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct payer count for an inclusive date range."""
    in_range = sketches.filter(col("transaction_date").between(start_date, end_date))
    return in_range.agg(
        hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts")
    )


def estimate_heavy_senders(payments: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all accounts sending at least `min_share` of payments, using a one-pass top-k sketch.

    Results may include false positives with a share as low as 80% of `min_share`.
    """
    share_threshold = 0.9 * min_share
    max_results = math.ceil(1 / share_threshold)
    num_counters = max_results * _COUNTERS_PER_HEAVY_SENDER
    top_k = call_function(
        "approx_top_k", _encode_payer_key(), lit(max_results), lit(num_counters)
    )
    return (
        _coalesce_for_sketch(payments.dropna(subset=PAYER_KEY))
        .agg(count("*").alias("total_count"), top_k.alias("top"))
        .select("total_count", inline("top"))
        .filter(col("count") >= col("total_count") * share_threshold)
        .select(
            *_decode_payer_key(col("item")),
            col("count").alias("estimated_count"),
            "total_count",
        )
    )


def _coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task must merge all partial sketches for a key."""
    num_tasks = int(df.sparkSession.conf.get(SKETCH_TASKS_SETTING, "2000"))
    return df.coalesce(max(num_tasks, df.sparkSession.sparkContext.defaultParallelism))


def _with_exact_amount(targets: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add the exact nearest-rank `amount` for each currency and percentile in `targets`."""
    rank = ceil_divide(col("amount_count") * col("percentile"), 100)
    target_amounts = join_null_safe(
        amounts, materialize_lookup(targets.select(*CURRENCY).distinct()), CURRENCY
    )
    ranked = with_rank(
        target_amounts, CURRENCY, ["amount_paid", "transaction_id"], "place"
    )
    target_ranks = materialize_lookup(targets.withColumn("place", rank))
    matched = join_null_safe(ranked, target_ranks, [*CURRENCY, "place"])
    return matched.select(*targets.columns, col("amount_paid").alias("amount"))


def _encode_payer_key() -> Column:
    """Encode the payer key as one string for sketching, with a bank length prefix for decoding."""
    return concat(length("from_bank"), lit(":"), *PAYER_KEY)


def _decode_payer_key(encoded_key: Column) -> list[Column]:
    parts = split(encoded_key, ":", 2)
    bank_length, text = parts[0].cast("int"), parts[1]
    return [
        left(text, bank_length).alias("from_bank"),
        substr(text, bank_length + 1).alias("from_account"),
    ]

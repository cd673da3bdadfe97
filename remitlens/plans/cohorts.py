"""Compare laundering rates of the largest payments and most active accounts against a baseline.

Payments are ranked by amount within each currency, and account-days by payment count within each
date. The first tile of each group is the top cohort and the rest is the baseline. Ties are broken
by the row key, so results are deterministic.

Functions that take `days` scan it several times; pass a stored or freshly built daily summary.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from remitlens.defaults import CUTOFF, SAMPLE_SIZE, TILES
from remitlens.functions.fields import is_laundering, is_self_payment
from remitlens.functions.times import in_main_period, payment_date
from remitlens.operators import selection
from remitlens.operators.frames import sort_report, named, explode_variants, sum_columns
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.ranking import GROUP_SIZE, RANK, top_tile_size, with_ntile
from remitlens.operators.selection import RankingSpec, sum_by_band
from remitlens.operators.skew import sum_per_key
from remitlens.plans import tallies
from remitlens.plans.tallies import COUNT_COLUMNS
from remitlens.schema import PAYEE_KEY, PAYER_KEY
from remitlens.sources.scratch import materialize, save

LARGE = "large"
HIGH_FREQUENCY = "high_frequency"
BASELINE = "other"

CURRENCY = ["payment_currency"]
DATE = ["transaction_date"]

BY_AMOUNT = RankingSpec(CURRENCY, "amount_paid", ["transaction_id"])
BY_FREQUENCY = RankingSpec(DATE, "daily_transaction_count", PAYER_KEY)


def cohort_name(is_top: Column, top_name: str) -> Column:
    """Return `top_name` where `is_top` is true, and the baseline name otherwise."""
    return when(is_top, top_name).otherwise(BASELINE)


def make_cohort_classifier(
    top_name: str, tiles: int
) -> Callable[[Column, Column], Column]:
    """Return a function that maps a rank and group size to a cohort name."""
    return lambda rank, size: cohort_name(rank <= top_tile_size(size, tiles), top_name)


def select_development_sample(
    payments: DataFrame, max_id: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first payments loaded, up to and including `max_id`."""
    return payments.filter(col("transaction_id") <= max_id)


def with_amount_tile(payments: DataFrame, tiles: int = TILES) -> DataFrame:
    """Add `amount_group`, each payment's tile by amount within its currency."""
    return with_ntile(payments, CURRENCY, BY_AMOUNT.order, tiles, "amount_group")


def with_frequency_tile(days: DataFrame, tiles: int = TILES) -> DataFrame:
    """Add `frequency_group`, each account-day's tile by payment count within its date."""
    return with_ntile(days, DATE, BY_FREQUENCY.order, tiles, "frequency_group")


def select_large_payments(payments: DataFrame, tiles: int = TILES) -> DataFrame:
    """Return each currency's top-tile payments with their rank and the currency's row count."""
    renames = {RANK: "amount_rank", GROUP_SIZE: "currency_count"}
    return selection.select_top_tile(payments, BY_AMOUNT, tiles).withColumnsRenamed(
        renames
    )


def compute_large_payment_thresholds(
    payments: DataFrame, tiles: int = TILES
) -> DataFrame:
    """Compute `threshold`, the minimum top-tile amount, for each non-null currency."""
    valid_payments = payments.select(
        "transaction_id", *CURRENCY, "amount_paid"
    ).dropna()
    boundaries = selection.select_top_tile_boundary(valid_payments, BY_AMOUNT, tiles)
    return boundaries.select(*CURRENCY, col("amount_paid").alias("threshold"))


def find_split_large_payments(payments: DataFrame, tiles: int = TILES) -> DataFrame:
    """Find daily payer-payee totals of smaller payments that reach the large-payment threshold.

    A per-payment threshold rule would miss this possible structuring.
    """
    amount = col("amount_paid")
    threshold = col("threshold")
    return (
        payments.dropna(subset=["transaction_time", *PAYER_KEY, *PAYEE_KEY])
        .join(
            materialize_lookup(compute_large_payment_thresholds(payments, tiles)),
            CURRENCY,
        )
        .filter(~is_self_payment() & (amount > 0) & (amount < threshold))
        .groupBy(payment_date(), *PAYER_KEY, *PAYEE_KEY, *CURRENCY, threshold)
        .agg(
            count("*").alias("transaction_count"),
            F.sum(amount).alias("total_amount"),
            count_if(is_laundering()).alias("labelled_count"),
        )
        .filter(col("total_amount") >= threshold)
    )


def select_high_frequency_days(days: DataFrame, tiles: int = TILES) -> DataFrame:
    """Return the account-days in each date's top tile by payment count."""
    return selection.select_top_tile(days, BY_FREQUENCY, tiles).select(*days.columns)


def with_amount_type(payments: DataFrame, tiles: int = TILES) -> DataFrame:
    """Add `amount_type`, each payment's cohort."""
    flagged = selection.with_top_tile_flag(payments, BY_AMOUNT, tiles, "amount_type")
    return flagged.withColumn("amount_type", cohort_name(col("amount_type"), LARGE))


def with_frequency_type(days: DataFrame, tiles: int = TILES) -> DataFrame:
    """Add `frequency_type`, each account-day's cohort."""
    flagged = selection.with_top_tile_flag(days, BY_FREQUENCY, tiles, "frequency_type")
    return flagged.withColumn(
        "frequency_type", cohort_name(col("frequency_type"), HIGH_FREQUENCY)
    )


def aggregate_amount_cohorts(payments: DataFrame, tiles: int = TILES) -> DataFrame:
    """Aggregate counts by `amount_type` across all currencies."""
    cohort_counts = sum_by_band(
        payments,
        BY_AMOUNT,
        make_cohort_classifier(LARGE, tiles),
        tallies.payment_count_exprs(),
    )
    return cohort_counts.withColumnRenamed("band", "amount_type")


def aggregate_frequency_cohorts(
    days: DataFrame, tiles: int = TILES, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts by `frequency_type`, and by date if `per` includes `transaction_date`."""
    classifier = make_cohort_classifier(HIGH_FREQUENCY, tiles)
    cohort_counts = sum_by_band(
        days, BY_FREQUENCY, classifier, tallies.account_day_count_exprs(), per
    )
    return cohort_counts.withColumnRenamed("band", "frequency_type")


def compute_large_transaction_risk(
    payments: DataFrame, tiles: int = TILES
) -> DataFrame:
    """Compare the laundering rate of each currency's largest payments with the baseline."""
    rates = aggregate_amount_cohorts(payments, tiles).select(
        "*", tallies.rate_per_label()
    )
    return sort_report(rates.drop("label_count"), "amount_type")


def compute_high_frequency_risk(
    days: DataFrame, tiles: int = TILES, per: Sequence[str] = ()
) -> DataFrame:
    """Compare the laundering rate of each date's most active accounts with the baseline."""
    rates = aggregate_frequency_cohorts(days, tiles, per).select(
        "*", tallies.rate_per_payment()
    )
    return sort_report(rates.drop("label_count"), *per, "frequency_type")


def aggregate_joint_cohorts(
    payments: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Aggregate main-period counts by `amount_type` and `frequency_type`.

    Large and baseline payment counts are pre-aggregated per account-day before ranking, which
    avoids joining payments back to their account-day.
    """
    classified = with_amount_type(payments.filter(in_main_period(cutoff)), tiles)
    count_exprs = {
        f"{cohort}_{name}": when(col("amount_type") == cohort, expr)
        for cohort in (LARGE, BASELINE)
        for name, expr in tallies.payment_count_exprs().items()
    }
    days = classified.groupBy(payment_date(), *PAYER_KEY).agg(
        count("*").alias("daily_transaction_count"),
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items()),
    )
    measures = {name: col(name) for name in count_exprs}
    cohort_counts = sum_by_band(
        materialize(days),
        BY_FREQUENCY,
        make_cohort_classifier(HIGH_FREQUENCY, tiles),
        measures,
    )
    amount_variants = (
        {
            "amount_type": lit(cohort),
            **{name: f"{cohort}_{name}" for name in COUNT_COLUMNS},
        }
        for cohort in (LARGE, BASELINE)
    )
    return (
        cohort_counts.select(
            col("band").alias("frequency_type"), explode_variants(*amount_variants)
        )
        .filter(isnotnull("transaction_count"))
        .groupBy("amount_type", "frequency_type")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )


def compute_joint_cohort_risk(
    payments: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute the laundering rate per amount and frequency cohort pair, over the same payments."""
    cohort_counts = aggregate_joint_cohorts(payments, cutoff, tiles)
    return cohort_counts.select("*", tallies.rate_per_payment()).drop("label_count")


def compute_counterparty_fan_risk(
    payments: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compare laundering rates of each day's top fan-out and fan-in accounts with the baseline."""
    count_exprs = dict(
        zip(tallies.DAILY_COUNT_COLUMNS, tallies.payment_count_exprs().values())
    )
    valid_payments = (
        payments.filter(in_main_period(cutoff))
        .dropna(subset=[*PAYER_KEY, *PAYEE_KEY])
        .select(payment_date(), *PAYER_KEY, *PAYEE_KEY, *named(count_exprs))
    )
    edges = save(
        sum_per_key(
            valid_payments,
            [*DATE, *PAYER_KEY, *PAYEE_KEY],
            [*count_exprs],
            payments.count(),
        )
    )
    endpoints = explode_variants(
        {"direction": lit("fan_out"), "bank": "from_bank", "account": "from_account"},
        {"direction": lit("fan_in"), "bank": "to_bank", "account": "to_account"},
    )
    endpoint_rows = edges.rows.select(
        *DATE, *count_exprs, lit(1).alias("width"), endpoints
    )
    group_keys = ["direction", *DATE, "bank", "account"]
    degrees = sum_per_key(
        endpoint_rows, group_keys, ["width", *count_exprs], 2 * edges.row_count
    )
    by_degree = RankingSpec(["direction", *DATE], "width", ["bank", "account"])
    classifier = make_cohort_classifier("wide", tiles)
    return (
        sum_by_band(
            materialize(degrees),
            by_degree,
            classifier,
            tallies.account_day_count_exprs(),
            per=["direction"],
        )
        .withColumnRenamed("band", "cohort")
        .select("*", tallies.rate_per_payment())
        .drop("label_count")
    )

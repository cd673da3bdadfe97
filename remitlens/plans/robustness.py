"""Sensitivity of the findings to thresholds, cutoffs and tie-breaks, and stability over time."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from remitlens.defaults import CUTOFF, TILES
from remitlens.functions.arithmetic import ceil_divide, lift, coalesce_zero, rate_pct
from remitlens.functions.times import in_main_period, payment_date
from remitlens.operators.frames import constant_frame, named, sum_columns, union_all
from remitlens.operators.joins import materialize_lookup, join_null_safe
from remitlens.operators.ranking import tile_of, top_tile_size
from remitlens.operators.selection import sum_by_band
from remitlens.plans import cohorts, tallies
from remitlens.plans.cohorts import BASELINE, BY_AMOUNT, BY_FREQUENCY, DATE
from remitlens.schema import ACCOUNT_DAY_KEY, PAYER_KEY
from remitlens.sources.scratch import materialize

TOP_PERCENTS = (1, 2, 5, 10, 25, 50)


def compute_amount_risk_curve(payments: DataFrame, tiles: int = TILES) -> DataFrame:
    """Compute each amount tile's laundering rate and cumulative share of laundering payments."""
    bands = sum_by_band(
        payments,
        BY_AMOUNT,
        partial(tile_of, tiles=tiles),
        tallies.payment_count_exprs(),
    )
    # These unpartitioned windows process only one row per tile.
    cumulative_hits = F.sum("laundering_count").over(Window.orderBy("amount_group"))
    total_hits = F.sum("laundering_count").over(Window.partitionBy())
    return (
        bands.withColumnRenamed("band", "amount_group")
        .withColumn("laundering_count", coalesce_zero("laundering_count"))
        .select(
            "*",
            tallies.rate_per_label(),
            rate_pct(cumulative_hits, total_hits).alias("captured_pct"),
        )
        .drop("label_count")
    )


def sweep_frequency_thresholds(
    account_days: DataFrame, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Run the high-frequency comparison for several top cohort sizes, using a single ranking."""
    percents = sorted(set(percents))

    def smallest_top_pct(rank: Column, group_size: Column) -> Column:
        return coalesce(
            *(when(rank <= ceil_divide(group_size * pct, 100), pct) for pct in percents)
        )

    bands = sum_by_band(
        account_days, BY_FREQUENCY, smallest_top_pct, tallies.account_day_count_exprs()
    )
    bands_by_threshold = union_all(
        bands.withColumn("top_pct", explode(lit(percents))),
        constant_frame(account_days.sparkSession, top_pct=percents),
    )
    is_top = coalesce(col("band") <= col("top_pct"), lit(False))
    counts = (
        coalesce_zero(total).alias(name) for name, total in _cohort_sums(is_top).items()
    )
    return _with_rates_and_lift(bands_by_threshold.groupBy("top_pct").agg(*counts))


def sweep_cutoffs(account_days: DataFrame, tiles: int = TILES) -> DataFrame:
    """Run the high-frequency comparison up to each `last_date`, using a single ranking."""
    counts = _cohort_sums(col("frequency_type") != BASELINE)
    # This unpartitioned window processes only one row per date.
    running_window = Window.orderBy("last_date")
    running_totals = (
        cohorts.aggregate_frequency_cohorts(account_days, tiles, per=DATE)
        .groupBy(col("transaction_date").alias("last_date"))
        .agg(
            *sum_columns("transaction_count"),
            *(total.alias(name) for name, total in counts.items()),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("transaction_count", *counts)
            }
        )
    )
    return _with_rates_and_lift(running_totals).drop(*counts)


def compute_tie_break_bounds(account_days: DataFrame, tiles: int = TILES) -> DataFrame:
    """Compute the top cohort's minimum and maximum laundering count per date over all tie-breaks.

    Account-days with the same payment and laundering counts are interchangeable here, so the
    windows run over a histogram of those pairs instead of individual account-days.
    """
    payment_count = col("payments")
    laundering_count = col("labels")
    bin_size = col("members")
    histogram = account_days.groupBy(
        *DATE,
        col("daily_transaction_count").alias("payments"),
        coalesce_zero("daily_laundering_count").alias("labels"),
    ).agg(count("*").alias("members"))
    date_window = Window.partitionBy(*DATE)

    def count_in_top_cohort(tie_break: Column) -> Column:
        preceding_count = (
            F.sum(bin_size).over(date_window.orderBy(payment_count.desc(), tie_break))
            - bin_size
        )
        return greatest(lit(0), least(bin_size, col("top_size") - preceding_count))

    at_boundary = payment_count == col("edge_count")
    return (
        histogram.withColumn(
            "top_size", top_tile_size(F.sum(bin_size).over(date_window), tiles)
        )
        .withColumns(
            {
                "low": count_in_top_cohort(laundering_count.asc()),
                "high": count_in_top_cohort(laundering_count.desc()),
            }
        )
        .withColumn(
            "edge_count", F.min(when(col("low") > 0, payment_count)).over(date_window)
        )
        .groupBy(*DATE, "top_size", "edge_count")
        .agg(
            F.sum(when(at_boundary, bin_size)).alias("tied_account_days"),
            F.sum(when(at_boundary, col("low"))).alias("tied_places"),
            F.sum(col("low") * laundering_count).alias("min_laundering_count"),
            F.sum(col("high") * laundering_count).alias("max_laundering_count"),
        )
    )


def compute_frequency_risk_by_format(
    payments: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Run the high-frequency comparison stratified by payment format.

    If high-frequency accounts merely favour a risky format, the lift disappears within each format.
    """
    format_counts = materialize(
        payments.filter(in_main_period(cutoff))
        .groupBy(payment_date(), *PAYER_KEY, "payment_format")
        .agg(*tallies.count_payments())
    )
    account_days = format_counts.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.sum("transaction_count").alias("daily_transaction_count")
    )
    top_cohort = cohorts.select_high_frequency_days(materialize(account_days), tiles)
    counts = _cohort_sums(isnotnull("daily_transaction_count"))
    joined = join_null_safe(
        format_counts, materialize_lookup(top_cohort), ACCOUNT_DAY_KEY, "left"
    )
    return _with_rates_and_lift(
        joined.groupBy("payment_format").agg(*named(counts)).fillna(0)
    )


def compute_next_day_risk(account_days: DataFrame, tiles: int = TILES) -> DataFrame:
    """Compute laundering rates by previous-day cohort, to test frequency as a leading indicator."""
    account_window = _account_history_window()
    paid_previous_day = (
        datediff("transaction_date", lag("transaction_date").over(account_window)) == 1
    )
    previous_type = when(
        paid_previous_day, lag("frequency_type").over(account_window)
    ).otherwise("idle")
    return (
        cohorts.with_frequency_type(account_days, tiles)
        .withColumn("previous_type", previous_type)
        .groupBy("previous_type")
        .agg(
            *(
                F.sum(expr).alias(name)
                for name, expr in tallies.account_day_count_exprs().items()
            )
        )
        .select("*", tallies.rate_per_payment())
        .drop("label_count")
    )


def find_high_frequency_streaks(
    account_days: DataFrame, tiles: int = TILES
) -> DataFrame:
    """Find each run of consecutive days on which an account is in the top cohort."""
    streak_id = unix_date("transaction_date") - row_number().over(
        _account_history_window()
    )
    return (
        cohorts.select_high_frequency_days(account_days, tiles)
        .withColumn("streak", streak_id)
        .groupBy(*PAYER_KEY, "streak")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            count("*").alias("day_count"),
            F.sum("daily_transaction_count").alias("transaction_count"),
            F.sum("daily_laundering_count").alias("laundering_count"),
        )
        .drop("streak")
    )


def _account_history_window() -> WindowSpec:
    """Return a per-account window over account-days; at most one row per date limits skew."""
    return Window.partitionBy(*PAYER_KEY).orderBy("transaction_date")


def _cohort_sums(is_top: Column) -> dict[str, Column]:
    return {
        f"{cohort}_{name}": F.sum(when(in_cohort, col(source_column)))
        for cohort, in_cohort in (("top", is_top), ("other", ~is_top))
        for name, source_column in (
            ("count", "transaction_count"),
            ("laundering_count", "laundering_count"),
        )
    }


def _with_rates_and_lift(counts: DataFrame) -> DataFrame:
    rates = {
        f"{cohort}_rate_pct": rate_pct(
            col(f"{cohort}_laundering_count"), col(f"{cohort}_count")
        )
        for cohort in ("top", "other")
    }
    return counts.withColumns(rates).withColumn("lift", lift(*map(col, rates)))

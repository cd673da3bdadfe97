"""Reports across the three cohort comparisons: rates, lifts and risk dashboard metrics."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exp,
    explode,
    grouping_id,
    isnotnull,
    lit,
    sqrt,
    when,
)

from remitlens.defaults import CUTOFF, TILES
from remitlens.errors import DataCheckError
from remitlens.functions.arithmetic import lift, coalesce_zero, rate_label, rate_pct
from remitlens.functions.times import payment_period
from remitlens.operators.frames import constant_frame, sum_columns, union_all
from remitlens.plans import cohorts, tallies
from remitlens.plans.account_days import materialise_summary
from remitlens.plans.cohorts import BASELINE, DATE, HIGH_FREQUENCY, LARGE
from remitlens.plans.tallies import RATE_COLUMNS, COUNT_COLUMNS


@dataclass(frozen=True)
class AnalysisSpec:
    """Cohort naming and rate formatting for one comparison."""

    cohort_column: str
    top_cohort: str
    label_places: int


ANALYSES = {
    "large_transaction": AnalysisSpec("amount_type", LARGE, 3),
    "high_frequency": AnalysisSpec("frequency_type", HIGH_FREQUENCY, 4),
    "tail_sensitivity": AnalysisSpec("frequency_type", HIGH_FREQUENCY, 4),
}

# Maps the Chinese headers that an exported comparison may use to their column names.
CHINESE_HEADERS = {
    "交易总数": "transaction_count",
    "洗钱交易数": "laundering_count",
    "洗钱率%": "laundering_rate_pct",
}

# The standard normal quantile for a two-sided 95% confidence interval.
_Z_95 = 1.96


def build_comparisons(
    payments: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute counts and the laundering rate per `analysis` and `cohort` from the fact table.

    Both frequency analyses share one ranking, as they differ only in the dates they aggregate.
    """
    by_amount = cohorts.aggregate_amount_cohorts(payments, tiles).select(
        lit("large_transaction").alias("analysis"),
        col("amount_type").alias("cohort"),
        *COUNT_COLUMNS,
        tallies.rate_per_label(),
    )
    analysis_names = when(
        col("transaction_date") < cutoff, lit(["high_frequency", "tail_sensitivity"])
    )
    by_frequency = (
        cohorts.aggregate_frequency_cohorts(
            materialise_summary(payments), tiles, per=DATE
        )
        .withColumn(
            "analysis", explode(analysis_names.otherwise(lit(["tail_sensitivity"])))
        )
        .groupBy("analysis", col("frequency_type").alias("cohort"))
        .agg(*sum_columns(*COUNT_COLUMNS))
        .select("*", tallies.rate_per_payment())
    )
    return by_amount.unionByName(by_frequency)


def union_comparisons(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union comparisons keyed by analysis name into one DataFrame by `analysis` and `cohort`."""
    tagged_dfs = (
        result.select(
            lit(name).alias("analysis"),
            col(ANALYSES[name].cohort_column).alias("cohort"),
            *RATE_COLUMNS,
        )
        for name, result in results.items()
    )
    return union_all(*tagged_dfs)


def cohort_sort_key(cohort_column: str) -> Column:
    """Return a sort key that puts the baseline cohort first in reports."""
    return when(col(cohort_column) == BASELINE, 1).otherwise(2).alias("position")


def compute_risk_lift(comparisons: DataFrame) -> DataFrame:
    """Compute the ratio of the top cohort's laundering rate to the baseline's, per analysis."""
    rates = _pivot_cohorts(comparisons, {"rate_pct": "laundering_rate_pct"})
    return rates.withColumn("lift", lift(col("top_rate_pct"), col("other_rate_pct")))


def risk_report(comparisons: DataFrame) -> DataFrame:
    """Return dashboard metrics and display labels per analysis and cohort, baseline first."""
    rate = col("laundering_rate_pct")
    is_baseline = col("cohort") == BASELINE
    analysis_window = Window.partitionBy("analysis")
    top_rate = F.max(when(~is_baseline, rate)).over(analysis_window)
    baseline_rate = F.max(when(is_baseline, rate)).over(analysis_window)
    rate_labels = (
        when(col("analysis") == name, rate_label(rate, spec.label_places))
        for name, spec in ANALYSES.items()
    )
    # Shuffle the six rows into one partition once, for both the window and the sort.
    return (
        comparisons.repartition(1)
        .select(
            "analysis",
            "cohort",
            *RATE_COLUMNS,
            coalesce(*rate_labels).alias("rate_label"),
            lift(top_rate, baseline_rate).alias("lift"),
        )
        .orderBy(_analysis_sort_key(), cohort_sort_key("cohort"))
    )


def compute_lift_confidence_intervals(
    payments: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute each analysis's unrounded risk ratio and 95% confidence interval (log method)."""
    comparisons = build_comparisons(
        tallies.nullify_non_binary_labels(payments), cutoff, tiles
    )
    counts = _pivot_cohorts(
        comparisons, {"count": "label_count", "hits": "laundering_count"}
    )
    counts = counts.withColumns(
        {name: coalesce_zero(name) for name in counts.columns[1:]}
    )
    top_count, top_hits, other_count, other_hits = map(col, counts.columns[1:])
    has_hits = (top_hits > 0) & (other_hits > 0)
    ratio = (top_hits / top_count) / (other_hits / other_count)
    margin = _Z_95 * sqrt(
        (1 / top_hits - 1 / top_count) + (1 / other_hits - 1 / other_count)
    )
    return counts.withColumns(
        {
            "risk_ratio": when(has_hits, ratio),
            "ratio_low": when(has_hits, ratio * exp(-margin)),
            "ratio_high": when(has_hits, ratio * exp(margin)),
        }
    )


def compare_periods(
    account_days: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute each frequency cohort's laundering rate for the main period and all input dates."""

    def rate_where(condition: Column) -> Column:
        hits, total = (
            when(condition, col(c)) for c in ("laundering_count", "transaction_count")
        )
        return rate_pct(F.sum(hits), F.sum(total))

    return (
        cohorts.aggregate_frequency_cohorts(account_days, tiles, per=DATE)
        .groupBy("frequency_type", cohort_sort_key("frequency_type"))
        .agg(
            rate_where(col("transaction_date") < cutoff).alias("main_rate_pct"),
            rate_where(lit(True)).alias("all_dates_rate_pct"),
        )
        .orderBy("position")
    )


def select_report_cohorts(
    results: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Return both cohorts of each comparison in report order, accepting English or Chinese headers.

    A missing cohort has `is_present` set to false, or raises DataCheckError if `strict` is set.
    """
    # Cast explicitly, because an all-null column is inferred as string.
    types = dict(zip(RATE_COLUMNS, ("bigint", "bigint", "double")))
    cast_exprs = {
        column: col(column).cast(data_type) for column, data_type in types.items()
    }
    normalised = {
        name: result.withColumnsRenamed(CHINESE_HEADERS).withColumns(cast_exprs)
        for name, result in results.items()
    }
    comparisons = union_comparisons(normalised).withColumn("is_present", lit(True))
    expected_keys = [
        (name, cohort)
        for name in results
        for cohort in (BASELINE, ANALYSES[name].top_cohort)
    ]
    analysis_names, cohort_names = zip(*expected_keys)
    report = (
        constant_frame(
            comparisons.sparkSession, analysis=analysis_names, cohort=cohort_names
        )
        .join(comparisons, ["analysis", "cohort"], "left")
        .select(
            "analysis",
            "cohort",
            cohort_sort_key("cohort"),
            isnotnull("is_present").alias("is_present"),
            *RATE_COLUMNS,
        )
        .orderBy(_analysis_sort_key(), "position")
    )
    if strict and (missing := report.filter(~col("is_present")).first()):
        raise DataCheckError(f"{missing.analysis} has no cohort '{missing.cohort}'")
    return report


def build_risk_cube(payments: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Compute the laundering rate by currency, format and period, with all subtotals.

    Payments are pre-aggregated at the finest grain so they aren't replicated per grouping set.
    """
    dimensions = ("payment_currency", "payment_format", "period")
    return (
        payments.groupBy(*dimensions[:2], payment_period(cutoff))
        .agg(*tallies.count_payments())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *sum_columns(*COUNT_COLUMNS),
        )
        .select(
            "rollup_level", *dimensions, *RATE_COLUMNS[:2], tallies.rate_per_label()
        )
    )


def _analysis_sort_key() -> Column:
    return array_position(lit(list(ANALYSES)), col("analysis"))


def _pivot_cohorts(comparisons: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Pivot each metric into `top_<name>` and `other_<name>`, with a row for every analysis."""
    is_baseline = col("cohort") == BASELINE
    agg_exprs = (
        F.max(when(in_cohort, col(source_column))).alias(f"{cohort}_{name}")
        for cohort, in_cohort in (("top", ~is_baseline), ("other", is_baseline))
        for name, source_column in metrics.items()
    )
    all_analyses = constant_frame(comparisons.sparkSession, analysis=list(ANALYSES))
    return union_all(comparisons, all_analyses).groupBy("analysis").agg(*agg_exprs)

"""Batch lookups of payments by payer account and time period.

Joining inquiries to payments would pair every inquiry about a high-volume account with all its
payments. Instead, period boundaries are unioned into the account's timeline, and results are
derived from running totals.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from remitlens.functions.arithmetic import coalesce_zero
from remitlens.functions.fields import is_laundering
from remitlens.operators.frames import (
    conform_to_schema,
    constant_frame,
    explode_variants,
    union_all,
)
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.ranking import with_rank
from remitlens.operators.running import (
    RunningAggregate,
    running_max,
    reverse_running_min,
    running_sum,
    with_running_aggregates,
)
from remitlens.schema import INQUIRIES_SCHEMA, PAYER_KEY
from remitlens.sources.scratch import materialize

_OPENS, _CLOSES = 1, -1


def compute_inquiry_totals(inquiries: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each inquiry's payment count, laundering count, and first and last payment time."""
    counts_by_time = (
        _filter_to_inquiry_accounts(payments, inquiries)
        .groupBy(*PAYER_KEY, "transaction_time")
        .agg(count("*").alias("payments"), count_if(is_laundering()).alias("labelled"))
    )
    boundaries = _compute_timeline_aggregates(
        counts_by_time,
        inquiries,
        tie_break=[],
        payments_before=running_sum(col("payments")),
        labelled_before=running_sum(col("labelled")),
        time_before=running_max(col("transaction_time")),
        time_after=reverse_running_min(col("transaction_time")),
    ).filter(isnotnull("inquiry_id"))

    step = col("step")

    def sum_over_period(running_total: str) -> Column:
        return coalesce_zero(F.sum(-step * col(running_total)))

    def get_time_at_boundary(boundary: int, time_column: str) -> Column:
        return when(
            sum_over_period("payments_before") > 0,
            F.max(when(step == boundary, col(time_column))),
        )

    return (
        union_all(boundaries, inquiries.select("inquiry_id"))
        .groupBy("inquiry_id")
        .agg(
            sum_over_period("payments_before").alias("transaction_count"),
            sum_over_period("labelled_before").alias("labelled_count"),
            get_time_at_boundary(_OPENS, "time_after").alias("first_time"),
            get_time_at_boundary(_CLOSES, "time_before").alias("last_time"),
        )
    )


def extract_inquiry_payments(inquiries: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per payment that matches any inquiry, with the number of matches."""
    timeline = _compute_timeline_aggregates(
        _filter_to_inquiry_accounts(payments, inquiries),
        inquiries,
        tie_break=["transaction_id"],
        inquiry_count=running_sum(col("step")),
    )
    is_matched_payment = isnull("step") & (col("inquiry_count") > 0)
    return timeline.filter(is_matched_payment).select(
        *payments.columns, "inquiry_count"
    )


def build_account_statements(inquiries: DataFrame, payments: DataFrame) -> DataFrame:
    """Return matching payments, numbered chronologically per payer in `statement_line`.

    `running_paid` is the statement's running total per currency, null until the first non-null
    amount.
    """
    order = ["transaction_time", "transaction_id"]
    matched = materialize(
        extract_inquiry_payments(inquiries, payments).drop("inquiry_count")
    )
    numbered = materialize(with_rank(matched, PAYER_KEY, order, "statement_line"))
    running_paid = RunningAggregate(
        col("amount_paid"),
        F.sum,
        lambda left, right: coalesce(left + right, left, right),
    )
    statements = with_running_aggregates(
        numbered, [*PAYER_KEY, "payment_currency"], order, running_paid=running_paid
    )
    return statements.withColumn(
        "running_paid", col("running_paid").cast("decimal(30,2)")
    )


def create_single_inquiry(
    spark: SparkSession,
    bank: str,
    account: str,
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    """Create a one-row inquiries DataFrame. A `start` or `end` of None is unbounded."""
    values = (1, bank, account, start and start.isoformat(), end and end.isoformat())
    columns = {name: [value] for name, value in zip(INQUIRIES_SCHEMA, values)}
    return conform_to_schema(constant_frame(spark, **columns), INQUIRIES_SCHEMA)


def _filter_to_inquiry_accounts(payments: DataFrame, inquiries: DataFrame) -> DataFrame:
    accounts = materialize_lookup(inquiries.select(*PAYER_KEY).distinct())
    return payments.filter(isnotnull("transaction_time")).join(
        accounts, list(PAYER_KEY), "left_semi"
    )


def _compute_timeline_aggregates(
    payments: DataFrame,
    inquiries: DataFrame,
    tie_break: list[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Compute running aggregates over each account's payments and inquiry period boundaries.

    Boundary rows have an `inquiry_id` and a `step`. They sort before payments with the same
    timestamp, since a period includes its start and excludes its end.
    """
    is_not_empty = coalesce(col("period_start") < col("period_end"), lit(True))
    boundary_expr = explode_variants(
        {"step": lit(_OPENS), "end_time": "period_start"},
        {"step": lit(_CLOSES), "end_time": "period_end"},
    )
    boundaries = (
        inquiries.dropna(subset=PAYER_KEY)
        .filter(is_not_empty)
        .select("inquiry_id", *PAYER_KEY, boundary_expr)
    )
    is_unbounded_end = col("step").eqNullSafe(_CLOSES) & isnull("end_time")
    order = [
        is_unbounded_end,
        coalesce("end_time", "transaction_time"),
        isnull("step"),
        "inquiry_id",
    ]
    return with_running_aggregates(
        materialize(union_all(payments, boundaries)),
        PAYER_KEY,
        order + tie_break,
        **aggregates
    )

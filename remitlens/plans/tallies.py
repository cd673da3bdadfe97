"""The three additive counts used to compute every laundering rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from remitlens.functions.arithmetic import rate_pct
from remitlens.functions.fields import has_binary_label

# Payment count, non-null label count, and sum of labels (null if every label is null).
COUNT_COLUMNS = ("transaction_count", "label_count", "laundering_count")
DAILY_COUNT_COLUMNS = tuple(f"daily_{name}" for name in COUNT_COLUMNS)

RATE_COLUMNS = ("transaction_count", "laundering_count", "laundering_rate_pct")


def payment_count_exprs() -> dict[str, Column]:
    """Return expressions for one payment's contribution to each count."""
    label = col("is_laundering")
    return dict(
        zip(COUNT_COLUMNS, (lit(1), label.isNotNull().cast("int"), label.cast("int")))
    )


def account_day_count_exprs() -> dict[str, Column]:
    """Return expressions for an account-day's contribution to each count and `account_day_count`."""
    return {
        "account_day_count": lit(1),
        **dict(zip(COUNT_COLUMNS, map(col, DAILY_COUNT_COLUMNS))),
    }


def count_payments(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that compute the counts over payments."""
    return [
        F.sum(expr).alias(prefix + name) for name, expr in payment_count_exprs().items()
    ]


def rate_per_payment() -> Column:
    """Return the laundering rate over all payments: a ratio of sums, not a mean of rates."""
    return rate_pct(col("laundering_count"), col("transaction_count")).alias(
        RATE_COLUMNS[-1]
    )


def rate_per_label() -> Column:
    """Return the laundering rate over payments with a non-null label, i.e. the label mean."""
    return rate_pct(col("laundering_count"), col("label_count")).alias(RATE_COLUMNS[-1])


def nullify_non_binary_labels(payments: DataFrame) -> DataFrame:
    """Set labels other than 0 and 1 to null, so label counts are binomial trials and successes."""
    return payments.withColumn(
        "is_laundering", when(has_binary_label(), col("is_laundering"))
    )

"""Features shared by the models. None of them uses a label or an id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log2, lower, trim

from remitlens.operators.joins import materialize_lookup


def normalize_text(column_name: str) -> Column:
    """Trim and lowercase a string column."""
    return lower(trim(column_name))


def typical_amounts(payments: DataFrame) -> DataFrame:
    """Return the mean log2 amount for each `currency`, as `typical`."""
    by_currency = payments.groupBy(normalize_text("payment_currency").alias("currency"))
    # Quantize to integers so the sum is order-independent, which keeps training deterministic.
    return by_currency.agg((avg(floor(_log_amount() * 1000)) / 1000).alias("typical"))


def with_relative_amount(
    payments: DataFrame, currency_baselines: DataFrame
) -> DataFrame:
    """Add `relative_amount`: the log2 ratio to the currency's typical amount, null if unknown."""
    return (
        payments.withColumn("currency", normalize_text("payment_currency"))
        .join(materialize_lookup(currency_baselines), "currency", "left")
        .select(
            *payments.columns, (_log_amount() - col("typical")).alias("relative_amount")
        )
    )


def changes_currency() -> Column:
    """Return whether the receiving currency differs from the payment currency."""
    return normalize_text("payment_currency") != normalize_text("receiving_currency")


def _log_amount() -> Column:
    return log2(F.abs(col("amount_paid").cast("double")) + 0.01)

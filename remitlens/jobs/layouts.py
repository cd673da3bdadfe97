"""Copies of the payments that act as indexes, each laid out for one access pattern.

Each is range-partitioned and sorted rather than hash-partitioned by key, so that a skewed day,
account or currency is written and read by many tasks.
"""

from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from remitlens.functions.times import payment_date, time_literal
from remitlens.operators.frames import constant_frame, sum_columns
from remitlens.operators.ranking import top_n_per_group
from remitlens.plans.cohorts import BY_AMOUNT, CURRENCY
from remitlens.schema import PAYER_KEY, PAYMENTS_SCHEMA
from remitlens.sources.facts import FactTable
from remitlens.sources.tables import (
    AdditiveTable,
    StoredTable,
    range_partition_and_sort,
)

SENDER_BUCKETS_SETTING = "spark.remitlens.senderBuckets"


class TimeLayout(StoredTable):
    """Payments partitioned by date and sorted by time. Null timestamps get their own partition."""

    schema = {**PAYMENTS_SCHEMA, "transaction_date": "date"}
    partition_column = "transaction_date"

    def complete(self, df: DataFrame) -> DataFrame:
        return df.withColumn("transaction_date", payment_date())

    def arrange(self, df: DataFrame) -> DataFrame:
        return range_partition_and_sort(
            df, "transaction_date", "transaction_time", "transaction_id"
        )

    def between(
        self, start: date | datetime | None, end: date | datetime | None
    ) -> DataFrame:
        """Return payments from `start` (inclusive) to `end` (exclusive); None means unbounded."""
        time_col = col("transaction_time")
        date_col = col("transaction_date")
        df = self.read().filter(date_col.isNotNull())
        # Partition pruning requires a predicate on the date column itself.
        if start is not None:
            df = df.filter(
                (time_col >= time_literal(start))
                & (date_col >= time_literal(start).cast("date"))
            )
        if end is not None:
            df = df.filter(
                (time_col < time_literal(end)) & (date_col < time_literal(end))
            )
        return df


class SenderLayout(AdditiveTable):
    """Payments partitioned by payer hash bucket and sorted by payer and time.

    A payment removed from the fact table is retracted by a row with `copies` set to -1.
    """

    schema = {**PAYMENTS_SCHEMA, "copies": "int"}
    partition_column = "sender_bucket"
    partition_type = "int"

    @property
    def buckets(self) -> int:
        """The number of buckets, read from the session config and fixed at the first write."""
        return self.properties.get("buckets") or int(
            self.spark.conf.get(SENDER_BUCKETS_SETTING, "32")
        )

    def complete(self, df: DataFrame) -> DataFrame:
        return df if "copies" in df.columns else df.withColumn("copies", lit(1))

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*PAYMENTS_SCHEMA)
            .agg(*sum_columns("copies"))
            .filter("copies != 0")
        )

    def partition_value(self) -> Column:
        return pmod(F.hash(*PAYER_KEY), self.buckets)

    def arrange(self, df: DataFrame) -> DataFrame:
        return range_partition_and_sort(
            df, "sender_bucket", *PAYER_KEY, "transaction_time", "transaction_id"
        )

    def follow(self, facts: FactTable) -> None:
        """Sync with the fact table incrementally, or rebuild if its changes are unavailable."""
        synced_version = self.properties.get("fact_version")
        if (delta := facts.changes_since(synced_version)) is None:
            self.replace(facts.read(), fact_version=facts.version)
        elif synced_version != facts.version:
            self.add(delta, fact_version=facts.version)

    def payments(self, payers: DataFrame | None = None) -> DataFrame:
        """Return all payments, or only those in the buckets that `payers` hash to."""
        return self.read(None if payers is None else self.partitions_of(payers)).drop(
            "copies"
        )

    def of_account(self, bank: str, account: str) -> DataFrame:
        """Return one account's payments in time order, reading only its bucket's matching files."""
        payer = constant_frame(self.spark, from_bank=[bank], from_account=[account])
        is_payer = (col("from_bank") == bank) & (col("from_account") == account)
        return (
            self.payments(payer)
            .filter(is_payer)
            .orderBy("transaction_time", "transaction_id")
        )

    def _commit(self, data_paths: list[str], properties: dict[str, Any]) -> None:
        super()._commit(data_paths, {**properties, "buckets": self.buckets})


class AmountLayout(StoredTable):
    """The four columns that amount analyses need, sorted by currency and descending amount."""

    schema = {
        name: PAYMENTS_SCHEMA[name]
        for name in (
            "transaction_id",
            "payment_currency",
            "amount_paid",
            "is_laundering",
        )
    }

    def arrange(self, df: DataFrame) -> DataFrame:
        return range_partition_and_sort(
            df, *CURRENCY, desc("amount_paid"), "transaction_id"
        )

    def at_least(self, currency: str, min_amount: Decimal) -> DataFrame:
        """Return a currency's payments of at least `min_amount`, skipping files via statistics."""
        return self.read().filter(
            (col("payment_currency") == currency) & (col("amount_paid") >= min_amount)
        )

    def largest(self, limit: int) -> DataFrame:
        """Return the `limit` largest payments per currency, with their `amount_rank`."""
        top_payments = top_n_per_group(
            self.read(), CURRENCY, BY_AMOUNT.order, limit, "amount_rank"
        )
        return top_payments.withColumn("amount_rank", col("amount_rank").cast("int"))

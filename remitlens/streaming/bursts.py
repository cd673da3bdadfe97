"""Streaming sessionization to detect bursts of rapid payments from one account."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from remitlens.errors import TableStateError
from remitlens.functions.fields import is_laundering
from remitlens.functions.times import floor_time, minutes
from remitlens.operators.frames import sum_columns
from remitlens.schema import PAYER_KEY, TIME_TYPE
from remitlens.sources.tables import AdditiveTable
from remitlens.streaming.batches import StreamPosition, start_foreach_batch


class BurstTable(AdditiveTable):
    """Payment sessions per account. Short ones are retained because late data may extend them."""

    schema = {
        "from_bank": "string",
        "from_account": "string",
        "first_time": TIME_TYPE,
        "last_time": TIME_TYPE,
        "transaction_count": "bigint",
        "labelled_count": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int | None = None):
        """A gap over `gap_minutes` ends a session. Defaults to the stored value, or 30 if unset."""
        super().__init__(spark, path)
        self.gap_minutes = self.properties.get("gap_minutes", gap_minutes or 30)
        if gap_minutes not in (None, self.gap_minutes):
            raise TableStateError(
                f"{path} holds runs with gaps of up to {self.gap_minutes} minutes"
            )

    def combine(self, df: DataFrame) -> DataFrame:
        return _merge_sessions(df, self.gap_minutes)

    def bursts(self, min_payments: int = 3) -> DataFrame:
        """Return the sessions with at least `min_payments` payments."""
        return self.read().filter(col("transaction_count") >= min_payments)


def maintain_bursts(
    payments: DataFrame, table: BurstTable, every: str | None = None
) -> StreamingQuery:
    """Extend and merge sessions as payments arrive, with no limit on lateness."""

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        if position.is_new_to(table):
            gap = table.gap_minutes
            table.add(
                _preaggregate_sessions(batch_df, gap),
                gap_minutes=gap,
                **position.properties,
            )

    return start_foreach_batch(payments, table, process_batch, every)


def _preaggregate_sessions(payments: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate payments into `gap_minutes` buckets, reducing each account to a few rows a day."""
    return (
        payments.dropna(subset=["transaction_time", *PAYER_KEY])
        .groupBy(*PAYER_KEY, floor_time(col("transaction_time"), gap_minutes))
        .agg(
            *_time_range_aggs("transaction_time", "transaction_time"),
            count("*").alias("transaction_count"),
            count_if(is_laundering()).alias("labelled_count"),
        )
        .select(*BurstTable.schema)
    )


def _merge_sessions(sessions_df: DataFrame, gap_minutes: int) -> DataFrame:
    payer_window = Window.partitionBy(*PAYER_KEY).orderBy("first_time")
    prev_end = F.max("last_time").over(
        payer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "follows_gap", col("first_time") > prev_end + minutes(gap_minutes)
        )
        .withColumn("run_no", count_if("follows_gap").over(payer_window))
        .groupBy(*PAYER_KEY, "run_no")
        .agg(
            *_time_range_aggs("first_time", "last_time"),
            *sum_columns("transaction_count", "labelled_count"),
        )
    )


def _time_range_aggs(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_time"), F.max(end_col).alias("last_time")]

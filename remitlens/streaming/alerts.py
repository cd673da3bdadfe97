"""Streaming alerts for large payments, using thresholds computed from historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from remitlens.defaults import TILES
from remitlens.plans.cleaning import parse_valid_payments
from remitlens.plans.cohorts import CURRENCY, compute_large_payment_thresholds
from remitlens.schema import AMOUNT_TYPE, TIME_TYPE, to_ddl
from remitlens.sources.tables import StoredTable
from remitlens.streaming.batches import with_trigger

ALERTS_SCHEMA = {
    "row_id": "bigint",
    "transaction_time": TIME_TYPE,
    "from_bank": "string",
    "from_account": "string",
    "payment_currency": "string",
    "amount_paid": AMOUNT_TYPE,
    "threshold": AMOUNT_TYPE,
}


class ThresholdTable(StoredTable):
    """The large-payment threshold for each currency."""

    schema = {"payment_currency": "string", "threshold": AMOUNT_TYPE}


def start_alert_stream(
    raw_df: DataFrame,
    history_df: DataFrame,
    folder: str,
    tiles: int = TILES,
    every: str | None = None,
) -> StreamingQuery:
    """Validate a stream of raw payments and append an alert for each at or above its threshold.

    Thresholds are computed from `history_df` on first start and persisted, so restarts reuse the
    same values. Spark's file sink guarantees exactly-once output.
    """
    thresholds = ThresholdTable(history_df.sparkSession, f"{folder}/thresholds")
    if not thresholds.exists:
        thresholds.replace(compute_large_payment_thresholds(history_df, tiles))
    alerts_df = (
        parse_valid_payments(raw_df, keep=["row_id"])
        .join(thresholds.read(), CURRENCY)
        .filter(col("amount_paid") >= col("threshold"))
        .select(*ALERTS_SCHEMA)
    )
    writer = alerts_df.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    return with_trigger(writer, every).start(f"{folder}/alerts")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed alerts."""
    return spark.read.schema(to_ddl(ALERTS_SCHEMA)).parquet(f"{folder}/alerts")

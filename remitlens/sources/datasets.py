"""Readers for input tables, each a Parquet file or directory at `<data_dir>/<table>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens import schema
from remitlens.functions.times import filter_from_date
from remitlens.sources.delivery import file_stream_options
from remitlens.sources.facts import FactTable
from remitlens.sources.filesystem import Location

FACT_TABLE = "transactions"

TABLE_SCHEMAS = {
    "bank_transactions": schema.PAYMENTS_SCHEMA,
    "raw_payments": schema.RAW_PAYMENTS_SCHEMA,
    "payment_lines": schema.LINES_SCHEMA,
    "transaction_changes": schema.CHANGES_SCHEMA,
    "account_inquiries": schema.INQUIRIES_SCHEMA,
    "exchange_rates": schema.QUOTES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schema.to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the directory contains a fact table."""
    return Location(spark, f"{data_dir}/{FACT_TABLE}").exists()


def read_payments(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read payments from the fact table if there is one, otherwise from `bank_transactions`.

    If `since` is given, return only payments on or after that date.
    """
    if is_warehouse(spark, data_dir):
        payments_df = FactTable(spark, f"{data_dir}/{FACT_TABLE}").read()
    else:
        payments_df = read_table(spark, data_dir, "bank_transactions")
    return (filter_from_date(payments_df, since) if since else payments_df).select(
        *schema.PAYMENTS_SCHEMA
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(schema.to_ddl(TABLE_SCHEMAS[name]))
    # A file stream source rejects a path to a single file, but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.options(**file_stream_options(files_per_batch)).parquet(pattern)

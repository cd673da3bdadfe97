"""Individual ingestion and storage steps, runnable in isolation for inspection or benchmarking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitlens.defaults import CUTOFF
from remitlens.functions.fields import parse_field
from remitlens.jobs.load import FILE_ORDER, assign_transaction_ids
from remitlens.jobs.sample import take_first_data_lines, require_row_count
from remitlens.jobs.warehouse import Warehouse
from remitlens.plans import cleaning
from remitlens.queries import sql_parts as sql
from remitlens.schema import FIELDS, PAYMENTS_SCHEMA
from remitlens.sources.catalog import CatalogTable, generate_temp_name
from remitlens.sources.datasets import read_payments, read_table
from remitlens.sources.scratch import materialize, create_scratch_folder

_PREVIEW_LINES = 5


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five data lines of the input, for inspection before loading."""
    return take_first_data_lines(
        read_table(spark, data_dir, "payment_lines"), _PREVIEW_LINES
    )


PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS position, line_text
FROM {sql.DATA_LINES} QUALIFY position <= 5"""


def named_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split data lines into 11 string columns named by position, ignoring the header."""
    lines = read_table(spark, data_dir, "payment_lines").filter(cleaning.is_data_line())
    return cleaning.split_fields(lines).select(*FILE_ORDER, *FIELDS)


NAMED_FIELDS_SQL = f"SELECT file_name, line_no, {sql.FIELD_LIST} FROM {sql.SPLIT_LINES}"


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp with its parsed value."""
    return _read_parsed_field(spark, data_dir, "transaction_time")


PARSED_TIMES_SQL = f"""
SELECT row_id, transaction_time, {sql.cast_field("transaction_time")} AS parsed FROM raw_payments"""


def parsed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw label with its parsed value."""
    return _read_parsed_field(spark, data_dir, "is_laundering")


PARSED_LABELS_SQL = f"""
SELECT row_id, is_laundering, {sql.cast_field("is_laundering")} AS parsed FROM raw_payments"""


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw paid amount with its parsed value."""
    return _read_parsed_field(spark, data_dir, "amount_paid")


PARSED_AMOUNTS_SQL = f"""
SELECT row_id, amount_paid, {sql.cast_field("amount_paid")} AS parsed FROM raw_payments"""


def storable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the valid raw payments through a table that enforces types and constraints."""
    table = CatalogTable(spark, generate_temp_name(), "transactions")
    table.create(str(create_scratch_folder(spark)))
    table.append(
        _read_valid_payments(spark, data_dir).withColumnRenamed(
            "row_id", "transaction_id"
        )
    )
    return table.read()


STORABLE_PAYMENTS_SQL = f"""
SELECT row_id AS transaction_id, {sql.FIELD_LIST} FROM {sql.CLEANED_RAW} WHERE is_valid"""


def judged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's validation result, checking that parsing preserves the row count."""
    lines = read_table(spark, data_dir, "payment_lines").filter(cleaning.is_data_line())
    validation_results = cleaning.parse_lines(lines).select(*FILE_ORDER, "reason")
    return require_row_count(validation_results, lines.count())


JUDGED_LINES_SQL = f"SELECT file_name, line_no, reason FROM {sql.PARSED_LINES}"


def line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to data lines in file order, starting at 1."""
    lines = read_table(spark, data_dir, "payment_lines").filter(cleaning.is_data_line())
    return assign_transaction_ids(lines.select(*FILE_ORDER), FILE_ORDER)


LINE_IDS_SQL = f"""
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS transaction_id
FROM {sql.DATA_LINES}"""


def stored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments to a fact table and read them back."""
    fact_table = Warehouse.temporary(spark).facts()
    fact_table.append(read_payments(spark, data_dir))
    return fact_table.read().select(*PAYMENTS_SCHEMA)


STORED_PAYMENTS_SQL = "FROM bank_transactions"


def appended_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after appending the valid raw payments with new ids."""
    fact_table = Warehouse.temporary(spark).facts()
    fact_table.append(read_payments(spark, data_dir))
    new_payments = materialize(_read_valid_payments(spark, data_dir))
    fact_table.append(
        assign_transaction_ids(new_payments, ["row_id"], fact_table.highest_id() + 1)
    )
    return fact_table.read().select("transaction_id", *FIELDS)


APPENDED_PAYMENTS_SQL = f"""
FROM bank_transactions
UNION ALL
SELECT (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
       + row_number() OVER (ORDER BY row_id), {sql.FIELD_LIST}
FROM {sql.CLEANED_RAW} WHERE is_valid"""


def main_period_payments(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Read payments before the cutoff from the time layout, pruning later dates."""
    layout = Warehouse.temporary(spark).by_time()
    layout.replace(read_payments(spark, data_dir))
    return layout.between(None, cutoff)


MAIN_PERIOD_PAYMENTS_SQL = (
    f"SELECT *, {sql.DAY} FROM bank_transactions WHERE {sql.IS_MAIN}"
)


def tail_period_payments(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Read payments on or after the cutoff from the time layout, pruning earlier dates."""
    layout = Warehouse.temporary(spark).by_time()
    layout.replace(read_payments(spark, data_dir))
    return layout.between(cutoff, None)


TAIL_PERIOD_PAYMENTS_SQL = (
    f"SELECT *, {sql.DAY} FROM bank_transactions WHERE {sql.IS_TAIL}"
)


def _read_parsed_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "raw_payments")
    return raw_df.select(
        "row_id", field, parse_field(field, col(field)).alias("parsed")
    )


def _read_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_valid_payments(
        read_table(spark, data_dir, "raw_payments"), keep=["row_id"]
    )

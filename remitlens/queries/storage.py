"""Jobs that write payments to various formats and layouts, then read back the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens.defaults import CUTOFF, SAMPLE_SIZE
from remitlens.functions.times import payment_period
from remitlens.jobs import analytics_layer
from remitlens.jobs.sample import read_sample, write_sample
from remitlens.jobs.summary import build_summary
from remitlens.jobs.warehouse import Warehouse
from remitlens.plans.account_days import summarise_collated
from remitlens.plans.accounts import with_payment_no
from remitlens.plans.cleaning import (
    format_as_source_text,
    filter_within_text_limits,
    is_data_line,
)
from remitlens.queries import sql_parts as sql
from remitlens.schema import (
    ACCOUNT_DAYS_SCHEMA,
    FIELDS,
    PAYMENTS_SCHEMA,
    MAX_STRING_LENGTHS,
)
from remitlens.sources.catalog import CatalogTable, create_database, generate_temp_name
from remitlens.sources.database import Database, DatabaseTable
from remitlens.sources.datasets import read_payments, read_table
from remitlens.sources.exports import export_csv, read_export
from remitlens.sources.scratch import create_scratch_folder

# For inputs under seven million lines, the sample size is one seventh of the line count.
_LINES_PER_SAMPLED_LINE = 7
_ROWS_FETCHED_PER_GROUP = 100


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the first seventh of the data lines, up to a million, as the development sample."""
    lines = read_table(spark, data_dir, "payment_lines")
    folder = str(create_scratch_folder(spark))
    target_size = -(-lines.filter(is_data_line()).count() // _LINES_PER_SAMPLED_LINE)
    write_sample(lines, folder, min(SAMPLE_SIZE, target_size))
    return read_sample(spark, folder)


HEAD_SAMPLE_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS position, line_text FROM {sql.DATA_LINES}
QUALIFY position <= least(1000000, (count(*) OVER () + 6) // 7)"""


def create_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database and its fact table, load the payments, and describe the table.

    Creation runs again after the load to check that it is idempotent.
    """
    database = generate_temp_name()
    location = str(create_scratch_folder(spark))
    table = CatalogTable(spark, database, "transactions")
    table.create(location)
    table.append(filter_within_text_limits(read_payments(spark, data_dir)))
    table.create(location)
    return table.describe()


CREATE_FACT_TABLE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
           {MAX_STRING_LENGTHS.get(name, "NULL")}::INT AS max_length, count({name}) AS filled_count
    FROM bank_transactions WHERE {sql.WITHIN_TEXT_LIMITS}"""
    for position, (name, data_type) in enumerate(PAYMENTS_SCHEMA.items(), 1)
)


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments to a new database table and read them back.

    Uses the database configured in the environment, falling back to an embedded one.
    """
    database = Database.from_environment() or Database.embedded(spark)
    table = DatabaseTable(spark, database, generate_temp_name())
    table.create()
    table.append(filter_within_text_limits(read_payments(spark, data_dir)))
    return table.read()


DATABASE_ROUND_TRIP_SQL = f"FROM bank_transactions WHERE {sql.WITHIN_TEXT_LIMITS}"


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payments as CSV in the source format, and read the fields back as strings."""
    formatted_payments = format_as_source_text(read_payments(spark, data_dir))
    folder = str(create_scratch_folder(spark))
    export_csv(formatted_payments, folder)
    return read_export(spark, folder, formatted_payments.schema)


CSV_EXPORT_SQL = f"""
SELECT transaction_id, strftime(transaction_time, '%Y/%m/%d %H:%M') AS transaction_time,
       {", ".join(f"nullif({name}::VARCHAR, '') AS {name}" for name in FIELDS[1:])}
FROM bank_transactions"""


def daily_account_stats(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Store the main-period account-day summary as a catalog table, and read it back by name."""
    warehouse = Warehouse.temporary(spark, database=generate_temp_name())
    create_database(spark, warehouse.database, warehouse.path("catalog"))
    summary = warehouse.summary()
    build_summary(read_payments(spark, data_dir), summary, cutoff)
    return spark.table(summary.name).select(*ACCOUNT_DAYS_SCHEMA)


DAILY_ACCOUNT_STATS_SQL = f"FROM {sql.account_days(sql.IS_MAIN)}"


def daily_account_stats_collated(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the account-day summary with case- and accent-insensitive bank and account keys."""
    return summarise_collated(read_payments(spark, data_dir), cutoff)


DAILY_ACCOUNT_STATS_COLLATED_SQL = f"""
SELECT {sql.DAY}, min(p.from_bank) AS from_bank, min(p.from_account) AS from_account,
       count(*) AS daily_transaction_count, sum(is_laundering)::BIGINT AS daily_laundering_count
FROM bank_transactions p WHERE {sql.IS_MAIN}
GROUP BY 1, lower(strip_accents(p.from_bank)), lower(strip_accents(p.from_account))"""


def layout_by_time(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Store the payments by day and time, and return them with their date and period."""
    layout = Warehouse.temporary(spark).by_time()
    layout.replace(read_payments(spark, data_dir))
    return layout.read().select("*", payment_period(cutoff))


LAYOUT_BY_TIME_SQL = (
    f"SELECT *, {sql.DAY}, {sql.PERIOD} AS period FROM bank_transactions"
)


def layout_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payments by payer and time, and return them with a per-payer sequence number."""
    layout = Warehouse.temporary(spark).by_sender()
    layout.replace(read_payments(spark, data_dir))
    return with_payment_no(layout.payments())


LAYOUT_BY_SENDER_SQL = """
SELECT *, row_number() OVER (PARTITION BY from_bank, from_account
                             ORDER BY transaction_time NULLS FIRST, transaction_id) AS payment_no
FROM bank_transactions"""


def layout_by_currency_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payments by currency and descending amount, and return the top 100 per currency."""
    layout = Warehouse.temporary(spark).by_currency_amount()
    layout.replace(read_payments(spark, data_dir))
    return layout.largest(_ROWS_FETCHED_PER_GROUP)


LAYOUT_BY_CURRENCY_AMOUNT_SQL = f"""
SELECT transaction_id, payment_currency, amount_paid, is_laundering,
       (row_number() OVER ({sql.BY_AMOUNT}))::INT AS amount_rank
FROM bank_transactions QUALIFY amount_rank <= 100"""


def layout_by_daily_frequency(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Store the summary by date and descending count, and return the top 100 accounts per day."""
    summary = Warehouse.temporary(spark).summary()
    build_summary(read_payments(spark, data_dir), summary, cutoff)
    return summary.busiest(_ROWS_FETCHED_PER_GROUP)


LAYOUT_BY_DAILY_FREQUENCY_SQL = f"""
SELECT *, (row_number() OVER ({sql.BY_FREQUENCY}))::INT AS frequency_rank
FROM {sql.account_days(sql.IS_MAIN)} QUALIFY frequency_rank <= 100"""


def build_analytics_layer(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the summary and all layouts, and return row, payment and laundering counts for each."""
    payments = read_payments(spark, data_dir)
    return analytics_layer.build_analytics_layer(
        payments, Warehouse.temporary(spark), cutoff
    )


BUILD_ANALYTICS_LAYER_SQL = f"""
SELECT unnest(['by_time', 'by_sender', 'by_currency_amount']) AS access_path, count(*) AS row_count,
       {sql.COUNTS}
FROM bank_transactions
UNION ALL
SELECT 'by_daily_frequency', count(*), coalesce(sum(daily_transaction_count), 0)::BIGINT,
       sum(daily_laundering_count)::BIGINT
FROM {sql.account_days(sql.IS_MAIN)}"""

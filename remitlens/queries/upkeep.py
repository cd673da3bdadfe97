"""Maintenance jobs that update the stored fact table or its summary table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from remitlens.jobs import corrections, load
from remitlens.jobs.compaction import compact_facts
from remitlens.jobs.summary import SummaryTable, build_summary, refresh_summary
from remitlens.jobs.warehouse import Warehouse
from remitlens.operators.frames import union_all
from remitlens.operators.joins import join_null_safe
from remitlens.plans.cleaning import parse_valid_lines
from remitlens.queries import sql_parts as sql
from remitlens.schema import PAYMENTS_SCHEMA
from remitlens.sources import catalog, scratch
from remitlens.sources.datasets import read_payments, read_table
from remitlens.sources.facts import FactTable


def resume_partial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw payments missing from the fact table and return them with their ids."""
    raw_df = read_table(spark, data_dir, "raw_payments")
    return load.resume_partial_load(raw_df, _build_fact_table(spark, data_dir)).appended


RESUME_PARTIAL_LOAD_SQL = f"""
WITH delivered AS (
    SELECT *, row_number() OVER (PARTITION BY {sql.FIELD_LIST} ORDER BY row_id) AS copy_no
    FROM {sql.CLEANED_RAW} WHERE is_valid),
held AS (SELECT {sql.FIELD_LIST}, count(*) AS copies FROM bank_transactions GROUP BY ALL)
SELECT row_id, (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
               + row_number() OVER (ORDER BY row_id) AS transaction_id, {sql.FIELD_LIST}
FROM delivered LEFT JOIN held USING ({sql.FIELD_LIST}) WHERE copy_no > coalesce(copies, 0)"""


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid input lines into the summary and return each row with its merge action."""
    parsed_df = parse_valid_lines(read_table(spark, data_dir, "payment_lines"))
    return refresh_summary(
        _build_summary_table(spark, data_dir), parsed_df, "payment_lines"
    )


SUMMARY_REFRESH_SQL = f"""
SELECT {sql.DAY}, from_bank, from_account, count(*) AS daily_transaction_count,
       sum(is_laundering)::BIGINT AS daily_laundering_count,
       CASE count(line_no) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
       END AS merge_action
FROM (FROM bank_transactions UNION ALL BY NAME FROM {sql.VALID_LINES})
WHERE {sql.IS_MAIN} GROUP BY 1, 2, 3"""


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the fact table and return the full table."""
    fact_table = _build_fact_table(spark, data_dir)
    corrections.apply_changes(
        fact_table, read_table(spark, data_dir, "transaction_changes")
    )
    return fact_table.read().select(*PAYMENTS_SCHEMA, "change_id")


APPLY_CHANGES_SQL = f"FROM {sql.corrected('bank_transactions')}"


def summary_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the summary table and return the account-days that changed."""
    log_name = "transaction_changes"
    payments_df = read_payments(spark, data_dir)
    changes_df = read_table(spark, data_dir, log_name)
    return corrections.apply_summary_corrections(
        _build_summary_table(spark, data_dir), payments_df, changes_df, log_name
    )


SUMMARY_CORRECTIONS_SQL = f"""
SELECT {sql.DAY}, from_bank, from_account,
       count(*) FILTER (is_old) AS old_transaction_count,
       (sum(is_laundering) FILTER (is_old))::BIGINT AS old_laundering_count,
       count(*) FILTER (NOT is_old) AS new_transaction_count,
       (sum(is_laundering) FILTER (NOT is_old))::BIGINT AS new_laundering_count
FROM (SELECT *, true AS is_old FROM bank_transactions
      UNION ALL BY NAME SELECT *, false AS is_old FROM ({APPLY_CHANGES_SQL}))
WHERE {sql.IS_MAIN} GROUP BY 1, 2, 3
HAVING old_transaction_count <> new_transaction_count
    OR old_laundering_count IS DISTINCT FROM new_laundering_count"""


def fact_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fact table via its catalog view: initially, after a load and after changes."""
    warehouse = Warehouse.temporary(spark, database=catalog.generate_temp_name())
    catalog.create_database(spark, warehouse.database, warehouse.path("catalog"))
    fact_table = warehouse.facts()

    def snapshot_stats(stage: str) -> DataFrame:
        stats_df = catalog.compute_label_stats(spark, fact_table.name)
        return scratch.materialize(stats_df.select(lit(stage).alias("stage"), "*"))

    fact_table.append(read_payments(spark, data_dir))
    stored_stats_df = snapshot_stats("stored")
    load.load_lines(read_table(spark, data_dir, "payment_lines"), fact_table)
    loaded_stats_df = snapshot_stats("loaded")
    corrections.apply_changes(
        fact_table, read_table(spark, data_dir, "transaction_changes")
    )
    return union_all(stored_stats_df, loaded_stats_df, snapshot_stats("corrected"))


_ID_RANGE_SQL = "min(transaction_id) AS first_id, max(transaction_id) AS last_id"
_STAGE_RELATIONS = {
    "stored": "bank_transactions",
    "loaded": sql.LOADED,
    "corrected": sql.UPDATED,
}

FACT_TABLE_BY_NAME_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, is_laundering, count(*) AS transaction_count, {_ID_RANGE_SQL},
           min(transaction_time) AS earliest_time, max(transaction_time) AS latest_time
    FROM {relation} GROUP BY is_laundering"""
    for stage, relation in _STAGE_RELATIONS.items()
)


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a loaded and corrected fact table, then count current and on-disk rows per date."""
    fact_table = _build_fact_table(spark, data_dir)
    load.load_lines(read_table(spark, data_dir, "payment_lines"), fact_table)
    corrections.apply_changes(
        fact_table, read_table(spark, data_dir, "transaction_changes")
    )
    compact_facts(fact_table)
    current_by_date, stored_by_date = (
        df.groupBy("transaction_date")
        for df in (fact_table.read(), fact_table.rows_on_disk())
    )
    current_stats_df = current_by_date.agg(
        count("*").alias("transaction_count"),
        F.sum("is_laundering").alias("laundering_count"),
        F.min("transaction_id").alias("first_id"),
        F.max("transaction_id").alias("last_id"),
    )
    stored_counts_df = stored_by_date.agg(count("*").alias("stored_row_count"))
    return join_null_safe(current_stats_df, stored_counts_df, ["transaction_date"])


COMPACT_FACT_TABLE_SQL = f"""
SELECT {sql.DAY}, {sql.COUNTS}, {_ID_RANGE_SQL}, count(*) AS stored_row_count
FROM {sql.UPDATED} GROUP BY 1"""


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requested account statements from a by-sender table synced with corrections."""
    warehouse = Warehouse.temporary(spark)
    fact_table = warehouse.facts()
    fact_table.append(read_payments(spark, data_dir))
    warehouse.by_sender().follow(fact_table)
    corrections.apply_changes(
        fact_table, read_table(spark, data_dir, "transaction_changes")
    )
    return warehouse.statements(read_table(spark, data_dir, "account_inquiries"))


ACCOUNT_STATEMENTS_SQL = f"""
SELECT transaction_id, {sql.FIELD_LIST},
       row_number() OVER (PARTITION BY from_bank, from_account
                          ORDER BY transaction_time, transaction_id) AS statement_line,
       (sum(amount_paid) OVER (PARTITION BY from_bank, from_account, payment_currency
            ORDER BY transaction_time, transaction_id))::DECIMAL(30, 2) AS running_paid
FROM {sql.corrected("bank_transactions")} p
WHERE {sql.HAS_TIME} AND EXISTS (
    FROM account_inquiries i WHERE i.from_bank = p.from_bank AND i.from_account = p.from_account
    AND coalesce(period_start <= transaction_time, true)
    AND coalesce(transaction_time < period_end, true))"""


def _build_fact_table(spark: SparkSession, data_dir: str) -> FactTable:
    fact_table = Warehouse.temporary(spark).facts()
    fact_table.append(read_payments(spark, data_dir))
    return fact_table


def _build_summary_table(spark: SparkSession, data_dir: str) -> SummaryTable:
    summary_table = Warehouse.temporary(spark).summary()
    build_summary(read_payments(spark, data_dir), summary_table)
    return summary_table

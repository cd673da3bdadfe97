"""Data quality checks on source files before loading and on the fact table after loading."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens.defaults import CUTOFF
from remitlens.plans import cleaning, profiles, repeats
from remitlens.queries import sql_parts as sql
from remitlens.schema import FIELDS, MAX_STRING_LENGTHS
from remitlens.sources.datasets import read_payments, read_table


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw payment's fields to their types and flag whether all of them are valid."""
    return cleaning.clean_payments(
        read_table(spark, data_dir, "raw_payments"), keep=["row_id"]
    )


CLEAN_PAYMENTS_SQL = f"FROM {sql.CLEANED_RAW}"


def field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw field that violate the fact table's constraints."""
    return cleaning.count_field_violations(read_table(spark, data_dir, "raw_payments"))


FIELD_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, count(typed) AS valid_count,
           count(*) FILTER (coalesce({name}, '') = '') AS missing_count,
           count(*) FILTER ({name} <> '' AND typed IS NULL) AS invalid_count,
           min(row_id) FILTER (typed IS NULL) AS first_bad_row_id
    FROM (SELECT *, {sql.cast_field(name)} AS typed FROM raw_payments)"""
    for name in FIELDS
)


def amount_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision lost per currency by rounding amounts to two decimal places."""
    return cleaning.compute_amount_rounding_loss(
        read_table(spark, data_dir, "raw_payments")
    )


AMOUNT_ROUNDING_LOSS_SQL = rf"""
WITH amounts AS (
    SELECT payment_currency, {sql.cast_field("amount_paid")} AS kept,
           try_cast(regexp_replace(amount_paid, '(\.\d{{8}})\d+', '\1') AS DECIMAL(28, 8)) AS given
    FROM raw_payments)
SELECT payment_currency, count(*) AS transaction_count,
       count(*) FILTER (kept <> given) AS changed_count,
       count(*) FILTER (kept = 0 AND given <> 0) AS zeroed_count,
       sum(kept - given)::DECIMAL(28, 8) AS net_change
FROM amounts WHERE kept IS NOT NULL GROUP BY 1"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source files whose data lines duplicate those of another file."""
    return repeats.find_redelivered_files(read_table(spark, data_dir, "payment_lines"))


REDELIVERED_FILES_SQL = f"""
WITH contents AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS texts FROM {sql.DATA_LINES} GROUP BY 1),
firsts AS (SELECT *, min(file_name) OVER (PARTITION BY texts) AS first_file FROM contents)
SELECT file_name, coalesce(len(texts), 0) AS line_count,
       coalesce(first_file, file_name) AS original_file, original_file <> file_name AS is_repeat
FROM (SELECT DISTINCT file_name FROM payment_lines) LEFT JOIN firsts USING (file_name)"""


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count, label sum, and earliest and latest timestamps."""
    return profiles.load_profile(read_payments(spark, data_dir))


LOAD_PROFILE_SQL = f"""
SELECT {sql.COUNTS}, min(transaction_time) AS earliest_time, max(transaction_time) AS latest_time
FROM bank_transactions"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per label value."""
    return profiles.compute_label_distribution(read_payments(spark, data_dir))


LABEL_DISTRIBUTION_SQL = """
SELECT is_laundering, count(*) AS transaction_count FROM bank_transactions GROUP BY 1
ORDER BY 1 NULLS FIRST"""


def period_profile(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return payment and laundering counts for the main and tail periods."""
    return profiles.period_profile(read_payments(spark, data_dir), cutoff)


PERIOD_PROFILE_SQL = f"""
SELECT {sql.PERIOD} AS period, {sql.COUNTS}
FROM bank_transactions WHERE {sql.HAS_TIME} GROUP BY 1"""


def sparse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volumes, flagging sparse days and those in the sparse tail."""
    return profiles.flag_sparse_days(read_payments(spark, data_dir))


SPARSE_DAYS_SQL = f"""
WITH days AS (
    SELECT {sql.DAY}, {sql.COUNTS}, 10 * count(*) < max(count(*)) OVER () AS is_sparse
    FROM bank_transactions WHERE {sql.HAS_TIME} GROUP BY 1)
SELECT *, transaction_date > (SELECT max(transaction_date) FROM days WHERE NOT is_sparse) AS in_tail
FROM days"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's missing values, distinct values and string lengths."""
    return profiles.profile_columns(read_payments(spark, data_dir))


_TEXT_METRICS = """,
    count(*) FILTER (v = '') AS empty_count,
    count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count,
    max(length(v))::INT AS max_length"""

COLUMN_PROFILE_SQL = " UNION ALL BY NAME ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(v) AS null_count,
           count(DISTINCT v) AS distinct_count {_TEXT_METRICS if name in MAX_STRING_LENGTHS else ""}
    FROM (SELECT {name} AS v FROM bank_transactions)""" for name in FIELDS)


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ID ranges missing from the fact table."""
    return profiles.find_id_gaps(read_payments(spark, data_dir))


ID_GAPS_SQL = """
SELECT transaction_id AS previous_id, lead(transaction_id) OVER ids AS next_id,
       lead(transaction_id) OVER ids - transaction_id - 1 AS missing_count,
       row_number() OVER ids AS rows_before
FROM bank_transactions WINDOW ids AS (ORDER BY transaction_id) QUALIFY missing_count > 0"""


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily counts and delays of payments loaded out of event-time order."""
    return profiles.summarise_late_payments(read_payments(spark, data_dir))


LATE_PAYMENTS_SQL = f"""
WITH delays AS (
    SELECT {sql.DAY}, (epoch_us(max(transaction_time) OVER (ORDER BY transaction_id))
                       - epoch_us(transaction_time)) // 60000000 AS delay
    FROM bank_transactions WHERE {sql.HAS_TIME})
SELECT transaction_date, count(*) AS transaction_count, count(*) FILTER (delay > 0) AS late_count,
       count(*) FILTER (delay > 60) AS over_hour_count,
       count(*) FILTER (delay > 1440) AS over_day_count, max(delay) AS max_delay_minutes
FROM delays GROUP BY 1"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments in the fact table."""
    return repeats.find_duplicate_payments(read_payments(spark, data_dir))


DUPLICATE_PAYMENTS_SQL = f"""
SELECT min(transaction_id) AS first_id, max(transaction_id) AS last_id, count(*) AS copy_count,
       {sql.FIELD_LIST}
FROM bank_transactions GROUP BY ALL HAVING count(*) > 1"""


def reloaded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least five consecutive rows that were loaded twice."""
    return repeats.find_reloaded_runs(read_payments(spark, data_dir))


RELOADED_RUNS_SQL = f"""
WITH repeats AS (
    SELECT transaction_id AS id, transaction_id - lag(transaction_id) OVER (
        PARTITION BY {sql.FIELD_LIST} ORDER BY transaction_id) AS id_offset
    FROM bank_transactions QUALIFY id_offset IS NOT NULL),
runs AS (SELECT *, id - row_number() OVER (PARTITION BY id_offset ORDER BY id) AS run FROM repeats)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS row_count, id_offset
FROM runs GROUP BY id_offset, run HAVING count(*) >= 5"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map bank, account, currency and format spelling variants to their most common spelling."""
    return profiles.find_spelling_variants(read_payments(spark, data_dir))


SPELLING_VARIANTS_SQL = f"""
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS transaction_count
    FROM bank_transactions UNPIVOT (spelling FOR column_name IN ({", ".join(MAX_STRING_LENGTHS)}))
    GROUP BY ALL)
SELECT column_name, spelling, first(spelling) OVER (
    PARTITION BY column_name, lower(strip_accents(trim(spelling, ' ')))
    ORDER BY transaction_count DESC, spelling) AS usual_spelling, transaction_count
FROM spellings QUALIFY spelling <> usual_spelling"""


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily development sample coverage, with in- and out-of-sample laundering rates."""
    return profiles.compute_sample_coverage(read_payments(spark, data_dir))


SAMPLE_COVERAGE_SQL = f"""
WITH split AS (
    SELECT {sql.DAY}, transaction_id <= 1000000 AS in_sample,
           if(in_sample, is_laundering, NULL) AS inside,
           if(in_sample, NULL, is_laundering) AS outside
    FROM bank_transactions)
SELECT transaction_date, count(*) AS transaction_count, count(*) FILTER (in_sample) AS sample_count,
       {sql.rate("sample_count", "transaction_count")} AS coverage_pct,
       {sql.rate("sum(inside)", "count(inside)")} AS sample_rate_pct,
       {sql.rate("sum(outside)", "count(outside)")} AS other_rate_pct
FROM split GROUP BY 1"""

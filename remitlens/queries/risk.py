"""Laundering rates of large payments and high-frequency accounts compared with the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens.defaults import CUTOFF, TILES
from remitlens.jobs import reporting, summary
from remitlens.jobs.layouts import AmountLayout
from remitlens.jobs.warehouse import Warehouse
from remitlens.plans import cohorts, reports
from remitlens.plans.account_days import materialise_summary, append_tail_summary
from remitlens.queries import sql_parts as sql
from remitlens.schema import ACCOUNT_DAY_KEY
from remitlens.sources.datasets import read_payments
from remitlens.sources.exports import export_report


def large_transaction_risk(
    spark: SparkSession, data_dir: str, tiles: int = TILES
) -> DataFrame:
    """Compare the laundering rate of each currency's top 1% by amount with the rest."""
    return cohorts.compute_large_transaction_risk(read_payments(spark, data_dir), tiles)


LARGE_TRANSACTION_RISK_SQL = f"FROM {sql.amount_risk('true')} ORDER BY amount_type"


def large_transaction_risk_sample(
    spark: SparkSession, data_dir: str, tiles: int = TILES
) -> DataFrame:
    """Run the large-payment comparison on the development sample, sampling before ranking."""
    return cohorts.compute_large_transaction_risk(
        cohorts.select_development_sample(read_payments(spark, data_dir)), tiles
    )


LARGE_TRANSACTION_RISK_SAMPLE_SQL = f"""
FROM {sql.amount_risk("transaction_id <= 1000000")} ORDER BY amount_type"""


def high_frequency_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compare main-period laundering rates of each day's 1% most active accounts and the rest."""
    return cohorts.compute_high_frequency_risk(
        materialise_summary(read_payments(spark, data_dir), cutoff), tiles
    )


HIGH_FREQUENCY_RISK_SQL = (
    f"FROM {sql.frequency_risk(sql.IS_MAIN)} ORDER BY frequency_type"
)


def tail_sensitivity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Run the high-frequency comparison on the stored summary plus the sparse tail days."""
    payments = read_payments(spark, data_dir)
    summary_table = Warehouse.temporary(spark).summary()
    summary.build_summary(payments, summary_table, cutoff)
    return summary.tail_sensitivity(
        summary_table, read_payments(spark, data_dir, since=cutoff), tiles
    )


TAIL_SENSITIVITY_SQL = (
    f"FROM {sql.frequency_risk(sql.HAS_TIME)} ORDER BY frequency_type"
)


def amount_tiles(spark: SparkSession, data_dir: str, tiles: int = TILES) -> DataFrame:
    """Assign each payment a tile from 1 to 100 by descending amount within its currency."""
    return cohorts.with_amount_tile(
        read_payments(spark, data_dir).select(*AmountLayout.schema), tiles
    )


AMOUNT_TILES_SQL = f"""
SELECT transaction_id, payment_currency, amount_paid, is_laundering,
       (ntile(100) OVER ({sql.BY_AMOUNT}))::INT AS amount_group
FROM bank_transactions"""


def frequency_tiles(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Assign each main-period account-day a tile from 1 to 100 by payment count within its date."""
    account_days = materialise_summary(read_payments(spark, data_dir), cutoff)
    return cohorts.with_frequency_tile(
        account_days.select(*ACCOUNT_DAY_KEY, "daily_transaction_count"), tiles
    )


FREQUENCY_TILES_SQL = f"""
SELECT * EXCLUDE (daily_laundering_count),
       (ntile(100) OVER ({sql.BY_FREQUENCY}))::INT AS frequency_group
FROM {sql.account_days(sql.IS_MAIN)}"""


def large_payments(spark: SparkSession, data_dir: str, tiles: int = TILES) -> DataFrame:
    """Return the exact top 1% of each currency's payments by amount, with their ranks."""
    return cohorts.select_large_payments(read_payments(spark, data_dir), tiles)


LARGE_PAYMENTS_SQL = f"""
SELECT *, row_number() OVER ({sql.BY_AMOUNT}) AS amount_rank,
       count(*) OVER (PARTITION BY payment_currency) AS currency_count
FROM bank_transactions QUALIFY ntile(100) OVER ({sql.BY_AMOUNT}) = 1"""


def joint_cohort_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute main-period laundering rates for each combination of amount and frequency cohort."""
    return cohorts.compute_joint_cohort_risk(
        read_payments(spark, data_dir), cutoff, tiles
    )


JOINT_COHORT_RISK_SQL = f"""
SELECT amount_type, frequency_type, {sql.COUNTS},
       {sql.rate("sum(is_laundering)", "count(*)")} AS laundering_rate_pct
FROM {sql.payments_with_cohort(sql.IS_MAIN)} p JOIN {sql.account_days_with_cohort(sql.IS_MAIN)} d ON {sql.ACCOUNT_DAY_JOIN_CONDITION}
GROUP BY 1, 2"""


def counterparty_fan_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute laundering rates for each day's top 1% of accounts by fan-out and by fan-in."""
    return cohorts.compute_counterparty_fan_risk(
        read_payments(spark, data_dir), cutoff, tiles
    )


COUNTERPARTY_FAN_RISK_SQL = f"""
WITH known AS (FROM bank_transactions WHERE {sql.IS_MAIN} AND {sql.HAS_ACCOUNTS}),
fans AS (
    SELECT 'fan_out' AS direction, {sql.DAY}, from_bank AS bank, from_account AS account,
           count(DISTINCT (to_bank, to_account)) AS width,
           count(*) AS daily_transaction_count, sum(is_laundering) AS daily_laundering_count
    FROM known GROUP BY ALL
    UNION ALL
    SELECT 'fan_in', {sql.DAY}, to_bank, to_account, count(DISTINCT (from_bank, from_account)),
           count(*), sum(is_laundering)
    FROM known GROUP BY ALL),
tiled AS (
    SELECT *, ntile(100) OVER (
        PARTITION BY direction, transaction_date ORDER BY width DESC, bank, account) AS tile
    FROM fans)
SELECT direction, if(tile = 1, 'wide', 'other') AS cohort, {sql.POOLED_METRICS} FROM tiled GROUP BY 1, 2"""


def split_large_payments(
    spark: SparkSession, data_dir: str, tiles: int = TILES
) -> DataFrame:
    """Find same-day payments to one payee that reach the top-1% threshold only when summed."""
    return cohorts.find_split_large_payments(read_payments(spark, data_dir), tiles)


SPLIT_LARGE_PAYMENTS_SQL = f"""
SELECT {sql.DAY}, from_bank, from_account, to_bank, to_account, payment_currency, threshold,
       count(*) AS transaction_count, sum(amount_paid)::DECIMAL(30, 2) AS total_amount,
       count(*) FILTER (is_laundering = 1) AS labelled_count
FROM bank_transactions JOIN {sql.THRESHOLDS} USING (payment_currency)
WHERE {sql.HAS_TIME} AND {sql.IS_TRANSFER} AND amount_paid > 0 AND amount_paid < threshold
GROUP BY ALL HAVING sum(amount_paid) >= threshold"""


def risk_lift(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute the lift (top cohort rate / baseline rate) for each of the three analyses."""
    return reports.compute_risk_lift(
        reports.build_comparisons(read_payments(spark, data_dir), cutoff, tiles)
    )


_ALL_ANALYSES = f"(SELECT unnest({list(reports.ANALYSES)}) AS analysis)"
_REPORT_ORDER = (
    f"ORDER BY list_position({list(reports.ANALYSES)}, analysis), cohort <> 'other'"
)

RISK_LIFT_SQL = f"""
SELECT *, {sql.LIFT} FROM (
    SELECT analysis, max(laundering_rate_pct) FILTER (cohort <> 'other') AS top_rate_pct,
           max(laundering_rate_pct) FILTER (cohort = 'other') AS other_rate_pct
    FROM {_ALL_ANALYSES} LEFT JOIN {sql.comparisons()} USING (analysis) GROUP BY 1)"""


def risk_report(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Export all risk dashboard metrics as CSV and read them back."""
    comparisons = reports.build_comparisons(
        read_payments(spark, data_dir), cutoff, tiles
    )
    return reporting.export_risk_report(comparisons, Warehouse.temporary(spark))


RISK_REPORT_SQL = f"""
SELECT c.*, if(analysis = 'large_transaction', round(laundering_rate_pct, 3)::VARCHAR,
               laundering_rate_pct::VARCHAR) || '%' AS rate_label, lift
FROM {sql.comparisons()} c JOIN ({RISK_LIFT_SQL}) USING (analysis)
{_REPORT_ORDER}"""


def report_from_exports(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Build the ordered report from the three comparisons' CSV exports, one with Chinese headers."""
    payments = read_payments(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    account_days = materialise_summary(payments, cutoff)
    english_to_chinese = {
        english: chinese for chinese, english in reports.CHINESE_HEADERS.items()
    }
    results = {
        "large_transaction": cohorts.compute_large_transaction_risk(payments, tiles),
        "high_frequency": cohorts.compute_high_frequency_risk(
            account_days, tiles
        ).withColumnsRenamed(english_to_chinese),
        "tail_sensitivity": cohorts.compute_high_frequency_risk(
            append_tail_summary(account_days, payments, cutoff), tiles
        ),
    }
    for name, result in results.items():
        export_report(result, warehouse.export_folder(name))
    return reporting.build_report_from_exports(warehouse)


REPORT_FROM_EXPORTS_SQL = f"""
WITH wanted AS (
    SELECT analysis, unnest([1, 2]) AS position,
           unnest(['other', if(analysis = 'large_transaction', 'large', 'high_frequency')])
           AS cohort
    FROM {_ALL_ANALYSES})
SELECT analysis, cohort, position, transaction_count IS NOT NULL AS is_present, transaction_count,
       laundering_count, laundering_rate_pct::DOUBLE AS laundering_rate_pct
FROM wanted LEFT JOIN {sql.comparisons()} USING (analysis, cohort)
{_REPORT_ORDER}"""


def lift_confidence(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compute the risk ratio and its 95% confidence interval for each analysis."""
    return reports.compute_lift_confidence_intervals(
        read_payments(spark, data_dir), cutoff, tiles
    )


_TRIALS = """(
    SELECT * REPLACE ((is_laundering IN (0, 1))::INT AS is_laundering) FROM bank_transactions)"""
_HITS = "(SELECT * REPLACE ((is_laundering = 1)::INT AS is_laundering) FROM bank_transactions)"

LIFT_CONFIDENCE_SQL = f"""
WITH cohorts AS (
    SELECT analysis, cohort <> 'other' AS is_top, t.laundering_count AS n,
           h.laundering_count AS hits
    FROM {sql.comparisons(_TRIALS)} t JOIN {sql.comparisons(_HITS)} h USING (analysis, cohort)),
counts AS (
    SELECT analysis,
           coalesce(max(n) FILTER (is_top), 0) AS top_count,
           coalesce(max(hits) FILTER (is_top), 0) AS top_hits,
           coalesce(max(n) FILTER (NOT is_top), 0) AS other_count,
           coalesce(max(hits) FILTER (NOT is_top), 0) AS other_hits
    FROM {_ALL_ANALYSES} LEFT JOIN cohorts USING (analysis) GROUP BY 1),
ratios AS (
    SELECT analysis, (top_hits / top_count) / (other_hits / other_count) AS risk_ratio,
           sqrt((1 / top_hits - 1 / top_count) + (1 / other_hits - 1 / other_count)) AS s
    FROM counts WHERE top_hits > 0 AND other_hits > 0)
SELECT counts.*, risk_ratio, risk_ratio * exp(-1.96 * s) AS ratio_low,
       risk_ratio * exp(1.96 * s) AS ratio_high
FROM counts LEFT JOIN ratios USING (analysis)"""


def period_comparison(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Compare each frequency cohort's main-period laundering rate with its rate over all dates."""
    return reports.compare_periods(
        materialise_summary(read_payments(spark, data_dir)), cutoff, tiles
    )


PERIOD_COMPARISON_SQL = f"""
SELECT frequency_type, if(frequency_type = 'other', 1, 2) AS position,
       m.laundering_rate_pct AS main_rate_pct, a.laundering_rate_pct AS all_dates_rate_pct
FROM {sql.frequency_risk(sql.HAS_TIME)} a
LEFT JOIN {sql.frequency_risk(sql.IS_MAIN)} m USING (frequency_type)
ORDER BY position"""


def risk_cube(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Compute the laundering rate by currency, payment format and period, with all subtotals."""
    return reports.build_risk_cube(read_payments(spark, data_dir), cutoff)


RISK_CUBE_SQL = f"""
SELECT grouping(payment_currency, payment_format, period)::INT AS rollup_level,
       payment_currency, payment_format, period, {sql.MEAN_LABEL}
FROM (SELECT *, {sql.PERIOD} AS period FROM bank_transactions)
GROUP BY CUBE (payment_currency, payment_format, period) HAVING count(*) > 0"""

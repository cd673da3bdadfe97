"""Shared DuckDB SQL fragments. Subqueries include their enclosing parentheses."""

from remitlens.schema import (
    AMOUNT_TYPE,
    FIELD_TYPES,
    FIELDS,
    MAX_STRING_LENGTHS,
    TIME_TYPE,
)

FIELD_LIST = ", ".join(FIELDS)
CUTOFF_DATE = "DATE '2022-09-11'"
IS_MAIN = f"transaction_time < {CUTOFF_DATE}"
IS_TAIL = f"transaction_time >= {CUTOFF_DATE}"
HAS_TIME = "transaction_time IS NOT NULL"
HAS_PAYER = "from_bank IS NOT NULL AND from_account IS NOT NULL"
HAS_ACCOUNTS = f"{HAS_PAYER} AND to_bank IS NOT NULL AND to_account IS NOT NULL"
IS_TRANSFER = f"{HAS_ACCOUNTS} AND (from_bank <> to_bank OR from_account <> to_account)"
ACCOUNT_DAY_JOIN_CONDITION = """p.transaction_time::DATE = d.transaction_date
    AND p.from_bank IS NOT DISTINCT FROM d.from_bank
    AND p.from_account IS NOT DISTINCT FROM d.from_account"""
WITHIN_TEXT_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= {max_length}"
    for name, max_length in MAX_STRING_LENGTHS.items()
)
DAY = "transaction_time::DATE AS transaction_date"
PERIOD = f"CASE WHEN {IS_MAIN} THEN 'main' WHEN {IS_TAIL} THEN 'tail' END"
COUNTS = "count(*) AS transaction_count, sum(is_laundering)::BIGINT AS laundering_count"
BY_AMOUNT = (
    "PARTITION BY payment_currency ORDER BY amount_paid DESC NULLS LAST, transaction_id"
)
BY_FREQUENCY = """PARTITION BY transaction_date
    ORDER BY daily_transaction_count DESC, from_bank NULLS FIRST, from_account NULLS FIRST"""


def quotient(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build an exact decimal division expression that rounds half away from zero.

    Uses integer arithmetic because DuckDB performs decimal division in floating point.
    """
    numerator, denominator = (
        f"(({operand})::DECIMAL(32, 4) * 10000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    unscaled_value = (
        f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(30, 0)"
    )
    return f"({unscaled_value} * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def rate(numerator: str, denominator: str) -> str:
    """Build a percentage expression rounded to four decimal places."""
    return quotient(f"100 * ({numerator})", denominator, 12, 4)


LIFT = f"{quotient('top_rate_pct', 'other_rate_pct', 12, 2)} AS lift"
MEAN_LABEL = f"""{COUNTS},
    {rate("sum(is_laundering)", "count(is_laundering)")} AS laundering_rate_pct"""
POOLED_RATE = rate("sum(daily_laundering_count)", "sum(daily_transaction_count)")
POOLED_METRICS = f"""count(*) AS account_day_count,
    sum(daily_transaction_count)::BIGINT AS transaction_count,
    sum(daily_laundering_count)::BIGINT AS laundering_count,
    {POOLED_RATE} AS laundering_rate_pct"""


def account_days(predicate: str, payments: str = "bank_transactions") -> str:
    """Build a subquery that aggregates the payments matching `predicate` by account and day."""
    return f"""(
        SELECT {DAY}, from_bank, from_account, count(*) AS daily_transaction_count,
               sum(is_laundering)::BIGINT AS daily_laundering_count
        FROM {payments} WHERE {predicate} GROUP BY ALL)"""


def account_days_with_cohort(
    predicate: str, payments: str = "bank_transactions"
) -> str:
    """Build a subquery that adds `frequency_type` to each account-day."""
    return f"""(
        SELECT *,
               if(ntile(100) OVER ({BY_FREQUENCY}) = 1, 'high_frequency', 'other') AS frequency_type
        FROM {account_days(predicate, payments)})"""


def payments_with_cohort(predicate: str, payments: str = "bank_transactions") -> str:
    """Build a subquery that adds `amount_type` to each payment."""
    return f"""(
        SELECT *, if(ntile(100) OVER ({BY_AMOUNT}) = 1, 'large', 'other') AS amount_type
        FROM {payments} WHERE {predicate})"""


def amount_risk(predicate: str, payments: str = "bank_transactions") -> str:
    """Build a subquery that compares laundering rates of large and other payments."""
    return f"(SELECT amount_type, {MEAN_LABEL} FROM {payments_with_cohort(predicate, payments)} GROUP BY 1)"


def frequency_risk(predicate: str, payments: str = "bank_transactions") -> str:
    """Build a subquery that compares laundering rates of high-frequency and other account-days."""
    return f"(SELECT frequency_type, {POOLED_METRICS} FROM {account_days_with_cohort(predicate, payments)} GROUP BY 1)"


def comparisons(payments: str = "bank_transactions") -> str:
    """Build a subquery that unions the three comparisons, keyed by `analysis` and `cohort`."""
    metric_columns = "transaction_count, laundering_count, laundering_rate_pct"
    return f"""(
        SELECT 'large_transaction' AS analysis, amount_type AS cohort, {metric_columns}
        FROM {amount_risk("true", payments)}
        UNION ALL
        SELECT 'high_frequency', frequency_type, {metric_columns} FROM {frequency_risk(IS_MAIN, payments)}
        UNION ALL
        SELECT 'tail_sensitivity', frequency_type, {metric_columns}
        FROM {frequency_risk(HAS_TIME, payments)})"""


def cast_field(field: str) -> str:
    """Build an expression that casts a raw field to its type, or yields null if it is invalid."""
    if field in MAX_STRING_LENGTHS:
        return f"CASE WHEN length({field}) BETWEEN 1 AND {MAX_STRING_LENGTHS[field]} THEN {field} END"
    pattern = r"-?\d+"
    cast_expr = f"try_cast({field} AS TINYINT)"
    if FIELD_TYPES[field] == TIME_TYPE:
        pattern = r"[1-9]\d{3}/\d\d?/\d\d? \d\d?:\d\d?"
        cast_expr = f"try_strptime({field}, '%Y/%m/%d %H:%M')"
    elif FIELD_TYPES[field] == AMOUNT_TYPE:
        pattern = r"-?\d+(\.\d+)?"
        truncated_text = rf"regexp_extract({field}, '-?\d+(\.\d{{1,3}})?')"
        truncated_decimal = f"try_cast({truncated_text} AS DECIMAL(30, 3))"
        cast_expr = f"try_cast(round({truncated_decimal}, 2) AS {AMOUNT_TYPE})"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN {cast_expr} END"


_TYPED_FIELDS = ", ".join(f"{cast_field(name)} AS {name}" for name in FIELDS)
_FIRST_INVALID = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in FIELDS)
_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(FIELDS)) + "$"
_UNQUOTED_FIELDS = ", ".join(
    f"""if(f.{name}[1] = '"', replace(f.{name}[2:-2], '""', '"'), f.{name}) AS {name}"""
    for name in FIELDS
)

CLEANED_RAW = f"""(
    SELECT *, CASE {_FIRST_INVALID} END IS NULL AS is_valid
    FROM (SELECT row_id, {_TYPED_FIELDS} FROM raw_payments))"""
DATA_LINES = (
    "(SELECT * FROM payment_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"
)
SPLIT_LINES = f"""(
    SELECT file_name, line_no, line_text, f IS NOT NULL AS is_well_formed, {_UNQUOTED_FIELDS}
    FROM (SELECT *, CASE WHEN regexp_full_match(line_text, '{_LINE_PATTERN}')
                         THEN regexp_extract(line_text, '{_LINE_PATTERN}', {list(FIELDS)}) END AS f
          FROM {DATA_LINES}))"""
PARSED_LINES = f"""(
    SELECT *, CASE WHEN NOT is_well_formed THEN 'structure' {_FIRST_INVALID} END AS reason
    FROM (SELECT file_name, line_no, line_text, is_well_formed, {_TYPED_FIELDS}
          FROM {SPLIT_LINES}))"""
VALID_LINES = f"(SELECT file_name, line_no, {FIELD_LIST} FROM {PARSED_LINES} WHERE reason IS NULL)"
THRESHOLDS = f"""(
    SELECT payment_currency, min(amount_paid) AS threshold
    FROM {payments_with_cohort("amount_paid IS NOT NULL")} WHERE amount_type = 'large' GROUP BY 1)"""
LATEST_CHANGES = f"""(
    SELECT transaction_id, change_id, changed_at, is_deleted, {FIELD_LIST} FROM transaction_changes
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def corrected(payments: str) -> str:
    """Build a subquery that applies each transaction's latest upsert or delete to `payments`."""
    return f"""(
        SELECT transaction_id, {FIELD_LIST} FROM {payments}
        ANTI JOIN transaction_changes USING (transaction_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (changed_at, is_deleted) FROM {LATEST_CHANGES} WHERE NOT is_deleted)"""


LOADED = f"""(
    FROM bank_transactions UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
              + row_number() OVER (ORDER BY file_name, line_no) AS transaction_id
    FROM {VALID_LINES})"""
UPDATED = corrected(LOADED)

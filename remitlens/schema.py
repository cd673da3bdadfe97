"""Payment field definitions, data types, length limits and table schemas."""

from collections.abc import Mapping

Schema = Mapping[str, str]

TIME_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(20,2)"
LABEL_TYPE = "tinyint"

# The 11 payment fields and their storage types, in input CSV column order.
FIELD_TYPES: Schema = {
    "transaction_time": TIME_TYPE,
    "from_bank": "string",
    "from_account": "string",
    "to_bank": "string",
    "to_account": "string",
    "amount_received": AMOUNT_TYPE,
    "receiving_currency": "string",
    "amount_paid": AMOUNT_TYPE,
    "payment_currency": "string",
    "payment_format": "string",
    "is_laundering": LABEL_TYPE,
}

# Maximum length of each string field, in Unicode code points.
MAX_STRING_LENGTHS = {
    "from_bank": 20,
    "from_account": 40,
    "to_bank": 20,
    "to_account": 40,
    "receiving_currency": 30,
    "payment_currency": 30,
    "payment_format": 30,
}

# String comparison is exact by default. This collation ignores case and accents, but not spaces.
COLLATION = "UNICODE_CI_AI"

FIELDS = tuple(FIELD_TYPES)
ACCOUNT_KEY = ("bank", "account")
PAYER_KEY = ("from_bank", "from_account")
PAYEE_KEY = ("to_bank", "to_account")
ACCOUNT_DAY_KEY = ("transaction_date", *PAYER_KEY)

PAYMENTS_SCHEMA: Schema = {"transaction_id": "bigint", **FIELD_TYPES}
RAW_PAYMENTS_SCHEMA: Schema = {"row_id": "bigint", **dict.fromkeys(FIELDS, "string")}
LINE_POSITION_SCHEMA: Schema = {"file_name": "string", "line_no": "bigint"}
LINES_SCHEMA: Schema = {**LINE_POSITION_SCHEMA, "line_text": "string"}
CHANGES_SCHEMA: Schema = {
    "transaction_id": "bigint",
    "change_id": "bigint",
    "changed_at": TIME_TYPE,
    "is_deleted": "boolean",
    **FIELD_TYPES,
}
INQUIRIES_SCHEMA: Schema = {
    "inquiry_id": "bigint",
    "from_bank": "string",
    "from_account": "string",
    "period_start": TIME_TYPE,
    "period_end": TIME_TYPE,
}
QUOTES_SCHEMA: Schema = {
    "quote_id": "bigint",
    "currency": "string",
    "quoted_at": TIME_TYPE,
    "base_rate": "decimal(16,8)",
}
ACCOUNT_DAYS_SCHEMA: Schema = {
    "transaction_date": "date",
    "from_bank": "string",
    "from_account": "string",
    "daily_transaction_count": "bigint",
    "daily_laundering_count": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers or a CREATE TABLE statement."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())

"""Validate payment fields and convert them between source text and stored types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    length,
    lit,
    replace,
    substring_index,
    when,
)

from remitlens.schema import (
    AMOUNT_TYPE,
    FIELD_TYPES,
    LABEL_TYPE,
    MAX_STRING_LENGTHS,
    TIME_TYPE,
)

# The accepted format for each type. Spark's casts alone would also accept spaces, signs, exponents
# and seconds.
_FIELD_PATTERNS = {
    TIME_TYPE: r"\A[1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z",
    AMOUNT_TYPE: r"\A-?[0-9]+(?:\.[0-9]+)?\z",
    LABEL_TYPE: r"\A-?[0-9]+\z",
}


def parse_field(field: str, text: Column) -> Column:
    """Parse a field's text into its stored type, returning null if it is missing or invalid.

    Whitespace is not trimmed. Amounts are rounded to two decimal places from their exact digits.
    """
    if field in MAX_STRING_LENGTHS:
        return when(length(text).between(1, MAX_STRING_LENGTHS[field]), text)
    data_type = FIELD_TYPES[field]
    normalized = replace(text, lit("/"), lit("-")) if data_type == TIME_TYPE else text
    return when(text.rlike(_FIELD_PATTERNS[data_type]), normalized.try_cast(data_type))


def format_field(field: str) -> Column:
    """Format a stored field as it would appear in a source file."""
    text = col(field).cast("string")
    if FIELD_TYPES[field] == TIME_TYPE:
        # date_format would convert via the session time zone and shift times in a DST gap.
        return replace(substring_index(text, ":", 2), lit("-"), lit("/"))
    return text


def first_overlong_field() -> Column:
    """Return the name of the first string field over its length limit, or null if there is none."""
    return coalesce(
        *(
            when(length(field) > limit, field)
            for field, limit in MAX_STRING_LENGTHS.items()
        )
    )


def fail_on(error: Column, message: str) -> Column:
    """Return a filter that keeps every row, but fails the job if `error` is non-null."""
    return assert_true(error.isNull(), concat(lit(f"{message}: "), error)).isNull()


def enforce_length_limits() -> Column:
    """Return a filter that keeps every payment, but fails the job if a string field is too long."""
    return fail_on(first_overlong_field(), "text is too long for its column")


def is_laundering() -> Column:
    """Check whether a payment is labelled as laundering."""
    return col("is_laundering") == 1


def has_binary_label() -> Column:
    """Check whether a payment's label is 0 or 1, rather than null or out of range."""
    return col("is_laundering").isin(0, 1)


def is_self_payment() -> Column:
    """Check whether payer and payee are the same account."""
    same_bank = col("from_bank").eqNullSafe(col("to_bank"))
    return same_bank & col("from_account").eqNullSafe(col("to_account"))

"""Parse raw text into typed payments and report data quality issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)

from remitlens.functions.csv_lines import is_blank, split_line, unquote
from remitlens.functions.fields import (
    fail_on,
    first_overlong_field,
    format_field,
    parse_field,
)
from remitlens.operators.frames import explode_variants
from remitlens.schema import AMOUNT_TYPE, FIELDS


def rename_fields_by_position(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename the columns not in `keep` to the 11 payment field names by position."""
    if (field_count := sum(name not in keep for name in raw_df.columns)) != len(FIELDS):
        raise ValueError(f"expected {len(FIELDS)} payment fields, found {field_count}")
    fields = iter(FIELDS)
    return raw_df.toDF(
        *(name if name in keep else next(fields) for name in raw_df.columns)
    )


def clean_payments(
    raw_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Cast the 11 positional string fields and add `is_valid`, without dropping or merging rows.

    An invalid field becomes null or, with `strict`, fails the job that evaluates the result.
    """
    typed_df = _cast_fields(rename_fields_by_position(raw_df, keep), keep)
    if strict:
        typed_df = typed_df.filter(
            fail_on(_first_invalid_field(), "invalid payment field")
        )
    return typed_df.withColumn("is_valid", _first_invalid_field().isNull())


def parse_valid_payments(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the typed rows whose 11 fields are all valid."""
    return clean_payments(raw_df, keep).filter("is_valid").drop("is_valid")


def filter_within_text_limits(payments: DataFrame) -> DataFrame:
    """Return the typed payments whose string fields fit the fact table's length limits."""
    return payments.filter(first_overlong_field().isNull())


def format_as_source_text(payments: DataFrame) -> DataFrame:
    """Return `transaction_id` and the 11 fields as strings in the source file format."""
    return payments.select(
        "transaction_id", *(format_field(name).alias(name) for name in FIELDS)
    )


def is_data_line(blank_condition: Column | None = None) -> Column:
    """Return whether a numbered line is neither its file's header nor blank."""
    blank_condition = (
        is_blank(col("line_text")) if blank_condition is None else blank_condition
    )
    return (col("line_no") != 1) & ~blank_condition


def split_fields(lines: DataFrame) -> DataFrame:
    """Split `line_text` into 11 string fields (null if malformed) and add `is_well_formed`."""
    split_df = lines.withColumn("_fields", split_line(col("line_text"), len(FIELDS)))
    field_exprs = (
        unquote(get("_fields", index)).alias(name) for index, name in enumerate(FIELDS)
    )
    return split_df.select(
        *lines.columns, isnotnull("_fields").alias("is_well_formed"), *field_exprs
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into 11 typed fields and add a rejection `reason`, null for valid lines.

    The reason is 'structure' if the line doesn't split into 11 fields, otherwise the name of its
    first invalid field.
    """
    typed_df = _cast_fields(split_fields(lines), [*lines.columns, "is_well_formed"])
    reason = when(col("is_well_formed"), _first_invalid_field()).otherwise("structure")
    return typed_df.withColumn("reason", reason).drop("is_well_formed")


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered `lines` into typed payments, keeping only valid data lines."""
    parsed_df = parse_lines(lines.filter(is_data_line()))
    return parsed_df.filter(isnull("reason")).drop("line_text", "reason")


def count_field_violations(raw_df: DataFrame) -> DataFrame:
    """Count each field's valid, missing and invalid raw values, and report its first bad row."""
    status_exprs = {}
    for name in FIELDS:
        status = when(isnull(name) | (col(name) == ""), "missing")
        status = status.when(parse_field(name, col(name)).isNull(), "invalid")
        status_exprs[name] = status.otherwise("valid")
    metrics = (
        {
            "field_name": lit(name),
            "valid_count": count_if(col(name) == "valid"),
            "missing_count": count_if(col(name) == "missing"),
            "invalid_count": count_if(col(name) == "invalid"),
            "first_bad_row_id": F.min(when(col(name) != "valid", col("row_id"))),
        }
        for name in FIELDS
    )
    return raw_df.withColumns(status_exprs).select(explode_variants(*metrics))


def compute_amount_rounding_loss(raw_df: DataFrame) -> DataFrame:
    """Measure the per-currency effect of rounding raw paid amounts to two decimal places."""
    amount_text = regexp_extract("amount_paid", r"-?[0-9]+(?:\.[0-9]{1,8})?", 0)
    source_amount = col("source")
    stored_amount = col("source").cast(AMOUNT_TYPE)
    return (
        raw_df.filter(parse_field("amount_paid", col("amount_paid")).isNotNull())
        .select("payment_currency", amount_text.cast("decimal(26,8)").alias("source"))
        .groupBy("payment_currency")
        .agg(
            count("*").alias("transaction_count"),
            count_if(stored_amount != source_amount).alias("changed_count"),
            count_if((stored_amount == 0) & (source_amount != 0)).alias("zeroed_count"),
            F.sum(stored_amount - source_amount)
            .cast("decimal(28,8)")
            .alias("net_change"),
        )
    )


def _cast_fields(raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    # The generator blocks predicate pushdown, so later validity filters don't re-parse the fields.
    cast_exprs = {name: parse_field(name, col(name)) for name in FIELDS}
    return raw_df.select(*keep, explode_variants(cast_exprs))


def _first_invalid_field() -> Column:
    return coalesce(*(when(isnull(name), name) for name in FIELDS))
